from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from shiptally.session import map_concurrently
from shiptally.sources import Export, Store, open_models, open_store
from shiptally.sources.files import HadoopFolder
from shiptally.sources.scratch import discard, materialize, temporary_steps
from shiptally.sources.store import ConcurrentCommitError
from tests.support import SimulatedCrash, rows


def test_commit_is_atomic(spark, store_dir):
    store = Store(spark, store_dir)
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
    with pytest.raises(SimulatedCrash), store.commit() as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
        commit.mark("progress", 5)
        assert Store(spark, store_dir).read("a").count() == 1
        raise SimulatedCrash
    reopened = Store(spark, store_dir)
    assert rows(reopened.read("a")) == [(0,)]
    assert "b" not in reopened and reopened.mark("progress") is None
    assert reopened.unused_folders() == []


def test_readers_have_snapshot_isolation(spark, store_dir):
    store, readers = Store(spark, store_dir), []
    for size in (1, 2):
        with store.commit() as commit:
            commit.replace("a", spark.range(size))
        readers.append(Store(spark, store_dir))
    assert [reader.read("a").count() for reader in readers] == [1, 2]
    assert len(store.unused_folders()) == 1


def test_commit_from_stale_snapshot_is_rejected(spark, store_dir):
    first_writer, second_writer = (Store(spark, store_dir) for _ in range(2))
    with first_writer.commit() as commit:
        commit.append("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError), second_writer.commit() as commit:
        commit.append("b", spark.range(1))
    assert set(Store(spark, store_dir).tables()) == {"a"}


def test_open_finds_latest_commit_without_directory_listing(spark, store_dir):
    store = Store(spark, store_dir)
    for number in range(1, 19):
        with store.commit() as commit:
            commit.mark("number", number)
        with patch.object(HadoopFolder, "last", None), patch.object(
            HadoopFolder, "glob", None
        ):
            assert Store(spark, store_dir).mark("number") == number


def test_append_split_writes_multiple_tables_including_empty_ones(spark, store_dir):
    store = Store(spark, store_dir)
    schemas = dict.fromkeys(["low", "high", "none"], {"id": "bigint"})
    for _ in range(2):
        with store.commit() as commit:
            routed_df = spark.range(3).selectExpr(
                "id", "IF(id < 2, 'low', 'high') AS table"
            )
            assert rows(commit.append_split(routed_df, schemas)("high")) == [(2,)]
    assert [store.read(table).count() for table in schemas] == [4, 2, 0]


def test_unwritten_tables_fall_back_to_base_export(spark, tiny, store_dir):
    with open_store(spark, store_dir, start_from=tiny).commit() as commit:
        commit.replace("tms_Task", spark.range(1).selectExpr("'t' AS id"))
    models = open_models(spark, store_dir)
    assert rows(models["tms_Task"], "id") == [("t",)]
    assert (
        models["cicd_Build"].count() == Export(spark, tiny).table("cicd_builds").count()
    )


def test_missing_table_or_export_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="tms_tasks"):
        open_models(spark, str(tmp_path))["tms_Task"]
    with pytest.raises(FileNotFoundError):
        open_store(spark, None, start_from=str(tmp_path / "misspelled"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in file.split("/")


def test_cleanup_removes_only_unneeded_intermediate_results(spark, tmp_path):
    def get_folder(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    spark.range(1).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    existing_df = materialize(spark.range(1))
    with temporary_steps() as keep:
        scoped_dfs = [
            keep(materialize(input_df)),
            *map_concurrently(spark, materialize, [input_df, input_df]),
        ]
        folders = list(map(get_folder, [input_df, existing_df, *scoped_dfs]))
    assert [path.exists() for path in folders] == [True, True, True, False, False]
    discard(input_df, existing_df)
    assert [path.exists() for path in folders[:3]] == [True, False, True]
