"""End-to-end corpus pipeline tests. All toxic text and PII in this module is synthetic."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shiptally.llm import __main__ as command_line
from shiptally.llm import jobs
from shiptally.llm.chunks import TOKEN_ID_DTYPE, tokenizer_path
from shiptally.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
)
from tests.support import rows
from tests.test_task_failures import inject_task_failure

LABELS_SCHEMA = "doc_id long, toxic int"


def run(spark, data_dir: Path, docs, labels: list[tuple]):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [prose(n) for n in range(80)]
    pii_text = f"{prose(80)} kim@example.org"
    toxic = [f"{prose(n)} pathetic idiot" for n in range(81, 95)]
    low_quality = prose(95).replace(" ", " | ")
    duplicates = [clean[0].capitalize(), clean[1]]
    texts = [*clean, pii_text, *toxic, low_quality, *duplicates, prose(96)]
    ids = range(len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS) + len(texts))
    labels = [(doc_id, int(text in toxic)) for doc_id, text in zip(ids, texts)]
    pieces = run(spark, tmp_path, make_edge_case_documents(spark, texts), labels)

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))
    expected = dict(zip(ids, [*clean, f"{prose(80)} [EMAIL]"])) | {ids[-1]: prose(96)}
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_input_yields_no_pieces_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    assert run(spark, tmp_path, documents(spark, []), []).isEmpty()
    assert len(list(tmp_path.glob("shared/*"))) == 1


# Edge-case document ids expected in the output of each stage when it runs in isolation.
EDGE_CASE_IDS = {None, *range(len(EDGE_CASE_TEXTS))}
SURVIVING_EDGE_CASE_IDS = dict.fromkeys(["toxicity", "pii", "packing"], EDGE_CASE_IDS)
SURVIVING_EDGE_CASE_IDS |= {
    "quality_rules": set(),
    "simhash_near_dedup": EDGE_CASE_IDS - {1, 2},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_is_deterministic_under_task_retries(
    spark, tmp_path, name, stage
):
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    docs = make_edge_case_documents(
        spark, [prose(n % 30, 40 + n % 30) for n in range(40)]
    )
    result_df = stage(spark, docs, str(tmp_path))
    assert rows(
        stage(spark, inject_task_failure(docs.drop("dotted.name")), str(tmp_path))
    ) == rows(result_df.drop("dotted.name"))
    assert {
        doc_id for (doc_id,) in rows(result_df, "doc_id")
    } & EDGE_CASE_IDS == SURVIVING_EDGE_CASE_IDS[name]


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, ["hello world"]).write.parquet(str(tmp_path / "documents.parquet"))
    command_line.main(["token_round_trips", str(tmp_path), str(tmp_path / "tokens")])
    assert spark.read.parquet(str(tmp_path / "tokens")).first().n_tokens == 2
