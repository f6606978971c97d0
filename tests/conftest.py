import os
from itertools import count
from pathlib import Path

import pytest

from shiptally.session import build_session
from shiptally.sources import Store
from shiptally.streaming.runner import follow, start
from tests.support import write_export, write_rows


@pytest.fixture(scope="session")
def spark():
    """A Spark session with task retries and a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def export(spark, tmp_path):
    """`export(tms_tasks=[...])` writes an export of the given rows and returns its folder."""
    counter = count()
    return lambda **tables: write_export(tmp_path / f"export-{next(counter)}", tables)


@pytest.fixture
def land(spark, tmp_path, store_dir):
    """`land(job, rows)` writes a file to the landing folder, runs the job and returns the store."""
    landing_dir = tmp_path / "landing"

    def run_job(job, feed_rows: list[dict]) -> Store:
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            job.feeds[0],
            feed_rows,
        )
        stream = follow(spark, str(landing_dir), job.feeds[0])
        start(job, store_dir, stream, availableNow=True).awaitTermination()
        return Store(spark, store_dir)

    return run_job
