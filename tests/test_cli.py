import re
from datetime import date

import pytest

from shiptally import cli
from shiptally.functions.times import Days
from shiptally.plans.dashboards import task_flow_daily
from tests.support import assert_same_rows, at


def test_options_are_parsed_by_parameter_type():
    arguments = (
        "sprint_velocity data --project a b --ended 2025-05-01..2025-06-01".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.project, options.ended) == (
        ["a", "b"],
        Days(date(2025, 5, 1), date(2025, 6, 1)),
    )
    assert (
        cli.build_parser().parse_args("builds_dashboard data --days all".split()).days
        is None
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert cli.jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_writes_result_to_output_path(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "flow")
    cli.main(
        [
            "task_flow_daily",
            tiny,
            "--as-of",
            "2025-03-01",
            "--days",
            "90",
            "--output",
            output,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output), task_flow_daily(spark, tiny, at("2025-03-01"), 90)
    )
