"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from shiptally import plans, streaming
from shiptally.functions.text import FilterValue
from shiptally.functions.times import Days
from shiptally.plans.sync.catalog import CATALOG, StreamKind, parse_catalog
from shiptally.session import build_session
from shiptally.sources.scratch import temporary_steps


def jobs() -> dict[str, Callable]:
    """Return all jobs keyed by name, discovered from each package's `__all__`."""
    plan_modules = pkgutil.iter_modules(plans.__path__, "shiptally.plans.")
    packages = [*(import_module(module.name) for module in plan_modules), streaming]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def day_range(text: str) -> Days:
    start, _, end = text.partition("..")
    return Days(date.fromisoformat(start), date.fromisoformat(end) if end else None)


def number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def catalog_file(path: str) -> list[StreamKind]:
    return parse_catalog(Path(path).read_text(encoding="utf-8"))


def stream_kind(name: str) -> StreamKind:
    return CATALOG[[kind.name for kind in CATALOG].index(name)]


OPTIONS = {
    int: {"type": int},
    int | None: {"type": number_or_all, "metavar": "N|all"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Days | None: {"type": day_range, "metavar": "FIRST_DAY..END_DAY"},
    FilterValue: {"nargs": "*", "metavar": "VALUE"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    Sequence[StreamKind]: {"type": catalog_file, "metavar": "CATALOG.json"},
    StreamKind: {"type": stream_kind},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiptally", description="Software-delivery analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument("data", help="folder of an export, or of a store")
        command.add_argument(
            "--output", help="write the result to this new folder; else show it"
        )
        command.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            option_kwargs = OPTIONS.get(parameter.annotation, {})
            help_text = (
                ""
                if parameter.default is None
                else f"default: {_format_default(parameter.default)}"
            )
            command.add_argument(
                flag, default=argparse.SUPPRESS, help=help_text, **option_kwargs
            )
    return parser


def _format_default(default) -> str:
    if isinstance(default, tuple):
        return ", ".join(map(_format_default, default))
    return default.name if isinstance(default, StreamKind) else str(default)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output_dir, file_format = (
        options.pop(k) for k in ("job", "data", "output", "format")
    )
    with temporary_steps():
        result_df = job(build_session(), data_dir, **options)
        if output_dir:
            result_df.write.format(file_format).option("header", True).save(output_dir)
        else:
            result_df.show(truncate=False)
