"""Command-line interface: ``python -m marginbook <job> --data-dir … [--output-dir …]``.

Each job's options are generated from its function signature. The output directory and any date
with a default value are required, so a scheduled run can't fall back to a temporary directory or
a stale date.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginbook.jobs import JOBS
from marginbook.plans.corrections import republish_reports, verify_day
from marginbook.plans.delivery import report_from_files
from marginbook.plans.following import follow_reports, verify_reports
from marginbook.plans.manifest import check_landing
from marginbook.plans.nightly import run_nightly
from marginbook.session import build_session
from marginbook.sources.store import Table
from marginbook.streaming.landing import watch_landing


def show_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot of a table written by a job."""
    return Table(spark, table_dir).read()


def compact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compact a table into a single version, so its older directories are no longer read."""
    return Table(spark, table_dir).compact().read()


_COMMANDS = [
    *JOBS.values(),
    run_nightly,
    report_from_files,
    watch_landing,
    check_landing,
    follow_reports,
    republish_reports,
    verify_reports,
    verify_day,
    show_table,
    compact_table,
]


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation is int:
            parser.add_argument(
                flag, type=int, default=parameter.default, help="or %(default)s"
            )
        elif parameter.annotation is date:
            parser.add_argument(
                flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
            )
        elif parameter.annotation == date | None:
            parser.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
        elif isinstance(parameter.default, str):
            parser.add_argument(
                flag, default=parameter.default, help="or '%(default)s'"
            )
        else:
            required = parameter.default is not None or parameter.name == "output_dir"
            parser.add_argument(flag, required=required, metavar="FOLDER")
    parser.add_argument(
        "--result", metavar="FOLDER", help="save the result there, not show it"
    )


def _build_parser(
    commands: Sequence[Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in commands:
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence[Callable] = _COMMANDS,
    program: str = "marginbook",
) -> None:
    """Run a job, then show the first rows of its result or write the full result as Parquet."""
    options = vars(_build_parser(commands, program).parse_args(argv))
    command = options.pop("command")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    result = command(build_session(f"marginbook {command.__name__}"), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()
