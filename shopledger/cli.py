"""The command line: ``shopledger JOB SOURCE [STORE] [options]``. A job's options are its keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopledger.jobs import JOBS, JOB_GROUPS, Job
from shopledger.scratch import temporary_steps
from shopledger.session import build_session
from shopledger.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(arguments.master, dict(arguments.conf)) as spark:
        run(spark, arguments)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job and hand over its result. Its intermediate tables are removed afterwards."""
    job = JOBS[arguments.job]
    options = {
        name: (
            Pace(arguments.every, arguments.files_per_batch)
            if name == "pace"
            else getattr(arguments, name)
        )
        for name in _get_job_defaults(job)
    }
    with temporary_steps(spark):
        result = job(spark, arguments.source, arguments.store, **options)
        if arguments.output or arguments.write_option:
            writer = result.write.format(arguments.format).mode(
                "append" if arguments.append else "errorifexists"
            )
            writer.options(**dict(arguments.write_option)).save(arguments.output)
        else:
            result.show(arguments.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopledger",
        description="Keep, audit and report on the versioned tables of a web shop.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in JOBS.items():
        command = commands.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "source", help="folder of the landed tables, which is never changed"
        )
        command.add_argument(
            "store",
            nargs="?",
            help="folder of the store (default: a new one, for a trial run)",
        )
        _add_job_options(command, job)
        _add_shared_options(command)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    for name, default in _get_job_defaults(job).items():
        if name == "pace":
            command.add_argument(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most files in one micro-batch"
            )
        else:
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _add_shared_options(command: argparse.ArgumentParser) -> None:
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "KEY=VALUE"}
    result = command.add_argument_group("result")
    result.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print unless it is written",
    )
    result.add_argument(
        "--output", metavar="PATH", help="write the result to this new folder"
    )
    result.add_argument(
        "--format",
        default="parquet",
        help="any Spark format: parquet, csv, json, orc, jdbc, ...",
    )
    result.add_argument(
        "--write-option",
        help="an option of that format, such as header=true or url=...",
        **pairs,
    )
    result.add_argument(
        "--append", action="store_true", help="add to an existing folder or table"
    )
    session = command.add_argument_group("session")
    session.add_argument("--master", help="Spark master, unless spark-submit sets it")
    session.add_argument("--conf", help="a Spark setting", **pairs)


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _get_job_defaults(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _format_job_list() -> str:
    def names(jobs: Sequence[Job]) -> str:
        return textwrap.indent(
            textwrap.fill(", ".join(job.__name__ for job in jobs), 76), "  "
        )

    return "\n\n".join(f"{theme}:\n{names(jobs)}" for theme, jobs in JOB_GROUPS.items())
