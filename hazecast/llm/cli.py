"""Command-line interface: `python -m hazecast.llm JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.jobs import JOBS
from hazecast.runtime import build_session

Job = Callable[[SparkSession, str], DataFrame]


def _describe(parser: argparse.ArgumentParser, job: Job) -> argparse.ArgumentParser:
    parser.description = inspect.getdoc(job)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the result to, as Parquet",
    )
    parser.set_defaults(job=job)
    return parser


def _run(options: argparse.Namespace) -> None:
    spark = build_session(f"hazecast {options.job.__name__}")
    options.job(spark, options.data).write.parquet(options.output)


def run_from_command_line(job: Job) -> None:
    """Run a single job with the input and output directories given on the command line."""
    _run(_describe(argparse.ArgumentParser(), job).parse_args())


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hazecast.llm", description="Reports on a corpus of training documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _describe(subparsers.add_parser(job.__name__, help=inspect.getdoc(job)), job)
    _run(parser.parse_args(argv))
