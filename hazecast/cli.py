"""Command-line interface: `python -m hazecast JOB --data FOLDER --output FOLDER [job options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from hazecast import plans, streaming
from hazecast.runtime import build_session
from hazecast.sources.fetch import HttpAnswers
from hazecast.sources.payloads import FEEDS
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.runner import Pace

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs and reports by name: the public functions whose first parameters are `spark` and `data_dir`."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _values(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` kwargs for a scalar, optional, `Sequence` or `Literal` type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = next(iter(get_args(annotation)), annotation)
    parse = value_type.fromisoformat if value_type in (date, datetime) else value_type
    return {"type": parse, "nargs": "+" if get_origin(annotation) is Sequence else None}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only parameters, typed according to its annotation."""
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        if name == "pace":
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 hour'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files to take in one batch",
            )
        elif name == "source":
            subparser.add_argument(
                "--endpoints",
                nargs=len(FEEDS),
                metavar=tuple(FEEDS),
                help="the service's URLs",
            )
        elif isinstance(default, bool):
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            type_kwargs = _values(job.__annotations__[name])
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality features, models and forecasts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder to write to; without it, the result is only previewed",
        )
        _add_options(subparser, job)
    return parser


def _to_job_kwargs(options: dict[str, Any]) -> dict[str, Any]:
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    if urls := options.pop("endpoints", None):
        options["source"] = HttpAnswers(dict(zip(FEEDS, urls)))
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Reports do not write their own output, so the result is saved to a table named after the report."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)

    spark = build_session(f"hazecast {job_name}")
    job = discover_jobs()[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data_dir, output_dir, **_to_job_kwargs(options))
    else:
        result_df = job(spark, data_dir, **_to_job_kwargs(options))
        if output_dir:
            Warehouse(spark, output_dir).table(job_name).overwrite(result_df)
    if not output_dir:
        result_df.show()
