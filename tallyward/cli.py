"""Command-line entry point for all jobs: ``python -m tallyward <job> <input> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import (
    audit,
    end_to_end,
    ingestion,
    monthly,
    names,
    next_period,
    preparation,
    refresh,
    scoring,
    sheets,
)
from tallyward.session import build_session
from tallyward.sources.workbooks import MonthFiles
from tallyward.streaming import ledgers, scaler, uploads

_RUN_MODULES = (end_to_end, monthly, next_period, refresh)
_STEP_MODULES = (ingestion, sheets, names, audit, preparation, scoring)
_STREAMING_MODULES = (uploads, ledgers, scaler)
_MODULES = (*_RUN_MODULES, *_STEP_MODULES, *_STREAMING_MODULES)

# Each option is exposed only for jobs that have a parameter of the same name.
_OPTIONS = {
    "output_dir": (
        str,
        "folder for the job's exports, parameters, reports and stored state",
    ),
    "saved_dir": (
        str,
        "output folder of the earlier run whose parameters are to be used",
    ),
    "test_size": (float, "share of the rows to hold out for testing"),
    "seed": (int, "seed of the split"),
    "files_per_batch": (int, "most input files per micro-batch"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument(
            "--result", help="new folder to save the result in, as Parquet"
        )
        for option, (arg_type, help_text) in _OPTIONS.items():
            if option in parameters:
                default = parameters[option].default
                required = default is inspect.Parameter.empty
                subparser.add_argument(
                    _to_cli_flag(option),
                    type=arg_type,
                    default=default,
                    required=required,
                    help=help_text,
                )
        if "file_names" in parameters:
            for field in fields(MonthFiles):
                subparser.add_argument(
                    _to_cli_flag(field.name), default=field.default, help=field.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _MODULES,
) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("input")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)

    result_df = job(
        spark or build_session(f"tallyward {job.__name__}"), input_dir, **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
