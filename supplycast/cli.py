"""Command-line interface: ``python -m supplycast JOB --input-dir FOLDER [options]``.

Every public function of a job module is a command, and its parameters are the options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from supplycast.boosting import Settings
from supplycast.errors import SupplycastError
from supplycast.plans import (
    activity_forecasts,
    blends,
    category_codes,
    combined_forecasts,
    diagnostics,
    distribution_forecasts,
    exploration,
    forecast_files,
    grid_forecasts,
    ingest,
    live,
    material_groups,
    matrices,
    modelling,
    orders,
    rates,
    risks,
    samples,
    scoring,
    series,
    supply_forecasts,
    window_features,
)
from supplycast.session import build_session

_JOB_MODULES = (
    ingest,
    exploration,
    series,
    orders,
    material_groups,
    window_features,
    samples,
    category_codes,
    matrices,
    rates,
    modelling,
    diagnostics,
    activity_forecasts,
    distribution_forecasts,
    grid_forecasts,
    supply_forecasts,
    combined_forecasts,
    blends,
    forecast_files,
    scoring,
    risks,
    live,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _changed_settings(settings: Settings, changes: str) -> Settings:
    try:
        return replace(settings, **json.loads(changes))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_argument_kwargs(param_type: type, default: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter of this type."""
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if param_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if param_type is Settings:
        return {"type": partial(_changed_settings, default), "metavar": "JSON"}
    if typing.get_origin(param_type) in (tuple, Sequence):
        return _get_argument_kwargs(typing.get_args(param_type)[0], None) | {
            "nargs": "+"
        }
    return {"type": param_type if param_type in (int, float) else str}


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="supplycast", description="Run one job on the tables of a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _get_argument_kwargs(type_hints[parameter.name], parameter.default)
            if parameter.default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job, save its result or show the first rows, and return the exit status."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("save_result")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("supplycast").setLevel(logging.INFO)
    try:
        result = job(build_session(master), **options)
    except SupplycastError as error:
        print(f"supplycast: {error}", file=sys.stderr)
        return 1
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
    return 0
