"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any, get_args, get_origin

import yaml
from pyspark.sql import DataFrame

from linkloom.plans import (
    dumps,
    files,
    links,
    models,
    paths,
    snapshot,
    structure,
    titles,
    updates,
)
from linkloom.plans.snapshot import SnapshotConfig
from linkloom.session import get_session
from linkloom.sources.stages import publish
from linkloom.streaming import dump_ingest, link_feed, new_pages
from linkloom.workspace import removing_scratch

_BATCH_MODULES = [
    snapshot,
    dumps,
    files,
    titles,
    links,
    paths,
    structure,
    updates,
    models,
]
_STREAM_MODULES = [dump_ingest, link_feed, new_pages]

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAM_MODULES)
) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def read_config(path: str) -> SnapshotConfig:
    """Load a snapshot configuration from a YAML or JSON file."""
    settings = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    return SnapshotConfig(**{**settings, "date": str(settings["date"])})


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="publish the result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if parameter.default is inspect.Parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if annotation is SnapshotConfig:
        return {**options, "type": read_config, "metavar": "FILE"}
    if get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    return {**options, "type": next(iter(get_args(annotation)), annotation)}


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job named in the arguments and print or publish its result. ``offered`` defaults to the wiki jobs."""
    offered = offered or discover_jobs()
    args = vars(build_parser(offered).parse_args(argv))
    job = offered[args.pop("job")]
    output_dir = args.pop("save")
    n_preview_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = get_session()
    with removing_scratch(spark):
        result = job(spark, **args)
        if output_dir:
            result = publish(result, output_dir)
        if n_preview_rows:
            result.show(n_preview_rows, truncate=80)
