"""Run a job or report and print the result, or write it as Parquet with --output."""

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ringlake import jobs, models, plans
from ringlake.jobs.lakehouse import count_dataset_rows
from ringlake.operators.privacy import mask_pii
from ringlake.session import session_builder
from ringlake.tables.lake import Lake

Command = Callable[..., DataFrame | Lake]


def discover_commands(modules: Sequence[ModuleType] = ()) -> dict[str, Command]:
    """Find public functions that take `spark`, by default in all jobs, reports and models."""
    modules = modules or [
        import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, plans, models)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter."""
    parser = ArgumentParser(prog="ringlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in sorted(discover_commands(modules).items()):
        docstring = inspect.getdoc(function)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", "entitled"):
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=SUPPRESS, **_argument_options(parameter)
                )
        subparser.add_argument(
            "--entitled", action="store_true", help="do not mask personal data"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="the rows to show otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser(modules).parse_args(argv))
    command, entitled, output, show = map(
        arguments.pop, ("command", "entitled", "output", "show")
    )
    if "entitled" in inspect.signature(command).parameters:
        arguments["entitled"] = entitled
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ringlake").setLevel(logging.INFO)

    spark = session_builder().appName(f"ringlake {command.__name__}").getOrCreate()
    result = command(spark, **arguments)
    if isinstance(result, Lake):
        result = count_dataset_rows(result, result.stored()).orderBy("layer", "dataset")
    output_df = mask_pii(result, entitled)
    if output:
        output_df.write.parquet(output)
    else:
        output_df.show(show, truncate=False)


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            value_type, value_type
        ),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "required": parameter.default is parameter.empty,
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
