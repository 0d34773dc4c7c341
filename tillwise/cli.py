"""Command-line interface. Each public function in ``commands`` becomes a subcommand with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from tillwise import commands
from tillwise.queries.index import REPORTS, get_public_functions
from tillwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    command(build_session(master), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillwise", description="Retail analytics jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    subparsers.choices["report"].epilog = "\n".join(
        f"{name}\n    {_summary(report)}" for name, report in REPORTS.items()
    )
    return parser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        base_kwargs = {"required": True}
    else:
        base_kwargs = {
            "default": parameter.default,
            "help": parameter.default and "default: %(default)s",
        }
    if get_origin(annotation) is Literal:
        choices = get_args(annotation)
        return base_kwargs | {
            "choices": choices,
            "metavar": parameter.name.upper() if len(choices) > 5 else None,
        }
    arg_type = (get_args(annotation) or [annotation])[0]
    return base_kwargs | {"type": date.fromisoformat if arg_type is date else arg_type}
