"""Command-line interface, generated from each command function's signature and docstring."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from wattloom import commands
from wattloom.plans.registry import QUERIES, collect_public_functions
from wattloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and `query <name>` for each registered query."""
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Meter telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in collect_public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), function)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in QUERIES.items():
        command = _add_command(query_subparsers, name, function)
        command.add_argument(
            "--save-to", help="a new Parquet folder; without it, rows are shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = function(build_session(f"wattloom {function.__name__}"), **arguments)
    except (FileNotFoundError, LookupError, ValueError) as error:
        raise SystemExit(f"wattloom: {error}") from error
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(truncate=80)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand, mapping required parameters to positionals and the rest to options."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            command.add_argument(option, action="store_true")
        else:
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            command.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )
    return command
