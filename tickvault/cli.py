"""Command-line interface: ``tickvault <command> <locations> [options]``.

Each function in ``tickvault.commands`` is a subcommand. Required parameters become positional arguments, and
parameters with defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickvault import commands
from tickvault.plans.catalog import all_queries
from tickvault.session import build_session

# Maps a parameter's type annotation to its argparse type converter and metavar.
_ARGUMENT_FORMATS = {
    datetime | None: (datetime.fromisoformat, "ISO-TIME"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    Sequence[str] | None: (lambda text: text.split(","), "A,B,..."),
    commands.Every: (lambda text: None if text == "once" else text, "INTERVAL|once"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickvault").setLevel(logging.INFO)

    command = arguments.pop("command")
    result = command(build_session(f"tickvault {command.__name__}"), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickvault", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_parameters(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )

    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28} {query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif get_origin(parameter.annotation) is Literal:
            choices = get_args(parameter.annotation)
            parser.add_argument(
                option,
                choices=choices,
                default=parameter.default,
                help=_default_help_text(parameter),
            )
        else:
            converter, metavar = _ARGUMENT_FORMATS.get(
                parameter.annotation, (parameter.annotation, None)
            )
            parser.add_argument(
                option,
                type=converter,
                metavar=metavar,
                default=parameter.default,
                help=_default_help_text(parameter),
            )


def _default_help_text(parameter: inspect.Parameter) -> str | None:
    return None if parameter.default in (None, "") else "default: %(default)s"
