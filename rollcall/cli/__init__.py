"""Command-line interface. Each command runs one job against a warehouse and prints its result as a line of JSON."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.cli import cycle, loading, streams, tables
from rollcall.cli.options import Result
from rollcall.session import build_session
from rollcall.sources.warehouse import Warehouse

COMMANDS = (*tables.COMMANDS, *loading.COMMANDS, *cycle.COMMANDS, *streams.COMMANDS)


def build_parser() -> ArgumentParser:
    """Build the parser for all commands. It rejects missing or malformed arguments before Spark starts."""
    parser = ArgumentParser(
        prog="rollcall",
        description="Reconcile health-plan enrollment with what carriers report.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=command.action.__doc__,
            description=command.action.__doc__,
        )
        subparser.set_defaults(action=command.action)
        for add_option in command.options:
            add_option(subparser)
    return parser


def run_command(
    argv: Sequence[str] | None, spark: SparkSession | None = None
) -> Result:
    """Run one command and return its result, building a session if ``spark`` is not provided."""
    options = build_parser().parse_args(argv)
    return options.action(
        Warehouse(spark or build_session(), options.warehouse), options
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result. The exit status is 1 if a load failed a quality gate."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    result = run_command(argv)
    print(json.dumps(result, default=str))
    return 1 if result.get("failure") else 0
