"""Helpers for declaring CLI commands, and options shared between commands."""

from __future__ import annotations

import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from rollcall.run import LOOKBACK_YEARS, Month, Run
from rollcall.sources.exports import FORMATS
from rollcall.sources.warehouse import Warehouse

Result = Mapping[str, Any]
Action = Callable[[Warehouse, Namespace], Result]
Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A CLI command's name, options and handler. The handler's docstring is used as the help text."""

    name: str
    options: Sequence[Option]
    action: Action


def command(name: str, *options: Option) -> Callable[[Action], Command]:
    """Declare the decorated function as a command."""
    return lambda action: Command(name, options, action)


def option(name: str, **kwargs: Any) -> Option:
    """Declare an option or positional argument, passing ``kwargs`` to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def flag_option(name: str, help_text: str) -> Option:
    """Declare a boolean flag."""
    return option(name, action="store_true", help=help_text)


def whole_number(text: str) -> int:
    """Parse a non-negative integer, limited to 18 ASCII digits so that it fits in a bigint."""
    if not re.fullmatch(r"[0-9]{1,18}", text):
        raise ValueError(text)
    return int(text)


MONTH_OPTION = option("--month", type=Month, required=True, help="yyyyMM")
BATCH_ID_OPTION = option("--batch-id", type=whole_number, required=True)
YEARS_OPTION = option(
    "--years",
    type=whole_number,
    default=LOOKBACK_YEARS,
    help="how far back the snapshot reaches",
)
FORMAT_OPTION = option("--format", choices=FORMATS, default=FORMATS[0])
RUN_OPTIONS = (
    BATCH_ID_OPTION,
    option("--month", type=Month, help="yyyyMM; by default that of the recon date"),
    option(
        "--recon-date",
        type=date.fromisoformat,
        help="by default a month before the as-of date",
    ),
    option("--as-of", type=date.fromisoformat, help="by default today"),
)


def run_from_options(options: Namespace) -> Run:
    """Build a ``Run`` from the parsed ``RUN_OPTIONS``."""
    return Run.of(
        options.batch_id,
        month=options.month,
        recon_date=options.recon_date,
        as_of=options.as_of,
    )
