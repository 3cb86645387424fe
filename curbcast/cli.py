"""Hourly demand forecasting on Spark. Each command runs one job and shows or saves the tables that it returns."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from curbcast.commands import COMMANDS
from curbcast.errors import CurbcastError
from curbcast.session import build_session
from curbcast.sources.files import Folder

_OUTPUT_HELP = (
    "save the tables here instead of showing them; a rerun keeps TABLE and adds TABLE.2"
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, adding a subcommand with its declared options for each job."""
    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument("--output", metavar="FOLDER", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or print a one-line error and return 1 for invalid input or settings."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    try:
        tables = args.job(build_session(), args) or {}
    except CurbcastError as error:
        print(f"curbcast: {error}", file=sys.stderr)
        return 1
    for name, table in tables.items():
        if args.output:
            target = Folder(table.sparkSession, args.output).unused_child(name)
            table.write.parquet(target.path)
            print(f"{name}: {target.path}")
        else:
            print(f"{name}:")
            table.show(truncate=False)
    return 0
