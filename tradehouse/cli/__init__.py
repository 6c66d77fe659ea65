"""One subcommand per job. The exit status is 1 for a failed check, 2 for an invalid request."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tradehouse.cli import commands
from tradehouse.cli.invocation import Invocation
from tradehouse.cli.options import OPTIONS
from tradehouse.session import build_session

# Maps each subcommand to (handler, required arguments, optional arguments).
COMMANDS = {
    "sync": (commands.sync, "source warehouse", "connection"),
    "build": (commands.build, "source warehouse anchor", "ranges connection register"),
    "refresh": (commands.refresh, "source warehouse load-date", "ranges register"),
    "load": (commands.load, "source warehouse", ""),
    "backfill": (commands.backfill, "warehouse", "ranges"),
    "export": (commands.export, "source output", "connection"),
    "validate": (commands.validate, "", "source files expected-lines output"),
    "publish": (
        commands.publish,
        "topic",
        "source files expected-lines connection output",
    ),
    "stream": (
        commands.stream,
        "warehouse checkpoint",
        "job topic source anchor ranges interval once reset serving connection",
    ),
    "show": (commands.show, "warehouse", "job source anchor ranges serving output"),
    "compact": (commands.compact, "warehouse", "job source anchor ranges"),
    "reconcile": (commands.reconcile, "warehouse anchor", "attempts pause serving"),
    "repair": (
        commands.repair,
        "source warehouse anchor checkpoint",
        "ranges connection output",
    ),
    "sql": (commands.sql, "warehouse statement", "ranges serving output"),
    "check-sinks": (commands.check_sinks, "warehouse since", ""),
    "check-metrics": (
        commands.check_metrics,
        "source anchor",
        "ranges files connection",
    ),
    "accept": (
        commands.accept,
        "source warehouse anchor",
        "ranges files expected-lines reset topic serving connection",
    ),
    "query": (commands.query, "name source", "output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand help."""
    parser = argparse.ArgumentParser(prog="tradehouse", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in COMMANDS.items():
        command = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in required.split():
            command.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in [*optional.split(), "master", "conf"]:
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    spark = spark or build_session(arguments.master, dict(arguments.conf))
    try:
        arguments.run(Invocation(spark, arguments))
    except commands.CheckFailed as exc:
        print(f"FAILED: {exc}", file=sys.stderr)
        return 1
    except (ValueError, AnalysisException) as exc:
        print(f"ERROR: {exc}", file=sys.stderr)
        return 2
    return 0
