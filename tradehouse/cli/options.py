"""CLI option definitions."""

import json
from datetime import date, datetime
from pathlib import Path

from tradehouse.cli.live_jobs import LIVE_JOBS
from tradehouse.functions.clock import BUSINESS_ZONE
from tradehouse.queries.catalog import all_queries
from tradehouse.streaming.job import DEFAULT_INTERVAL


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to the business time zone if it has none."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=BUSINESS_ZONE)


def json_file(path: str) -> dict[str, str]:
    """Load a JSON object from a local file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def setting(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "master": {"help": "Spark master, such as local[8]; not needed under spark-submit"},
    "conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "Spark NAME=VALUE",
    },
    "source": {
        "help": "folder of the input tables, or a jdbc: URL for the two business tables"
    },
    "warehouse": {"help": "root folder of the stored tables"},
    "anchor": {"type": date.fromisoformat, "help": "last day of every range"},
    "ranges": {"type": int, "nargs": "+", "help": "lengths in days (default: 1 7 30)"},
    "load-date": {"type": date.fromisoformat, "help": "the daily extract to apply"},
    "register": {
        "action": "store_true",
        "help": "also offer the tables in Spark's catalog",
    },
    "connection": {
        "type": json_file,
        "help": "JSON file of further JDBC or Kafka options",
    },
    "files": {"help": "JSON-lines files to use instead of the lines in --source"},
    "expected-lines": {"type": int, "help": "how many lines each of --files must have"},
    "topic": {"help": "folder of the event log, or kafka://SERVERS/NAME"},
    "checkpoint": {"help": "folder in which the job keeps its progress"},
    "job": {
        "choices": LIVE_JOBS,
        "default": "warehouse",
        "help": "(default: warehouse)",
    },
    "interval": {"default": DEFAULT_INTERVAL, "help": "time between micro-batches"},
    "once": {"action": "store_true", "help": "stop when the source is consumed"},
    "attempts": {
        "type": int,
        "default": 1,
        "help": "how often to compare until the reports agree",
    },
    "pause": {"type": float, "default": 5, "help": "seconds between attempts"},
    "since": {"type": instant, "help": "when the streaming run started"},
    "reset": {"action": "store_true", "help": "forget the events of earlier runs"},
    "serving": {
        "help": "folder for the serving report, or a jdbc: URL to deliver it to as well"
    },
    "statement": {"help": "SQL, such as SELECT * FROM live_dws.dws_trade_day_window"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {"help": "folder for the result"},
}
