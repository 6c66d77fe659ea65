"""Predefined queries that run each job on a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use
a new directory under ``spark.checkpoint.dir``, kept for the lifetime of the application. To persist
a warehouse, or to use other dates and ranges, call the underlying job or use the CLI.

Where a query can be expressed in SQL, ``sql/<name>.sql`` holds the DuckDB equivalent, and the tests
compare the two results.
"""

import re
from datetime import date
from importlib.resources import files

from tradehouse.operators.ranges import ReportPeriod

#: Default report period: the trailing 1, 7 and 30 days ending on this anchor date.
PERIOD = ReportPeriod(date(2026, 7, 1))


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL for ``name``, recursively expanding ``{{other}}`` file includes."""
    sql_dir = files(__name__) / "sql"
    query_path = sql_dir / f"{name}.sql"
    path = query_path if query_path.is_file() else sql_dir / "parts" / f"{name}.sql"
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: equivalent_sql(match[1]), template)
