"""Freshness checks that verify a streaming run wrote to its sink tables.

Data from an earlier run can make a report look correct even if the current run writes nothing.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by

from tradehouse.sources.commits import KeyedTable


def check_sink_freshness(
    tables: Mapping[str, KeyedTable], since: datetime
) -> DataFrame:
    """Summarize each table's non-empty committed data files modified ``since`` the given time.

    ``since`` should be timezone-aware. Files from older commits are not listed.
    """

    def check_table(name: str, table: KeyedTable) -> DataFrame:
        fresh_files = table.log.data_files(since)
        return fresh_files.agg(
            count("*").alias("fresh_files"),
            max_by("file_path", "modified_at").alias("newest_file"),
        ).select(
            lit(name).alias("sink_name"),
            (col("fresh_files") > 0).alias("is_fresh"),
            table.read().agg(count("*")).scalar().alias("row_count"),
            "fresh_files",
            "newest_file",
        )

    return reduce(
        DataFrame.union, (check_table(name, table) for name, table in tables.items())
    )
