"""Backfill metric tables for all historical dates. Rerunning a backfill adds no duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradehouse.analytics.estimates import DAILY_SKETCHES_SCHEMA, sketch_metrics
from tradehouse.operators.rolling import trade_stats_backfill, user_nd_backfill
from tradehouse.schemas import RANGE_KEY, RANGE_METRICS
from tradehouse.sources.commits import KeyedTable
from tradehouse.sources.tables import Table


def backfill_report(events: DataFrame, root: str, ranges: Sequence[int]) -> DataFrame:
    """Upsert the exact report for every anchor date and return the stored table."""
    path = f"{root}/ads/trade_stats_history"
    table = KeyedTable(events.sparkSession, path, RANGE_METRICS, RANGE_KEY.names)
    table.upsert(table.last_commit() + 1, trade_stats_backfill(events, ranges))
    return table.read()


def backfill_user_summary(
    events: DataFrame, root: str, ranges: Sequence[int]
) -> DataFrame:
    """Overwrite the per-user trailing summary for all anchor dates and return the stored table."""
    summary = user_nd_backfill(events, ranges)
    table = Table(
        events.sparkSession, f"{root}/dws/user_nd_history", summary.schema, ("k1",)
    )
    return table.replace(summary).read()


def backfill_sketches(events: DataFrame, root: str) -> DataFrame:
    """Upsert one row of sketches per date in ``events`` and return the full table."""
    table = KeyedTable(
        events.sparkSession, f"{root}/dws/daily_sketches", DAILY_SKETCHES_SCHEMA, ["dt"]
    )
    table.upsert(table.last_commit() + 1, sketch_metrics(events, ["dt"]))
    return table.read()
