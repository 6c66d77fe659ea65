"""Repair the live events and their report from the source table, without replaying the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradehouse.operators.joins import filter_by_keys
from tradehouse.operators.ranges import ReportPeriod
from tradehouse.operators.reconcile import MISSING_OFFLINE, reconcile_events
from tradehouse.schemas import EVENT
from tradehouse.session import materialize
from tradehouse.streaming.corrections import EventFeed, RangeFeedReport


def repair_live_events(
    events: DataFrame, feed: EventFeed, period: ReportPeriod, report_checkpoint: str
) -> DataFrame:
    """Insert, update and delete live events in ``period`` so that they match ``events``.

    Then update the report from the change feed and return the feed rows written by repairs.
    Stop both streaming jobs during the repair. They can resume afterwards, and later records
    overwrite repaired rows. If a repair is interrupted, rerun it to complete it.
    """
    feed.finish_last_commit()
    live_events = feed.events.read().withColumnRenamed("precedence", "record_offset")
    differences = materialize(reconcile_events(events, live_events, period))
    if not differences.isEmpty():
        source_rows = filter_by_keys(
            events.select(*EVENT.names), differences, "event_id"
        )
        is_deleted = (col("compare_status") == MISSING_OFFLINE).alias("is_deleted")
        feed.amend(
            differences.select("event_id", is_deleted).join(
                source_rows, "event_id", "left"
            )
        )
    RangeFeedReport(feed, period).drain(feed.stream(), report_checkpoint)
    return feed.amendments()
