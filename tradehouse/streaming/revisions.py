"""Revision history of the streaming report, by arrival date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col

from tradehouse.operators.changelog import UPDATE_BEFORE, changelog_of_revisions
from tradehouse.operators.columns import conform_to_schema
from tradehouse.operators.metrics import counts_by_slot, finalise_metrics
from tradehouse.operators.ranges import ReportPeriod, assign_ranges, with_anchor
from tradehouse.operators.ranking import latest_per_key
from tradehouse.operators.records import decode_events
from tradehouse.schemas import (
    DAY,
    DISTINCT_COUNTS,
    FLAG,
    LONG,
    MONEY,
    RANGE_KEY,
    RANGE_METRICS,
    TEXT,
    schema,
)
from tradehouse.sources.commits import KeyedTable
from tradehouse.streaming import increments
from tradehouse.streaming.job import LiveJob

_RANGE_KEYS = ["recent_days"]
_RANGE_DAY_KEY = schema(recent_days=LONG, commit_day=DAY)
_INCREMENT_SCHEMA = schema(DISTINCT_COUNTS, order_total_amount=MONEY)


class ReportRevisions(LiveJob):
    """Maintains the streaming report and a changelog of before and after images per arrival date.

    A micro-batch may span several arrival dates or only part of one. The job therefore stores
    daily increments, attributing each ID to its earliest arrival date, and derives the images
    from their running totals. Each commit writes only the images that changed.
    """

    def __init__(self, spark: SparkSession, root: str, period: ReportPeriod) -> None:
        self.period = self.parameters = period
        path = f"{root}/ads/revised_trade_stats"
        feed_schema = schema(
            schema(commit_day=DAY, row_kind=TEXT), RANGE_METRICS, is_before=FLAG
        )
        self.report = KeyedTable(spark, path, RANGE_METRICS, RANGE_KEY.names)
        self.feed = KeyedTable(
            spark,
            f"{path}/daily_feed",
            feed_schema,
            [*_RANGE_DAY_KEY.names, "is_before"],
        )
        self.gains = KeyedTable(
            spark,
            f"{path}/daily_gains",
            schema(_RANGE_DAY_KEY, _INCREMENT_SCHEMA),
            _RANGE_DAY_KEY.names,
        )
        self.tables = self.running_tables = [self.gains, self.feed, self.report]

    def plan(self, source: DataFrame) -> DataFrame:
        events = assign_ranges(decode_events(source), self.period)
        with_arrival_day = events.withColumn(
            "arrival_day", col("appended_at").cast(DAY)
        )
        return increments.track_days(with_arrival_day, _RANGE_KEYS, "arrival_day")

    def write(self, batch: DataFrame, commit_no: int) -> None:
        previous = self.gains.read(before=commit_no)
        merged = increments.add_increments(
            previous, _compute_daily_increments(batch), _RANGE_DAY_KEY.names
        )
        self.gains.upsert(commit_no, merged)
        self.feed.upsert(
            commit_no, self._images().subtract(self.feed.read(before=commit_no))
        )
        after_images = self.feed.read().where(~col("is_before"))
        self.report.upsert(
            commit_no, latest_per_key(after_images, _RANGE_KEYS, ["commit_day"])
        )

    def _images(self) -> DataFrame:
        cumulative_window = Window.partitionBy(*_RANGE_KEYS).orderBy("commit_day")
        totals = self.gains.read().withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in _INCREMENT_SCHEMA.names
            }
        )
        revisions = with_anchor(finalise_metrics(totals), self.period)
        changelog = changelog_of_revisions(revisions, _RANGE_KEYS, "commit_day")
        is_before = col("row_kind") == UPDATE_BEFORE
        return conform_to_schema(
            changelog.withColumn("is_before", is_before), self.feed.schema
        )

    def read(self) -> DataFrame:
        return self.feed.read().drop("is_before")


def _compute_daily_increments(batch: DataFrame) -> DataFrame:
    """Return a micro-batch's daily increments, reattributing IDs seen on an earlier date."""
    amount = F.sum("order_total_amount").alias("order_total_amount")
    return (
        increments.revised_days(batch, _RANGE_KEYS)
        .groupBy(*_RANGE_KEYS, array_min("days").alias("commit_day"))
        .agg(amount, *counts_by_slot(col("weight")))
    )
