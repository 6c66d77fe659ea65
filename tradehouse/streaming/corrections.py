"""Streaming reports over deduplicated events, built from two chained jobs.

``EventFeed`` stores one version of each event and a change feed of before and after images.
A ``FeedReport`` consumes that feed: it retracts the old version and adds the new one, so its
metrics can decrease. Each job has its own checkpoint, and several reports can consume one feed.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, when
from pyspark.sql.types import StructType

from tradehouse.functions.trade import distinct_count_keys
from tradehouse.operators.changelog import change_sign, changelog_input
from tradehouse.operators.columns import conform_to_schema
from tradehouse.operators.metrics import counts_by_slot, explode_ids, finalise_metrics
from tradehouse.operators.ranges import ReportPeriod, assign_ranges
from tradehouse.operators.records import decode_events
from tradehouse.schemas import DAY, EVENT, FLAG, LONG, METRICS, RANGE_KEY, schema
from tradehouse.session import run_concurrently
from tradehouse.sources.commits import KeyedTable
from tradehouse.sources.streams import Stream
from tradehouse.streaming.branches import select_branch, multiplex_streams
from tradehouse.streaming.increments import add_increments
from tradehouse.streaming.job import AMENDMENTS, LiveJob

_VERSION = schema(run_no=LONG, precedence=LONG, amendment=LONG)


class EventFeed(LiveJob):
    """Keeps the record with the highest offset for each event, so corrections take effect."""

    name = "corrected"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.events = KeyedTable(
            spark,
            f"{root}/ods/{self.name}_events",
            schema(EVENT, _VERSION, is_deleted=FLAG),
            keys=["event_id"],
            version=_VERSION.names,
            deleted="is_deleted",
        )
        self.tables = [self.events]

    def precedence(self) -> Column:
        """Return the deduplication sort key; the record with the highest value is kept."""
        return col("record_offset")

    def plan(self, source: DataFrame) -> DataFrame:
        events = decode_events(source).withColumn("precedence", self.precedence())
        return self._with_all_columns(events)

    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        self.events.upsert_with_feed(commit_no, batch_df)

    def read(self) -> DataFrame:
        return self.events.read().select(*EVENT.names)

    def stream(self, files_per_batch: int | None = None) -> Stream:
        """Return the change feed as a stream. Downstream reports rebuild when this job is reset."""
        return Stream(
            lambda: self.events.feed.stream(files_per_batch), self.events.first_commit
        )

    def amend(self, updates: DataFrame) -> None:
        """Upsert ``updates``, deleting events flagged ``is_deleted``. The job must be stopped.

        An amended row inherits the stored row's version, so the same later records supersede it.
        """
        self.finish_last_commit()
        commit_no = self.events.last_commit() + 1
        self._mark(AMENDMENTS, commit_no)
        versions = self.events.lookup(updates, commit_no).select(
            "event_id", "run_no", "precedence"
        )
        amended = updates.join(versions, "event_id", "left").withColumn(
            "amendment", lit(commit_no)
        )
        self.events.upsert_with_feed(commit_no, amended)

    def amendments(self) -> DataFrame:
        """Return the change feed rows written by ``amend``."""
        feed = self.events.feed
        changes = feed.read(
            [commit_no for commit_no in self._marks(AMENDMENTS) if feed.has(commit_no)]
        )
        return changes.select("row_kind", *EVENT.names)

    def finish_last_commit(self) -> None:
        """Write the change feed for a commit that was interrupted after its rows were stored."""
        if (last_commit := self.events.log.last()) >= self.events.first_commit():
            self.events.record_changes(last_commit)

    def _with_all_columns(self, df: DataFrame) -> DataFrame:
        column_names = self.events.schema.names
        missing_columns = {
            name: lit(None) for name in column_names if name not in df.columns
        }
        return conform_to_schema(df.withColumns(missing_columns), self.events.schema)


class SeededFeed(EventFeed):
    """Bootstraps from the business table to cover dates outside the topic's retention period."""

    name = "seeded"

    def load_snapshot(self, events: DataFrame) -> None:
        """Load a snapshot of unique events, which any record supersedes. Skipped on restart."""
        first_commit = self.events.first_commit()
        has_records = self.events.last_commit() > first_commit
        if self.events.feed.has(first_commit) and (
            has_records or self.events.log.has(first_commit)
        ):
            return
        if has_records:
            raise ValueError("The snapshot must be loaded before the first records")
        snapshot = self._with_all_columns(events)
        run_concurrently(
            events.sparkSession,
            lambda: self.events.upsert(first_commit, snapshot),
            lambda: self.events.feed.append(first_commit, changelog_input(snapshot)),
        )


class FirstRecordFeed(EventFeed):
    """Keeps the record with the lowest offset for each event, so replays have no effect."""

    name = "deduplicated"

    def precedence(self) -> Column:
        return bitwise_not("record_offset")


class FeedReport(LiveJob):
    """Maintains the six metrics per group over the current events, using only the change feed.

    The state holds the current line count of every order and buyer in a group. A distinct count
    changes when a line count moves to or from 0. Stored events are never re-read.
    """

    def __init__(self, upstream: EventFeed, label: str, key: StructType) -> None:
        spark = upstream.events.spark
        name = f"{upstream.name}_{label}"
        self.upstream, self.keys = upstream, key.names
        report_schema = schema(key, METRICS, lines=LONG, priced_lines=LONG)
        self.report = KeyedTable(
            spark, f"{upstream.root}/ads/{name}_stats", report_schema, self.keys
        )
        self.tables = self.running_tables = [self.report]

    @abstractmethod
    def assign_groups(self, changes: DataFrame) -> DataFrame:
        """Add grouping keys to the change feed rows, duplicating or dropping rows as needed."""

    def plan(self, source: DataFrame) -> DataFrame:
        changes = self.assign_groups(source).select(
            *self.keys,
            change_sign().alias("sign"),
            col("split_total_amount").alias("amount"),
            *(id_col.alias(name) for name, id_col in distinct_count_keys().items()),
        )
        by_id = self._signs_by_id(changes).groupBy(*self.keys, "slot", "id")
        return multiplex_streams(
            change=changes, id_lines=by_id.agg(F.sum("sign").alias("lines"))
        )

    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        changes = select_branch(batch_df, "change")
        sign = col("sign")
        amount = col("amount")
        sum_increments = changes.groupBy(*self.keys).agg(
            F.sum(sign * amount).alias("order_total_amount"),
            F.sum(sign).alias("lines"),
            F.sum(when(amount.isNotNull(), sign)).alias("priced_lines"),
        )
        lines_after = F.max("lines")
        lines_before = F.max("lines") - F.sum(sign)
        count_increments = (
            self._signs_by_id(changes)
            .unionByName(select_branch(batch_df, "id_lines"), allowMissingColumns=True)
            .groupBy(*self.keys, "slot", "id")
            .agg(
                ((lines_after > 0).cast(LONG) - (lines_before > 0).cast(LONG)).alias(
                    "appeared"
                )
            )
            .groupBy(*self.keys)
            .agg(*counts_by_slot(col("appeared")))
        )
        increments = sum_increments.unionByName(
            count_increments, allowMissingColumns=True
        )
        totals = add_increments(
            self.report.read(before=commit_no), increments, self.keys
        )
        self.report.upsert(commit_no, finalise_metrics(totals))

    def _signs_by_id(self, changes: DataFrame) -> DataFrame:
        ids = explode_ids(changes, map(col, distinct_count_keys()))
        return ids.select(*self.keys, "slot", "id", "sign")

    def read(self) -> DataFrame:
        """Return metrics for non-empty groups; amounts are null if all line amounts are null."""
        has_amount = col("priced_lines") > 0
        amounts = {
            name: when(has_amount, col(name))
            for name in ("order_total_amount", "avg_order_amount")
        }
        non_empty_groups = self.report.read().where(col("lines") > 0)
        return non_empty_groups.withColumns(amounts).select(*self.keys, *METRICS.names)


class RangeFeedReport(FeedReport):
    """Maintains metrics per date range."""

    def __init__(self, upstream: EventFeed, period: ReportPeriod) -> None:
        super().__init__(upstream, "range", RANGE_KEY)
        self.period = self.parameters = period

    def assign_groups(self, changes: DataFrame) -> DataFrame:
        return assign_ranges(changes, self.period).withColumn(
            "dt", lit(self.period.anchor)
        )


class DailyFeedReport(FeedReport):
    """Maintains metrics per business date. A re-dated event counts only toward its new date."""

    def __init__(self, upstream: EventFeed) -> None:
        super().__init__(upstream, "daily", schema(dt=DAY))

    def assign_groups(self, changes: DataFrame) -> DataFrame:
        return changes.dropna(subset="dt")
