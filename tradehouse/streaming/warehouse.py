"""The streaming (realtime) warehouse: five keyed lake tables and the serving report."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from tradehouse.functions.clock import business_now
from tradehouse.functions.money import money_sum
from tradehouse.operators.changelog import changelog_of_revisions
from tradehouse.operators.columns import with_lineage_columns
from tradehouse.operators.facts import refunded_lines
from tradehouse.operators.metrics import finalise_metrics
from tradehouse.operators.ranges import ReportPeriod, assign_ranges, with_anchor
from tradehouse.operators.records import decode_events
from tradehouse.schemas import (
    EVENT,
    LONG,
    RANGE_KEY,
    RANGE_METRICS,
    REFUND_EVENT,
    REPORT,
    schema,
)
from tradehouse.session import run_concurrently
from tradehouse.sources.commits import INITIAL_COMMIT, KeyedTable, day_commit_column
from tradehouse.sources.database import ServingDatabase
from tradehouse.sources.views import create_view
from tradehouse.streaming.branches import (
    select_branch,
    decode_for_branches,
    multiplex_streams,
)
from tradehouse.streaming.increments import add_increments, metric_increments
from tradehouse.streaming.job import LiveJob

SOURCE_SYSTEM = "spark_realtime"

# Table paths, relative to the warehouse root.
RAW_EVENTS = "ods/ods_trade_order_event"
DETAIL = "dwd/dwd_trade_order_detail_inc"
REFUNDS = "dwd/dwd_trade_order_refund_inc"
RANGES = "dws/dws_trade_day_window"
LAKE_REPORT = "ads/ads_trade_stats_realtime"
SERVING_REPORT = "serving/ads_trade_stats_realtime"


def event_table(
    spark: SparkSession, path: str, event_schema: StructType = EVENT
) -> KeyedTable:
    """Return a table that keeps the latest record per ``event_id``, ordered by run, then offset."""
    version = schema(run_no=LONG, record_offset=LONG)
    return KeyedTable(
        spark, path, schema(event_schema, version), ["event_id"], version.names
    )


def store_by_arrival_day(table: KeyedTable, records: DataFrame) -> None:
    """Backfill an event table from full days of archived records, one commit per arrival date."""
    with_commit_no = records.withColumn(
        "commit_no", day_commit_column(col("appended_at"))
    )
    commit_nos = [
        row.commit_no for row in with_commit_no.select("commit_no").distinct().collect()
    ]
    table.upsert_many(
        commit_nos, decode_events(with_commit_no).withColumn("run_no", lit(0))
    )


class EventTables(LiveJob):
    """Maintains the raw and detail tables: one row per event, without SKU attributes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.raw = event_table(spark, f"{root}/{RAW_EVENTS}")
        self.detail = event_table(spark, f"{root}/{DETAIL}")
        self.tables = [self.raw, self.detail]

    def plan(self, source: DataFrame) -> DataFrame:
        return decode_events(source)

    def write(self, batch: DataFrame, commit_no: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.raw.upsert(commit_no, batch),
            lambda: self.detail.upsert(commit_no, batch),
        )

    def read(self) -> DataFrame:
        return self.raw.read().select(*EVENT.names)

    def changes(self, after: int | None = None) -> DataFrame:
        """Return the records written since commit ``after`` (exclusive), each as an insert."""
        return self.raw.incoming(after).select(
            "record_offset", "commit_no", "row_kind", *EVENT.names
        )


class RefundTable(LiveJob):
    """Maintains one row per event that was ever refunded. Non-refund records are filtered out."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = event_table(spark, f"{root}/{REFUNDS}", REFUND_EVENT)
        self.tables = [self.table]

    def plan(self, source: DataFrame) -> DataFrame:
        return refunded_lines(decode_events(source))

    def write(self, batch: DataFrame, commit_no: int) -> None:
        self.table.upsert(commit_no, batch)

    def read(self) -> DataFrame:
        return self.table.read().select(*REFUND_EVENT.names)


def lake_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """Return the five lake tables under ``root``, keyed by the names used in check results."""
    events = EventTables(spark, root)
    return {
        "ods_events": events.raw,
        "dwd_detail": events.detail,
        "dwd_refunds": RefundTable(spark, root).table,
        "dws_ranges": KeyedTable(
            spark, f"{root}/{RANGES}", RANGE_METRICS, RANGE_KEY.names
        ),
        "ads_report": KeyedTable(
            spark, f"{root}/{LAKE_REPORT}", REPORT, RANGE_KEY.names
        ),
    }


def serving_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the report table that serves dashboards. ``root`` may differ from the lake root."""
    return KeyedTable(spark, f"{root}/{SERVING_REPORT}", REPORT, RANGE_KEY.names)


def register_live_tables(tables: Iterable[KeyedTable], prefix: str = "") -> None:
    """Declare views that stay current, such as ``live_ods.ods_trade_order_event``, repeatably."""
    for table in tables:
        *_, layer, name = table.path.split("/")
        database = f"{prefix}live_{layer}"
        table.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )
        create_view(table, f"{database}.{name}")


class RealtimeWarehouse(LiveJob):
    """Writes all six tables from one streaming query, so they share a single checkpoint.

    The report does not deduplicate the topic: a replay or correction adds its amount again.
    The jobs in ``corrections`` count each event once instead.

    The serving report is stored under ``serving_root``, which defaults to the lake root. If
    ``database`` is set, each serving report commit is also upserted into it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: ReportPeriod,
        clock: Callable[[], datetime] = business_now,
        serving_root: str | None = None,
        database: ServingDatabase | None = None,
    ) -> None:
        self.period = self.parameters = period
        self.clock = clock
        self.events = EventTables(spark, root)
        self.refunds = RefundTable(spark, root)
        self.lake_tables = lake_tables(spark, root)
        self.ranges, self.report = (
            self.lake_tables["dws_ranges"],
            self.lake_tables["ads_report"],
        )
        self.serving = serving_table(spark, serving_root or root)
        self.database = database
        self.sinks = {**self.lake_tables, "serving_report": self.serving}
        self.tables = list(self.sinks.values())
        self.running_tables = [self.ranges, self.report, self.serving]

    def plan(self, source: DataFrame) -> DataFrame:
        events = decode_for_branches(source)
        increments = metric_increments(
            assign_ranges(events, self.period), ["recent_days"]
        )
        return multiplex_streams(
            event=events, increment=with_anchor(increments, self.period)
        )

    def write(self, batch: DataFrame, commit_no: int) -> None:
        events = select_branch(batch, "event")
        run_concurrently(
            batch.sparkSession,
            lambda: self._write_reports(select_branch(batch, "increment"), commit_no),
            lambda: self.events.write(events, commit_no),
            lambda: self.refunds.write(refunded_lines(events), commit_no),
        )

    def _write_reports(self, increments: DataFrame, commit_no: int) -> None:
        totals = add_increments(
            self.ranges.read(before=commit_no), increments, RANGE_KEY.names
        )
        self.ranges.upsert(commit_no, finalise_metrics(totals))
        report_rows = with_lineage_columns(
            self.ranges.log.read([commit_no]), SOURCE_SYSTEM, self.clock()
        )
        run_concurrently(
            report_rows.sparkSession,
            lambda: self.report.upsert(commit_no, report_rows),
            lambda: self.serving.upsert(commit_no, report_rows),
        )
        if self.database:
            self.database.upsert(self.serving.log.read([commit_no]))

    def _clear(self, tables: Sequence[KeyedTable]) -> None:
        super()._clear(tables)
        if self.database:
            self.database.clear(self.period.anchor)

    def read(self) -> DataFrame:
        return self.serving.read()

    def report_changes(self, after: int = INITIAL_COMMIT) -> DataFrame:
        """Return the report's before and after images since commit ``after`` (exclusive)."""
        revisions = self.report.incoming().drop("row_kind")
        changelog = changelog_of_revisions(revisions, RANGE_KEY.names, "commit_no")
        return changelog.where(col("commit_no") > after)

    def create_views(self, prefix: str = "realtime_") -> None:
        """Register a temporary view of each table's latest data, e.g. ``realtime_ods_events``."""
        for name, table in self.sinks.items():
            create_view(table, prefix + name, temporary=True)

    def sink_totals(self) -> DataFrame:
        """Return each sink's row count, total amount and order count, for reconciling runs."""

        def compute_totals(name: str, df: DataFrame) -> DataFrame:
            if "order_count" in df.columns:
                amount = col("order_total_amount")
                order_count = F.sum("order_count")
            elif "split_total_amount" in df.columns:
                amount = col("split_total_amount")
                order_count = count_distinct("order_id")
            else:
                amount = lit(None).cast(LONG)
                order_count = count_distinct("order_id")
            return df.agg(
                lit(name).alias("sink_name"),
                count("*").alias("row_count"),
                money_sum(amount).alias("amount_sum"),
                order_count.alias("order_sum"),
            )

        return reduce(
            DataFrame.union,
            (compute_totals(name, table.read()) for name, table in self.sinks.items()),
        )
