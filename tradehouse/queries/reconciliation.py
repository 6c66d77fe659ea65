"""Reconciliation between the batch and streaming pipelines."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradehouse.operators import reconcile
from tradehouse.operators.records import decode_events
from tradehouse.plans import acceptance, repair
from tradehouse.plans.acceptance import DualPathWarehouse
from tradehouse.plans.serving import live_overview
from tradehouse.queries import PERIOD
from tradehouse.session import materialize, run_concurrently, make_scratch_folder
from tradehouse.sources.inputs import InputFolder
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming.corrections import EventFeed, RangeFeedReport

FIRST_READ_DATE = date(2026, 6, 25)


def _new_warehouse(spark: SparkSession) -> DualPathWarehouse:
    return DualPathWarehouse(spark, make_scratch_folder(spark, "warehouse"), PERIOD)


def _read_source_and_topic_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return inputs.events(), decode_events(inputs.topic().read())


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both warehouses and compare their stored reports metric by metric."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _new_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.offline.rebuild(inputs, PERIOD.anchor),
        lambda: warehouse.realtime.drain(
            inputs.topic().stream(), f"{warehouse.root}/checkpoint"
        ),
    )
    result = warehouse.verdict()
    print(*result.lines, sep="\n")
    return result.rows


def reconcile_until_converged(
    spark: SparkSession, data_dir: str, attempts: int = 60, pause_seconds: float = 5
) -> DataFrame:
    """Reconcile against the running stream until all date ranges pass, and return every attempt.

    The stream catches up while the batch report is built. If the pipelines never converge, the
    default retry delays alone total about five minutes.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = _new_warehouse(spark)
    query = warehouse.realtime.start(
        inputs.topic().stream(), f"{warehouse.root}/checkpoint"
    )
    try:
        warehouse.offline.rebuild(inputs, PERIOD.anchor)
        results = acceptance.reconcile_until_converged(
            warehouse.verdict, query, attempts, pause_seconds
        )
    finally:
        query.stop()
    return acceptance.attempts_report(results)


def serve_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all tables once, then query them by name mid-stream and at the end of the topic."""
    inputs = InputFolder(spark, data_dir)
    prefix = f"w{uuid.uuid4().hex}_"
    root = make_scratch_folder(spark, "warehouse")
    serving_root = make_scratch_folder(spark, "serving")
    warehouse = DualPathWarehouse(spark, root, PERIOD, serving_root)
    warehouse.offline.rebuild(inputs, PERIOD.anchor)
    warehouse.register(prefix)
    topic = FolderTopic(spark, f"{root}/log")
    is_early = col("appended_at") < FIRST_READ_DATE

    def ingest_and_query(reading_no: int, predicate: Column) -> DataFrame:
        topic.append(inputs.topic().read().where(predicate))
        warehouse.realtime.drain(topic.stream(), f"{root}/checkpoint")
        overview = materialize(live_overview(spark, prefix))
        return overview.select(lit(reading_no).alias("reading_no"), "*")

    return ingest_and_query(1, is_early).union(ingest_and_query(2, ~is_early))


def repair_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, repair the live events from the source table and return the changes."""
    inputs = InputFolder(spark, data_dir)
    root = make_scratch_folder(spark, "realtime")
    feed = EventFeed(spark, root).drain(inputs.topic().stream(), f"{root}/checkpoint")
    RangeFeedReport(feed, PERIOD).drain(feed.stream(), f"{root}/report_checkpoint")
    return repair.repair_live_events(
        inputs.events(), feed, PERIOD, f"{root}/report_checkpoint"
    )


def dual_path_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both pipelines end to end, streaming from the event files, and return the comparison."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _new_warehouse(spark)
    return warehouse.run_acceptance(
        inputs, inputs.file_lines(), inputs.delivery_notes()
    )


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streaming metrics for each business date."""
    return reconcile.reconcile_daily(*_read_source_and_topic_events(spark, data_dir))


def reconcile_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (buyer, date) pairs in the last 30 days where batch and streaming results differ."""
    return reconcile.reconcile_user_days(
        *_read_source_and_topic_events(spark, data_dir), PERIOD
    )


def reconcile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events and fields that differ between batch and streaming in the last 30 days."""
    return reconcile.reconcile_events(
        *_read_source_and_topic_events(spark, data_dir), PERIOD
    )


def reconcile_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each range's GMV discrepancy into replayed, extra, missing and changed events."""
    return reconcile.reconcile_gap_causes(
        *_read_source_and_topic_events(spark, data_dir), PERIOD
    )


def reconcile_order_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each range's order count discrepancy by extra, missing and overcounted orders."""
    return reconcile.reconcile_order_gap_causes(
        *_read_source_and_topic_events(spark, data_dir), PERIOD
    )
