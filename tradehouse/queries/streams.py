"""Queries that run each streaming job until it has consumed all available input."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradehouse.plans import freshness
from tradehouse.plans.publishing import publish_events
from tradehouse.queries import PERIOD
from tradehouse.session import make_scratch_folder
from tradehouse.sources.inputs import InputFolder
from tradehouse.sources.streams import Stream
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming import aggregates, corrections, reports
from tradehouse.streaming.ingest import FileIngest
from tradehouse.streaming.job import LiveJob
from tradehouse.streaming.revisions import ReportRevisions
from tradehouse.streaming.warehouse import EventTables, RealtimeWarehouse, RefundTable

RESTART_DATE = date(2026, 6, 25)


def _new_root(spark: SparkSession) -> str:
    return make_scratch_folder(spark, "realtime")


def _drain(job: LiveJob, source: Stream) -> DataFrame:
    return job.drain(source, make_scratch_folder(job.spark, "checkpoint")).read()


def _topic_stream(spark: SparkSession, data_dir: str) -> Stream:
    return InputFolder(spark, data_dir).topic().stream()


def trade_stats_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into all six tables and return the serving report."""
    return _drain(
        RealtimeWarehouse(spark, _new_root(spark), PERIOD),
        _topic_stream(spark, data_dir),
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the warehouse job mid-stream, resume from its checkpoint and return the sink totals."""
    root = _new_root(spark)
    records = InputFolder(spark, data_dir).topic().read()
    topic = FolderTopic(spark, f"{root}/log")
    before_restart = col("appended_at") < RESTART_DATE
    for batch in (records.where(before_restart), records.where(~before_restart)):
        topic.append(batch)
        warehouse = RealtimeWarehouse(spark, root, PERIOD).drain(
            topic.stream(), f"{root}/checkpoint"
        )
    return warehouse.sink_totals()


def stream_republish_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink totals after each of three runs.

    The first run consumes the original topic. The second follows republishing the topic from the
    event files. The third follows resetting the warehouse and republishing again.
    """
    root = _new_root(spark)
    inputs = InputFolder(spark, data_dir)
    topic = FolderTopic(spark, f"{root}/log")
    warehouse = RealtimeWarehouse(spark, root, PERIOD)

    def run(run_no: int) -> DataFrame:
        totals = warehouse.drain(topic.stream(), f"{root}/checkpoint").sink_totals()
        return totals.select(lit(run_no).alias("run_no"), "*")

    topic.replace(inputs.topic().read())
    initial_totals = run(1)
    publish_events(inputs.file_lines(), inputs.delivery_notes(), topic)
    republished_totals = run(2)
    warehouse.reset()
    publish_events(inputs.file_lines(), inputs.delivery_notes(), topic)
    return initial_totals.union(republished_totals).union(run(3))


def check_sink_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lake table freshness after a run, and again after a restart with no new records."""
    root = _new_root(spark)
    warehouse = RealtimeWarehouse(spark, root, PERIOD)

    def run(run_no: int) -> DataFrame:
        started_at = datetime.now(UTC)
        warehouse.drain(_topic_stream(spark, data_dir), f"{root}/checkpoint")
        results = freshness.check_sink_freshness(warehouse.lake_tables, started_at)
        return results.select(lit(run_no).alias("run_no"), "*")

    return run(1).union(run(2))


def stream_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw and detail event tables and return the raw table."""
    return _drain(EventTables(spark, _new_root(spark)), _topic_stream(spark, data_dir))


def changelog_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the event tables and return the raw table's changelog of input rows."""
    root = _new_root(spark)
    return (
        EventTables(spark, root)
        .drain(_topic_stream(spark, data_dir), f"{root}/checkpoint")
        .changes()
    )


def stream_refund_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the refund table and return one row per refunded event."""
    return _drain(RefundTable(spark, _new_root(spark)), _topic_stream(spark, data_dir))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files, quarantine invalid lines and return the keyed event table."""
    lines = InputFolder(spark, data_dir).stream_file_lines()
    return _drain(FileIngest(spark, _new_root(spark)), lines)


def stream_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files and return the quarantined lines with their rejection reasons."""
    root = _new_root(spark)
    lines = InputFolder(spark, data_dir).stream_file_lines()
    return FileIngest(spark, root).drain(lines, f"{root}/checkpoint").quarantine.read()


def stream_dedup_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report, deduplicated to each event's first record so replays are ignored."""
    root = _new_root(spark)
    feed = corrections.FirstRecordFeed(spark, root)
    feed.drain(_topic_stream(spark, data_dir), f"{root}/checkpoint")
    return _drain(corrections.RangeFeedReport(feed, PERIOD), feed.stream())


def stream_layered_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live report from the event change feed, using each event's latest record."""
    root = _new_root(spark)
    feed = corrections.EventFeed(spark, root)
    feed.drain(_topic_stream(spark, data_dir), f"{root}/checkpoint")
    return _drain(corrections.RangeFeedReport(feed, PERIOD), feed.stream())


def snapshot_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from a source table snapshot, apply the topic records and return daily metrics."""
    root = _new_root(spark)
    feed = corrections.SeededFeed(spark, root)
    feed.load_snapshot(InputFolder(spark, data_dir).events())
    feed.drain(_topic_stream(spark, data_dir), f"{root}/checkpoint")
    return _drain(corrections.DailyFeedReport(feed), feed.stream())


def report_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after images of the live report rows for each arrival date."""
    return _drain(
        ReportRevisions(spark, _new_root(spark), PERIOD), _topic_stream(spark, data_dir)
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of late-arriving records to each date range of the live report."""
    return _drain(
        reports.LatenessReport(spark, _new_root(spark), PERIOD),
        _topic_stream(spark, data_dir),
    )


def stream_rolling_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rolling 1, 7 and 30-day report for every anchor date."""
    job = reports.RollingReport(spark, _new_root(spark), PERIOD.ranges)
    return _drain(job, _topic_stream(spark, data_dir))


def stream_hourly_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live metrics per hourly event-time window."""
    return _drain(
        reports.HourlyReport(spark, _new_root(spark)), _topic_stream(spark, data_dir)
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per business date, finalized after a one-day grace period.

    Records that arrive after the grace period are reported separately.
    """
    return _drain(
        reports.ClosedDaysReport(spark, _new_root(spark)),
        _topic_stream(spark, data_dir),
    )


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report per date range and product category."""
    skus = InputFolder(spark, data_dir).skus()
    job = reports.CategoryReport(spark, _new_root(spark), PERIOD, skus)
    return _drain(job, _topic_stream(spark, data_dir))


def stream_user_orders_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live order summary per buyer and day."""
    return _drain(
        aggregates.UserDaySummary(spark, _new_root(spark)),
        _topic_stream(spark, data_dir),
    )


def stream_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ranking of the ten best-selling SKUs per date range."""
    skus = InputFolder(spark, data_dir).skus()
    job = aggregates.TopSkus(spark, _new_root(spark), PERIOD, skus)
    return _drain(job, _topic_stream(spark, data_dir))


def stream_refund_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that were updated to refunded in the stream, with their time to refund."""
    return _drain(
        aggregates.RefundDelays(spark, _new_root(spark)), _topic_stream(spark, data_dir)
    )


def stream_approx_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report with approximate distinct counts, computed in constant memory."""
    job = aggregates.EstimatedReport(spark, _new_root(spark), PERIOD)
    return _drain(job, _topic_stream(spark, data_dir))
