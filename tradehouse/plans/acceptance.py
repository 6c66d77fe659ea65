"""Run the batch and streaming pipelines and reconcile their reports."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradehouse.operators.ranges import ReportPeriod
from tradehouse.operators.reconcile import PASS, reconcile, format_report_lines
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.plans.freshness import check_sink_freshness
from tradehouse.plans.publishing import publish_events
from tradehouse.session import materialize, run_concurrently
from tradehouse.sources.database import ServingDatabase
from tradehouse.sources.inputs import BusinessSource
from tradehouse.sources.topic import FolderTopic, Topic
from tradehouse.streaming.job import RunningJob
from tradehouse.streaming.warehouse import RealtimeWarehouse, register_live_tables

log = logging.getLogger(__name__)

OFFLINE_FOLDER = "offline"
REALTIME_FOLDER = "realtime"


@dataclass(frozen=True)
class ReconciliationResult:
    """The result of comparing one snapshot of the offline and realtime reports."""

    rows: DataFrame
    lines: list[str]
    failures: list[str]

    @property
    def passed(self) -> bool:
        """Whether at least one range was compared and all ranges match."""
        return not self.failures


def run_reconciliation(offline: DataFrame, realtime: DataFrame) -> ReconciliationResult:
    """Reconcile two reports and log one line per range.

    The comparison is materialized first because the realtime report may change between reads,
    and the reported lines must match the rows that were checked.
    """
    comparison = materialize(reconcile(offline, realtime)).orderBy("dt", "recent_days")
    report_rows = format_report_lines(comparison).collect()
    for row in report_rows:
        log.info(row.report_line)
    failures = [
        f"recent_days={row.recent_days} is {row.compare_status}"
        for row in report_rows
        if row.compare_status != PASS
    ]
    lines = [row.report_line for row in report_rows]
    return ReconciliationResult(
        comparison,
        lines,
        failures if report_rows else ["the offline report has no rows"],
    )


def reconcile_until_converged(
    reconcile_fn: Callable[[], ReconciliationResult],
    stream: RunningJob | None = None,
    attempts: int = 60,
    pause_seconds: float = 5,
    stop_with_stream: bool = False,
) -> list[ReconciliationResult]:
    """Retry reconciliation while the stream catches up, and return the result of each attempt.

    If ``stream`` is given, its exceptions propagate. With ``stop_with_stream``, one final attempt
    runs after the stream terminates, since the realtime report can no longer change.
    """
    results, has_terminated = [reconcile_fn()], False
    while not (results[-1].passed or has_terminated or len(results) >= attempts):
        log.warning("The reports differ on attempt %d of %d", len(results), attempts)
        next_attempt_at = time.monotonic() + pause_seconds
        if stream is not None:
            has_terminated = stream.awaitTermination(pause_seconds) and stop_with_stream
        if not has_terminated:
            time.sleep(max(0, next_attempt_at - time.monotonic()))
        results.append(reconcile_fn())
    return results


def attempts_report(results: list[ReconciliationResult]) -> DataFrame:
    """Return one row per attempt and range; ``converged`` is true if that attempt passed."""
    attempt_dfs = (
        format_report_lines(result.rows).select(
            lit(attempt_no).alias("attempt_no"),
            "*",
            lit(result.passed).alias("converged"),
        )
        for attempt_no, result in enumerate(results, start=1)
    )
    return reduce(DataFrame.union, attempt_dfs)


class DualPathWarehouse:
    """Batch and realtime warehouses under one root, in separate folders as table names overlap."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: ReportPeriod,
        serving_root: str | None = None,
        database: ServingDatabase | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.period = period
        self.offline = BatchWarehouse(spark, f"{root}/{OFFLINE_FOLDER}", period.ranges)
        self.realtime = RealtimeWarehouse(
            spark,
            f"{root}/{REALTIME_FOLDER}",
            period,
            serving_root=serving_root,
            database=database,
        )

    def register(self, prefix: str = "") -> None:
        """Register the batch and realtime tables in the catalog, in separate databases."""
        self.offline.register(prefix)
        register_live_tables(self.realtime.tables, prefix)

    def verdict(self) -> ReconciliationResult:
        """Reconcile the currently stored offline and realtime reports for the anchor date."""
        offline = self.offline.report.read_days([self.period.anchor])
        return run_reconciliation(offline, self.realtime.read())

    def run_acceptance(
        self,
        source: BusinessSource,
        lines: DataFrame,
        notes: DataFrame,
        reset: bool = False,
        topic: Topic | None = None,
    ) -> DataFrame:
        """Run the batch pipeline on the business tables and the streaming one on the event files.

        Returns the status and report line for each range. ``accepted`` is true if all ranges
        pass, the stream checkpointed, and every lake table received data. ``reset`` clears events
        from earlier runs out of the lake tables; everything else is overwritten on every run. The
        files are published to ``topic``, which defaults to a folder under the root.
        """
        started_at = datetime.now(UTC)
        # Use a new checkpoint: the log is republished, so the stream must not resume old offsets.
        checkpoint = f"{self.root}/checkpoints/acceptance-{uuid.uuid4().hex}"
        topic = topic or FolderTopic(self.spark, f"{self.root}/log")

        def stream_event_files() -> None:
            if reset:
                self.realtime.reset()
            publish_events(lines, notes, topic)
            self.realtime.drain(topic.stream(), checkpoint)

        run_concurrently(
            self.spark,
            lambda: self.offline.rebuild(source, self.period.anchor),
            stream_event_files,
        )
        result = self.verdict()
        freshness = check_sink_freshness(self.realtime.lake_tables, started_at)
        stale_sinks = [
            row.sink_name
            for row in freshness.where("NOT is_fresh").select("sink_name").collect()
        ]
        if stale_sinks:
            log.warning("This run wrote no data to %s", ", ".join(stale_sinks))
        has_checkpointed = bool(
            self.realtime.completed_batches(topic.stream(), checkpoint)
        )
        accepted = result.passed and not stale_sinks and has_checkpointed
        return format_report_lines(result.rows).withColumn("accepted", lit(accepted))
