"""Registry of the streaming jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tradehouse.cli.invocation import Invocation
from tradehouse.sources.streams import Stream
from tradehouse.streaming import aggregates, corrections, reports
from tradehouse.streaming.ingest import FileIngest
from tradehouse.streaming.job import LiveJob
from tradehouse.streaming.revisions import ReportRevisions
from tradehouse.streaming.warehouse import RealtimeWarehouse

JobFactory = Callable[[Invocation], LiveJob]


def _make_job_factory(
    job_cls: Callable[..., LiveJob], *getters: Callable[[Invocation], object]
) -> JobFactory:
    return lambda call: job_cls(
        call.spark, call.realtime_root(), *(get(call) for get in getters)
    )


def _create_warehouse_job(call: Invocation) -> LiveJob:
    return RealtimeWarehouse(
        call.spark, call.realtime_root(), call.period(), **call.serving()
    )


def _read_skus(call: Invocation) -> DataFrame:
    return call.business().skus()


_corrected_feed_factory = _make_job_factory(corrections.EventFeed)
_deduplicated_feed_factory = _make_job_factory(corrections.FirstRecordFeed)
_seeded_feed_factory = _make_job_factory(corrections.SeededFeed)

LIVE_JOBS: dict[str, JobFactory] = {
    "warehouse": _create_warehouse_job,
    "file-ingest": _make_job_factory(FileIngest),
    "hourly": _make_job_factory(reports.HourlyReport),
    "rolling": _make_job_factory(reports.RollingReport, Invocation.ranges),
    "closed-days": _make_job_factory(reports.ClosedDaysReport),
    "lateness": _make_job_factory(reports.LatenessReport, Invocation.period),
    "categories": _make_job_factory(
        reports.CategoryReport, Invocation.period, _read_skus
    ),
    "revisions": _make_job_factory(ReportRevisions, Invocation.period),
    "user-days": _make_job_factory(aggregates.UserDaySummary),
    "top-skus": _make_job_factory(aggregates.TopSkus, Invocation.period, _read_skus),
    "refund-delays": _make_job_factory(aggregates.RefundDelays),
    "estimates": _make_job_factory(aggregates.EstimatedReport, Invocation.period),
    "corrected-events": _corrected_feed_factory,
    "corrected-report": lambda call: corrections.RangeFeedReport(
        _corrected_feed_factory(call), call.period()
    ),
    "first-events": _deduplicated_feed_factory,
    "first-report": lambda call: corrections.RangeFeedReport(
        _deduplicated_feed_factory(call), call.period()
    ),
    "seeded-events": _seeded_feed_factory,
    "seeded-report": lambda call: corrections.DailyFeedReport(
        _seeded_feed_factory(call)
    ),
}


def open_source(job: LiveJob, call: Invocation) -> Stream:
    """Return the input stream for ``job``, first loading a seeded job's snapshot if missing."""
    if isinstance(job, corrections.FeedReport):
        return job.upstream.stream()
    if isinstance(job, FileIngest):
        return call.inputs().stream_file_lines()
    if isinstance(job, corrections.SeededFeed):
        job.load_snapshot(call.business().events())
    return call.topic().stream()
