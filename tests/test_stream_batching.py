"""Tests that streaming results are independent of batching, record order and restarts.

Each job reads the records in random order across four micro-batches, restarting after the second.
"""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.awkward_data import make_edge_case_tables
from tests.support import (
    PERIOD,
    assert_same_table,
    append_batches,
    run_sql,
    write_inputs,
)
from tradehouse.queries import equivalent_sql
from tradehouse.sources.inputs import InputFolder
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming import aggregates, corrections, job, reports
from tradehouse.streaming.revisions import ReportRevisions
from tradehouse.streaming.warehouse import RealtimeWarehouse

TABLES = make_edge_case_tables(seed=7)

# Job factories keyed by equivalent SQL query name. Each takes the session, a root folder and SKUs.
JOBS = {
    "trade_stats_realtime": lambda *args, skus: RealtimeWarehouse(*args, PERIOD),
    "stream_hourly_trade_stats": lambda *args, skus: reports.HourlyReport(*args),
    "stream_rolling_trade_stats": lambda *args, skus: reports.RollingReport(*args),
    "stream_closed_days": lambda *args, skus: reports.ClosedDaysReport(*args),
    "stream_late_events": lambda *args, skus: reports.LatenessReport(*args, PERIOD),
    "stream_category_stats": lambda *args, skus: reports.CategoryReport(
        *args, PERIOD, skus
    ),
    "report_changelog": lambda *args, skus: ReportRevisions(*args, PERIOD),
    "stream_user_orders_1d": lambda *args, skus: aggregates.UserDaySummary(*args),
    "stream_top_skus": lambda *args, skus: aggregates.TopSkus(*args, PERIOD, skus),
    "stream_refund_delay": lambda *args, skus: aggregates.RefundDelays(*args),
    "stream_layered_trade_stats": lambda *args, skus: corrections.EventFeed(*args),
    "stream_dedup_trade_stats": lambda *args, skus: corrections.FirstRecordFeed(*args),
    "snapshot_then_stream": lambda *args, skus: corrections.SeededFeed(*args),
}


def run_job_chain(
    streaming_job: job.LiveJob, topic: FolderTopic, source: InputFolder
) -> job.LiveJob:
    """Process all available topic records and return the last job in the chain."""
    is_seeded = isinstance(streaming_job, corrections.SeededFeed)
    if is_seeded:
        streaming_job.load_snapshot(source.events())
    streaming_job.drain(topic.stream(), f"{topic.folder}/checkpoint")
    if not isinstance(streaming_job, corrections.EventFeed):
        return streaming_job
    if is_seeded:
        report = corrections.DailyFeedReport(streaming_job)
    else:
        report = corrections.RangeFeedReport(streaming_job, PERIOD)
    return report.drain(
        streaming_job.stream(files_per_batch=2), f"{topic.folder}/report"
    )


def read_job_outputs(name: str, streaming_job: job.LiveJob) -> dict[str, DataFrame]:
    if not isinstance(streaming_job, RealtimeWarehouse):
        return {name: streaming_job.read()}
    assert len(streaming_job.serving.log.commits()) == 4
    return {
        name: streaming_job.read().drop("updated_at"),
        "stream_ods": streaming_job.events.read(),
        "changelog_input": streaming_job.events.changes().drop("commit_no"),
        "stream_refund_facts": streaming_job.refunds.read(),
        "stream_resume": streaming_job.sink_totals(),
    }


@pytest.fixture(scope="module")
def comparisons(spark, start_cases, tmp_path_factory) -> Iterator[dict]:
    root = tmp_path_factory.mktemp("batching")
    source = InputFolder(spark, write_inputs(root / "inputs", **TABLES))
    records = random.Random(0).sample(
        TABLES["trade_order_topic"], len(TABLES["trade_order_topic"])
    )

    def assert_job_matches_sql(name: str) -> None:
        topic = FolderTopic(spark, str(root / name), files_per_batch=1)
        for first_batch in (0, 2):
            append_batches(
                topic, records[first_batch::4], records[first_batch + 1 :: 4]
            )
            streaming_job = run_job_chain(
                JOBS[name](spark, topic.folder, skus=source.skus()), topic, source
            )
            streaming_job.tables[0].compact()
        for query_name, result_df in read_job_outputs(name, streaming_job).items():
            assert_same_table(
                result_df, run_sql(equivalent_sql(query_name), source.path)
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "COMMITS_PER_SNAPSHOT", 2)
        yield start_cases(assert_job_matches_sql, "name")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[(name,)].result()
