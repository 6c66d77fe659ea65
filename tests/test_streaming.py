"""Tests for how streaming jobs handle crashes, replays, corrections and invalid input."""

from datetime import UTC, datetime, time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests import golden
from tests.support import (
    ANCHOR,
    PERIOD,
    days_ago,
    append_batches,
    file_lines,
    make_dataframe,
    make_order_line,
    make_payload,
    collect_sorted_rows,
    make_topic_records,
)
from tradehouse.operators.ranges import ReportPeriod
from tradehouse.plans.freshness import check_sink_freshness
from tradehouse.schemas import FILE_LINE, RANGE_METRICS
from tradehouse.sources.commits import KeyedTable
from tradehouse.sources.inputs import InputFolder
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming import corrections, reports
from tradehouse.streaming.ingest import FileIngest
from tradehouse.streaming.revisions import ReportRevisions
from tradehouse.streaming.warehouse import RealtimeWarehouse

NOW = datetime(2026, 7, 2, 8)


class StreamHarness:
    """Publishes order lines to a topic and resumes a job from its checkpoint."""

    def __init__(self, topic: FolderTopic) -> None:
        self.topic = topic
        self.checkpoint = f"{topic.folder}/checkpoint"
        self.sent = 0

    def send(self, *events) -> None:
        append_batches(self.topic, make_topic_records(events, self.sent))
        self.sent += len(events)

    def run(self, job, *events):
        if events:
            self.send(*events)
        return job.drain(self.topic.stream(), self.checkpoint)


@pytest.fixture
def feeder(spark, tmp_path) -> StreamHarness:
    return StreamHarness(FolderTopic(spark, str(tmp_path)))


@pytest.fixture
def warehouse(spark, tmp_path) -> RealtimeWarehouse:
    return RealtimeWarehouse(spark, str(tmp_path), PERIOD, clock=lambda: NOW)


def assert_contains_golden_events(warehouse: RealtimeWarehouse) -> None:
    assert collect_sorted_rows(warehouse.read()) == [
        (*row, "spark_realtime", NOW) for row in golden.EXPECTED_REPORT
    ]
    assert collect_sorted_rows(warehouse.report.read()) == collect_sorted_rows(
        warehouse.read()
    )
    assert collect_sorted_rows(warehouse.ranges.read()) == golden.EXPECTED_REPORT
    assert [table.read().count() for table in warehouse.tables[:3]] == [10, 10, 4]


@pytest.mark.parametrize("sink", ["dwd_detail", "dws_ranges", "serving_report"])
def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(
    warehouse, feeder, monkeypatch, sink
):
    feeder.run(warehouse, *golden.EVENTS[:4])
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, commit_no, rows):
        if table == warehouse.sinks[sink]:
            raise OSError("lost the connection")
        original_upsert(table, commit_no, rows)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        feeder.run(warehouse, *golden.EVENTS[4:])
    assert {len(table.log.commits()) for table in warehouse.tables} == {1, 2}

    assert_contains_golden_events(feeder.run(warehouse))
    assert warehouse.events.changes().count() == 10


def test_crash_after_all_writes_preserves_state(warehouse, feeder, monkeypatch):
    original_write = warehouse.write

    def write_and_crash(batch_df, commit_no):
        original_write(batch_df, commit_no)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "write", write_and_crash)
        feeder.run(warehouse, *golden.EVENTS[:2])
    assert_contains_golden_events(feeder.run(warehouse, *golden.EVENTS[2:]))


def test_batch_is_recomputed_identically_after_cache_eviction(
    warehouse, feeder, monkeypatch
):
    original_write = warehouse.write

    def write_without_cache(batch_df, commit_no):
        batch_df.sparkSession.catalog.clearCache()
        original_write(batch_df, commit_no)

    monkeypatch.setattr(warehouse, "write", write_without_cache)
    feeder.run(warehouse, *golden.EVENTS[:2])
    assert_contains_golden_events(feeder.run(warehouse, *golden.EVENTS[2:]))


def test_restart_reads_only_new_records_and_preserves_unaffected_ranges(
    warehouse, feeder
):
    feeder.run(warehouse, *golden.EVENTS[:9])
    previous_commit = warehouse.serving.last_commit()
    feeder.run(warehouse, golden.EVENTS[9])
    assert collect_sorted_rows(
        warehouse.events.changes(after=previous_commit), "event_id"
    ) == [(10,)]
    assert collect_sorted_rows(
        warehouse.serving.incoming(after=previous_commit), "recent_days"
    ) == [(30,)]
    changes = collect_sorted_rows(
        warehouse.report_changes(previous_commit),
        "row_kind",
        "recent_days",
        "order_count",
    )
    assert changes == [("+U", 30, 10), ("-U", 30, 9)]
    assert_contains_golden_events(warehouse)


def test_realtime_tables_can_be_queried_as_views(spark, warehouse, feeder):
    feeder.run(warehouse, *golden.EVENTS, golden.EVENTS[1]).create_views()
    refund_count_sql = "SELECT sum(refund_count) FROM realtime_dwd_refunds"
    assert collect_sorted_rows(spark.sql(refund_count_sql)) == [(4,)]


def test_running_job_processes_new_records(warehouse, feeder):
    feeder.send(*golden.EVENTS[:5])
    query = warehouse.start(
        feeder.topic.stream(), feeder.checkpoint, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(warehouse.read(), "order_count") == [(5,)] * 3
        feeder.send(*golden.EVENTS[5:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_contains_golden_events(warehouse)


def test_new_checkpoint_reprocesses_topic_and_invalidates_old_checkpoint(
    warehouse, feeder, tmp_path
):
    feeder.run(warehouse, *golden.EVENTS)
    assert_contains_golden_events(
        warehouse.drain(feeder.topic.stream(), f"{tmp_path}/another")
    )
    with pytest.raises(StreamingQueryException, match="reset or rewritten"):
        feeder.run(warehouse, make_order_line())


def test_checkpoint_is_rejected_for_different_anchor_date(
    spark, warehouse, feeder, tmp_path
):
    feeder.run(warehouse, make_order_line())
    with pytest.raises(ValueError, match="was not started with"):
        feeder.run(RealtimeWarehouse(spark, str(tmp_path), ReportPeriod(days_ago(-1))))


def test_invalid_record_fails_job_before_any_commit(warehouse, feeder):
    with pytest.raises(StreamingQueryException, match="offset 1: null_key"):
        feeder.run(warehouse, make_order_line(), make_order_line(age=90, event_id=None))
    assert [table.log.commits() for table in warehouse.tables] == [[]] * 6


def test_only_nonempty_files_from_current_run_are_fresh(warehouse, feeder):
    feeder.run(warehouse, make_order_line(refund=1))
    started_at = datetime.now(UTC)
    feeder.run(warehouse, make_order_line(age=90))
    freshness_df = check_sink_freshness(warehouse.lake_tables, started_at)
    assert collect_sorted_rows(freshness_df.drop("newest_file")) == [
        ("ads_report", False, 3, 0),
        ("dwd_detail", True, 2, 1),
        ("dwd_refunds", False, 1, 0),
        ("dws_ranges", False, 3, 0),
        ("ods_events", True, 2, 1),
    ]
    for is_fresh, newest_file in collect_sorted_rows(
        freshness_df, "is_fresh", "newest_file"
    ):
        assert "commit_no=2" in newest_file if is_fresh else newest_file is None


def test_correction_retracts_previous_version(spark, feeder, tmp_path):
    feed = corrections.EventFeed(spark, str(tmp_path))
    report = corrections.RangeFeedReport(feed, PERIOD)
    original = make_order_line(refund=1)
    steps = [
        (
            original,
            [(ANCHOR, days, "10.00", 1, 1, 1, 1, "10.00") for days in PERIOD.ranges],
        ),
        (
            original | {"dt": days_ago(9), "is_refund": 0, "split_total_amount": None},
            [(ANCHOR, 30, None, 1, 1, 0, 0, None)],
        ),
        (original | {"dt": None}, []),
    ]
    for record, expected in steps:
        feeder.run(feed, record)
        assert (
            collect_sorted_rows(
                report.drain(feed.stream(), f"{tmp_path}/report").read()
            )
            == expected
        )


def test_topic_replay_adds_no_rows_to_deduplicated_feed(spark, feeder, tmp_path):
    feed = corrections.FirstRecordFeed(spark, str(tmp_path))
    feeder.run(feed, *golden.EVENTS)
    feeder.run(
        feed, *(event | {"split_total_amount": Decimal(1)} for event in golden.EVENTS)
    )
    assert feed.events.feed.read().count() == 10
    report = corrections.RangeFeedReport(feed, PERIOD).drain(
        feed.stream(), f"{tmp_path}/report"
    )
    assert collect_sorted_rows(report.read()) == golden.EXPECTED_REPORT


def test_snapshot_load_is_rejected_after_records_are_processed(spark, feeder, tmp_path):
    feed = feeder.run(corrections.SeededFeed(spark, str(tmp_path)), make_order_line())
    with pytest.raises(ValueError, match="before the first records"):
        feed.load_snapshot(make_dataframe(spark, golden.EVENTS))


def test_latest_changelog_after_images_match_report(spark, feeder, tmp_path):
    events = [event | {"appended_at": event["event_time"]} for event in golden.EVENTS]
    job = feeder.run(ReportRevisions(spark, str(tmp_path), PERIOD), *events)
    assert collect_sorted_rows(job.report.read()) == golden.EXPECTED_REPORT
    last_day_df = job.read().where(f"commit_day = '{ANCHOR}' AND row_kind != '-U'")
    assert (
        collect_sorted_rows(last_day_df, *RANGE_METRICS.names) == golden.EXPECTED_REPORT
    )


def test_records_arriving_after_grace_period_are_quarantined(spark, feeder, tmp_path):
    job = feeder.run(
        reports.ClosedDaysReport(spark, str(tmp_path)),
        make_order_line(
            age=2, appended_at=datetime.combine(days_ago(1), time(23, 59, 59))
        ),
        make_order_line(order=2, age=2, appended_at=datetime.combine(ANCHOR, time())),
        make_order_line(dt=None),
    )
    assert collect_sorted_rows(job.read(), "dt", "order_count", "rejected_records") == [
        (days_ago(2), 1, 1)
    ]
    assert collect_sorted_rows(job.set_aside.read(), "record_offset") == [(1,), (2,)]


def test_invalid_lines_are_quarantined_once_across_restarts(spark, tmp_path):
    event = make_order_line(event_id=1)
    # The invalid lines are synthetic test data.
    invalid_lines = [" ", "{cut off", make_payload(event, dt='"2026-06-31"'), "{}"]
    source = InputFolder(spark, str(tmp_path))
    later_file_lines = file_lines(8, [*invalid_lines, event, event | {"user_id": None}])
    for lines in (later_file_lines, file_lines(7, [event])):
        writer = make_dataframe(spark, lines, FILE_LINE).write.mode("append")
        writer.parquet(f"{tmp_path}/event_file_lines.parquet")
        job = FileIngest(spark, str(tmp_path))
        job.drain(source.stream_file_lines(), f"{tmp_path}/checkpoint")
    assert collect_sorted_rows(job.read(), "file_id", "line_no", "user_id") == [
        (8, 6, None)
    ]
    assert collect_sorted_rows(
        job.quarantine.incoming(), "line_no", "line_text", "reason"
    ) == list(
        zip(
            [1, 2, 3, 4],
            invalid_lines,
            ["blank", "malformed", "bad_value", "null_key"],
            strict=True,
        )
    )
