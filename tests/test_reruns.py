"""Tests for streaming jobs after a topic republish, a reset or an event repair."""

import uuid
from decimal import Decimal

import pytest

from tests import golden
from tests.support import (
    ANCHOR,
    PERIOD,
    days_ago,
    append_batches,
    file_lines,
    make_dataframe,
    make_order_line,
    collect_sorted_rows,
    make_topic_records,
)
from tradehouse.operators.metrics import trade_stats_direct
from tradehouse.plans.acceptance import DualPathWarehouse
from tradehouse.plans.repair import repair_live_events
from tradehouse.schemas import RANGE_METRICS, TOPIC_RECORD
from tradehouse.sources.commits import FeedTable
from tradehouse.sources.database import ServingDatabase
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming.corrections import EventFeed, RangeFeedReport
from tradehouse.streaming.revisions import ReportRevisions
from tradehouse.streaming.warehouse import RealtimeWarehouse

GOLDEN_TOTALS = [
    ("ads_report", 3, "3162.50", 24),
    ("dwd_detail", 10, "1578.50", 10),
    ("dwd_refunds", 4, None, 4),
    ("dws_ranges", 3, "3162.50", 24),
    ("ods_events", 10, "1578.50", 10),
    ("serving_report", 3, "3162.50", 24),
]


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/log")


def overwrite_topic(topic: FolderTopic, events: list[dict]) -> None:
    topic.replace(
        make_dataframe(topic.spark, make_topic_records(events), TOPIC_RECORD).coalesce(
            1
        )
    )


def test_republishing_is_idempotent_for_stopped_and_running_jobs(
    spark, topic, tmp_path
):
    warehouse = RealtimeWarehouse(spark, str(tmp_path), PERIOD)
    checkpoint = f"{tmp_path}/progress"
    for _ in range(2):
        overwrite_topic(topic, golden.EVENTS)
        assert (
            collect_sorted_rows(
                warehouse.drain(topic.stream(), checkpoint).sink_totals()
            )
            == GOLDEN_TOTALS
        )

    query = warehouse.start(topic.stream(), checkpoint, "100 milliseconds")
    try:
        query.processAllAvailable()
        overwrite_topic(topic, golden.EVENTS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.sink_totals()) == GOLDEN_TOTALS
    assert warehouse.events.changes().count() >= 30

    warehouse.reset()
    assert {
        count for (count,) in collect_sorted_rows(warehouse.sink_totals(), "row_count")
    } == {0}
    assert (warehouse.events.changes().count(), warehouse.report_changes().count()) == (
        0,
        0,
    )
    assert (
        collect_sorted_rows(warehouse.drain(topic.stream(), checkpoint).sink_totals())
        == GOLDEN_TOTALS
    )


def test_corrected_event_replaces_original_despite_lower_offset(
    spark, inputs, tmp_path
):
    warehouse = DualPathWarehouse(spark, str(tmp_path), PERIOD)
    first = make_order_line(order=1)
    second = make_order_line(order=2, refund=1)
    corrected = make_order_line(
        order=2, user=7, total="99.00", refund=1, event_id=second["event_id"]
    )
    for events in ([first, second], [corrected, first]):
        source = inputs(
            trade_order_events=events, event_file_lines=file_lines(1, events)
        )
        result_df = warehouse.run_acceptance(
            source, source.file_lines(), source.delivery_notes()
        )
        assert collect_sorted_rows(result_df, "accepted") == [(True,)] * 3
    amounts = dict(
        collect_sorted_rows(warehouse.realtime.sink_totals(), "sink_name", "amount_sum")
    )
    assert (amounts["ods_events"], amounts["dwd_detail"]) == ("109.00", "109.00")
    assert collect_sorted_rows(warehouse.realtime.refunds.read(), "user_id") == [(7,)]


def test_report_is_rebuilt_after_feed_reset(spark, topic, tmp_path):
    overwrite_topic(topic, golden.EVENTS)
    feed = EventFeed(spark, str(tmp_path))
    for _ in range(2):
        feed.drain(topic.stream(), f"{tmp_path}/events")
        report = RangeFeedReport(feed, PERIOD).drain(
            feed.stream(), f"{tmp_path}/report"
        )
        assert collect_sorted_rows(report.read()) == golden.EXPECTED_REPORT
        assert (feed.events.feed.read().count(), feed.events.incoming().count()) == (
            10,
            10,
        )
        feed.reset()


def test_revisions_store_only_changed_row_images_and_are_cleared_on_reset(
    spark, topic, tmp_path
):
    job = ReportRevisions(spark, str(tmp_path), PERIOD)
    event = make_order_line(age=9)
    for offset, arrival_time in enumerate(
        [event["event_time"], make_order_line()["event_time"]]
    ):
        append_batches(
            topic, make_topic_records([event | {"appended_at": arrival_time}], offset)
        )
        job.drain(topic.stream(), f"{tmp_path}/progress")
    expected_changes = [(days_ago(9), "+I"), (ANCHOR, "+U"), (ANCHOR, "-U")]
    assert collect_sorted_rows(job.feed.incoming().drop("row_kind"), "commit_day") == [
        change[:1] for change in expected_changes
    ]
    assert collect_sorted_rows(job.read(), "commit_day", "row_kind") == expected_changes
    job.reset()
    assert job.read().count() == 0


def test_interrupted_repair_completes_on_retry_and_stream_resumes(
    spark, topic, tmp_path, monkeypatch
):
    missing_event, changed_event, *other_events = golden.EVENTS
    extra_event = make_order_line(order=77)
    append_batches(
        topic,
        make_topic_records(
            [
                changed_event | {"split_total_amount": Decimal(1)},
                extra_event,
                *other_events,
            ]
        ),
    )
    feed = EventFeed(spark, str(tmp_path)).drain(topic.stream(), f"{tmp_path}/events")
    report = RangeFeedReport(feed, PERIOD)

    def run_repair() -> list[tuple]:
        source_df = make_dataframe(spark, golden.EVENTS)
        changes_df = repair_live_events(source_df, feed, PERIOD, f"{tmp_path}/report")
        return collect_sorted_rows(changes_df, "row_kind", "event_id")

    def failing_append(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FeedTable, "append", failing_append)
        run_repair()
    expected_changes = [
        ("+I", missing_event),
        ("+U", changed_event),
        ("-D", extra_event),
        ("-U", changed_event),
    ]
    assert (
        run_repair()
        == run_repair()
        == [(row_kind, event["event_id"]) for row_kind, event in expected_changes]
    )
    assert collect_sorted_rows(report.read()) == golden.EXPECTED_REPORT

    append_batches(topic, make_topic_records([extra_event], first_offset=100))
    feed.drain(topic.stream(), f"{tmp_path}/events")
    expected_df = trade_stats_direct(
        make_dataframe(spark, [*golden.EVENTS, extra_event]), PERIOD
    )
    assert collect_sorted_rows(
        report.drain(feed.stream(), f"{tmp_path}/report").read()
    ) == collect_sorted_rows(expected_df)


def test_serving_database_stays_in_sync_with_report(spark, topic, tmp_path):
    # Use the embedded Derby database that ships with Spark, so no server is needed.
    database = ServingDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    warehouse = RealtimeWarehouse(spark, str(tmp_path), PERIOD, database=database)
    records = make_topic_records(golden.EVENTS)
    for batch in (records[:9], records[9:]):
        append_batches(topic, batch)
        warehouse.drain(topic.stream(), f"{tmp_path}/progress")
    assert (
        collect_sorted_rows(database.read(), *RANGE_METRICS.names)
        == golden.EXPECTED_REPORT
    )
    database.upsert(warehouse.read())
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(warehouse.read())
    warehouse.reset()
    assert database.read().count() == 0
