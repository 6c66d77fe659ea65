"""Tests for batch/streaming reconciliation, both while the stream runs and after a full run."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests import golden
from tests.support import (
    ANCHOR,
    PERIOD,
    append_batches,
    file_lines,
    make_order_line,
    collect_sorted_rows,
    make_topic_records,
)
from tradehouse.plans.acceptance import (
    DualPathWarehouse,
    attempts_report,
    reconcile_until_converged,
)
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.queries import reconciliation
from tradehouse.sources.topic import FolderTopic


@pytest.fixture
def warehouse(spark, tmp_path) -> DualPathWarehouse:
    return DualPathWarehouse(spark, str(tmp_path), PERIOD)


def test_reconciliation_retries_until_stream_catches_up(
    spark, warehouse, inputs, tmp_path
):
    warehouse.offline.rebuild(inputs(**golden.TABLES), ANCHOR)
    topic = FolderTopic(spark, str(tmp_path))
    records = golden.TABLES["trade_order_topic"]
    pending_batches = [records[9:], records[5:9]]
    append_batches(topic, records[:5])
    query = warehouse.realtime.start(
        topic.stream(), f"{tmp_path}/checkpoint", "100 milliseconds"
    )

    def reconcile_and_append_batch():
        query.processAllAvailable()
        result = warehouse.verdict()
        if pending_batches:
            append_batches(topic, pending_batches.pop())
        return result

    try:
        results = reconcile_until_converged(
            reconcile_and_append_batch, query, pause_seconds=0.3
        )
    finally:
        query.stop()
    attempts = collect_sorted_rows(
        attempts_report(results), "attempt_no", "compare_status", "converged"
    )
    assert attempts == [
        *[(1, "FAIL", False)] * 2,
        (1, "PASS", False),
        (2, "FAIL", False),
        *[(2, "PASS", False)] * 2,
        *[(3, "PASS", True)] * 3,
    ]


def test_reconciliation_exhausts_attempts_if_reports_never_converge(spark, inputs):
    replayed_inputs = inputs(
        **golden.TABLES | {"trade_order_topic": make_topic_records(golden.EVENTS * 2)}
    )
    attempts_df = reconciliation.reconcile_until_converged(
        spark, replayed_inputs.path, 4, pause_seconds=0.5
    )
    assert set(collect_sorted_rows(attempts_df, "attempt_no", "converged")) == {
        (n, False) for n in range(1, 5)
    }


def test_stream_runs_during_batch_rebuild_and_stops_on_failure(
    spark, inputs, monkeypatch
):
    initial_stream_count = len(spark.streams.active)
    new_stream_counts = []

    def failing_rebuild(*_):
        new_stream_counts.append(len(spark.streams.active) - initial_stream_count)
        raise OSError("disk full")

    monkeypatch.setattr(BatchWarehouse, "rebuild", failing_rebuild)
    with pytest.raises(OSError, match="disk full"):
        reconciliation.reconcile_until_converged(spark, inputs(**golden.TABLES).path)
    assert new_stream_counts == [1]
    assert len(spark.streams.active) == initial_stream_count


def test_retries_stop_on_stream_termination_only_when_requested(
    warehouse, inputs, tmp_path
):
    replayed_inputs = inputs(
        **golden.TABLES | {"trade_order_topic": make_topic_records(golden.EVENTS * 2)}
    )
    warehouse.offline.rebuild(replayed_inputs, ANCHOR)
    query = warehouse.realtime.start(
        replayed_inputs.topic().stream(), f"{tmp_path}/checkpoint", None
    )
    results = reconcile_until_converged(warehouse.verdict, query, stop_with_stream=True)
    assert len(results) < 60
    assert not results[-1].passed
    assert "gmv=1578.50/3157.00 orders=10/10" in results[-1].lines[-1]

    start_time = time.monotonic()
    assert (
        len(reconcile_until_converged(lambda: results[-1], query, 3, pause_seconds=0.2))
        == 3
    )
    assert time.monotonic() - start_time >= 0.4


def test_reconciliation_prints_one_line_per_date_range(spark, inputs, capsys):
    reconciliation.reconcile_reports(spark, inputs(**golden.TABLES).path)
    lines = capsys.readouterr().out.splitlines()
    assert [(line.split()[1], line.split()[-1]) for line in lines] == [
        (f"recent_days={days}", "status=PASS") for days in PERIOD.ranges
    ]


def test_reconciliation_raises_on_stream_failure(spark, warehouse, inputs, tmp_path):
    topic = inputs(trade_order_topic=make_topic_records(["not a record"])).topic()
    query = warehouse.realtime.start(topic.stream(), f"{tmp_path}/checkpoint")
    with pytest.raises(StreamingQueryException, match="malformed"):
        reconcile_until_converged(warehouse.verdict, query)


def test_acceptance_fails_on_empty_table_despite_matching_reports(warehouse, inputs):
    def get_acceptance_statuses(source, reset):
        delivery_dfs = source.file_lines(), source.delivery_notes()
        result_df = warehouse.run_acceptance(source, *delivery_dfs, reset)
        return set(collect_sorted_rows(result_df, "compare_status", "accepted"))

    assert get_acceptance_statuses(inputs(**golden.TABLES), reset=False) == {
        ("PASS", True)
    }
    events_without_refunds = [make_order_line()]
    source = inputs(
        trade_order_events=events_without_refunds,
        event_file_lines=file_lines(1, events_without_refunds),
    )
    assert get_acceptance_statuses(source, reset=True) == {("PASS", False)}
    assert warehouse.realtime.events.read().count() == 1
