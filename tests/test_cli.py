"""End-to-end CLI tests, from input tables to exit status."""

import shlex
from datetime import UTC, datetime

import pytest

from tests import golden
from tests.support import (
    days_ago,
    file_lines,
    make_order_line,
    make_payload,
    collect_sorted_rows,
)
from tradehouse.cli import build_parser, main
from tradehouse.cli.invocation import Invocation
from tradehouse.cli.live_jobs import LIVE_JOBS, open_source
from tradehouse.plans import loads
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.sources.topic import FolderTopic, KafkaTopic

ANCHOR_ARG = "--anchor 2026-07-01"
EXPECTED_FIRST_LINE = (
    "2026-07-01 recent_days=1 gmv=505.50/505.50 orders=5/5 users=4/4 refunds=2/2 "
    "refund_users=2/2 avg_order=101.10/101.10 status=PASS"
)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, asserts its exit status and returns its output."""

    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command), spark) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def source(inputs) -> str:
    extract = [make_order_line(order=2000, load_date=days_ago(-1))]
    return f"--source {inputs(**golden.TABLES, trade_order_loads=extract).path}"


@pytest.fixture
def warehouse(tmp_path) -> str:
    return f"--warehouse {tmp_path}"


def test_batch_and_streaming_pipelines_end_to_end(run, source, warehouse, tmp_path):
    since_arg = f"--since {datetime.now(UTC).isoformat()}"
    assert "no rows" in run(f"reconcile {warehouse} {ANCHOR_ARG}", status=1)
    assert "order_total_amount=1578.50" in run(
        f"build {source} {warehouse} {ANCHOR_ARG}"
    )
    retry_output = run(
        f"reconcile {warehouse} {ANCHOR_ARG} --attempts 2 --pause 0.1", status=1
    )
    assert "recent_days=7 is MISSING_REALTIME" in retry_output
    assert "5 lake tables" in run(f"check-sinks {warehouse} {since_arg}", status=1)

    run(f"validate {source}")
    run(f"publish {source} --topic {tmp_path}")
    run(
        f"stream --topic {tmp_path} {warehouse} --checkpoint {tmp_path}/progress {ANCHOR_ARG} --once"
    )
    run(f"check-sinks {warehouse} {since_arg}")
    run(f"compact {warehouse}")
    run(
        f"stream --topic {tmp_path} {warehouse} --checkpoint {tmp_path}/recount {ANCHOR_ARG} --once"
    )
    assert run(f"compact {warehouse}").count("/commits/page=0/1\n") >= 5
    assert EXPECTED_FIRST_LINE in run(f"reconcile {warehouse} {ANCHOR_ARG}")
    assert "1578.50" in run(f"show {warehouse} {ANCHOR_ARG}")


def test_reset_removes_earlier_events_from_sql_results(
    run, inputs, source, warehouse, tmp_path
):
    topic_arg = f"--topic {tmp_path}"
    stream_cmd = f"stream {topic_arg} {warehouse} --checkpoint {tmp_path}/progress {ANCHOR_ARG} --once"
    statement = "SELECT concat(count(*), ' events') FROM live_ods.ods_trade_order_event"
    count_cmd = f'sql {warehouse} --statement "{statement}"'
    run(f"publish {source} {topic_arg}")
    run(stream_cmd)
    assert "|10 events" in run(count_cmd)
    run(
        f"publish --source {inputs(event_file_lines=file_lines(1, [make_order_line()])).path} {topic_arg}"
    )
    run(f"{stream_cmd} --reset")
    assert "|1 events" in run(count_cmd)


def test_accept_is_repeatable_and_supports_custom_topic(
    spark, run, source, warehouse, tmp_path
):
    for topic_arg in ("", f"--topic {tmp_path}/chosen"):
        assert EXPECTED_FIRST_LINE in run(
            f"accept {source} {warehouse} {ANCHOR_ARG} {topic_arg}"
        )
    assert FolderTopic(spark, f"{tmp_path}/chosen").read().count() == 10


def test_accept_fails_when_file_is_rejected(run, inputs, warehouse):
    tables = golden.TABLES | {"event_file_lines": file_lines(1, golden.EVENTS[1:])}
    command = (
        f"accept --source {inputs(**tables).path} {warehouse} {ANCHOR_ARG} --reset"
    )
    assert "gmv=505.50/NULL" in run(command, status=1)


def test_exported_files_pass_validation_and_match_expected_metrics(
    spark, run, source, tmp_path
):
    run(f"export {source} --output {tmp_path}")
    files_arg = f"--files {tmp_path}/trade_order_events.jsonl"
    run(f"validate {files_arg}")
    run(f"check-metrics {source} {files_arg} {ANCHOR_ARG}")
    run(f"publish {files_arg} --topic {tmp_path}")
    assert FolderTopic(spark, str(tmp_path)).read().count() == 10


def test_invalid_files_are_reported_with_error_details(run, source, tmp_path):
    invalid_file = tmp_path / "short.jsonl"
    invalid_file.write_text(make_payload(golden.EVENTS[0]) + "\n\n")
    output = run(f"validate --files {invalid_file} --expected-lines 10", status=1)
    assert "short.jsonl expected_lines=10 line_count=2 blank_lines=1" in output
    output = run(
        f"check-metrics {source} --files {invalid_file} {ANCHOR_ARG} --ranges 7",
        status=1,
    )
    assert (
        "recent_days=7 metric_name=order_count expected_value=9.00 actual_value=1.00"
        in output
    )


def test_empty_file_fails_line_count_check(run, tmp_path):
    (tmp_path / "empty.jsonl").touch()
    output = run(f"validate --files {tmp_path} --expected-lines 10", status=1)
    assert "empty.jsonl expected_lines=10 line_count=0" in output


def test_nightly_commands(spark, run, source, warehouse, tmp_path):
    run(f"sync {source} {warehouse}")
    run(f"backfill {warehouse}")
    run(f"load {source} {warehouse}")
    run(f"build {source} {warehouse} --anchor 2026-06-30")
    run(f"refresh {source} {warehouse} --load-date 2026-07-02")
    batch_warehouse = BatchWarehouse(spark, f"{tmp_path}/offline")
    daily_report = batch_warehouse.report.read().where("recent_days = 1")
    assert collect_sorted_rows(daily_report, "dt", "order_count") == [
        (days_ago(1), 2),
        (days_ago(0), 6),
    ]
    assert loads.current_events_table(spark, batch_warehouse.root).read().count() == 11


def test_query_writes_full_result(spark, run, source, tmp_path):
    run(f"query --name trade_stats_direct {source} --output {tmp_path}/result")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))
        == golden.EXPECTED_REPORT
    )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_every_live_job_builds_streaming_plan(spark, source, warehouse, name):
    command = (
        f"stream --job {name} {source} {warehouse} {ANCHOR_ARG} --checkpoint unused"
    )
    invocation = Invocation(spark, build_parser().parse_args(command.split()))
    job = LIVE_JOBS[name](invocation)
    assert job.plan(
        open_source(job, invocation).open().selectExpr("*", "1L AS run_no")
    ).isStreaming


def test_kafka_url_is_parsed_into_servers_and_topic(spark):
    args = build_parser().parse_args(["publish", "--topic", "kafka://a:1,b:2/orders"])
    assert Invocation(spark, args).topic() == KafkaTopic(spark, "a:1,b:2", "orders")


def test_missing_option_is_reported(run, warehouse):
    assert "needs --anchor" in run(f"stream {warehouse} --checkpoint unused", status=2)


def test_nonexistent_topic_is_rejected(run, warehouse, tmp_path):
    command = f"stream --topic {tmp_path}/typo {warehouse} --checkpoint unused {ANCHOR_ARG} --once"
    assert "does not exist" in run(command, status=2)
