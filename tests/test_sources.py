"""Tests for the JDBC, JSON Lines and event topic sources."""

import uuid
from datetime import datetime

import pytest

from tests import golden
from tests.support import (
    ANCHOR,
    make_file_manifest,
    file_lines,
    make_dataframe,
    make_order_line,
    make_payload,
    collect_sorted_rows,
    session_settings,
)
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.plans.publishing import PUBLISHED_RECORD, publish_events
from tradehouse.schemas import EVENT, RANGE_METRICS, SOURCE_SKU
from tradehouse.sources import json_lines
from tradehouse.sources.database import BusinessDatabase
from tradehouse.sources.topic import FolderTopic, from_kafka, to_kafka


@pytest.fixture
def database(spark):
    """Return a factory that populates Spark's embedded Derby database; no server is needed."""

    def create_database(events: list[dict], skus: list[dict]) -> BusinessDatabase:
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        tables = {
            "trade_order_events": make_dataframe(spark, events),
            "sku_info": make_dataframe(spark, skus, SOURCE_SKU),
        }
        for name, df in tables.items():
            df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, name)
        return BusinessDatabase(spark, url, connections=3)

    return create_database


def test_jdbc_read_is_partitioned_by_key_range(spark, database, tmp_path):
    source = database(golden.EVENTS, golden.TABLES["sku_info"])
    assert source.events().rdd.getNumPartitions() == 3
    warehouse = BatchWarehouse(spark, str(tmp_path))
    assert (
        collect_sorted_rows(warehouse.rebuild(source, ANCHOR), *RANGE_METRICS.names)
        == golden.EXPECTED_REPORT
    )
    assert collect_sorted_rows(warehouse.events.read()) == collect_sorted_rows(
        make_dataframe(spark, golden.EVENTS, EVENT)
    )


def test_empty_database_returns_no_rows(database):
    assert database([], []).events().count() == 0


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b.jsonl": [f"line {n}" if n % 7 else "" for n in range(400)],
        "c.jsonl": ["only"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text(
            "".join(f"{text}\r\n" for text in texts), newline=""
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = json_lines.read_lines(spark, str(tmp_path))
    joined_df = lines_df.join(
        json_lines.delivery_notes(spark, str(tmp_path)), "file_id"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(joined_df, "file_name", "line_no", "line_text")
    ] == [
        numbered_line
        for texts in files.values()
        for numbered_line in enumerate(texts, 1)
    ]


def test_publishing_preserves_line_order_and_is_idempotent(spark, inputs, tmp_path):
    valid_payloads = [
        " " + make_payload(make_order_line(order=n), remark='"kept"')
        for n in range(300)
    ]
    source = inputs(
        event_file_lines=file_lines(1, valid_payloads)[::-1]
        + file_lines(2, [make_order_line(), make_order_line(refund=2)]),
        event_files=[make_file_manifest(3, expected_lines=5)],
    )
    topic = FolderTopic(spark, str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for _ in range(2):
            rejected_files_df = publish_events(
                source.file_lines(), source.delivery_notes(), topic
            )
    assert collect_sorted_rows(rejected_files_df, "file_id") == [(2,), (3,)]
    payloads_by_offset = dict(
        collect_sorted_rows(topic.read(PUBLISHED_RECORD), "record_offset", "payload")
    )
    assert list(payloads_by_offset.values()) == valid_payloads


def test_kafka_messages_convert_to_records_in_business_timezone_and_back(spark):
    messages_df = spark.sql(
        """SELECT 7L AS offset, TIMESTAMP '2026-06-30 20:00:00Z' AS timestamp,
        CAST('{"event_id": 42}' AS BINARY) AS value, 3 AS partition"""
    )
    records_df = from_kafka(messages_df)
    assert collect_sorted_rows(records_df) == [
        (7, datetime(2026, 7, 1, 4), '{"event_id": 42}', 3)
    ]
    assert collect_sorted_rows(to_kafka(records_df)) == [("42", '{"event_id": 42}')]
