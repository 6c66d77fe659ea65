"""Test helpers for building small inputs and comparing results with DuckDB."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradehouse import schemas
from tradehouse.operators.ranges import ReportPeriod
from tradehouse.sources.topic import FolderTopic

ANCHOR = date(2026, 7, 1)
PERIOD = ReportPeriod(ANCHOR)

INPUT_TABLES = {
    "trade_order_events": schemas.SOURCE_EVENT,
    "trade_order_loads": schemas.EVENT_LOAD,
    "sku_info": schemas.SOURCE_SKU,
    "sku_info_loads": schemas.SKU_LOAD,
    "trade_order_topic": schemas.TOPIC_RECORD,
    "event_file_lines": schemas.FILE_LINE,
    "event_files": schemas.FILE_MANIFEST,
}

_event_ids = count(1_000_000)


def days_ago(days: int) -> date:
    return ANCHOR - timedelta(days)


def make_order_line(
    order=1, user=1, age=0, total="10.00", refund=0, sku=1, **overrides
) -> dict:
    """Build a valid order line dated ``age`` days before ``ANCHOR``, with a unique event ID."""
    amount = None if total is None else Decimal(total)
    noon = datetime.combine(days_ago(age), time(12))
    return {
        "event_id": next(_event_ids),
        "order_id": order,
        "user_id": user,
        "sku_id": sku,
        "event_time": noon,
        "dt": days_ago(age),
        "sku_num": 1,
        "split_original_amount": amount,
        "split_activity_amount": Decimal("0.00"),
        "split_coupon_amount": Decimal("0.00"),
        "split_total_amount": amount,
        "is_refund": refund,
        "updated_at": noon,
    } | overrides


def make_product(
    sku=1, name="kettle", category="kitchen", brand="acme", **overrides
) -> dict:
    return {
        "sku_id": sku,
        "sku_name": name,
        "category_name": category,
        "brand_name": brand,
        "updated_at": datetime(2026, 1, 1),
    } | overrides


def make_payload(event: Mapping, **raw_values: str) -> str:
    """Serialize an order line to JSON. ``raw_values`` adds or overrides fields as raw JSON text."""

    def to_json(value: object) -> str:
        if isinstance(value, datetime):
            return f'"{value.isoformat(" ", "milliseconds" if value.microsecond else "seconds")}"'
        return (
            str(value) if isinstance(value, Decimal) else json.dumps(value, default=str)
        )

    fields = {
        name: to_json(event[name]) for name in schemas.EVENT.names if name in event
    } | raw_values
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def make_topic_records(
    events: Iterable[Mapping | str], first_offset: int = 0
) -> list[dict]:
    """Build a topic record per order line or raw payload. Lines may override ``appended_at``."""
    default_time = datetime.combine(ANCHOR, time(20))
    return [
        {
            "record_offset": offset,
            "appended_at": (
                default_time
                if isinstance(event, str)
                else event.get("appended_at", default_time)
            ),
            "payload": event if isinstance(event, str) else make_payload(event),
        }
        for offset, event in enumerate(events, first_offset)
    ]


def file_lines(file_id: int, lines: Iterable[Mapping | str]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_text": line if isinstance(line, str) else make_payload(line),
        }
        for line_no, line in enumerate(lines, 1)
    ]


def make_file_manifest(file_id: int, expected_lines: int | None) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"events-{file_id}.jsonl",
        "delivered_at": datetime(2026, 7, 2),
        "expected_lines": expected_lines,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.SOURCE_EVENT,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _row_sort_key(row: tuple) -> tuple:
    """Return a null-safe sort key that ignores floats."""
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, converting decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    rows = (
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    )
    return sorted(rows, key=_row_sort_key)


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB statement over the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats match within a tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def count_row_occurrences(table: pa.Table) -> Counter:
        return Counter(
            zip(*(table[name].to_pylist() for name in exact_columns), strict=True)
        )

    actual_counts = count_row_occurrences(actual)
    expected_counts = count_row_occurrences(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(surplus, missing)"
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert (
            actual_values.is_null().to_pylist() == expected_values.is_null().to_pylist()
        )
        assert actual_values.drop_null().to_pylist() == pytest.approx(
            expected_values.drop_null().to_pylist(), rel=1e-9
        )


def capture_stdout(action: Callable[[], None]) -> str:
    with redirect_stdout(StringIO()) as buffer:
        action()
    return buffer.getvalue()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    return capture_stdout(lambda: df.explain(mode))


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's task and row metrics for each stage it executed."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


def append_batches(topic: FolderTopic, *batches: Sequence[Mapping]) -> None:
    """Append each batch of records to the topic as one file."""
    for records in batches:
        topic.append(
            make_dataframe(topic.spark, records, schemas.TOPIC_RECORD).coalesce(1)
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
