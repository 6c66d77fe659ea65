"""Tests for the batch warehouse layers: full rebuilds, nightly loads, bucketing and backfills."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests import golden
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    ANCHOR,
    PERIOD,
    days_ago,
    make_dataframe,
    make_order_line,
    get_physical_plan,
    make_product,
    collect_sorted_rows,
    session_settings,
)
from tradehouse.functions.clock import business_now
from tradehouse.operators.facts import order_totals
from tradehouse.plans import backfill, batch_warehouse, nightly
from tradehouse.plans.batch_warehouse import LAYERS, BatchWarehouse
from tradehouse.plans.bucketed import write_bucketed_facts
from tradehouse.schemas import EVENT_LOAD, RANGE_METRICS, SKU
from tradehouse.sources.tables import Table, apply_in_day_groups

LOAD_DATE = days_ago(-1)

UNCHANGED_LINE = make_order_line(order=1, age=3)
MOVED_LINE = make_order_line(order=2, user=2, age=5, refund=1)
CORRECTED_LINE = make_order_line(order=3, user=3, age=1, refund=1)
INCREMENTAL_LINES = [
    MOVED_LINE | {"dt": ANCHOR, "user_id": 9, "updated_at": datetime(2000, 1, 1)},
    CORRECTED_LINE | {"is_refund": 0, "split_total_amount": Decimal("4.00")},
    make_order_line(order=4, age=20),
]


def collect_warehouse_rows(warehouse: BatchWarehouse) -> dict[str, list]:
    return {
        name: collect_sorted_rows(t.read().drop("updated_at"))
        for name, t in warehouse.tables.items()
    }


def list_partition_files(warehouse: BatchWarehouse, day) -> set[Path]:
    return set(Path(warehouse.root).glob(f"*/*/*={day}/*.parquet"))


@pytest.fixture
def warehouse(spark, tmp_path) -> BatchWarehouse:
    return BatchWarehouse(spark, str(tmp_path / "offline"))


@pytest.fixture
def load(spark):
    return make_dataframe(
        spark,
        [row | {"load_date": LOAD_DATE} for row in INCREMENTAL_LINES * 2],
        EVENT_LOAD,
    )


@pytest.fixture
def before_load(warehouse, inputs) -> BatchWarehouse:
    warehouse.sync(
        inputs(
            trade_order_events=[UNCHANGED_LINE, MOVED_LINE, CORRECTED_LINE],
            sku_info=[make_product()],
        )
    )
    warehouse.build_daily_layers()
    return warehouse


@pytest.fixture
def after_load(spark, inputs, tmp_path) -> dict[str, list]:
    """Return the expected rows per table, from a full rebuild of the post-load events."""
    rebuilt_warehouse = BatchWarehouse(spark, str(tmp_path / "rebuilt"))
    rebuilt_warehouse.rebuild(
        inputs(
            trade_order_events=[UNCHANGED_LINE, *INCREMENTAL_LINES],
            sku_info=[make_product()],
        ),
        ANCHOR,
    )
    return collect_warehouse_rows(rebuilt_warehouse)


def test_rebuild_writes_every_layer(warehouse, inputs):
    report_df = warehouse.rebuild(inputs(**golden.TABLES), ANCHOR)
    assert (
        collect_sorted_rows(report_df, *RANGE_METRICS.names) == golden.EXPECTED_REPORT
    )
    assert [len(rows) for rows in collect_warehouse_rows(warehouse).values()] == [
        10,
        10,
        10,
        4,
        9,
        7,
        4,
        4,
        3,
    ]
    assert sorted(path.name for path in Path(warehouse.root).iterdir()) == sorted(
        LAYERS
    )
    ((source_system, updated_at),) = set(
        collect_sorted_rows(report_df, "source_system", "updated_at")
    )
    assert source_system == "spark_offline"
    assert timedelta(0) <= business_now() - updated_at < timedelta(minutes=10)


def test_facts_are_unchanged_when_dimension_exceeds_broadcast_limit(
    warehouse, inputs, monkeypatch
):
    warehouse.sync(inputs(**golden.TABLES))
    warehouse.build_daily_layers()
    broadcast_join_rows = collect_sorted_rows(warehouse.order_detail.read())
    monkeypatch.setattr(batch_warehouse, "MAX_BROADCAST_SKUS", 9)
    warehouse.build_daily_layers()
    assert collect_sorted_rows(warehouse.order_detail.read()) == broadcast_join_rows
    assert {row[3:6] for row in broadcast_join_rows} == {("kettle", "kitchen", "acme")}


def test_rebuild_removes_data_from_previous_runs(warehouse, inputs):
    warehouse.rebuild(inputs(**golden.TABLES), days_ago(1))
    now = datetime(2026, 7, 2, 3)
    warehouse.rebuild(inputs(), ANCHOR, now)
    assert [len(rows) for rows in collect_warehouse_rows(warehouse).values()] == [
        0
    ] * 8 + [1]
    assert collect_sorted_rows(warehouse.report.read(), "dt", "updated_at") == [
        (ANCHOR, now)
    ]


def test_sync_preserves_text_and_is_idempotent(warehouse, inputs):
    source = inputs(sku_info=make_edge_case_tables(seed=1)["sku_info"])
    warehouse.sync(source)
    warehouse.sync(source)
    assert collect_sorted_rows(warehouse.skus.read()) == collect_sorted_rows(
        source.skus(), *SKU.names
    )


def test_catalog_tables_reflect_latest_rebuild(spark, warehouse, inputs):
    for lines in ([make_order_line(age=2)], golden.EVENTS):
        warehouse.rebuild(inputs(trade_order_events=lines), ANCHOR)
        warehouse.register(prefix="shop_")
    report_df = spark.table("shop_ads.ads_trade_stats_offline")
    assert (
        collect_sorted_rows(report_df, *RANGE_METRICS.names) == golden.EXPECTED_REPORT
    )
    assert spark.table("shop_dwd.dwd_trade_order_detail_inc").count() == 10


def test_load_matches_rebuild_and_rewrites_only_affected_partitions(
    before_load, load, after_load
):
    untouched_files = list_partition_files(before_load, UNCHANGED_LINE["dt"])
    for _ in range(2):
        nightly.apply_load(before_load, load, LOAD_DATE)
        assert collect_warehouse_rows(before_load) == after_load
    assert len(untouched_files) == 3
    assert list_partition_files(before_load, UNCHANGED_LINE["dt"]) == untouched_files


def test_load_shuffles_staged_lines_only_for_large_dimension_join(
    spark, before_load, load, after_load, monkeypatch
):
    original_write = DataFrameWriter.parquet
    shuffle_keys = {}

    def spy_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys[path] = set(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(batch_warehouse, "MAX_BROADCAST_SKUS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nightly.apply_load(before_load, load, LOAD_DATE)
    assert collect_warehouse_rows(before_load) == after_load
    assert (
        shuffle_keys[before_load.events.path]
        == shuffle_keys[before_load.refund_facts.path]
        == set()
    )
    assert shuffle_keys[before_load.order_detail.path] == {"sku_id"}


def test_day_groups_preserve_rows_and_limit_days_per_task(spark):
    lines_df = make_dataframe(
        spark,
        [make_order_line(age=n % 128) for n in range(4000)]
        + [make_order_line(dt=None)],
    )
    shuffled_df = apply_in_day_groups(
        lines_df, 129, lambda group_df: group_df.repartition(2)
    )
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(lines_df)
    task_days_df = shuffled_df.select(
        spark_partition_id().alias("task"), "dt"
    ).distinct()
    assert (
        max(count for _, count in task_days_df.groupBy("task").count().collect()) <= 48
    )


def test_load_that_fails_after_moving_events_can_be_retried(
    before_load, load, after_load, monkeypatch
):
    original_replace_partitions = Table.replace_partitions

    def fail_unless_raw_events(table, df):
        if table != before_load.events:
            raise OSError("disk full")
        return original_replace_partitions(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "replace_partitions", fail_unless_raw_events)
        nightly.apply_load(before_load, load, LOAD_DATE)
    with pytest.raises(ValueError, match="repeat it first"):
        nightly.apply_load(before_load, load, LOAD_DATE + timedelta(1))
    nightly.apply_load(before_load, load, LOAD_DATE)
    assert collect_warehouse_rows(before_load) == after_load


def test_later_load_finds_moved_event_without_listing_unrelated_partitions(
    spark, before_load, load, monkeypatch
):
    nightly.apply_load(before_load, load, LOAD_DATE)
    next_day = LOAD_DATE + timedelta(1)
    original_scan = Table._scan
    scanned_partitions = set()

    def spy_scan(table, folders):
        scanned_partitions.update(
            Path(folder).name for folder in folders if table == before_load.events
        )
        return original_scan(table, folders)

    next_load_df = make_dataframe(
        spark, [MOVED_LINE | {"dt": LOAD_DATE, "load_date": next_day}], EVENT_LOAD
    )
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_scan", spy_scan)
        nightly.apply_load(before_load, next_load_df, next_day)
    assert scanned_partitions == {f"dt={MOVED_LINE['dt']}", f"dt={ANCHOR}"}
    assert collect_sorted_rows(
        before_load.events.read().where("order_id = 2"), "dt"
    ) == [(LOAD_DATE,)]


def test_missing_extract_raises_and_can_be_applied_later(before_load, load):
    with pytest.raises(ValueError, match="has not arrived"):
        nightly.apply_load(before_load, load.limit(0), LOAD_DATE)
    nightly.apply_load(before_load, load, LOAD_DATE)
    assert before_load.events.read().count() == 1 + len(INCREMENTAL_LINES)


def test_out_of_order_load_is_rejected_until_next_full_refresh(
    before_load, load, inputs
):
    next_day = LOAD_DATE + timedelta(1)
    nightly.apply_load(
        before_load, load.withColumn("load_date", lit(next_day)), next_day
    )
    with pytest.raises(ValueError, match="later than"):
        nightly.apply_load(before_load, load, LOAD_DATE)
    before_load.sync(inputs())
    nightly.apply_load(before_load, load, LOAD_DATE)
    assert before_load.events.read().count() == len(INCREMENTAL_LINES)


def test_bucketing_preserves_totals_and_avoids_shuffle(inputs, tmp_path):
    source = inputs(**make_edge_case_tables(seed=1))
    results = []
    for num_buckets in (1, 5):
        totals_df = order_totals(
            *write_bucketed_facts(source, str(tmp_path), num_buckets)
        )
        results.append(collect_sorted_rows(totals_df))
        assert "Exchange hashpartitioning" not in get_physical_plan(totals_df)
    assert results[0] == results[1]
    assert len(list(tmp_path.glob("order_detail_*/*.orc"))) == 5


def test_backfills_are_idempotent(spark, tmp_path):
    events_df = make_dataframe(spark, golden.EVENTS)
    root = str(tmp_path)

    def run_backfills() -> list[list]:
        return [
            collect_sorted_rows(
                backfill.backfill_report(events_df, root, PERIOD.ranges)
            ),
            collect_sorted_rows(
                backfill.backfill_user_summary(events_df, root, PERIOD.longer)
            ),
            collect_sorted_rows(
                backfill.backfill_sketches(events_df, root), "dt", "order_total_amount"
            ),
        ]

    first_results = run_backfills()
    assert first_results[0][-3:] == golden.EXPECTED_REPORT
    assert run_backfills() == first_results
