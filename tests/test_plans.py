"""Tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import (
    ANCHOR,
    PERIOD,
    get_physical_plan,
    capture_stdout,
    session_settings,
)
from tradehouse.operators.joins import join_skewed
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.plans.publishing import publish_events
from tradehouse.queries.catalog import all_queries
from tradehouse.sources import tables
from tradehouse.streaming.warehouse import RealtimeWarehouse

# Queries that materialize no intermediate tables, so the final plan shows all their joins.
SINGLE_PLAN_QUERIES = """
    trade_stats_direct trade_stats_layered user_range_totals export_insert_batches
    order_detail_as_of load_change_summary load_restatements decode_event_files
    validate_event_files check_required_fields check_event_rules check_unique_key
    check_expected_metrics check_split_orders check_unknown_skus reconcile_daily
    reconcile_user_days reconcile_events reconcile_gap_causes reconcile_order_gap_causes
    latest_lines_per_user user_lifetime_totals new_buyer_stats buyer_retention_cohorts
    category_brand_trade_stats top_skus_by_category discount_stats daily_amount_anomalies
    brand_repurchase_rate order_amount_quantiles arrival_delay_profile
""".split()


@pytest.fixture
def plan_of(spark, data_root):
    def get_query_plan(name: str, mode: str = "simple") -> str:
        return get_physical_plan(
            all_queries()[name](spark, str(data_root / "sf0.001")), mode
        )

    return get_query_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, plan_of, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall("Python|Pandas|Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize("name", ["trade_stats_direct", "user_range_totals"])
def test_scan_pushes_down_date_range_and_prunes_columns(plan_of, name):
    plan = plan_of(name, "formatted")
    assert "GreaterThanOrEqual(dt,2026-06-02), LessThanOrEqual(dt,2026-07-01)" in plan
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "order_id",
        "user_id",
        "dt",
        "split_total_amount",
        "is_refund",
    ]


@pytest.mark.parametrize("name", ["reconcile_events", "reconcile_gap_causes"])
def test_reconciliation_pushes_down_date_and_event_id_filters(plan_of, name):
    scans = re.findall(r"trade_order_events.parquet]\n(.*)", plan_of(name, "formatted"))
    assert (
        "GreaterThanOrEqual(dt,2026-06-02), LessThanOrEqual(dt,2026-07-01)" in scans[0]
    )
    assert all("GreaterThanOrEqual(event_id," in scan for scan in scans[1:])


def test_layered_view_scans_events_once_and_skips_skus(plan_of):
    assert plan_of("trade_stats_layered").count("FileScan") == 1


def test_publishing_avoids_global_sort(inputs):
    source, plans = inputs(**golden.TABLES), []
    topic = SimpleNamespace(
        replace=lambda records: plans.append(get_physical_plan(records))
    )
    publish_events(source.file_lines(), source.delivery_notes(), topic)
    assert "rangepartitioning" not in plans[0]


@pytest.mark.parametrize("name", ["check_required_fields", "reconcile_user_days"])
def test_filters_do_not_duplicate_json_parsing(plan_of, name):
    assert plan_of(name).count("columnNameOfCorruptRecord") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    _, _, pre_shuffle_plan = plan_of("latest_lines_per_user").partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_skewed_partition_is_split_when_joined_to_own_aggregate(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    totals_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined_df) -> bool:
        result_df = (
            joined_df.groupBy("key")
            .agg(F.max("id"), F.max("count").alias("n"))
            .where("n > 1")
        )
        assert result_df.collect() == [(0, 89_997, 30_000)]
        return "skew=true" in get_physical_plan(result_df)

    with session_settings(spark, skew_join_conf):
        assert uses_skew_join(join_skewed(skewed_df, totals_df, "key"))
        assert not uses_skew_join(skewed_df.join(totals_df, "key"))


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    small_files_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12k",
    }
    with session_settings(spark, small_files_conf):
        bucketed_df = tables.write_bucketed(
            skewed_df, str(tmp_path), "hot_facts", "key", 64, hot_keys=True
        )
    assert (
        bucketed_df.where("key = 0").select("_metadata.file_path").distinct().count()
        > 5
    )
    counts_df = bucketed_df.groupBy("key").count()
    assert "Exchange hashpartitioning" in get_physical_plan(counts_df)
    assert counts_df.where("count > 1").collect() == [(0, 20_000)]


def test_streaming_warehouse_reads_each_record_once(spark, inputs, tmp_path):
    warehouse = RealtimeWarehouse(spark, str(tmp_path), PERIOD)
    stream_df = inputs(**golden.TABLES).topic().stream()
    query = warehouse.start(stream_df, f"{tmp_path}/checkpoint", interval=None)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert "rocksdbGetCount" in state_operator.customMetrics
    assert "ReusedExchange" in capture_stdout(query.explain)


def test_read_days_prunes_other_date_partitions(spark, inputs, tmp_path):
    warehouse = BatchWarehouse(spark, str(tmp_path))
    warehouse.sync(inputs(**golden.TABLES))
    assert len(warehouse.events.read().inputFiles()) == 4
    assert len(warehouse.events.read_days([ANCHOR]).inputFiles()) == 1
