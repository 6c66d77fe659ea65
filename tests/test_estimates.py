"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import make_edge_case_tables
from tests.support import (
    PERIOD,
    append_batches,
    make_dataframe,
    make_order_line,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)
from tradehouse.analytics.estimates import (
    find_heavy_hitters,
    order_amount_quantiles,
    sketch_metrics,
)
from tradehouse.queries import analyses, equivalent_sql, streams
from tradehouse.schemas import DISTINCT_COUNTS
from tradehouse.sources.topic import FolderTopic
from tradehouse.streaming.aggregates import EstimatedReport


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_inputs(
        tmp_path,
        **(make_edge_case_tables(seed=8) if request.param == "awkward" else {}),
    )


def assert_estimates_close(estimated_df, exact_query: str, folder: str) -> None:
    def index_by_key(table) -> dict:
        return {(row["dt"], row["recent_days"]): row for row in table.to_pylist()}

    estimates = index_by_key(estimated_df.toArrow())
    exact = index_by_key(run_sql(equivalent_sql(exact_query), folder))
    assert estimates.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimates[key]["order_total_amount"] == expected["order_total_amount"]
        for metric in DISTINCT_COUNTS.names:
            tolerance = max(0.05 * expected[metric], 2) if expected[metric] else 0
            assert abs(estimates[key][metric] - expected[metric]) <= tolerance


def test_daily_sketch_rollup_is_within_tolerance(spark, folder):
    assert_estimates_close(
        analyses.approx_trade_stats_rollup(spark, folder),
        "trade_stats_backfill",
        folder,
    )


def test_streaming_estimates_are_within_tolerance(spark, folder):
    assert_estimates_close(
        streams.stream_approx_trade_stats(spark, folder), "trade_stats_realtime", folder
    )


def test_streaming_estimates_resume_from_checkpoint(spark, tmp_path):
    tables = make_edge_case_tables(seed=9)
    topic = FolderTopic(spark, str(tmp_path))
    for start in (0, 1):
        append_batches(topic, tables["trade_order_topic"][start::2])
        job = EstimatedReport(spark, str(tmp_path), PERIOD)
        job.drain(topic.stream(), f"{tmp_path}/checkpoint")
    assert_estimates_close(
        job.read(), "trade_stats_realtime", write_inputs(tmp_path / "inputs", **tables)
    )


def test_sketch_size_is_bounded(spark):
    order_lines = spark.range(2_000_000).selectExpr(
        "id AS order_id",
        "id AS user_id",
        "1 AS is_refund",
        "1.00 AS split_total_amount",
    )
    assert len(sketch_metrics(order_lines, []).first().order_count) < 20_000


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    order_totals = defaultdict(Counter)
    for line in pq.read_table(f"{folder}/trade_order_events.parquet").to_pylist():
        for days in PERIOD.ranges:
            if 0 <= (PERIOD.anchor - line["dt"]).days < days:
                order_totals[days][line["order_id"]] += line["split_total_amount"]
    amounts = {days: sorted(totals.values()) for days, totals in order_totals.items()}
    quantiles = sorted(analyses.order_amount_quantiles(spark, folder).collect())
    assert [row[:2] for row in quantiles] == [
        (days, percentile)
        for days in sorted(amounts)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for days, percentile, order_count, amount in quantiles:
        min_rank = bisect_left(amounts[days], amount) + 1
        max_rank = bisect_right(amounts[days], amount)
        tolerance = order_count / 1000 + 1
        assert order_count == len(amounts[days])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitter_at_threshold_is_detected_among_unique_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS key"
    df = spark.range(200_000, numPartitions=13).selectExpr(key_expr, "id")
    assert collect_sorted_rows(find_heavy_hitters(df, ["key", "id"])) == [
        ("key", -1, 2000, 200_000)
    ]


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    quantiles = order_amount_quantiles(
        make_dataframe(spark, [make_order_line(total="80000000000000.01")]), PERIOD
    )
    assert set(collect_sorted_rows(quantiles, "order_amount")) == {
        ("80000000000000.01",)
    }
