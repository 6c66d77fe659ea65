"""Sketch-based aggregations: approximate distinct counts, percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from tradehouse.functions.money import money_sum
from tradehouse.functions.trade import distinct_count_keys
from tradehouse.operators.ranges import DEFAULT_RANGES, ReportPeriod, assign_ranges
from tradehouse.operators.rolling import explode_anchors, drop_future_anchors
from tradehouse.schemas import DAY, DISTINCT_COUNTS, MONEY, schema

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

ESTIMATES_SCHEMA = schema(schema(order_total_amount=MONEY), DISTINCT_COUNTS)
DAILY_SKETCHES_SCHEMA = schema(
    dt=DAY,
    order_total_amount=MONEY,
    **dict.fromkeys(DISTINCT_COUNTS.names, BinaryType()),
)


def sketch_metrics(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group into exact sales and one HyperLogLog sketch per distinct count."""
    sketches = [
        hll_sketch_agg(ids, SKETCH_BITS).alias(name)
        for name, ids in distinct_count_keys().items()
    ]
    amount = money_sum("split_total_amount").alias("order_total_amount")
    return lines.groupBy(*keys).agg(amount, *sketches)


def with_estimates(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its estimated distinct count."""
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in DISTINCT_COUNTS.names}
    )


def rollup_sketches(
    daily: DataFrame, ranges: Sequence[int] = DEFAULT_RANGES
) -> DataFrame:
    """Merge daily sketches into estimates per anchor and range, without scanning order lines."""
    merged = [hll_union_agg(name).alias(name) for name in DISTINCT_COUNTS.names]
    amount = money_sum("order_total_amount").alias("order_total_amount")
    anchored = (
        explode_anchors(daily, ranges).groupBy("dt", "recent_days").agg(amount, *merged)
    )
    return drop_future_anchors(with_estimates(anchored))


def order_amount_quantiles(
    events: DataFrame,
    period: ReportPeriod,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return percentiles per range as actual order amounts, with rank error <= 1/``accuracy``."""
    orders = (
        assign_ranges(events, period)
        .groupBy("recent_days", "order_id")
        .agg(money_sum("split_total_amount").alias("amount"))
    )
    amount = col("amount").cast("double")
    quantiles = percentile_approx(amount, [pct / 100 for pct in percentiles], accuracy)
    estimates = (
        orders.groupBy("recent_days")
        .agg(map_from_arrays(lit(list(percentiles)), quantiles).alias("levels"))
        .agg(map_from_entries(collect_list(struct("recent_days", "levels"))))
    )
    # The sketch's doubles lose cent precision on large amounts, so use the nearest order amount.
    nearest_amount = min_by("amount", F.abs(amount - col("estimate")))
    range_estimates = estimates.scalar()[col("recent_days")]
    return (
        orders.withColumn("levels", range_estimates)
        .select(
            "recent_days",
            "amount",
            explode("levels").alias("percent_level", "estimate"),
        )
        .groupBy("recent_days", "percent_level")
        .agg(count("*").alias("order_count"), nearest_amount.alias("order_amount"))
    )


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = ("user_id", "sku_id", "order_id"),
    inverse_support: int = 100,
) -> DataFrame:
    """Return values that occur in at least 1/``inverse_support`` of rows, with exact counts.

    The first pass finds candidates using a few hundred counters per column, with no false
    negatives. The second counts those candidates. Neither pass shuffles a row per distinct key.
    """
    candidates = lines.freqItems(
        list(columns), support=1 / (2 * inverse_support)
    ).first()
    keys = [
        struct(
            lit(name).alias("key_column"),
            when(col(name).isin(values), col(name)).alias("key_value"),
        )
        for name, values in zip(columns, candidates, strict=True)
    ]
    counts = (
        lines.select(inline(array(*keys)))
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("estimated_lines"))
    )
    total = F.sum("estimated_lines").over(Window.partitionBy("key_column"))
    return counts.withColumn("total_lines", total).where(
        isnotnull("key_value")
        & (col("estimated_lines") * inverse_support >= col("total_lines"))
    )
