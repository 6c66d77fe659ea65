"""The summary layer (DWS): daily and multi-day order and refund aggregates per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from tradehouse.functions.money import money_sum, coalesce_zero, subtotal
from tradehouse.functions.trade import is_refunded
from tradehouse.operators.columns import conform_to_schema
from tradehouse.operators.ranges import ReportPeriod, filter_to_range, unpivot_ranges
from tradehouse.schemas import ORDER_MEASURES, REFUND_MEASURES, schema, trailing_schema

USER_MEASURES = schema(ORDER_MEASURES, REFUND_MEASURES)


def daily_amounts() -> dict[str, Column]:
    """Map each daily amount column to its source expression. Only discounts treat null as 0."""
    return {
        "order_original_amount_1d": col("split_original_amount"),
        "activity_reduce_amount_1d": coalesce_zero("split_activity_amount"),
        "coupon_reduce_amount_1d": coalesce_zero("split_coupon_amount"),
        "order_total_amount_1d": col("split_total_amount"),
    }


def user_orders_1d(detail: DataFrame) -> DataFrame:
    """Aggregate distinct orders, units, discounts and amounts per user and business date."""
    return detail.groupBy("user_id", "k1").agg(
        count_distinct("order_id").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *(money_sum(amount).alias(name) for name, amount in daily_amounts().items()),
    )


def user_refunds_1d(refunds: DataFrame) -> DataFrame:
    """Count distinct refunded orders per user and business date."""
    return refunds.groupBy("user_id", "k1").agg(
        count_distinct("order_id").alias("order_refund_count_1d")
    )


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate orders, paid amount and refunded orders per user and date in a single scan."""
    orders = events.groupBy("user_id", col("dt").alias("k1"), "order_id").agg(
        subtotal("split_total_amount").alias("amount"),
        bool_or(is_refunded()).alias("refunded"),
    )
    return orders.groupBy("user_id", "k1").agg(
        count("order_id").alias("order_count_1d"),
        money_sum("amount").alias("order_total_amount_1d"),
        count(when(col("refunded"), col("order_id"))).alias("order_refund_count_1d"),
    )


def _trailing_sums(
    daily: DataFrame,
    measures: StructType,
    period: ReportPeriod,
    ranges: tuple[int, ...],
) -> DataFrame:
    """Sum daily ``measures`` over ``ranges`` for each user active in the longest range."""
    agg_exprs = [
        coalesce_zero(
            F.sum(when(period.covers(col("k1"), days), col(f"{name}_1d")))
        ).alias(f"{name}_{days}d")
        for days in ranges
        for name in measures.names
    ]
    totals = (
        filter_to_range(daily, period, day="k1")
        .groupBy("user_id")
        .agg(lit(period.anchor).alias("anchor"), *agg_exprs)
    )
    return conform_to_schema(
        totals, trailing_schema(measures, ranges), {"anchor": "k1"}
    )


def user_orders_nd(daily: DataFrame, period: ReportPeriod) -> DataFrame:
    """Sum each user's orders and amount over the multi-day ranges; ``k1`` is the anchor date.

    Daily counts are summed, so an order that spans two days is counted twice.
    """
    return _trailing_sums(daily, ORDER_MEASURES, period, period.longer)


def user_refunds_nd(daily: DataFrame, period: ReportPeriod) -> DataFrame:
    """Sum refunded orders over the multi-day ranges per user with refunds; ``k1`` is the anchor."""
    return _trailing_sums(daily, REFUND_MEASURES, period, period.longer)


def user_range_totals(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the layered report's measures per user and range, with 0 where a user is inactive."""
    wide_totals = _trailing_sums(
        user_days(events), USER_MEASURES, period, period.ranges
    )
    measures = ["order_total_amount", "order_count", "order_refund_count"]
    return unpivot_ranges(wide_totals, measures, period.ranges, keep=["user_id"])
