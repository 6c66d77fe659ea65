"""The report layer (ADS), aggregated from the per-user summaries.

The summaries count orders per user and day, so an order that spans days or users is counted more
than once here. ``metrics.trade_stats_direct`` counts it once, and ``quality.check_split_orders``
lists the orders that cause the discrepancy.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradehouse.functions.money import money_sum, coalesce_zero
from tradehouse.operators.metrics import with_avg_order_amount
from tradehouse.operators.ranges import (
    ReportPeriod,
    filter_to_range,
    unpivot_ranges,
    with_anchor,
)
from tradehouse.operators.summaries import USER_MEASURES, user_days
from tradehouse.schemas import ORDER_MEASURES, REFUND_MEASURES


def _count_buyers_with(count_col: str) -> Column:
    """Count users with ``count_col`` > 0. Uses a sum so empty input gives null, like the amount."""
    return F.sum((col(count_col) > 0).cast("long"))


def _range_totals(
    daily: DataFrame,
    trailing: DataFrame,
    period: ReportPeriod,
    measures: list[str],
    agg_exprs: list[Column],
) -> DataFrame:
    """Aggregate the 1-day range from the daily summary and longer ranges from the trailing one.

    The 1-day range always produces a row. Longer ranges produce rows only if a user was active.
    """

    def unpivot_at_anchor(summary: DataFrame, ranges: tuple[int, ...]) -> DataFrame:
        return unpivot_ranges(
            filter_to_range(summary, period, days=1, day="k1"), measures, ranges
        )

    range_dfs = []
    if 1 in period.ranges:
        totals_1d = unpivot_at_anchor(daily, (1,)).agg(*agg_exprs)
        range_dfs.append(
            totals_1d.select(lit(1).cast("long").alias("recent_days"), "*")
        )
    if period.longer:
        range_dfs.append(
            unpivot_at_anchor(trailing, period.longer)
            .groupBy("recent_days")
            .agg(*agg_exprs)
        )
    return reduce(DataFrame.unionByName, range_dfs)


def range_order_totals(
    daily: DataFrame, trailing: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the order amount, order count and number of ordering users per range."""
    agg_exprs = [
        money_sum("order_total_amount").alias("order_total_amount"),
        F.sum("order_count").alias("order_count"),
        _count_buyers_with("order_count").alias("order_user_count"),
    ]
    return _range_totals(daily, trailing, period, ORDER_MEASURES.names, agg_exprs)


def range_refund_totals(
    daily: DataFrame, trailing: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the number of refunded orders and users with refunds per range."""
    agg_exprs = [
        F.sum("order_refund_count").alias("order_refund_count"),
        _count_buyers_with("order_refund_count").alias("order_refund_user_count"),
    ]
    return _range_totals(daily, trailing, period, REFUND_MEASURES.names, agg_exprs)


def join_refund_totals(
    orders: DataFrame, refunds: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the six metrics for each range in ``orders``, filling missing refund counts with 0."""
    refund_counts = {
        name: coalesce_zero(name) for name in refunds.columns if name != "recent_days"
    }
    joined = orders.join(refunds, "recent_days", "left").withColumns(refund_counts)
    return with_anchor(with_avg_order_amount(joined), period)


def layered_report(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the same report as the four summaries, in a single scan of the period's events."""

    def sum_over_range(measure: str, days: int) -> Column:
        total = F.sum(when(period.covers(col("k1"), days), col(f"{measure}_1d")))
        # An inactive user has zeros in the trailing summary but no row in the daily summary.
        return (total if days == 1 else coalesce_zero(total)).alias(
            f"{measure}_{days}d"
        )

    def build_metric_exprs(days: int) -> dict[str, Column]:
        return {
            "order_total_amount": money_sum(f"order_total_amount_{days}d"),
            "order_count": F.sum(f"order_count_{days}d"),
            "order_user_count": _count_buyers_with(f"order_count_{days}d"),
            "order_refund_count": coalesce_zero(F.sum(f"order_refund_count_{days}d")),
            "order_refund_user_count": coalesce_zero(
                _count_buyers_with(f"order_refund_count_{days}d")
            ),
        }

    ranges = period.ranges
    wide_metrics = (
        user_days(filter_to_range(events, period))
        .groupBy("user_id")
        .agg(
            *(
                sum_over_range(measure, days)
                for days in ranges
                for measure in USER_MEASURES.names
            )
        )
        .agg(
            *(
                expr.alias(f"{name}_{days}d")
                for days in ranges
                for name, expr in build_metric_exprs(days).items()
            )
        )
    )
    metrics = unpivot_ranges(wide_metrics, list(build_metric_exprs(1)), ranges)
    reported_metrics = metrics.where("recent_days = 1 OR order_count IS NOT NULL")
    return with_anchor(with_avg_order_amount(reported_metrics), period)
