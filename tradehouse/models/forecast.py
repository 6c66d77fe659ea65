"""Forecast next week's daily orders per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    explode,
    floor,
    lag,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    weekday,
)

from tradehouse.functions.money import coalesce_zero, safe_ratio
from tradehouse.operators.facts import with_sku_attributes
from tradehouse.session import materialize

DAYS_PER_WEEK = 7
# Half-lives, in weeks, of the exponential decay weights applied to the full training history.
LEVEL_HALF_LIFE = 2
TREND_HALF_LIFE = 6


def category_order_forecast(
    events: DataFrame, skus: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast each category's daily distinct orders for the seven days after ``cutoff``.

    Individual categories are noisy but share weekly seasonality and trend, so the forecast is
    top-down: predict the total, then allocate it by each category's recent share.
    ``actual_orders`` is the ground truth, for evaluation only.
    """
    daily_orders = materialize(
        with_sku_attributes(
            events.where(col("dt") <= cutoff + timedelta(DAYS_PER_WEEK)), skus, "inner"
        )
        .groupBy("category_name", "dt")
        .agg(count_distinct("order_id").alias("orders"))
    )
    train_df = daily_orders.where(col("dt") <= cutoff)
    recent_orders = F.sum(
        col("orders").cast("double") * _decay_weight(cutoff, TREND_HALF_LIFE)
    )
    weekday_totals = _forecast_weekday_totals(train_df, cutoff)
    category_orders = train_df.groupBy("category_name").agg(
        recent_orders.alias("recent_orders")
    )
    dates = sequence(lit(cutoff + timedelta(1)), lit(cutoff + timedelta(DAYS_PER_WEEK)))
    total_forecast = col("totals")[weekday("dt")]
    return (
        category_orders.select(
            "category_name",
            safe_ratio(
                col("recent_orders"), train_df.agg(recent_orders).scalar()
            ).alias("share"),
            weekday_totals.scalar().alias("totals"),
        )
        .withColumn("dt", explode(dates))
        .join(daily_orders, ["category_name", "dt"], "left")
        .select(
            "category_name",
            "dt",
            coalesce_zero(col("share") * total_forecast).alias("forecast_orders"),
            coalesce_zero("orders").alias("actual_orders"),
        )
    )


def _weeks_ago(cutoff: date) -> Column:
    return floor(datediff(lit(cutoff), "dt") / DAYS_PER_WEEK) + 1


def _decay_weight(cutoff: date, half_life: int) -> Column:
    """Return a day's decay weight as a positive integer, since ``percentile`` needs integers."""
    return floor(1e6 * F.pow(0.5, _weeks_ago(cutoff) / half_life)) + 1


def _forecast_weekday_totals(history: DataFrame, cutoff: date) -> DataFrame:
    """Return a single row with a map from weekday to forecast orders across all categories.

    Each forecast is the weighted median of that weekday's totals, trend-adjusted to the coming
    week. Growth is the weighted median week-over-week ratio. Both medians favour recent weeks and
    are robust to outliers such as promotion days.
    """
    date_spine = history.agg(sequence(F.min("dt"), lit(cutoff)).alias("days")).select(
        explode("days").alias("dt"), lit(0).alias("orders")
    )
    prev_week_orders = lag("orders").over(
        Window.partitionBy(weekday("dt")).orderBy("dt")
    )
    daily_totals = (
        history.select("dt", "orders")
        .union(date_spine)
        .groupBy("dt")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("change", (col("orders") + 1) / (prev_week_orders + 1))
    )
    median_growth = percentile("change", 0.5, _decay_weight(cutoff, TREND_HALF_LIFE))
    growth = coalesce(daily_totals.agg(median_growth).scalar(), lit(1.0))
    return (
        daily_totals.withColumn(
            "grown", col("orders") * F.pow(growth, _weeks_ago(cutoff))
        )
        .groupBy(weekday("dt").alias("weekday"))
        .agg(
            percentile("grown", 0.5, _decay_weight(cutoff, LEVEL_HALF_LIFE)).alias(
                "orders"
            )
        )
        .agg(map_from_entries(collect_list(struct("weekday", "orders"))))
    )
