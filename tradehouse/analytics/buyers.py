"""Buyer analytics: purchase history, retention and linked accounts.

Order lines are pre-aggregated to one row per buyer and day or week. This bounds each buyer's
window partition by the date range, even when the data is heavily skewed towards one account.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lag,
    lit,
    weekday,
    when,
)

from tradehouse.functions.money import (
    money_sum,
    money_sum_or_zero,
    safe_ratio,
    subtotal,
)
from tradehouse.functions.trade import is_refunded
from tradehouse.operators.graph import connected_components
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.ranking import latest_n
from tradehouse.operators.summaries import user_days
from tradehouse.session import materialize


def latest_lines_per_user(events: DataFrame, num_lines: int = 3) -> DataFrame:
    """Return each buyer's latest order lines, breaking ties by highest ``event_id``."""
    output_cols = ["event_id", "order_id", "sku_id", "event_time", "split_total_amount"]
    latest_lines = latest_n(events, ["user_id"], ["event_time", "event_id"], num_lines)
    return latest_lines.select("user_id", "recency_rank", *output_cols)


def user_lifetime_totals(events: DataFrame, anchor: date) -> DataFrame:
    """Aggregate each buyer's history through ``anchor``, counting multi-day orders once."""
    amount = col("split_total_amount")
    return (
        events.where(col("dt") <= anchor)
        .groupBy("user_id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            datediff(lit(anchor), F.max("dt")).alias("days_since_last"),
            count_distinct("dt").alias("active_days"),
            count_distinct("order_id").alias("order_count"),
            count_distinct(when(is_refunded(), col("order_id"))).alias(
                "order_refund_count"
            ),
            money_sum(amount).alias("order_total_amount"),
            money_sum_or_zero(when(is_refunded(), amount)).alias("refunded_amount"),
        )
    )


def new_buyer_stats(events: DataFrame, lapse_days: int = 30) -> DataFrame:
    """Return daily metrics by ``buyer_type``: new, won back after ``lapse_days``, or regular."""
    previous_day = lag("k1").over(Window.partitionBy("user_id").orderBy("k1"))
    buyer_type = (
        when(previous_day.isNull(), "new")
        .when(datediff("k1", previous_day) > lapse_days, "won_back")
        .otherwise("regular")
    )
    return (
        user_days(events)
        .withColumn("buyer_type", buyer_type)
        .groupBy(col("k1").alias("dt"), "buyer_type")
        .agg(
            count("*").alias("order_user_count"),
            F.sum("order_count_1d").alias("order_count"),
            money_sum("order_total_amount_1d").alias("order_total_amount"),
        )
    )


def buyer_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and sales for buyer cohorts defined by first purchase week."""
    week_start = date_sub("dt", weekday("dt"))
    user_weeks = (
        events.groupBy("user_id", week_start.alias("week"))
        .agg(subtotal("split_total_amount").alias("amount"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_weeks = user_weeks.groupBy(
        "cohort_week", weeks_since.alias("weeks_since")
    ).agg(
        count("*").alias("active_users"),
        money_sum("amount").alias("order_total_amount"),
    )
    # Every member is active in week 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_weeks.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "order_total_amount",
        safe_ratio(col("active_users"), cohort_size).alias("retention_rate"),
    )


def linked_buyer_groups(events: DataFrame) -> DataFrame:
    """Find connected components of accounts that share orders, keyed by minimum ``user_id``.

    Linking each buyer to the order's minimum ``user_id`` gives the same components as linking
    all pairs, with only one edge per buyer.
    """
    shared_orders = (
        events.groupBy("order_id")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where(col("first_user") < col("last_user"))
    )
    shared_lines = join_skewed(events, shared_orders, "order_id")
    edges = materialize(
        shared_lines.select("order_id", "first_user", "user_id").distinct()
    )
    groups = connected_components(edges.select("user_id", "first_user")).toDF(
        "user_id", "group_id"
    )
    attributed_orders = edges.groupBy("user_id").agg(
        count_if(col("user_id") == col("first_user")).alias("orders")
    )
    totals = (
        groups.join(attributed_orders, "user_id")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("orders").alias("shared_orders"))
    )
    return join_skewed(groups, totals, "group_id").select(
        "user_id", "group_id", "group_size", "shared_orders"
    )
