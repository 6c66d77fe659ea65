"""Sales analytics by SKU, brand and category. Names are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tradehouse.functions.money import money_sum, coalesce_zero, safe_ratio, subtotal
from tradehouse.functions.trade import distinct_count_keys, is_refunded
from tradehouse.operators.facts import with_sku_attributes
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.metrics import with_avg_order_amount
from tradehouse.operators.ranges import (
    ReportPeriod,
    assign_ranges,
    filter_to_range,
    unpivot_ranges,
)
from tradehouse.operators.ranking import top_n
from tradehouse.schemas import MONEY


def category_brand_trade_stats(
    events: DataFrame, skus: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Roll up the six trade metrics per range at each ``group_level``: brand, category and total.

    Distinct counts are computed per row, so they are not additive across levels. Unknown SKUs
    are grouped under null names.
    """

    def grouping_set(name: str, *group_cols: str) -> Column:
        dimensions = [
            (col(column) if column in group_cols else lit(None)).alias(column)
            for column in ("category_name", "brand_name")
        ]
        return struct(lit(name).alias("group_level"), *dimensions)

    grouping_sets = array(
        grouping_set("brand", "category_name", "brand_name"),
        grouping_set("category", "category_name"),
        grouping_set("total"),
    )
    age = datediff(lit(period.anchor), "dt")
    is_order = col("slot") == 0
    amount_cols = {f"amount_{days}d": days for days in period.ranges}
    dimensions = ["category_name", "brand_name"]

    def build_aggs(days: int) -> dict[str, Column]:
        def count_ids(condition: Column, age_col: str) -> Column:
            return F.count(when(condition & (col(age_col) < days), col("id")))

        return {
            "order_total_amount": money_sum(f"amount_{days}d"),
            "order_count": count_ids(is_order, "age"),
            "order_user_count": count_ids(~is_order, "age"),
            "order_refund_count": count_ids(is_order, "refund_age"),
            "order_refund_user_count": count_ids(~is_order, "refund_age"),
        }

    # Count an id in every range containing its latest line to avoid exploding lines per range.
    wide = (
        with_sku_attributes(filter_to_range(events, period), skus)
        .select("*", posexplode(array("order_id", "user_id")).alias("slot", "id"))
        .groupBy(*dimensions, "slot", "id")
        .agg(
            F.min(age).alias("age"),
            F.min(when(is_refunded(), age)).alias("refund_age"),
            *(
                subtotal(
                    when(is_order & (age < days), col("split_total_amount"))
                ).alias(name)
                for name, days in amount_cols.items()
            ),
        )
        .select(inline(grouping_sets), "slot", "id", "age", "refund_age", *amount_cols)
        .groupBy("group_level", *dimensions, "slot", "id")
        .agg(
            *(F.min(name).alias(name) for name in ("age", "refund_age")),
            *(subtotal(name).alias(name) for name in amount_cols),
        )
        .groupBy("group_level", *dimensions)
        .agg(
            F.min("age").alias("youngest"),
            *(
                agg.alias(f"{name}_{n}d")
                for n in period.ranges
                for name, agg in build_aggs(n).items()
            ),
        )
    )
    keys = ["group_level", *dimensions]
    metrics = unpivot_ranges(wide, [*build_aggs(1)], period.ranges, ["youngest", *keys])
    non_empty = metrics.where("youngest < recent_days")
    return with_avg_order_amount(non_empty.select("recent_days", *keys, *build_aggs(1)))


def top_skus_by_category(
    events: DataFrame, skus: DataFrame, period: ReportPeriod, top: int = 10
) -> DataFrame:
    """Return each category's top sellers over the widest range; ties go to the lower ``sku_id``.

    Ranking needs only sums, so distinct orders and buyers are counted only for the top SKUs.
    """
    lines = filter_to_range(events, period)
    sales = lines.groupBy("sku_id").agg(
        money_sum("split_total_amount").alias("order_total_amount"),
        F.sum("sku_num").alias("unit_count"),
    )
    ordering = [desc("order_total_amount"), "sku_id"]
    enriched_sales = with_sku_attributes(sales, skus, "inner")
    top_skus = top_n(
        enriched_sales, ["category_name"], ordering, top, "sales_rank"
    ).select(
        "category_name",
        "sales_rank",
        "sku_id",
        "sku_name",
        "order_total_amount",
        "unit_count",
    )
    count_keys = distinct_count_keys()
    counts = [
        count_distinct(count_keys[name]).alias(name)
        for name in ("order_count", "order_user_count", "order_refund_count")
    ]
    return (
        join_skewed(lines, top_skus, "sku_id").groupBy(*top_skus.columns).agg(*counts)
    )


def discount_stats(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate promotion and coupon amounts and order counts per day and category."""

    def count_discounted_orders(discount_col: str) -> Column:
        return count_distinct(when(col(discount_col) > 0, col("order_id")))

    total_discount = col("activity_amount") + col("coupon_amount")
    return (
        with_sku_attributes(events, skus)
        .groupBy("dt", "category_name")
        .agg(
            money_sum("split_original_amount").alias("original_amount"),
            money_sum("split_activity_amount").alias("activity_amount"),
            money_sum("split_coupon_amount").alias("coupon_amount"),
            money_sum("split_total_amount").alias("order_total_amount"),
            count_discounted_orders("split_activity_amount").alias("activity_orders"),
            count_discounted_orders("split_coupon_amount").alias("coupon_orders"),
        )
        .withColumn("discount_rate", safe_ratio(total_discount, col("original_amount")))
    )


def brand_repurchase_rate(
    events: DataFrame, skus: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compute the fraction of each brand's buyers who ordered it at least twice, per range."""
    buyers = (
        assign_ranges(with_sku_attributes(events, skus, "inner"), period)
        .groupBy("recent_days", "brand_name", "user_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("bought_again"))
    )
    return (
        buyers.groupBy("recent_days", "brand_name")
        .agg(
            F.count("*").alias("order_user_count"),
            count_if("bought_again").alias("repeat_user_count"),
        )
        .withColumn(
            "repurchase_rate",
            safe_ratio(col("repeat_user_count"), col("order_user_count")),
        )
    )


def daily_amount_anomalies(
    events: DataFrame, skus: DataFrame, history_days: int = 28, threshold: int = 5
) -> DataFrame:
    """Detect outliers in daily category sales relative to the preceding ``history_days`` days.

    An outlier is more than ``threshold`` median absolute deviations (MAD) from the median, which
    is robust to earlier outliers. Days without data count as 0 so missing loads are detected.
    """
    amount = col("order_total_amount")
    median = col("median_amount")
    mad = col("median_deviation")
    lookback = (
        Window.partitionBy("category_name").orderBy("dt").rowsBetween(-history_days, -1)
    )
    abs_deviations = transform("history", lambda x: F.abs(x - median))
    return (
        _daily_category_amounts(events, skus)
        .withColumn("history", collect_list(amount).over(lookback))
        .where(size("history") == history_days)
        .withColumn("median_amount", _median(col("history"), history_days))
        .withColumn("median_deviation", _median(abs_deviations, history_days))
        .where((mad > 0) & (F.abs(amount - median) > threshold * mad))
        .withColumn("direction", when(amount > median, "high").otherwise("low"))
        .drop("history")
    )


def _daily_category_amounts(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Return daily totals for each category with sales, zero-filled over the events' date range."""
    daily_sales = (
        with_sku_attributes(events, skus, "inner")
        .groupBy("category_name", "dt")
        .agg(subtotal("split_total_amount").alias("amount"))
    )
    date_spine = events.agg(sequence(F.min("dt"), F.max("dt"))).scalar()
    # Safe to collect: each category has at most one entry per calendar day.
    amounts_by_date = map_from_entries(collect_list(struct("dt", "amount")))
    return (
        daily_sales.groupBy("category_name")
        .agg(amounts_by_date.alias("amounts"))
        .withColumn("days", date_spine)
        .withColumn("dt", explode("days"))
        .select(
            "category_name",
            "dt",
            coalesce_zero(col("amounts")[col("dt")])
            .cast(MONEY)
            .alias("order_total_amount"),
        )
    )


def _median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    middle_sum = get(sorted_values, (count - 1) // 2) + get(sorted_values, count // 2)
    return (middle_sum / 2).cast("decimal(20,4)")
