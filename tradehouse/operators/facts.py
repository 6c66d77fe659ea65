"""Detail layer (DWD) fact tables: order lines enriched with SKU attributes, and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tradehouse.functions.money import money_sum, coalesce_zero
from tradehouse.functions.trade import is_refunded
from tradehouse.operators.columns import conform_to_schema
from tradehouse.operators.joins import join_skewed
from tradehouse.schemas import ORDER_DETAIL, REFUND_FACT, SKU


def with_sku_attributes(df: DataFrame, skus: DataFrame, how: str = "left") -> DataFrame:
    """Add each row's SKU name, category and brand. By default, unknown SKUs get nulls.

    The dimension grows with the business, so there is no broadcast hint. Spark broadcasts it
    while it is below the broadcast threshold; above that it shuffles, and skew join optimization
    splits the partitions of hot SKUs.
    """
    return join_skewed(df, skus.select(*SKU.names), "sku_id", how=how)


def order_detail(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Return every order line with its SKU attributes and its business date as ``k1``."""
    return conform_to_schema(
        with_sku_attributes(events, skus), ORDER_DETAIL, {"dt": "k1"}
    )


def refunded_lines(events: DataFrame) -> DataFrame:
    """Filter to refunded lines, keeping all columns and adding a ``refund_count`` of 1."""
    return events.where(is_refunded()).withColumn("refund_count", lit(1).cast("long"))


def refund_facts(events: DataFrame) -> DataFrame:
    """Return one row per refunded line, using its business date rather than the refund date."""
    return conform_to_schema(refunded_lines(events), REFUND_FACT, {"dt": "k1"})


def order_totals(order_lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate line count, units, amount, refunded lines and first and last dates per order.

    No shuffle is needed if both fact tables are bucketed identically on ``order_id``.
    """
    totals = order_lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("sku_num").alias("unit_count"),
        money_sum("split_total_amount").alias("order_total_amount"),
        F.min("k1").alias("first_dt"),
        F.max("k1").alias("last_dt"),
    )
    refund_counts = refunds.groupBy("order_id").agg(count("*").alias("refunded_lines"))
    return totals.join(refund_counts, "order_id", "left").select(
        "order_id",
        "line_count",
        "unit_count",
        "order_total_amount",
        coalesce_zero("refunded_lines").alias("refunded_lines"),
        "first_dt",
        "last_dt",
    )
