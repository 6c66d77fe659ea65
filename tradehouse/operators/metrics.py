"""The six trade metrics, computed directly from order lines.

They are GMV, orders, buyers, refunded orders, buyers with refunds and average order value.
A refund is a flag on a line; refunded lines still count towards GMV and the order count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, get, lit, posexplode, when

from tradehouse.functions.money import (
    average_amount,
    money_sum,
    coalesce_zero,
    subtotal,
)
from tradehouse.functions.trade import distinct_count_keys, is_refunded
from tradehouse.operators.ranges import (
    ReportPeriod,
    assign_ranges,
    filter_to_range,
    with_anchor,
)
from tradehouse.operators.ranking import number_rows
from tradehouse.schemas import DISTINCT_COUNTS, MONEY

# Audit list labels for the ids of each distinct count, in the same order as the counts.
ID_KINDS = ["order", "user", "refund_order", "refund_user"]
# Slot index for amount rows, following the four distinct-count slots used for ids.
AMOUNT_SLOT = len(DISTINCT_COUNTS)


def explode_ids(df: DataFrame, id_cols: Iterable[Column]) -> DataFrame:
    """Explode ``id_cols`` into one row per non-null ``id``, with its index as ``slot``."""
    exploded = df.select("*", posexplode(array(*id_cols)).alias("slot", "id"))
    return exploded.where(col("id").isNotNull())


def counts_by_slot(weight: Column) -> list[Column]:
    """Return one aggregate per distinct count, summing ``weight`` over the rows in its ``slot``."""
    return [
        F.sum(when(col("slot") == slot, weight)).alias(name)
        for slot, name in enumerate(DISTINCT_COUNTS.names)
    ]


def with_avg_order_amount(metrics: DataFrame) -> DataFrame:
    """Derive ``avg_order_amount`` from GMV and the order count."""
    average = average_amount("order_total_amount", "order_count")
    return metrics.withColumn("avg_order_amount", average)


def finalise_metrics(totals: DataFrame) -> DataFrame:
    """Convert summed partial aggregates to the six metrics, replacing null counts with 0."""
    counts = {name: coalesce_zero(name) for name in DISTINCT_COUNTS.names}
    amount = col("order_total_amount").cast(MONEY)
    return with_avg_order_amount(
        totals.withColumns({"order_total_amount": amount, **counts})
    )


def trade_metrics(order_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the six metrics per group, with exact distinct counts. Nulls are ignored.

    Lines are pre-aggregated by group and id, so neither low-cardinality groups nor a hot buyer
    overloads a task. Each line expands to two rows, versus five with four ``count_distinct`` calls.
    """
    per_id = (
        order_lines.select(
            "*", posexplode(array("order_id", "user_id")).alias("slot", "id")
        )
        .groupBy(*keys, "slot", "id")
        .agg(
            subtotal("split_total_amount").alias("amount"),
            bool_or(is_refunded()).alias("refunded"),
        )
    )
    is_order = col("slot") == 0
    has_refund = col("refunded")

    def count_ids(condition: Column) -> Column:
        return count(when(condition, col("id")))

    return with_avg_order_amount(
        per_id.groupBy(*keys).agg(
            money_sum(when(is_order, col("amount"))).alias("order_total_amount"),
            count_ids(is_order).alias("order_count"),
            count_ids(~is_order).alias("order_user_count"),
            count_ids(is_order & has_refund).alias("order_refund_count"),
            count_ids(~is_order & has_refund).alias("order_refund_user_count"),
        )
    )


def trade_stats_direct(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the metrics for each non-empty range. An order is counted once per range."""
    return with_anchor(
        trade_metrics(assign_ranges(events, period), ["recent_days"]), period
    )


def distinct_keys(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """List the ids in each distinct count of the widest range, numbered in ascending order."""
    ids = explode_ids(
        filter_to_range(events, period), distinct_count_keys().values()
    ).select("slot", "id")
    return number_rows(ids.distinct(), "slot", ["id"], "id_position").select(
        get(lit(ID_KINDS), "slot").alias("id_kind"),
        col("id").alias("id_value"),
        "id_position",
    )
