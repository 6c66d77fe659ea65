"""Rolling-window metrics computed for all anchor dates at once.

Exploding each order line to every anchor and range that contains it would multiply the row count
by the sum of the range lengths. These operators pre-aggregate before exploding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tradehouse.functions.money import subtotal
from tradehouse.functions.trade import distinct_count_keys
from tradehouse.operators.columns import conform_to_schema
from tradehouse.operators.metrics import (
    AMOUNT_SLOT,
    counts_by_slot,
    explode_ids,
    finalise_metrics,
)
from tradehouse.operators.ranges import DEFAULT_RANGES, explode_ranges
from tradehouse.operators.summaries import USER_MEASURES, user_days
from tradehouse.schemas import DISTINCT_COUNTS, trailing_schema


def explode_anchors(
    daily: DataFrame, ranges: Sequence[int], gap_days: Column | None = None
) -> DataFrame:
    """Explode each row to every range and anchor covering its date; ``dt`` becomes the anchor.

    If ``gap_days`` is given, skip anchors whose range also covers the date that many days earlier.
    """
    range_days = col("recent_days").cast("int")
    start_offset = (
        lit(0) if gap_days is None else greatest(lit(0), range_days - gap_days)
    )
    anchors = sequence(date_add("dt", start_offset), date_add("dt", range_days - 1))
    return daily.select("*", explode_ranges(ranges)).withColumn("dt", explode(anchors))


def drop_future_anchors(df: DataFrame) -> DataFrame:
    """Drop anchors after the last date with data. Expects one row per anchor and range."""
    last_anchor = F.max("dt").over(Window.partitionBy("recent_days"))
    is_within_history = datediff(last_anchor, "dt") >= col("recent_days") - 1
    return (
        df.withColumn("is_known", is_within_history).where("is_known").drop("is_known")
    )


def rolling_partial_aggregates(
    dates_by_id: DataFrame, ranges: Sequence[int]
) -> DataFrame:
    """Return partial aggregates that sum to the amount and distinct counts per anchor and range.

    ``dates_by_id`` has one row per counted ID, with its ``slot``, a sorted array of the ``days``
    on which it occurs, and a ``weight`` (-1 for a retraction). ``AMOUNT_SLOT`` rows contain one
    day's ``order_total_amount`` instead.

    An ID is counted at its first occurrence in a range, which depends only on that date and the
    gap since its previous occurrence. IDs are therefore aggregated by date and gap, and only that
    small result is exploded across the anchors.
    """
    gap_days = datediff("dt", get("days", col("place") - 1))
    amount = F.sum("order_total_amount").alias("order_total_amount")
    totals_by_gap = (
        dates_by_id.select("*", posexplode("days").alias("place", "dt"))
        .groupBy("dt", least(gap_days, lit(max(ranges))).alias("gap"))
        .agg(amount, *counts_by_slot(col("weight")))
    )
    return explode_anchors(totals_by_gap, ranges, col("gap")).drop("gap")


def trade_stats_backfill(
    events: DataFrame, ranges: Sequence[int] = DEFAULT_RANGES
) -> DataFrame:
    """Compute exact metrics for each non-empty range at every anchor up to the last event date."""
    amount = when(col("slot") == AMOUNT_SLOT, col("split_total_amount"))
    dates_by_id = (
        explode_ids(events, [*distinct_count_keys().values(), unix_date("dt")])
        .groupBy("slot", "id")
        .agg(
            # The array size is bounded by the number of dates, regardless of rows per ID.
            sort_array(collect_set("dt")).alias("days"),
            lit(1).alias("weight"),
            subtotal(amount).alias("order_total_amount"),
        )
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ["order_total_amount", *DISTINCT_COUNTS.names]
    ]
    totals = (
        rolling_partial_aggregates(dates_by_id, ranges)
        .groupBy("dt", "recent_days")
        .agg(*agg_exprs)
    )
    return finalise_metrics(drop_future_anchors(totals))


def user_nd_backfill(events: DataFrame, ranges: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute trailing orders, amount and refunds per user and anchor, up to the last event date.

    A user's metrics change only when an active day enters or leaves a range. They are computed as
    running sums of those deltas and forward-filled between changes. Each window partition has at
    most a few rows per date, regardless of how many order lines the user has.
    """
    target_schema = trailing_schema(USER_MEASURES, tuple(ranges))
    metric_specs = [
        (f"{name}_{days}d", name, days)
        for days in ranges
        for name in USER_MEASURES.names
    ]

    def build_delta(offset_days: int) -> Column:
        """Add a day's measures at offset 0, or subtract them from the range that they leave."""
        delta_cols = [
            (col(f"{name}_1d") * {0: 1, days: -1}.get(offset_days, 0)).alias(metric)
            for metric, name, days in metric_specs
        ]
        return struct(date_add("k1", offset_days).alias("day"), *delta_cols)

    deltas = user_days(events).select(
        "user_id",
        inline(array(*(build_delta(offset_days) for offset_days in (0, *ranges)))),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_date = least(date_sub(lead("day").over(user_window), 1), col("last_day"))
    intervals = deltas.withColumn("last_day", events.agg(F.max("dt")).scalar()).select(
        "user_id",
        "day",
        end_date.alias("until"),
        *(
            F.sum(metric).over(cumulative_window).alias(metric)
            for metric, _, _ in metric_specs
        ),
    )
    active_intervals = intervals.where(
        (col(f"order_count_{max(ranges)}d") > 0) & (col("day") <= col("until"))
    )
    return conform_to_schema(
        active_intervals.withColumn("k1", explode(sequence("day", "until"))),
        target_schema,
    )
