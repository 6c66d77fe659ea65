"""Exact distinct counts for streams, where Spark does not support ``count_distinct``.

The state holds one small row per group and ID, distributed across all partitions. A micro-batch
emits *increments*: a 1 for each ID seen for the first time, and the batch's own sums. The sink adds
them to the stored metrics. Unlike ``dropDuplicates``, an aggregation combines duplicates before
the shuffle, so a hot buyer key produces one row per task. There is no watermark, because records
must be counted however late they arrive.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tradehouse.functions.money import subtotal
from tradehouse.functions.trade import distinct_count_keys
from tradehouse.operators.metrics import AMOUNT_SLOT, explode_ids


def _explode_ids_with_batch_time(df: DataFrame, id_cols: Iterable[Column]) -> DataFrame:
    """Apply ``explode_ids``, adding Spark's logged micro-batch timestamp as ``stamp``."""
    return explode_ids(
        df.withColumn("stamp", unix_micros(current_timestamp())), id_cols
    )


def _is_new_group() -> Column:
    """Flag whether a group updated by the current micro-batch is seen for the first time."""
    return (F.min("stamp") == F.max("stamp")).alias("is_new")


def track_increments(
    df: DataFrame,
    keys: Sequence[str],
    distinct: Mapping[str, Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return an update stream of each micro-batch's metric increments per group.

    Only IDs have state; ``sums`` and ``maxima`` use a stateless branch, so ``df`` is read twice.
    """
    indicators = [
        (col("slot") == slot).cast("long").alias(name)
        for slot, name in enumerate(distinct)
    ]
    new_ids = (
        _explode_ids_with_batch_time(df, distinct.values())
        .groupBy(*keys, "slot", "id")
        .agg(_is_new_group())
        .where("is_new")
        .select(*keys, *indicators)
    )
    metric_exprs = {**dict.fromkeys(distinct, lit(0)), **sums, **(maxima or {})}
    passthrough = df.select(
        *keys, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    return new_ids.unionByName(passthrough, allowMissingColumns=True)


def metric_increments(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``track_increments`` to the sales amount and the four distinct counts."""
    sums = {"order_total_amount": col("split_total_amount")}
    return track_increments(events, keys, distinct_count_keys(), sums)


def add_increments(
    stored: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return updated metrics for the groups in ``increments``. All but ``maxima`` are summed."""
    agg_exprs = [
        (F.max(name) if name in maxima else F.sum(name)).alias(name)
        for name in increments.columns
        if name not in keys
    ]
    return (
        increments.withColumn("touched", lit(True))
        .unionByName(stored.select(*increments.columns), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(bool_or("touched").alias("touched"), *agg_exprs)
        .where("touched")
        .drop("touched")
    )


def track_days(events: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return an update stream of each counted ID's active dates and of daily amounts.

    The state has one row per ID and date to detect new dates, and one row per ID with all of its
    dates, bounded by the number of calendar days. Pass each output batch to ``revised_days``.
    """
    dated_events = events.dropna(subset=date_col)
    is_all_days = isnull("day")
    id_dates = (
        _explode_ids_with_batch_time(dated_events, distinct_count_keys().values())
        .withColumn("day", explode(array(date_col, lit(None))))
        .groupBy(*keys, "slot", "id", "day")
        .agg(
            _is_new_group(), collect_set(when(is_all_days, col(date_col))).alias("days")
        )
        .where(col("is_new") | is_all_days)
    )
    amounts = dated_events.select(
        *keys,
        lit(AMOUNT_SLOT).alias("slot"),
        col(date_col).alias("day"),
        array(date_col).alias("days"),
        col("split_total_amount").alias("amount"),
    )
    return id_dates.unionByName(amounts, allowMissingColumns=True)


def revised_days(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sorted ``days`` before (``weight`` -1) and after (1) for each ID with a new date.

    ``AMOUNT_SLOT`` rows hold a single date and the batch's increment to its ``order_total_amount``.
    """
    amount_date = when(col("slot") == AMOUNT_SLOT, col("day"))
    updated = (
        batch_df.groupBy(*keys, "slot", "id", amount_date)
        .agg(
            collect_set("day").alias("added"),
            sort_array(F.max("days")).alias("after"),
            subtotal("amount").alias("order_total_amount"),
        )
        .where(size("added") > 0)
    )
    versions = array(
        struct(array_except("after", "added").alias("days"), lit(-1).alias("weight")),
        struct(col("after").alias("days"), lit(1).alias("weight")),
    )
    changes = updated.select(*keys, "slot", "order_total_amount", inline(versions))
    return changes.where(size("days") > 0)
