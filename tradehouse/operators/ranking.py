"""Rank and number rows without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from tradehouse.session import materialize


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most
    ``n`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def latest_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by descending ``order_by``, adding ``recency_rank``."""
    return top_n(df, keys, [desc(name) for name in order_by], n, "recency_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest."""
    return latest_n(df, keys, order_by, 1).drop("recency_rank")


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group consecutively from 1. ``key`` must not contain nulls.

    A global sort splits large groups across partitions. A row's number is its position within
    its group and partition plus the group's row count in earlier partitions, so the only window
    runs over one row per group and partition.
    """
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(key).orderBy("_slice"))
    offsets = (
        sorted_df.groupBy(key, "_slice")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .select(key, "_slice", (cumulative_count - col("_last_place")).alias("_shift"))
    )
    return sorted_df.join(offsets, [key, "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
