"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tradehouse.llm.batches import Batches
from tradehouse.session import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage with shuffle file cleanup enabled.

    Later steps read only the stored table, so a job needs disk for one step's shuffles at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> str:
    """Build a DDL schema from the ``passthrough_cols`` of ``df``, followed by ``extra_ddl``."""
    dtypes = dict(df.dtypes)
    return ", ".join(
        [*(f"`{name}` {dtypes[name]}" for name in passthrough_cols), extra_ddl]
    )


def sample_by_hash(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows with the smallest 64-bit ``row_hash``.

    A plain top-k would send ``limit`` rows from every partition to a single task, so a hash
    threshold first filters the input down to about twice ``limit`` rows.
    """
    fraction = min(2 * limit / max(df.count(), 1), 1)
    return (
        df.where(row_hash <= (2 * fraction - 1) * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def with_running_total(
    df: DataFrame, sort_keys: Sequence[Column | str], value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col``, the cumulative sum of non-null integer ``value_col`` in ``sort_keys`` order.

    Rows are range-partitioned by the sort, and each partition is summed independently. The window
    and the broadcast operate on only one row per partition.
    """

    def append_cumsum(batches: Batches) -> Batches:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                total_col, pa.array(running_total + values.cumsum())
            )
            running_total += values.sum()

    partitioned = store(
        df.orderBy(*sort_keys)
        .mapInArrow(
            append_cumsum, build_output_schema(df, df.columns, f"`{total_col}` long")
        )
        .withColumn("_slice", spark_partition_id())
    )
    preceding_sum = F.sum("_sum").over(Window.orderBy("_slice")) - col("_sum")
    partition_offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(value_col).alias("_sum"))
        .select("_slice", preceding_sum.alias("_shift"))
    )
    return partitioned.join(broadcast(partition_offsets), "_slice").select(
        *df.columns, (col(total_col) + col("_shift")).alias(total_col)
    )
