"""Helpers for writing tables with different schemas from one streaming query and checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from tradehouse.operators.records import decode_events


def decode_for_branches(records: DataFrame) -> DataFrame:
    """Apply ``decode_events`` once for a query that uses the events in multiple branches.

    A stream cannot be cached, so each branch would read and parse every record again. Spark does
    reuse a shuffle that is identical across branches, and packing the row into one struct keeps
    the optimizer from pruning different columns in each.
    """
    packed = decode_events(records).select(struct("*").alias("event"))
    return packed.repartition("event").select(inline(array("event")))


def multiplex_streams(**branches: DataFrame) -> DataFrame:
    """Union streams with different schemas, wrapping each in its own struct column."""
    combined, *remaining = (
        df.select(struct("*").alias(name)) for name, df in branches.items()
    )
    for branch in remaining:
        combined = combined.unionByName(branch, allowMissingColumns=True)
    return combined


def select_branch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the rows of branch ``name`` from the output of ``multiplex_streams``."""
    return batch_df.where(col(name).isNotNull()).select(f"{name}.*")
