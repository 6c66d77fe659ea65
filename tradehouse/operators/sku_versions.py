"""SCD Type 2 history of the SKU dimension, and point-in-time joins of order lines to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct

from tradehouse.operators.joins import mask_partitioning
from tradehouse.operators.ranking import latest_per_key
from tradehouse.schemas import SKU_ATTRIBUTES


def sku_versions(skus: DataFrame, loads: DataFrame) -> DataFrame:
    """Deduplicate by SKU and ``updated_at``, preferring the latest load, then the base table.

    Each load contains one version of a SKU, so a SKU has at most one version per load date. This
    bounds the window partitions and the join below, however often a row is redelivered.
    """
    all_versions = skus.unionByName(loads, allowMissingColumns=True)
    return latest_per_key(all_versions, ["sku_id", "updated_at"], ["load_date"]).drop(
        "load_date"
    )


def _with_valid_to(versions: DataFrame) -> DataFrame:
    sku_window = Window.partitionBy("sku_id").orderBy("updated_at")
    return versions.withColumn("valid_to", lead("updated_at").over(sku_window))


def sku_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of SKU name, category and brand; ``valid_to`` is exclusive."""
    attributes = struct(*SKU_ATTRIBUTES.names)
    previous = lag(attributes).over(Window.partitionBy("sku_id").orderBy("updated_at"))
    changes = versions.withColumn("changed", ~attributes.eqNullSafe(previous)).where(
        "changed"
    )
    return _with_valid_to(changes).select(
        "sku_id",
        col("updated_at").alias("valid_from"),
        "valid_to",
        *SKU_ATTRIBUTES.names,
        col("valid_to").isNull().alias("is_current"),
    )


def order_detail_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order line to the SKU version valid at its ``event_time``; nulls if unmatched."""
    sku_intervals = mask_partitioning(
        _with_valid_to(versions), "sku_id"
    ).withColumnsRenamed({"sku_id": "version_sku_id", "updated_at": "sku_updated_at"})
    event_time = col("event_time")
    join_condition = (
        (col("sku_id") == col("version_sku_id"))
        & (event_time >= col("sku_updated_at"))
        & (col("valid_to").isNull() | (event_time < col("valid_to")))
    )
    event_cols = [
        "event_id",
        "order_id",
        "sku_id",
        "event_time",
        "dt",
        "split_total_amount",
    ]
    return events.join(sku_intervals, join_condition, "left").select(
        *event_cols, *SKU_ATTRIBUTES.names, "sku_updated_at"
    )
