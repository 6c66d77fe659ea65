"""Tables loaded incrementally from daily extracts, with one commit per load."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tradehouse.operators.sku_versions import sku_history, sku_versions
from tradehouse.schemas import DAY, EVENT, EVENT_LOAD, SKU_LOAD, schema
from tradehouse.sources.commits import (
    INITIAL_COMMIT,
    AppendTable,
    KeyedTable,
    day_commit,
)
from tradehouse.sources.tables import Table

LOADS_PER_SNAPSHOT = 7


def load_dates(loads: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order."""
    return sorted(
        row.load_date for row in loads.select("load_date").distinct().collect()
    )


def _with_null_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", lit(None).cast(DAY))


def _write_each_load(
    loads: DataFrame, write_fn: Callable[[int, DataFrame], None]
) -> None:
    for load_date in load_dates(loads):
        write_fn(day_commit(load_date), loads.where(col("load_date") == load_date))


def delivered_events_table(spark: SparkSession, root: str) -> AppendTable:
    """Return the append-only table of all order lines, including duplicates and old versions."""
    return AppendTable(
        spark, f"{root}/ods/delivered_events", schema(EVENT, load_date=DAY)
    )


def current_events_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of the last loaded row per event, regardless of ``updated_at``."""
    return KeyedTable(spark, f"{root}/ods/current_events", EVENT_LOAD, ["event_id"])


def current_skus_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of the latest version per SKU, regardless of the order loads are merged."""
    return KeyedTable(
        spark,
        f"{root}/dim/current_skus",
        SKU_LOAD,
        ["sku_id"],
        ["updated_at", "load_date"],
    )


def append_loads(table: AppendTable, initial: DataFrame, loads: DataFrame) -> None:
    """Initialize the table from ``initial`` and append each load, skipping committed loads."""
    table.append(INITIAL_COMMIT, _with_null_load_date(initial))
    _write_each_load(loads, table.append)


def upsert_loads(
    table: KeyedTable, initial: DataFrame, loads: DataFrame, with_feed: bool = False
) -> None:
    """Initialize the table from ``initial`` and upsert each load, skipping committed loads."""
    table.start_from(_with_null_load_date(initial))
    _write_each_load(loads, table.upsert_with_feed if with_feed else table.upsert)
    table.fold_recent(LOADS_PER_SNAPSHOT)


def merge_versions(table: KeyedTable, initial: DataFrame, loads: DataFrame) -> None:
    """Upsert all loads in one commit. The table's version columns must determine precedence."""
    table.start_from(_with_null_load_date(initial))
    table.upsert(table.last_commit() + 1, loads)
    table.fold_recent(LOADS_PER_SNAPSHOT)


def read_load_changelog(table: KeyedTable, load_date: date | None = None) -> DataFrame:
    """Read the change feed's before and after images for one load, or all loads by default."""
    changelog = table.feed.read(None if load_date is None else [day_commit(load_date)])
    load_date_col = to_date(col("commit_no").cast("string"), "yyyyMMdd")
    return changelog.select(load_date_col.alias("load_date"), "row_kind", *EVENT.names)


def write_sku_history(skus: DataFrame, loads: DataFrame, root: str) -> DataFrame:
    """Overwrite the SKU dimension history and return the stored table."""
    history = sku_history(sku_versions(skus, loads))
    table = Table(skus.sparkSession, f"{root}/dim/sku_history", history.schema)
    return table.replace(history).read()
