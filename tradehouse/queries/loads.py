"""Incremental daily loads, primary-key tables and SKU dimension history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import deliveries
from tradehouse.operators import sku_versions
from tradehouse.plans import loads, nightly
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.queries import PERIOD
from tradehouse.schemas import RANGE_METRICS
from tradehouse.session import make_scratch_folder
from tradehouse.sources.commits import day_commit
from tradehouse.sources.inputs import InputFolder
from tradehouse.streaming.warehouse import EventTables, store_by_arrival_day

COMPACT_BEFORE = date(2026, 6, 25)


def append_event_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily extract to the raw event table and return all loaded rows."""
    inputs = InputFolder(spark, data_dir)
    table = loads.delivered_events_table(spark, make_scratch_folder(spark, "loads"))
    loads.append_loads(table, inputs.events(), inputs.event_loads())
    return table.read().drop("commit_no")


def upsert_event_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily extract by ``event_id`` and return the last loaded row for each event."""
    inputs = InputFolder(spark, data_dir)
    table = loads.current_events_table(spark, make_scratch_folder(spark, "loads"))
    loads.upsert_loads(table, inputs.events(), inputs.event_loads())
    return table.read()


def changelog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily extract and return the stored before and after images for all loads."""
    inputs = InputFolder(spark, data_dir)
    table = loads.current_events_table(spark, make_scratch_folder(spark, "loads"))
    loads.upsert_loads(table, inputs.events(), inputs.event_loads(), with_feed=True)
    return loads.read_load_changelog(table)


def upsert_sku_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the SKU extracts and return the dimension with the latest version of each SKU."""
    inputs = InputFolder(spark, data_dir)
    table = loads.current_skus_table(spark, make_scratch_folder(spark, "loads"))
    loads.merge_versions(table, inputs.skus(), inputs.sku_loads())
    return table.read().drop("load_date")


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch layers, apply each daily extract incrementally and return all reports."""
    inputs = InputFolder(spark, data_dir)
    warehouse = BatchWarehouse(
        spark, make_scratch_folder(spark, "nightly"), PERIOD.ranges
    )
    warehouse.sync(inputs)
    warehouse.build_daily_layers()
    extracts = inputs.event_loads()
    for load_date in loads.load_dates(extracts):
        nightly.apply_load(warehouse, extracts, load_date)
    return warehouse.report.read().select(*RANGE_METRICS.names)


def compact_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic as one commit per day, compact older commits and return the snapshot."""
    table = EventTables(spark, make_scratch_folder(spark, "compaction")).raw
    store_by_arrival_day(table, InputFolder(spark, data_dir).topic().read())
    table.compact(before=day_commit(COMPACT_BEFORE))
    return table.read(before=day_commit(COMPACT_BEFORE)).drop("run_no")


def sku_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each SKU's name, category and brand."""
    inputs = InputFolder(spark, data_dir)
    root = make_scratch_folder(spark, "loads")
    return loads.write_sku_history(inputs.skus(), inputs.sku_loads(), root)


def order_detail_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its SKU attributes as of the order time."""
    inputs = InputFolder(spark, data_dir)
    versions = sku_versions.sku_versions(inputs.skus(), inputs.sku_loads())
    return sku_versions.order_detail_as_of(inputs.events(), versions)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each extract inserts, updates, redelivers or reverts to an older version."""
    inputs = InputFolder(spark, data_dir)
    return deliveries.load_change_summary(inputs.events(), inputs.event_loads())


def load_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deltas in order lines, refunds and GMV per extract and business date."""
    inputs = InputFolder(spark, data_dir)
    return deliveries.load_restatements(inputs.events(), inputs.event_loads())
