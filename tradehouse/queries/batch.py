"""Queries that build the batch warehouse and its layers."""

from pyspark.sql import DataFrame, SparkSession

from tradehouse.operators import export, facts, metrics, summaries
from tradehouse.plans import batch_warehouse, bucketed
from tradehouse.plans.backfill import backfill_report, backfill_user_summary
from tradehouse.plans.batch_warehouse import BatchWarehouse, layer_views
from tradehouse.queries import PERIOD
from tradehouse.schemas import EVENT, SKU
from tradehouse.session import make_scratch_folder
from tradehouse.sources.inputs import InputFolder


def _new_warehouse(spark: SparkSession) -> BatchWarehouse:
    return BatchWarehouse(spark, make_scratch_folder(spark, "offline"), PERIOD.ranges)


def _daily_orders(inputs: InputFolder) -> DataFrame:
    # The summary needs no SKU attributes, so skip the detail table's dimension join.
    return summaries.user_orders_1d(inputs.events().withColumnRenamed("dt", "k1"))


def _daily_refunds(inputs: InputFolder) -> DataFrame:
    return summaries.user_refunds_1d(facts.refund_facts(inputs.events()))


def source_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both source tables into the warehouse and return the stored raw events."""
    warehouse = _new_warehouse(spark)
    warehouse.sync(InputFolder(spark, data_dir))
    return warehouse.events.read()


def trade_stats_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every batch layer and return the stored report of six trade metrics per date range."""
    return _new_warehouse(spark).rebuild(InputFolder(spark, data_dir), PERIOD.anchor)


def trade_stats_layered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch report metrics from its view, in one pass and without writing tables."""
    report = layer_views(InputFolder(spark, data_dir), PERIOD)[batch_warehouse.REPORT]
    return report.drop("source_system", "updated_at")


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all order lines, enriched with SKU name, category and brand."""
    inputs = InputFolder(spark, data_dir)
    df = facts.order_detail(inputs.events(), inputs.skus())
    return _new_warehouse(spark).order_detail.replace(df).read()


def refund_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per refunded order line."""
    df = facts.refund_facts(InputFolder(spark, data_dir).events())
    return _new_warehouse(spark).refund_facts.replace(df).read()


def user_orders_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return order count, units, discounts and paid amount per buyer and day."""
    df = _daily_orders(InputFolder(spark, data_dir))
    return _new_warehouse(spark).user_orders_1d.replace(df).read()


def user_orders_nd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each buyer's order count and paid amount over the last 7 and 30 days."""
    df = summaries.user_orders_nd(_daily_orders(InputFolder(spark, data_dir)), PERIOD)
    return _new_warehouse(spark).user_orders_nd.replace_day(PERIOD.anchor, df).read()


def user_refunds_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the refunded order count per buyer and day."""
    df = _daily_refunds(InputFolder(spark, data_dir))
    return _new_warehouse(spark).user_refunds_1d.replace(df).read()


def user_refunds_nd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each buyer's refunded order count over the last 7 and 30 days."""
    df = summaries.user_refunds_nd(_daily_refunds(InputFolder(spark, data_dir)), PERIOD)
    return _new_warehouse(spark).user_refunds_nd.replace_day(PERIOD.anchor, df).read()


def user_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per buyer and date range, and register them and the layers as SQL views."""
    return layer_views(InputFolder(spark, data_dir), PERIOD)[
        batch_warehouse.USER_RANGE_TOTALS
    ]


def trade_stats_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics directly from order lines, counting distinct orders per range."""
    return metrics.trade_stats_direct(InputFolder(spark, data_dir).events(), PERIOD)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-numbered order and buyer IDs in the 30-day distinct counts, for auditing."""
    return metrics.distinct_keys(InputFolder(spark, data_dir).events(), PERIOD)


def write_bucketed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables as ORC, bucketed by order, and return the totals per order."""
    folder = make_scratch_folder(spark, "bucketed")
    return facts.order_totals(
        *bucketed.write_bucketed_facts(InputFolder(spark, data_dir), folder)
    )


def export_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both source tables as batched INSERT statements for the raw and dimension tables."""
    inputs = InputFolder(spark, data_dir)
    events = inputs.events().select(*EVENT.names)
    skus = inputs.skus().select(*SKU.names)
    return export.export_insert_batches(
        events, batch_warehouse.EVENTS, "event_id"
    ).union(export.export_insert_batches(skus, batch_warehouse.SKUS, "sku_id"))


def trade_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the exact 1, 7 and 30-day metrics for every historical date."""
    events = InputFolder(spark, data_dir).events()
    return backfill_report(
        events, make_scratch_folder(spark, "backfill"), PERIOD.ranges
    )


def user_nd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each buyer's trailing 7 and 30-day metrics for every historical date."""
    events = InputFolder(spark, data_dir).events()
    return backfill_user_summary(
        events, make_scratch_folder(spark, "backfill"), PERIOD.longer
    )
