"""Buyer, product and market basket analytics."""

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import (
    baskets,
    bundles,
    buyers,
    centrality,
    estimates,
    products,
)
from tradehouse.plans.backfill import backfill_sketches
from tradehouse.queries import PERIOD
from tradehouse.session import make_scratch_folder
from tradehouse.sources.inputs import InputFolder


def latest_lines_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest order lines for each buyer."""
    return buyers.latest_lines_per_user(InputFolder(spark, data_dir).events())


def user_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first and last order, total spend and refunds as of the anchor date."""
    return buyers.user_lifetime_totals(
        InputFolder(spark, data_dir).events(), PERIOD.anchor
    )


def new_buyer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily buyer counts, order counts and GMV for new, returning and reactivated buyers."""
    return buyers.new_buyer_stats(InputFolder(spark, data_dir).events())


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for buyer cohorts defined by week of first purchase."""
    return buyers.buyer_retention_cohorts(InputFolder(spark, data_dir).events())


def linked_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of buyer accounts linked by shared orders."""
    return buyers.linked_buyer_groups(InputFolder(spark, data_dir).events())


def category_brand_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six trade metrics by category and brand, with exact subtotals and grand totals."""
    inputs = InputFolder(spark, data_dir)
    return products.category_brand_trade_stats(inputs.events(), inputs.skus(), PERIOD)


def top_skus_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per category over the last 30 days."""
    inputs = InputFolder(spark, data_dir)
    return products.top_skus_by_category(inputs.events(), inputs.skus(), PERIOD)


def discount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion and coupon costs per day and category."""
    inputs = InputFolder(spark, data_dir)
    return products.discount_stats(inputs.events(), inputs.skus())


def daily_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a category's GMV is an outlier relative to its recent baseline."""
    inputs = InputFolder(spark, data_dir)
    return products.daily_amount_anomalies(inputs.events(), inputs.skus())


def brand_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each brand's buyers who ordered it more than once in a date range."""
    inputs = InputFolder(spark, data_dir)
    return products.brand_repurchase_rate(inputs.events(), inputs.skus(), PERIOD)


def sku_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased SKUs for each SKU."""
    return baskets.sku_companions(
        baskets.Baskets(InputFolder(spark, data_dir).events())
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent SKU itemsets, as candidates for product bundles."""
    return bundles.frequent_sku_sets(
        baskets.Baskets(InputFolder(spark, data_dir).events())
    )


def sku_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's PageRank in the co-purchase graph."""
    return centrality.sku_copurchase_rank(
        baskets.Baskets(InputFolder(spark, data_dir).events())
    )


def approx_trade_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate metrics for every anchor date and range."""
    events = InputFolder(spark, data_dir).events()
    daily_sketches = backfill_sketches(events, make_scratch_folder(spark, "sketches"))
    return estimates.rollup_sketches(daily_sketches, PERIOD.ranges)


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and other percentiles of order value per date range."""
    return estimates.order_amount_quantiles(
        InputFolder(spark, data_dir).events(), PERIOD
    )


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: buyers, SKUs and orders accounting for at least 1% of all order lines."""
    return estimates.find_heavy_hitters(InputFolder(spark, data_dir).events())
