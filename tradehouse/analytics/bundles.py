"""Level-wise (Apriori) frequent itemset mining over order baskets."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    count,
    explode,
    size,
    sort_array,
)

from tradehouse.analytics.baskets import Baskets, join_sku_columns_to_pairs
from tradehouse.operators.joins import join_skewed
from tradehouse.session import materialize


def frequent_sku_sets(
    baskets: Baskets, one_in: int = 10_000, at_least: int = 5
) -> DataFrame:
    """Return itemsets of 2+ SKUs with minimum support 1/``one_in`` and minimum count ``at_least``.

    Baskets are never expanded into subsets, only matched against candidates built from frequent
    itemsets, so the cost of a large order is bounded by the candidate count. Items are ordered
    by ascending frequency to minimise the candidates that start with a popular SKU.
    """
    min_support = max(at_least, -(-baskets.count // one_in))
    baskets = baskets.of_skus_in(min_support)
    pairs = materialize(_find_frequent_pairs(baskets, min_support))
    paired_skus = pairs.select(
        explode(array("sku_id", "other_id")).alias("sku_id")
    ).distinct()
    members = materialize(
        join_skewed(baskets.members.where("size > 2"), paired_skus, "sku_id")
    )

    # A level holds the frequent itemsets of one size, each as a ``prefix`` and a last ``sku_id``.
    level = pairs.select(
        array("sku_id").alias("prefix"),
        col("other_id").alias("sku_id"),
        col("shared_orders").alias("order_count"),
    )
    matches = _find_supporting_orders(
        level, members.select("order_id", array("sku_id").alias("prefix")), members
    )
    levels = [level]
    while not (candidates := materialize(_generate_candidates(level, pairs))).isEmpty():
        prefix_orders = matches.select("order_id", _full_itemset().alias("prefix"))
        matches = materialize(
            _find_supporting_orders(candidates, prefix_orders, members)
        )
        counts = matches.groupBy("prefix", "sku_id").agg(
            count("*").alias("order_count")
        )
        level = counts.where(col("order_count") >= min_support)
        levels.append(level)

    skus = sort_array(_full_itemset())
    return reduce(DataFrame.unionByName, levels).select(
        array_join(skus.cast("array<string>"), ",").alias("sku_ids"),
        size(skus).alias("set_size"),
        "order_count",
    )


def _full_itemset() -> Column:
    return array_append("prefix", col("sku_id"))


def _find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each frequent pair once, with the less frequent SKU as ``sku_id``."""
    return (
        join_sku_columns_to_pairs(
            baskets.pairs_sharing(min_support), baskets.sku_orders()
        )
        .where(array("orders", "sku_id") < array("other_orders", "other_id"))
        .select("sku_id", "other_id", "shared_orders")
    )


def _generate_candidates(level: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset with SKUs that are frequent with both its last SKU and its prefix."""
    siblings = level.select("prefix", col("sku_id").alias("other_id"))
    return (
        level.join(pairs, "sku_id")
        .join(siblings, ["prefix", "other_id"], "left_semi")
        .select(_full_itemset().alias("prefix"), col("other_id").alias("sku_id"))
    )


def _find_supporting_orders(
    itemsets: DataFrame, prefix_orders: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the orders containing each itemset, given the orders containing its prefix."""
    return (
        prefix_orders.join(itemsets, "prefix")
        .join(members, ["order_id", "sku_id"], "left_semi")
        .select("order_id", "prefix", "sku_id")
    )
