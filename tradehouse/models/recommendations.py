"""Recommend products that a buyer has not yet purchased and is likely to buy next."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tradehouse.analytics.baskets import Baskets
from tradehouse.operators.facts import with_sku_attributes
from tradehouse.operators.joins import join_skewed, join_salted
from tradehouse.operators.ranking import number_rows, top_n
from tradehouse.session import materialize

# The ``shelf`` column keys a SKU popularity ranking: one per category, plus this global one.
CATALOGUE = "catalogue"
# Weight of the global ranking, as an equivalent number of purchases in a category.
CATALOGUE_WEIGHT = 3.0
COPURCHASE_WEIGHT = 0.1
# SKUs per page of a popularity ranking; one page is enough for most buyers.
PAGE_SIZE = 32
# Approximate number of candidate rows each task generates or aggregates, to bound memory use.
EVIDENCE_PER_TASK = 1_000_000


def sku_recommendations(
    events: DataFrame,
    skus: DataFrame,
    cutoff: date,
    top: int = 10,
    copurchases_per_sku: int = 4,
) -> DataFrame:
    """Recommend ``top`` unpurchased SKUs to each buyer, using order lines up to ``cutoff``.

    The score sums three signals: popularity in each category the buyer has purchased from, overall
    popularity, and being among the ``copurchases_per_sku`` SKUs most often ordered with one of the
    buyer's purchases. Candidates are generated from purchase history, which avoids a cross join
    between buyers and the catalogue.
    """
    lines = with_sku_attributes(events.where(col("dt") <= cutoff), skus, "inner")
    purchases = materialize(
        lines.select("user_id", "sku_id", "category_name").distinct()
    )
    ranking_keys = array(lit(CATALOGUE), concat(lit("category "), "category_name"))
    keyed_purchases = purchases.select(
        "user_id", "sku_id", explode(ranking_keys).alias("shelf")
    )
    affinities = materialize(
        keyed_purchases.groupBy("user_id", "shelf").agg(count("*").alias("bought"))
    )
    # Each purchase adds its co-purchases, a candidate in both of its rankings and an exclusion row.
    max_rows = affinities.count() * top + purchases.count() * (copurchases_per_sku + 3)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallelism, math.ceil(max_rows / EVIDENCE_PER_TASK))

    copurchases = _copurchase_candidates(purchases, Baskets(lines), copurchases_per_sku)
    candidates = _get_popularity_candidates(
        affinities, _paginate_ranked_skus(keyed_purchases), top, tasks
    ).unionByName(copurchases)
    exclusions = purchases.select("user_id", "sku_id", lit(True).alias("is_owned"))
    scores = (
        candidates.unionByName(exclusions, allowMissingColumns=True)
        # Keys rarely repeat within a task, so map-side aggregation would only waste memory.
        .repartition(tasks, "user_id", "sku_id")
        .groupBy("user_id", "sku_id")
        .agg(
            # Integer sums are order-independent, which keeps tie-breaking deterministic.
            (F.sum(floor(col("score") * 1e9)) / 1e9).alias("score"),
            count("is_owned").alias("vetoes"),
        )
        .where("vetoes = 0")
    )
    ranked = top_n(
        scores, ["user_id"], [desc("score"), "sku_id"], top, "recommendation_rank"
    )
    return ranked.select("user_id", "recommendation_rank", "sku_id", "score")


def _get_popularity_candidates(
    affinities: DataFrame, pages: DataFrame, top: int, tasks: int
) -> DataFrame:
    """Return candidates covering the first ``top`` unpurchased SKUs in each of a buyer's rankings."""
    is_catalogue = col("shelf") == CATALOGUE
    max_rank = col("bought") + top
    required_pages = affinities.withColumn(
        "page", explode(sequence(lit(1), _page_of(max_rank)))
    )
    weight = when(is_catalogue, CATALOGUE_WEIGHT).otherwise(col("bought"))
    return (
        join_salted(required_pages, pages, "shelf", "page", by="user_id", tasks=tasks)
        .select("*", inline("skus"))
        .where(col("place") <= max_rank)
        .select("user_id", "sku_id", (weight * col("popularity")).alias("score"))
    )


def _page_of(rank: Column) -> Column:
    return ceil(rank / PAGE_SIZE)


def _paginate_ranked_skus(keyed_purchases: DataFrame) -> DataFrame:
    """Group the SKUs of each ``shelf`` into pages, with their rank (``place``) and purchase share."""
    buyer_counts = keyed_purchases.groupBy("shelf", "sku_id").agg(
        count("*").alias("buyers")
    )
    with_sort_key = buyer_counts.withColumn("rarity", -col("buyers"))
    ranked = number_rows(with_sort_key, "shelf", ["rarity", "sku_id"], "place")
    totals = ranked.groupBy("shelf").agg(F.sum("buyers").alias("purchases"))
    entry = struct(
        "sku_id", "place", (col("buyers") / col("purchases")).alias("popularity")
    )
    return (
        join_skewed(ranked, totals, "shelf")
        .groupBy("shelf", _page_of(col("place")).alias("page"))
        .agg(collect_list(entry).alias("skus"))
    )


def _copurchase_candidates(
    purchases: DataFrame, baskets: Baskets, copurchases_per_sku: int
) -> DataFrame:
    """Score each purchased SKU's top co-purchases, treating a single shared order as noise."""
    confidence = (col("shared_orders") - 1) / col("orders")
    copurchases = (
        baskets.top_partners(copurchases_per_sku)
        .where("shared_orders > 1")
        .join(baskets.sku_orders(), "sku_id")
    )
    return join_skewed(purchases, copurchases, "sku_id").select(
        "user_id",
        col("other_id").alias("sku_id"),
        (COPURCHASE_WEIGHT * confidence).alias("score"),
    )
