"""SKU centrality in the co-purchase graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct

from tradehouse.analytics.baskets import Baskets
from tradehouse.operators.joins import join_skewed
from tradehouse.session import cached, materialize

# Nodes above this degree are salted to spread their edges across tasks.
EDGES_PER_PART = 100_000
ITERATIONS_PER_CHECKPOINT = 4


def sku_copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for SKUs that share an order with another. Scores sum to 1.

    Edge weight is the number of shared orders. To avoid enumerating pairs, each basket acts as a
    pool node that sums its members' contributions, and each member receives that sum minus its
    own contribution. Edges are partitioned once, so each iteration shuffles only the scores.
    """
    members = baskets.members.where("size > 1")
    weights = members.groupBy("sku_id").agg(
        F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
    )
    nodes = materialize(baskets.partner_counts().join(weights, "sku_id"))
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("sku_id", _salt_count("baskets"), lit(uniform_score))
    scores = scores.toDF("node", "parts", "score")

    links = materialize(_build_pool_links(members, nodes))
    sku_cols = ("sku_id", "baskets")
    pool_cols = ("pool", "size")
    with (
        cached(_build_edges(links, sku_cols, pool_cols, col("portion"))) as sku_to_pool,
        cached(_build_edges(links, pool_cols, sku_cols, lit(1.0))) as pool_to_sku,
    ):
        for iteration in range(1, iterations + 1):
            contributions = _propagate_scores(
                _sum_scores(_propagate_scores(scores, sku_to_pool)), pool_to_sku
            )
            damped_score = (1 - damping) * uniform_score + damping * col("score")
            scores = _sum_scores(contributions).withColumn("score", damped_score)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)

    return nodes.join(scores.withColumnRenamed("node", "sku_id"), "sku_id").select(
        "sku_id", col("partners").alias("neighbour_count"), "score"
    )


def _build_pool_links(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``portion`` of its score that each SKU contributes to each ``pool``.

    Each SKU also gets a dedicated pool with a negative weight to cancel its self-contributions.
    """

    def pool_key(is_basket: bool, id_col: str) -> Column:
        return struct(lit(is_basket).alias("is_basket"), col(id_col).alias("id")).alias(
            "pool"
        )

    portion = 1 / col("weight")
    self_correction = -col("baskets") / col("weight")
    basket_links = join_skewed(members, nodes, "sku_id").select(
        "sku_id",
        "baskets",
        pool_key(True, "order_id"),
        "size",
        portion.alias("portion"),
    )
    self_links = nodes.select(
        "sku_id", "baskets", pool_key(False, "sku_id"), lit(1), self_correction
    )
    return basket_links.union(self_links)


def _salt_count(degree_col: str) -> Column:
    return ceil(col(degree_col) / EDGES_PER_PART)


def _build_edges(
    links: DataFrame, source: tuple[str, str], target: tuple[str, str], portion: Column
) -> DataFrame:
    """Build salted edges weighted by ``portion``. Endpoints are (id, degree) column names."""
    (source_id, source_degree), (target_id, target_degree) = source, target
    return links.select(
        col(source_id).alias("node"),
        (pmod(F.hash(target_id), _salt_count(source_degree)) + 1).alias("part"),
        col(target_id).alias("target"),
        _salt_count(target_degree).alias("target_parts"),
        portion.alias("portion"),
    ).repartition("node", "part")


def _propagate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    salted_scores = scores.selectExpr(
        "node", "score", "explode(sequence(1, parts)) AS part"
    )
    return edges.join(salted_scores.hint("shuffle_hash"), ["node", "part"]).selectExpr(
        "target AS node", "target_parts AS parts", "score * portion AS score"
    )


def _sum_scores(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node", "parts").agg(F.sum("score").alias("score"))
