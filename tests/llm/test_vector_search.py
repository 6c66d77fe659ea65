"""Tests for vector search against a brute-force reference, and for k-d tree pruning."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from tradehouse.llm.vector_search import (
    KdTree,
    Neighbours,
    quantize,
    top_inner_products,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    def find_matches(query_id: int, query: list[int]) -> list[tuple]:
        scores = [
            (sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda match: (-match[0], match[1]))[:k]
        return [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]

    return sorted(match for query in queries for match in find_matches(*query))


@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(2, 3), (24, 100), (3, 2**24), (3, 2**29)],
    ids=["ties", "wide", "limit of doubles", "huge"],
)
def test_matches_brute_force_across_shards_and_blocks(spark, dimensions, spread):
    points = np.random.default_rng(0).integers(-spread, spread, (900, dimensions))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    matches_df = top_inner_products(
        vectors_df, queries_df, 5, shard_rows=350, block_rows=20
    )
    assert collect_sorted_rows(matches_df) == brute_force_top_k(
        vectors, vectors[::10], 5
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2, 3]), (1, [2, 3]), (2, [5]), (3, []), (2**63 - 1, [-1, -1, 4])]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9, 9]), (4, None)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["row", "shard", "block", "score"], lit("extra"))
    )
    matches_df = top_inner_products(vectors_df, vectors_df, 5, shard_rows=2)
    assert collect_sorted_rows(matches_df) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_quantize_returns_null_when_integer_scores_would_overflow(spark):
    embeddings_df = spark.createDataFrame(
        [([-0.001, 1.5],), ([3e38, 0.0],)], "embedding array<float>"
    )
    assert [
        row[0]
        for row in embeddings_df.select(quantize(col("embedding"), 256)).collect()
    ] == [
        [-1, 384],
        None,
    ]


def test_kd_tree_prunes_most_leaves_and_all_when_bound_is_unreachable(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (8192, 3))
    tree = KdTree.build(np.arange(8192), points)
    original_visit = KdTree.visit
    visited_leaves = []
    monkeypatch.setattr(
        KdTree,
        "visit",
        lambda *args: (
            visited_leaves.append(leaf) or leaf for leaf in original_visit(*args)
        ),
    )

    def count_visited_leaves(score_threshold: int) -> int:
        visited_leaves.clear()
        query_ids = np.array([0])
        Neighbours(
            query_ids, points[:1], 5, np.array([score_threshold]), query_ids
        ).search(tree)
        return len(visited_leaves)

    assert 0 < count_visited_leaves(-(10**9)) < 128 / 10
    assert count_visited_leaves(10**9) == 0
