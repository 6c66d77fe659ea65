"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A block of queries first searches one shard. The k-th score found there goes with each query to
all other shards, whose trees then skip every box that cannot beat it.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tradehouse.llm.steps import store
from tradehouse.operators.ranking import top_n

#: Vectors shorter than the root of this have inner products and distances that fit 64 bits.
MAX_SQUARED_LENGTH = 2.0**60
#: Below this they are exact as doubles too, which numpy multiplies many times faster.
EXACT_DOUBLE_LIMIT = 2**50
LEAF_SIZE = 64

_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max
_MATCH_SCHEMA = "query_row long, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class KdTree:
    """A set of points with its tight bounding box, and either its two halves or the points."""

    low: np.ndarray
    high: np.ndarray
    max_squared_length: int
    min_id: int
    halves: tuple["KdTree", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "KdTree":
        """Split at the median of the widest dimension; equal points are split by their ids."""
        low, high = points.min(axis=0), points.max(axis=0)
        box = (low, high, _squared_lengths(points).max(), ids.min())
        if len(ids) <= leaf_size:
            return cls(*box, ids=ids, points=points)
        sides = np.array_split(np.lexsort((ids, points[:, np.argmax(high - low)])), 2)
        return cls(
            *box, tuple(cls.build(ids[side], points[side], leaf_size) for side in sides)
        )

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound on each query's scores, from the best corner and the nearest point."""
        by_corner = np.maximum(queries * self.low, queries * self.high).sum(
            axis=1, dtype=float
        )
        distances = _squared_lengths(queries - np.clip(queries, self.low, self.high))
        lengths = _squared_lengths(queries)
        by_distance = (lengths + self.max_squared_length - distances).astype(
            np.int64
        ) // 2
        # The corner's sum is exact only while its terms are small.
        is_exact = np.maximum(lengths, self.max_squared_length) < 2**40
        return np.minimum(
            by_distance, np.where(is_exact, by_corner, 2.0**62).astype(np.int64)
        )

    def visit(self, best: "Neighbours") -> Iterator[tuple["KdTree", np.ndarray]]:
        """The leaves, most promising first, each with the queries that it may still improve."""
        everyone = np.arange(len(best.queries))
        turn = count()
        heap = [(0.0, next(turn), self, everyone, self.best_possible(best.queries))]
        while heap:
            _, _, node, rows, bounds = heapq.heappop(heap)
            rows = rows[best.would_admit(rows, bounds[:, None], node.min_id)[:, 0]]
            if not len(rows):
                continue
            if not node.halves:
                yield node, rows
            for half in node.halves:
                bounds = half.best_possible(best.queries[rows])
                heapq.heappush(heap, (-bounds.mean(), next(turn), half, rows, bounds))


class Neighbours:
    """The k best matches so far of each query. They start as copies of the match to beat."""

    def __init__(
        self,
        own_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        scores: np.ndarray,
        ids: np.ndarray,
    ):
        self.own_ids = own_ids
        self.queries = queries
        self.k = k
        self.scores = np.tile(scores[:, None], k)
        self.ids = np.tile(ids[:, None], k)
        self.is_found = np.zeros(self.ids.shape, bool)

    def would_admit(
        self, rows: np.ndarray, scores: np.ndarray, ids: ArrayLike
    ) -> np.ndarray:
        """Whether each match beats the k-th best of its query, where ties go to the smaller id."""
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def search(self, tree: KdTree) -> None:
        """Take in the tree's points, except those with a query's own id."""
        for leaf, rows in tree.visit(self):
            scores = (self.queries[rows] @ leaf.points.T).astype(np.int64)
            admitted = self.would_admit(rows, scores, leaf.ids)
            admitted &= self.own_ids[rows, None] != leaf.ids
            gains = admitted.any(axis=1)
            rows, admitted = rows[gains], admitted[gains]
            scores = np.hstack(
                [self.scores[rows], np.where(admitted, scores[gains], _LOWEST)]
            )
            ids = np.hstack([self.ids[rows], np.where(admitted, leaf.ids, _HIGHEST)])
            is_found = np.hstack([self.is_found[rows], admitted])
            top = (
                np.arange(len(rows))[:, None],
                np.lexsort((ids, -scores))[:, : self.k],
            )
            self.scores[rows], self.ids[rows] = scores[top], ids[top]
            self.is_found[rows] = is_found[top]


def quantize(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector cannot be scored.

    That is so if it has a null or non-finite component, or is too long for 64-bit scores.
    """
    scaled = transform(embedding, lambda component: component.cast("double") * scale)
    squared_length = aggregate(scaled, lit(0.0), lambda total, x: total + x * x)
    return when(
        squared_length < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Each query's ``k`` highest scores, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, as ``quantize`` makes it. Rows in which
    either is null take no part. A query never matches its own id, ties go to the smaller id, and a
    shorter vector is filled up with zeros. Repeated rows are separate queries and candidates. An
    empty input gives an empty result. A task holds one shard and one block of queries.
    """
    vectors, shards = _partition_rows(vectors, shard_rows, "shard")
    queries, blocks = _partition_rows(queries, block_rows, "block")
    shard, block = col("shard"), col("block")

    def search(asked: DataFrame, offered: DataFrame) -> DataFrame:
        tasks = asked.groupBy("shard", "block").cogroup(
            offered.groupBy("shard", "block")
        )
        return tasks.applyInArrow(partial(_search_shard, k), _MATCH_SCHEMA)

    def best(matches: DataFrame) -> DataFrame:
        return top_n(matches, ["query_row"], [desc("score"), "vec_id"], k, "rank")

    def with_each(
        rows: DataFrame, name: str, first: Column, end: int, step: int = 1
    ) -> DataFrame:
        numbers = sequence(
            *(lit(value).cast("long") for value in (first, end - 1, step))
        )
        return rows.where(first < end).withColumn(name, explode(numbers))

    unbounded = {"kth_score": lit(None).cast("long"), "kth_id": lit(None).cast("long")}
    at_home = queries.withColumns({"shard": block % shards} | unbounded)
    first = store(
        best(search(at_home, with_each(vectors, "block", shard, blocks, shards)))
    )

    kth = first.where(col("rank") == k).select("query_row", "score", "vec_id")
    bounded = queries.join(kth.toDF("row", *unbounded), "row", "left")
    is_abroad = shard != block % shards
    further = search(
        with_each(bounded, "shard", lit(0), shards).where(is_abroad),
        with_each(vectors, "block", lit(0), blocks).where(is_abroad),
    )
    return best(first.drop("rank").union(further)).select(
        "query_id", "rank", "vec_id", "score"
    )


def _partition_rows(rows: DataFrame, size: int, part: str) -> tuple[DataFrame, int]:
    """The usable rows in parts of about ``size``, whatever their ids, and the number of parts."""
    usable = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    numbered = store(usable.withColumn("row", monotonically_increasing_id()))
    parts = numbered.count() // size + 1
    return numbered.withColumn(part, pmod(xxhash64("row"), parts)), parts


def _search_shard(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    lists = pa.concat_arrays(
        [side["vector"].combine_chunks() for side in (queries, vectors)]
    )
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten()
    if _squared_lengths(matrix).max() < EXACT_DOUBLE_LIMIT:
        matrix = matrix.astype(float)

    own_ids = queries["vec_id"].to_numpy()
    to_beat = queries["kth_score"].fill_null(_LOWEST), queries["kth_id"].fill_null(
        _HIGHEST
    )
    best = Neighbours(
        own_ids, matrix[: len(queries)], k, *(kth.to_numpy() for kth in to_beat)
    )
    if len(queries) and len(vectors):
        best.search(KdTree.build(vectors["vec_id"].to_numpy(), matrix[len(queries) :]))
    rows, _ = np.nonzero(best.is_found)
    columns = {
        "query_row": queries["row"].to_numpy()[rows],
        "query_id": own_ids[rows],
        "vec_id": best.ids[best.is_found],
        "score": best.scores[best.is_found],
    }
    return pa.table(columns)


def _squared_lengths(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
