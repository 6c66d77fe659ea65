"""Exact connected components of similar sets within candidate groups of any size.

Each group is partitioned into task-sized tiles, and each task returns only edges that merge
components. The first pass assigns each set to one tile, linking near-duplicates at linear cost.
The second pass makes the result exact: where a group still spans several components, the sets
outside its largest component are compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tradehouse.llm.batches import sizes_to_offsets, list_offsets, concat_ranges
from tradehouse.llm.steps import store
from tradehouse.operators.graph import connected_components
from tradehouse.operators.joins import join_skewed

#: Fixed cost per set, in shingles, added to a tile's load to bound the number of sets per tile.
SET_OVERHEAD = 250
#: A sample of each group is replicated to all its first-pass tiles, using 1/N of a tile's capacity.
SAMPLE_ONE_IN = 32


@dataclass(frozen=True)
class CandidateGroups:
    """Overlapping groups of sets, such that any two similar sets share a group.

    ``members`` maps each ``tag`` to one or more groups, keyed by ``leader``, each with a
    ``preference`` score. ``sets`` holds the ``node``, ``n_shingles`` and ``shingles`` for each tag.
    """

    members: DataFrame
    sets: DataFrame
    percent: int
    tile_shingles: int

    def roots(self) -> DataFrame:
        """Return each linked ``node`` with the ``root`` of its connected component."""
        sets = self.sets
        threshold_pct = self.percent
        shingles_per_tile = self.tile_shingles
        edges = store(
            _verify_candidates(
                _assign_initial_tiles(self.members, sets, shingles_per_tile),
                sets,
                threshold_pct,
            )
        )
        roots = connected_components(edges.select("node", "other"))
        sets_with_roots = sets.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        new_edges = self._links_between(sets_with_roots, spanning=True).select(
            "node", "other"
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges))
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair, ordered so that ``node`` is less than ``other``."""
        return self._links_between(
            self.sets.withColumn("root", col("node")), spanning=False
        )

    def _links_between(self, sets_with_roots: DataFrame, spanning: bool) -> DataFrame:
        members_with_roots = join_skewed(
            self.members.drop("preference"), sets_with_roots.drop("shingles"), "tag"
        )
        unmerged_members = store(_filter_unmerged_groups(members_with_roots))
        candidates = store(
            _filter_by_min_overlap(unmerged_members, self.sets, self.percent)
        )
        tile_assignments = _assign_remaining_tiles(candidates, self.tile_shingles)
        return store(
            _verify_candidates(tile_assignments, self.sets, self.percent, spanning)
        )


def find_similar_pairs(
    sets: pa.ListArray, labels: np.ndarray, threshold_pct: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each pair of similar sets with different labels.

    If ``spanning`` is true, each pair merges its two labels, so there are fewer pairs than sets.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, features, feature_counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = feature_counts[features] > 1
    features = features[is_shared]
    offsets = sizes_to_offsets(is_shared)[list_offsets(sets)]
    num_shared = np.diff(offsets)

    def meets_threshold(
        overlaps: np.ndarray, probe: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_pct * (
            sizes[probe] + sizes[others] - overlaps
        )

    labels = labels.copy()
    candidates = np.flatnonzero(100 * num_shared >= threshold_pct * sizes)
    for i, probe in enumerate(candidates):
        others = candidates[i + 1 :]
        others = others[labels[others] != labels[probe]]
        others = others[
            meets_threshold(
                np.minimum(num_shared[probe], num_shared[others]), probe, others
            )
        ]
        if not len(others):
            continue
        in_probe = np.zeros(len(feature_counts), bool)
        in_probe[features[offsets[probe] : offsets[probe + 1]]] = True
        hits = in_probe[features[concat_ranges(offsets[others], num_shared[others])]]
        overlaps = np.add.reduceat(
            hits, sizes_to_offsets(num_shared[others])[:-1], dtype=np.int64
        )
        is_similar = meets_threshold(overlaps, probe, others)
        for other, overlap in zip(
            others[is_similar], overlaps[is_similar], strict=True
        ):
            if labels[other] != labels[probe]:
                yield probe, other, overlap / (sizes[probe] + sizes[other] - overlap)
                if spanning:
                    labels[labels == labels[other]] = labels[probe]


def _verify_candidates(
    tile_assignments: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    spanning: bool = True,
) -> DataFrame:
    """Replicate each set to its ``tiles`` and find similar pairs with different roots per tile."""
    schema = pa.schema(
        {"node": pa.binary(), "other": pa.binary(), "similarity": pa.float64()}
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        batch = tile.sort_by("node").combine_chunks().to_batches()[0]
        nodes = batch["node"].to_pylist()
        labels = batch["root"].dictionary_encode().indices.to_numpy()
        edges = [
            {"node": nodes[i], "other": nodes[j], "similarity": similarity}
            for i, j, similarity in find_similar_pairs(
                batch["shingles"], labels, threshold_pct, spanning
            )
        ]
        return pa.Table.from_pylist(edges, schema)

    return (
        join_skewed(tile_assignments, sets.select("node", "shingles"), "node")
        .select("leader", explode("tiles").alias("tile"), "node", "root", "shingles")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, "node binary, other binary, similarity double")
        .distinct()
    )


def _estimate_load() -> Column:
    return F.sum(col("n_shingles") + SET_OVERHEAD)


def _assign_initial_tiles(
    members: DataFrame, sets: DataFrame, shingles_per_tile: int
) -> DataFrame:
    """Hash each node to one tile of its highest-``preference`` group.

    The leader and a sample of the group are replicated to all of the group's tiles.
    """
    assigned_members = (
        members.groupBy("tag")
        .agg(F.max(struct("preference", "leader"))["leader"].alias("leader"))
        .select("leader", explode(array("tag", "leader")).alias("tag"))
        .distinct()
        .join(sets.select("tag", "node", "n_shingles"), "tag")
    )
    tile_counts = assigned_members.groupBy("leader").agg(
        ceil(_estimate_load() / shingles_per_tile).alias("count")
    )
    num_tiles = col("count")
    node_hash = xxhash64("node")
    is_replicated = (col("tag") == col("leader")) | (
        node_hash % (SAMPLE_ONE_IN * num_tiles) == 0
    )
    tiles = when(is_replicated, sequence(lit(0), num_tiles - 1))
    return join_skewed(assigned_members, tile_counts, "leader").select(
        "leader",
        "node",
        col("node").alias("root"),
        tiles.otherwise(array(pmod(node_hash, num_tiles))).alias("tiles"),
    )


def _filter_unmerged_groups(members: DataFrame) -> DataFrame:
    unmerged_groups = (
        members.groupBy("leader")
        .agg(
            (F.min("root") < F.max("root")).alias("divided"),
            F.min("n_shingles").alias("least"),
        )
        .where("divided")
    )
    return join_skewed(members, unmerged_groups.drop("divided"), "leader")


def _filter_by_min_overlap(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Prune nodes that would miss the threshold even if one set held all their shared shingles.

    These are mostly short texts containing a common passage, which would otherwise all need
    pairwise comparison.
    """
    unshared_counts = (
        sets.join(members.select("node").distinct(), "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("n_shingles") - zeroifnull("private")
    min_union = zeroifnull("private") + greatest("least", max_overlap)
    return join_skewed(members, unshared_counts, "node", how="left").where(
        100 * max_overlap >= threshold_pct * min_union
    )


def _assign_remaining_tiles(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Assign tile pairs covering all node pairs in a group, except within its largest component."""
    load = col("load")
    tile_layouts = (
        members.groupBy("leader", "root")
        .agg(_estimate_load().alias("load"))
        .groupBy("leader")
        .agg(
            F.max(struct(load, "root"))["root"].alias("largest"),
            ceil((F.sum(load) - F.max(load)) / shingles_per_tile).alias("outer"),
            ceil(F.max(load) / shingles_per_tile).alias("inner"),
        )
        .where(col("outer") > 0)
    )
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = xxhash64("node")
    in_largest = col("root") == col("largest")
    tile_id = when(in_largest, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    paired_ids = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tile_pairs = transform(
        paired_ids, lambda paired_id: sort_array(array(tile_id, paired_id))
    )
    return join_skewed(members, tile_layouts, "leader").select(
        "leader", "node", "root", tile_pairs.alias("tiles")
    )
