"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Collapse documents with identical shingle sets into one *node*, so duplicates add no more work.
2. Generate each node's PartEnum signatures and discard those unique to one node.
3. Prune each node's most frequent signatures where this provably loses no matches.
4. Group nodes that still share a signature as candidates, whose pairs ``linking`` then verifies.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number, struct

from tradehouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    from_binary,
    hash_words,
    run_start_mask,
    splitmix64,
    split_batches,
    split_words,
    to_binary,
    to_lists,
)
from tradehouse.llm.linking import CandidateGroups
from tradehouse.llm.partenum import CELLS, ENTRY_DTYPE, PartEnum
from tradehouse.llm.steps import build_output_schema, store
from tradehouse.llm.text import document_key, text_or_empty
from tradehouse.operators.joins import join_skewed

SHINGLES_PER_SHARD = 1_500_000


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``.

    ``documents`` has, for every input row, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ID in its connected component), ``node`` (the hash of its shingle set), ``key`` and
    ``is_first``.
    """

    documents: DataFrame
    candidates: CandidateGroups

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``node``, ``other`` and ``similarity``.

        Clustering needs only a subset of these pairs. The full result can be quadratic in the
        component size.
        """
        return self.candidates.all_links()

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input, keeping one row per component: the smallest ``doc_id``."""
        first_keys = self.documents.where("is_first").select("key").distinct()
        # Cast to the exact stored type so that the window and the join share one shuffle.
        key = document_key().cast(first_keys.schema["key"].dataType).alias("key")
        return (
            docs.select(struct("*").alias("document"), key)
            .withColumn(
                "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
            )
            .where("copy = 1")
            .join(first_keys, "key")
            .select("document.*")
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 80,
    shingles_per_tile: int = 250_000,
) -> NearDuplicates:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold_pct``.

    Each set holds 64-bit hashes of the distinct ``width``-word shingles of the full,
    ASCII-lowercased text. A shorter text yields one shingle. A null text or one without words has
    an empty set and forms its own component. Repeated rows are duplicates, while rows with the same
    ID but different texts are distinct documents. A null ``doc_id`` becomes the component ID only
    if the component has no other ID. Empty input gives empty results.

    ``shingles_per_tile`` sizes the verification tasks and does not affect the components.
    ``docs`` is scanned three times and should be materialised.
    """
    texts = docs.select(document_key(), text_or_empty())
    fingerprint_ddl = "n_shingles long, node binary, tag long"
    fingerprints = store(
        texts.mapInArrow(
            partial(_fingerprint_batches, width, False),
            build_output_schema(texts, ["key"], fingerprint_ddl),
        )
    )
    num_shards = (
        fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    ) // SHINGLES_PER_SHARD + 1
    scheme = PartEnum(threshold_pct)
    shared_signatures = store(
        _find_shared_signatures(texts.select("text"), width, scheme, num_shards)
    )
    members = store(
        _build_candidate_groups(
            store(_select_rarest_signatures(shared_signatures, fingerprints, scheme))
        )
    )

    representatives = (
        join_skewed(
            fingerprints, members.select("tag").distinct(), "tag", how="left_semi"
        )
        .groupBy("node")
        .agg(F.min("key").alias("key"))
    )
    sets = store(
        texts.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .mapInArrow(
            partial(_fingerprint_batches, width, True),
            build_output_schema(
                texts, ["key"], f"{fingerprint_ddl}, shingles array<long>"
            ),
        )
        .drop("key")
    )
    candidates = CandidateGroups(members, sets, threshold_pct, shingles_per_tile)
    return NearDuplicates(
        _assign_component_ids(fingerprints, candidates.roots()), candidates
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.concatenate([hash_words(words), np.zeros(width, np.uint64)])
    words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    shingle_hashes = np.zeros(len(words), np.uint64)
    for shift in range(width):
        shingle_hashes = splitmix64(
            shingle_hashes
            + word_hashes[shift : shift + len(words)] * (words_left > shift)
        )
    sets = []
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes = np.sort(
            shingle_hashes[start : min(end, max(start + 1, end - width + 1))]
        )
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def _nodes_to_tags(nodes: list[bytes]) -> np.ndarray:
    """Truncate node hashes to 64-bit tags for candidate search. Collisions only add candidates."""
    return np.frombuffer(b"".join(nodes), "<i8")[::2]


def _fingerprint_batches(width: int, with_shingles: bool, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        sizes = np.array([*map(len, sets)])
        nodes = [*map(_hash_shingle_set, sets)]
        columns = {
            "key": batch["key"],
            "n_shingles": sizes,
            "node": nodes,
            "tag": _nodes_to_tags(nodes),
        }
        if with_shingles:
            columns["shingles"] = to_lists(
                np.concatenate(sets).view(np.int64), sizes_to_offsets(sizes)
            )
        yield pa.record_batch(columns)


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, num_shards: int
) -> DataFrame:
    """Return one row per node and signature, for signatures shared by multiple nodes.

    There is nearly one signature per word, so signatures are shuffled in packed blocks, partitioned
    by value. Each batch sends only the first occurrence of a signature to its shard. Other nodes in
    the batch are already known to share it, so their entries are salted by tag across all shards
    to avoid skew from hot signatures.
    """

    def partition_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = {
                _hash_shingle_set(shingles): shingles
                for shingles in shingle_sets(batch["text"], width)
            }
            offsets = sizes_to_offsets([*map(len, sets.values())])
            entries = scheme.entries(
                np.concatenate([*sets.values()]), offsets, _nodes_to_tags([*sets])
            )
            order = np.argsort(entries["signature"])
            is_shared, is_first = np.empty((2, len(entries)), bool)
            is_shared[order] = _is_shared_signature(entries.take(order))
            is_first[order] = run_start_mask(entries["signature"][order])
            shard_ids = (
                entries["signature"] ^ np.where(is_first, 0, entries["tag"])
            ) % num_shards
            block_ids = (2 * shard_ids + is_shared).astype(
                np.min_scalar_type(2 * num_shards)
            )
            unique_block_ids, sizes = np.unique(block_ids, return_counts=True)
            packed = to_binary(
                entries.take(np.argsort(block_ids, kind="stable")),
                sizes_to_offsets(sizes),
            )
            yield pa.record_batch(
                {
                    "shard": unique_block_ids.astype(np.int32) // 2,
                    "known": unique_block_ids % 2 > 0,
                    "block": packed,
                }
            )

    def filter_shared_signatures(batches: Batches) -> Batches:
        blocks = [np.empty(0, ENTRY_DTYPE)]
        flags = [np.empty(0, bool)]
        for batch in batches:
            entries, offsets = from_binary(batch["block"], ENTRY_DTYPE)
            blocks.append(entries)
            flags.append(
                np.repeat(
                    batch["known"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            )
        entries, is_known_shared = np.concatenate(blocks), np.concatenate(flags)
        order = np.argsort(entries["signature"])
        entries = entries.take(order)
        entries = entries[is_known_shared[order] | _is_shared_signature(entries)]
        entries = entries[np.lexsort((entries["signature"], entries["tag"]))]
        entries = entries[
            run_start_mask(entries["signature"]) | run_start_mask(entries["tag"])
        ]
        yield pa.record_batch(
            {name: entries[name].copy() for name in ENTRY_DTYPE.names}
        )

    return (
        texts.mapInArrow(partition_signatures, "shard int, known boolean, block binary")
        .repartitionById(num_shards, "shard")
        .mapInArrow(filter_shared_signatures, "signature long, tag long")
    )


def _is_shared_signature(entries: np.ndarray) -> np.ndarray:
    """Flag entries whose signature also occurs with another tag. Requires sorting by signature."""
    is_run_start = run_start_mask(entries["signature"])
    run_ids = np.cumsum(is_run_start)
    has_multiple_tags = np.zeros(len(entries) + 1, bool)
    has_multiple_tags[run_ids[run_start_mask(entries["tag"]) & ~is_run_start]] = True
    return has_multiple_tags[run_ids]


def _select_rarest_signatures(
    shared_signatures: DataFrame, fingerprints: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Apply prefix filtering: keep signatures that could be the rarest one a similar pair shares.

    The pair's other shared signatures are then more frequent, and together they must reach the
    required agreement. This drops signatures of empty cells and boilerplate, and all signatures of
    a mostly unique node. ``centrality`` grows with the fraction of a node's signatures that are
    shared.
    """
    signature_counts = shared_signatures.groupBy("signature").agg(
        count("*").alias("holders")
    )
    set_sizes = fingerprints.groupBy("tag").agg(F.max("n_shingles").alias("size"))
    frequency_order = [desc("holders"), "signature"]
    set_window = Window.partitionBy("tag", "band")
    part_window = Window.partitionBy("tag", "band", "part").orderBy(*frequency_order)
    return (
        join_skewed(shared_signatures, signature_counts, "signature")
        .repartition("tag")
        .join(set_sizes, "tag")
        .withColumns(scheme.describe(col("signature"), col("size")))
        .withColumn("points", row_number().over(part_window).isin(1, CELLS).cast("int"))
        .withColumn(
            "agreement", F.sum("points").over(set_window.orderBy(*frequency_order))
        )
        .where("agreement >= needed")
        .select(
            "signature",
            "tag",
            (F.max("agreement").over(set_window) / col("needed")).alias("centrality"),
        )
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Assign each ``tag`` to the ``leader`` (most central tag) of every signature it shares.

    Near-duplicates share hundreds of signatures but few leaders, which limits repeat comparisons.
    """
    leader_rank = struct("centrality", "tag")
    leaders = (
        signatures.groupBy("signature")
        .agg(
            F.max(leader_rank).alias("standing"),
            (F.min("tag") < F.max("tag")).alias("is_shared"),
        )
        .where("is_shared")
    )
    return (
        join_skewed(signatures.drop("centrality"), leaders, "signature")
        .groupBy(col("standing.tag").alias("leader"), "tag")
        .agg(F.max("standing.centrality").alias("preference"))
    )


def _assign_component_ids(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    docs_with_roots = join_skewed(
        fingerprints.where("n_shingles > 0"), roots, "node", how="left"
    )
    docs_with_roots = docs_with_roots.withColumn("root", coalesce("root", "node"))
    nulls_last = struct(col("key.doc_id").isNull(), "key")
    first_keys = docs_with_roots.groupBy("root").agg(
        F.min(nulls_last)["key"].alias("first")
    )
    empty_docs = fingerprints.where("n_shingles = 0").withColumn("first", col("key"))
    return (
        join_skewed(docs_with_roots, first_keys, "root")
        .drop("root")
        .unionByName(empty_docs)
        .select(
            "key.doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "node",
            "key",
            (col("key") == col("first")).alias("is_first"),
        )
    )
