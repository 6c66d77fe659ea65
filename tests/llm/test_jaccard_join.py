"""Tests for the Jaccard join against brute force and for the PartEnum recall guarantee."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_doc,
    documents,
    make_random_text,
    extract_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from tradehouse.llm.batches import sizes_to_offsets, hash_words
from tradehouse.llm.jaccard_join import NearDuplicates, jaccard_join
from tradehouse.llm.partenum import CELLS, PartEnum
from tradehouse.llm.steps import store
from tradehouse.llm.text import document_key


def brute_force_jaccard_join(
    texts: list[str], width: int, percent: int
) -> tuple[list[tuple], list[tuple]]:
    """Return each text's shingle count and component, plus edges between similar but unequal sets."""

    def get_shingles(text: str) -> set:
        words = extract_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [*map(get_shingles, texts)]
    component_ids = np.arange(len(texts))
    edges = []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted(component_ids[[i, j]])
            component_ids[component_ids == high] = low
            edges += [(i, j, len(a & b) / len(a | b))] * (a != b)
    return [
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    ], edges


def make_near_threshold_texts() -> list[str]:
    """Generate similarity chains, hubs and shared passages, with pairs straddling the threshold."""
    rng, texts = random.Random(3), []
    for size in (*range(1, 30), 44, 54, 104, 254):
        words = make_random_text(size, 2 * size).split()
        texts += [" ".join(words[:end]) for end in (size, size + (size - 4) // 4)]
        texts += [
            " ".join(words[::-1][:end]) for end in (size, size + (size - 4) // 4 + 1)
        ]
    chain_words = make_random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    for _ in range(150):
        words = make_random_text("hub", 90).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(90)] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    texts += [
        f"{make_random_text('passage', 64)} {make_random_text(n, 4 + n % 20)}".upper()
        for n in range(80)
    ]
    texts += [make_random_text(n, rng.randint(1, 14), vocabulary=2) for n in range(200)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 4000), (2, 55, 250_000)]
)
def test_components_and_edges_match_brute_force(spark, width, percent, tile_shingles):
    texts = make_near_threshold_texts()
    docs = documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    result = jaccard_join(docs, width, percent, tile_shingles)
    expected_components, doc_edges = brute_force_jaccard_join(texts, width, percent)
    rows = result.documents.orderBy("doc_id").collect()
    assert [
        (row.doc_id, row.n_shingles, row.component_id) for row in rows
    ] == expected_components
    expected_edges = {
        (*sorted([rows[a].node, rows[b].node]), similarity)
        for a, b, similarity in doc_edges
    }
    assert sorted(map(tuple, result.links().collect())) == sorted(expected_edges)


@pytest.mark.parametrize("percent", [30, 80, 95])
def test_similar_sets_meet_signature_agreement_threshold(spark, percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    signature_tables = []
    for n_common in [*range(1, 200), 999, 5000] * 5:
        n_different = n_common * (100 - percent) // percent
        features = rng.integers(0, 2**64, n_common + n_different, np.uint64)
        split_index = rng.integers(n_different + 1)
        sets = [features[: n_common + split_index], features[split_index:]]
        entries = scheme.entries(
            np.concatenate(sets), sizes_to_offsets([*map(len, sets)]), np.arange(2)
        )
        shared_band = np.searchsorted(scheme.band_tops, min(map(len, sets)))
        for tag in range(2 * bool(n_different)):
            signatures, other_signatures = (
                entries["signature"][entries["tag"] == side] for side in (tag, 1 - tag)
            )
            set_metadata = {
                "case": len(signature_tables),
                "size": len(sets[tag]),
                "meeting": shared_band,
            }
            columns = {
                name: np.full(len(signatures), value)
                for name, value in set_metadata.items()
            }
            signature_tables.append(
                pa.table(
                    columns
                    | {
                        "signature": signatures,
                        "is_match": np.isin(signatures, other_signatures),
                    }
                )
            )
    matches = col("matches")
    agreement_df = (
        spark.createDataFrame(pa.concat_tables(signature_tables).combine_chunks())
        .withColumns(scheme.describe(col("signature"), col("size")))
        .where("band = meeting")
        .groupBy("case", "needed", "part")
        .agg(count_if("is_match").alias("matches"))
        .groupBy("case", "needed")
        .agg((count_if(matches > 0) + count_if(matches == CELLS)).alias("agreement"))
    )
    assert agreement_df.where("agreement >= needed AND needed > 0").count() == len(
        signature_tables
    )


def test_word_hash_depends_on_every_byte_and_length():
    words = {"a" * size for size in range(70)} | {
        "a" + "\x00" * size for size in range(70)
    }
    words |= {"a" * position + "b" + "a" * (69 - position) for position in range(70)}
    hashes = hash_words(pa.array(sorted(words) * 2))
    assert len(set(hashes)) == len(words)


def test_deduplicates_edge_case_rows_to_one_per_component(spark):
    duplicate_text = make_random_text("copy", 61)
    duplicates = [
        make_doc(None, make_random_text("copy", 60)),
        make_doc(9, duplicate_text),
        make_doc(8, duplicate_text.upper()),
    ]
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *duplicates, make_doc(5, make_random_text("long", 59_000))],
    )
    result = jaccard_join(docs)
    components = Counter(
        collect_sorted_rows(result.documents, "doc_id", "component_id")
    )
    isolated_components = Counter(
        (row["doc_id"],) * 2 for row in EDGE_CASE_ROWS if row["doc_id"] != 2**63 - 1
    )
    assert components == isolated_components + Counter(
        [(None, 8), (9, 8), (8, 8), (5, 5), (2**63 - 1, 5)]
    )
    deduplicated_df = result.keep_first(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [None, None, -(2**63), -7, -7, -6, -5, -4, -3, -2, 5, 8]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == expected_ids


def test_keep_first_shuffles_text_once(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    flags_df = store(docs.select(document_key(), lit(True).alias("is_first")))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(NearDuplicates(flags_df, None).keep_first(docs))
    assert plan.count("Exchange") == 2
