"""Tests for the HMM algorithms against brute-force path enumeration and for document scoring."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_doc,
    documents,
    make_random_text,
    extract_words,
)
from tradehouse.llm import queries
from tradehouse.llm.batches import sizes_to_offsets
from tradehouse.llm.language_model import ModelSettings, score_documents
from tradehouse.llm.markov import HiddenMarkovModel, split_sequences

SEQUENCES = [[0, 3], [1, 1, 2, 0, 3], [2], [3, 0, 1, 2, 2]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), sizes_to_offsets([*map(len, SEQUENCES)])
MODEL = HiddenMarkovModel.from_counts(
    np.random.default_rng(0).random((3, 4 + 3 + 1)) * 20
)


def paths_of(symbols: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transition[step] for step in pairwise(path))
        * MODEL.emission[path, symbols].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_path_enumeration():
    expected = [math.log10(sum(paths_of(symbols).values())) for symbols in SEQUENCES]
    assert MODEL.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((3, 8))
    for symbols in SEQUENCES:
        path_probs = paths_of(symbols)
        for path, probability in path_probs.items():
            events = [*symbols, *(4 + state for state in path[1:]), 7]
            states = [*path, *path[:-1], path[0]]
            np.add.at(
                expected, (states, events), probability / sum(path_probs.values())
            )
    assert MODEL.expected_counts(*PACKED_SEQUENCES) == pytest.approx(expected)


def test_split_sequences_covers_every_symbol():
    assert split_sequences(np.array([0, 1, 5, 12]), 4).tolist() == [0, 1, 5, 9, 12]


@pytest.mark.parametrize("lookup_words", [20, 300_000])
def test_baseline_score_is_exact_regardless_of_lookup_size(spark, lookup_words):
    rows = EDGE_CASE_ROWS + [
        make_doc(n, make_random_text(n, 30, vocabulary=9000).title()) for n in range(40)
    ]
    doc_tokens = [[*extract_words(ascii_lower(row["text"])), None] for row in rows]
    held_out_flags = [row["doc_id"] in range(10) for row in rows]
    training_tokens = [
        tokens
        for tokens, is_held_out in zip(doc_tokens, held_out_flags, strict=True)
        if not is_held_out
    ]
    counts = Counter(token for tokens in training_tokens for token in tokens)
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    expected = [
        (
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
            (
                row["doc_id"],
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
        )
        for row, is_held_out, tokens in zip(
            rows, held_out_flags, doc_tokens, strict=True
        )
    ]
    settings = ModelSettings(iterations=1, lookup_words=lookup_words)
    held_out = col("doc_id").between(0, 9)
    scored_rows = score_documents(documents(spark, rows), held_out, settings).collect()
    assert Counter(row[:5] for row in scored_rows) == Counter(
        doc_stats for _, doc_stats in expected
    )
    expected_scores = {doc_stats: score for score, doc_stats in expected}
    assert {row[:5]: row.base_score for row in scored_rows} == pytest.approx(
        expected_scores
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_token_probabilities_sum_to_one(spark):
    training_rows = [
        make_doc(-n, make_random_text(n, 12, vocabulary=30)) for n in range(1, 9)
    ]
    words = sorted(
        {word for row in training_rows for word in extract_words(row["text"])}
    )
    held_out_rows = [
        make_doc(n, text) for n, text in enumerate(["", "unknown", *words])
    ]
    settings = ModelSettings(states=1, iterations=1, model_words=4, lookup_words=12)
    scored_df = score_documents(
        documents(spark, training_rows + held_out_rows), col("doc_id") >= 0, settings
    )
    eos_prob, *single_word_probs = (
        10**row.score for row in scored_df.where("held_out").orderBy("doc_id").collect()
    )
    assert eos_prob + sum(single_word_probs) / eos_prob == pytest.approx(1)


def test_model_favors_monolingual_over_mixed_language_text(spark):
    def make_text(seed: int, languages: str) -> str:
        rng = random.Random(seed)
        return " ".join(
            f"{rng.choice(languages)}{int(rng.paretovariate(1))}" for _ in range(60)
        )

    training_rows = [make_doc(-1 - n, make_text(n, "xy"[n % 2])) for n in range(60)]
    held_out_rows = [make_doc(0, make_text(99, "x")), make_doc(1, make_text(99, "xy"))]
    scored_df = score_documents(
        documents(spark, training_rows + held_out_rows), col("doc_id") >= 0
    )
    monolingual, mixed = scored_df.where("held_out").orderBy("doc_id").collect()
    assert monolingual.score > monolingual.base_score + 10
    assert mixed.score < mixed.base_score


def test_model_outperforms_baseline_on_held_out_documents(spark, data_root):
    scored_df = queries.markov_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    gain_per_token = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert scored_df.agg(gain_per_token).first()[0] > 0.15


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [make_doc(1, "a b")]), lit(True)
    ).collect()
    assert row[2:6] == (3, 0, 0, 0.0)
    assert row.perplexity == pytest.approx(2)
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
