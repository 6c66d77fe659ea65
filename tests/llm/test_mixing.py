"""Tests for source mix targets, proportions and determinism."""

from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    make_random_text,
    extract_words,
)
from tests.support import collect_sorted_rows, session_settings
from tradehouse.llm.mixing import plan_mix
from tradehouse.llm.steps import with_running_total

MAX_DOC_WORDS = 15
# Every source averages ten words per document.
DOC_COUNTS_BY_SOURCE = {"Z": 11, "a": 330, "b": 110, "é": 66, None: 33}
ROWS = [
    make_doc(1000 * source_index + n, make_random_text(n, 5 + n % 11), source)
    for source_index, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for n in range(count)
]
# Weights are 5, 2, 1, 5, 2. Z hits the epoch cap, and so does é after Z's excess is redistributed.
TARGET_WORDS_BY_SOURCE = {
    "Z": 330,
    "é": 1980,
    None: 990,
    "a": 2200 * 2 / 3,
    "b": 2200 / 3,
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), weights=(5, 2, 1))


def test_sources_approximate_targets_within_budget(mix):
    report = mix.report().collect()
    sampled_words = Counter()
    for row in report:
        sampled_words[row.source] += row.taken
        assert row.target == pytest.approx(TARGET_WORDS_BY_SOURCE[row.source])
        assert row.source_size == 10 * DOC_COUNTS_BY_SOURCE[row.source]
        assert abs(row.times - row.target / row.source_size) <= 1
        assert row.taken == row.times * row.size <= 3 * row.size
    assert len(report) == len(ROWS)
    assert sampled_words == pytest.approx(TARGET_WORDS_BY_SOURCE, abs=MAX_DOC_WORDS)
    assert 5500 - MAX_DOC_WORDS < sampled_words.total() <= 5500


def test_every_stream_prefix_matches_target_proportions(mix):
    cumulative_words = Counter()
    for row in mix.stream.orderBy("words_so_far").collect():
        cumulative_words[row.key.source] += row.words
        assert cumulative_words.total() == row.words_so_far
        for source, target in TARGET_WORDS_BY_SOURCE.items():
            assert cumulative_words[source] == pytest.approx(
                target * cumulative_words.total() / 5500, abs=2 * MAX_DOC_WORDS
            )


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(spark, mix):
    with session_settings(spark, NO_COALESCE_CONF):
        repartitioned_mix = plan_mix(
            documents(spark, ROWS[::-1], partitions=5), (5, 2, 1)
        )
    assert collect_sorted_rows(repartitioned_mix.report()) == collect_sorted_rows(
        mix.report()
    )
    reseeded_mix = plan_mix(documents(spark, ROWS), (5, 2, 1), seed=1)
    assert collect_sorted_rows(reseeded_mix.report()) != collect_sorted_rows(
        mix.report()
    )


def test_named_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    report_df = plan_mix(
        documents(spark, ROWS), {"Z": 1, None: 0.5}, max_epochs=2
    ).report()
    expected = {("Z", 2), (None, 2), ("a", 0), ("b", 0), ("é", 0)}
    assert set(collect_sorted_rows(report_df, "source", "times")) == expected


def test_edge_case_row_sample_counts_match_report(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, (5, 2, 1))
    report = mix.report().collect()
    expected_sizes = Counter(
        (row["doc_id"], len(extract_words(row["text"]))) for row in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    sampled_docs = [row.document for row in mix.take(docs).collect()]
    assert Counter(
        (row.doc_id, len(extract_words(row.text))) for row in sampled_docs
    ) == Counter((row.doc_id, row.size) for row in report for _ in range(row.times))
    assert [row.doc_id for row in sampled_docs].count(-6) == 6


def test_empty_input_produces_empty_mix(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).report().isEmpty()


def test_running_total_accumulates_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS amount")
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = with_running_total(df, ["id"], "amount", "total")
    assert [total for *_, total in collect_sorted_rows(totals_df)] == list(
        accumulate(n % 7 for n in range(500))
    )
