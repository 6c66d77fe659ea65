"""Tests for quality metrics, the beta prior and host-level filtering."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    make_random_text,
    extract_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tradehouse.llm.quality_rules import (
    BetaPrior,
    evaluate_documents,
    compute_quality_metrics,
)


def make_host_docs(host: str | None, n_valid: int, n_spam: int) -> list[dict]:
    texts = [make_random_text((host, n), 60) for n in range(n_valid)] + [
        "buy now " * 40
    ] * n_spam
    return [
        make_doc(n, text, host and f"https://{host}/page/{n}")
        for n, text in enumerate(texts)
    ]


def test_rejects_large_spam_host_but_not_host_with_few_documents(spark):
    host_docs = [make_host_docs(f"good{n}.example", 20, n % 3) for n in range(20)]
    host_docs += [
        make_host_docs("www.SPAM.example", 4, 100),
        make_host_docs("spam.example", 4, 100),
    ]
    host_docs += [make_host_docs("small.example", 1, 2), make_host_docs(None, 2, 50)]
    result = evaluate_documents(documents(spark, sum(host_docs, [])))
    rejected_df = result.hosts.where("rejected")
    assert collect_sorted_rows(rejected_df, "domain", "documents") == [
        ("spam.example", 208)
    ]
    retained_counts = Counter(
        domain
        for (domain,) in collect_sorted_rows(result.documents.where("kept"), "domain")
    )
    assert retained_counts == {"small.example": 1, None: 2} | {
        f"good{n}.example": 20 for n in range(20)
    }
    small_host = result.hosts.where("domain = 'small.example'").first()
    assert 0.1 < small_host.repetitive_rate < 2 / 3
    assert small_host.short_rate == 0


def test_host_at_corpus_failure_rate_is_not_rejected(spark):
    assert (
        evaluate_documents(documents(spark, make_host_docs("only.example", 3, 30)))
        .kept()
        .count()
        == 3
    )


def test_drops_symbol_heavy_documents_only_when_frequent_for_host(spark):
    def make_symbol_heavy_docs(host: str | None, count: int) -> list[dict]:
        return [
            make_doc(-1, make_random_text(n, 60).replace(" ", " | "), host)
            for n in range(count)
        ]

    rows = sum((make_host_docs(f"host{n}.example", 40, 0) for n in range(6)), [])
    rows += (
        make_symbol_heavy_docs("host0.example", 1)
        + make_symbol_heavy_docs("host1.example", 8)
        + make_symbol_heavy_docs(None, 2)
    )
    evaluated_df = evaluate_documents(documents(spark, rows)).documents
    dropped_rows = collect_sorted_rows(
        evaluated_df.where("NOT kept"), "domain", "document.doc_id", "base_failed"
    )
    assert dropped_rows == [("host1.example", -1, False)] * 8


def test_beta_prior_recovers_true_mean_and_strength():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 200_000)
    rates = rng.binomial(sizes, rng.beta(4, 16, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.05)


def test_evaluation_preserves_edge_case_rows_and_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = evaluate_documents(docs)
    word_counts = [len(extract_words(row["text"])) for row in EDGE_CASE_ROWS]
    expected = Counter(
        (row["doc_id"], n, n >= 50)
        for row, n in zip(EDGE_CASE_ROWS, word_counts, strict=True)
    )
    actual = collect_sorted_rows(
        result.documents, "document.doc_id", "measures.n_words", "kept"
    )
    assert Counter(actual) == expected
    assert result.kept().dtypes == docs.dtypes
    assert result.kept().exceptAll(docs).isEmpty()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about twenty pairs collide on their 32-bit hash.
    text = " ".join(map(str, [*range(400_000), 7, 8, 9]))
    assert (
        compute_quality_metrics(documents(spark, [make_doc(1, text)]))
        .first()
        .measures.n_repeat_words
        == 6
    )


def test_text_is_split_once_without_python_udfs(spark):
    plan = get_physical_plan(compute_quality_metrics(documents(spark, EDGE_CASE_ROWS)))
    assert plan.count(r"regexp_extract_all(coalesce(text") == 2
    assert "Python" not in plan
