"""Tests for line deduplication at the length and frequency thresholds and on edge-case rows."""

from collections import Counter

from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, documents
from tests.support import collect_sorted_rows
from tradehouse.llm.line_dedup import drop_common_lines, rewrite_documents

LONG, SHORT = "é" * 40, "é" * 39


def test_line_removal_requires_min_length_and_document_frequency(spark):
    rare_line = "r" * 40
    rows = [
        make_doc(n, f"{SHORT}\n {LONG}\t\n" + f"{rare_line}\n{rare_line}" * (n > 0))
        for n in range(5)
    ]
    result_df = drop_common_lines(documents(spark, rows + rows[1:2]))
    assert collect_sorted_rows(
        result_df, "document.doc_id", "n_lines", "n_dropped", "kept_text"
    ) == [
        (0, 3, 1, f"{SHORT}\n"),
        *[(n, 4, 1, f"{SHORT}\n{rare_line}\n{rare_line}") for n in (1, 1, 2, 3)],
        (4, 4, 0, rows[4]["text"]),
    ]


def test_rewrite_changes_only_rows_with_dropped_lines(spark):
    long_doc = make_doc(1, f"{LONG}\nx\n" * 20_000)
    affected_rows = [
        make_doc(None, LONG),
        make_doc(-7, f"{LONG}\nown"),
        long_doc,
        make_doc(2, LONG),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *affected_rows, make_doc(3, LONG)])
    rewritten_df = rewrite_documents(drop_common_lines(docs))
    expected_rows = [
        make_doc(None, ""),
        make_doc(-7, "own"),
        make_doc(1, "x\n" * 20_000),
        make_doc(2, ""),
        make_doc(3, LONG),
    ]
    assert rewritten_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(rewritten_df)) == Counter(
        collect_sorted_rows(documents(spark, EDGE_CASE_ROWS + expected_rows))
    )
