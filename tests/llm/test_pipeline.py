"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    make_random_text,
    make_document_table,
)
from tests.support import collect_sorted_rows
from tradehouse.llm.steps import store

FOOTER = "This footer stands at the end of many of the documents"


def test_each_stage_transforms_previous_stage_output(spark):
    valid_rows = [
        make_doc(n, f"{make_random_text(n, 60)}\n{FOOTER}", "abc"[n % 3])
        for n in range(30)
    ]
    rejected_rows = [
        make_doc(100, "too short"),
        make_doc(101, "again and " * 50),
        make_doc(102, make_random_text(0, 61)),
    ]
    docs = documents(spark, valid_rows + rejected_rows + EDGE_CASE_ROWS)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    _, filtered_ids, line_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
        for result in results
    )

    assert (
        filtered_ids
        == line_dedup_ids
        == Counter([*range(30), 102, None, -6, -6, -7, -7, 2**63 - 1])
    )
    assert collect_sorted_rows(
        results[2].where(results[2].text.contains(FOOTER)), "doc_id"
    ) == [(29,)]
    assert filtered_ids - near_dedup_ids == Counter([102, -6])
    # The very long text raises the word budget enough to sample every small source for three epochs.
    assert {mixed_ids[n] for n in range(30)} == {3}
    assert encoded_ids == mixed_ids
    assert results[-1].where("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


def test_mix_interleaves_sources(spark):
    docs = documents(
        spark, [make_doc(n, make_random_text(n, 10), "abc"[n % 3]) for n in range(48)]
    )
    sources = [
        row.source
        for row in corpus_pipeline.mix_sources(spark, docs, "unused").collect()
    ]
    window_counts = [Counter(sources[start : start + 8]) for start in range(0, 48, 8)]
    assert window_counts == [{"a": 5, "b": 2, "c": 1}] * 6


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
