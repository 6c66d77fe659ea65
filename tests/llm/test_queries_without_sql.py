"""Tests that corpus queries with no SQL equivalent match plain Python and the tokenizers library."""

import struct
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, make_document_table, extract_words
from tests.support import collect_sorted_rows
from tradehouse.llm import queries
from tradehouse.llm.tokenizer import read_tokenizer


@pytest.fixture(scope="module")
def rows(data_root) -> list[dict]:
    sample_rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    return sorted(sample_rows + EDGE_CASE_DOCS, key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(make_document_table(rows[::-1]), path / "documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def encoded(rows) -> list[tuple]:
    """Return each document's id, token ids and decoded text, using the reference tokenizer."""
    reference = Tokenizer.from_str(read_tokenizer())
    results = []
    for row in rows:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        results.append(
            (row["doc_id"], ids, reference.decode(ids, skip_special_tokens=False))
        )
    return results


def test_bpe_round_trip_digests_match_reference(spark, folder, encoded):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        for doc_id, ids, decoded in encoded
    ]


def test_token_file_offsets_and_checksums_match_reference(spark, folder, encoded):
    expected, offset = [], 0
    for doc_id, ids, _ in encoded:
        n_tokens = len(ids) + 1
        expected.append(
            (
                doc_id,
                offset,
                n_tokens,
                zlib.crc32(struct.pack(f"<{n_tokens}I", *ids, 2)),
            )
        )
        offset += n_tokens
    assert collect_sorted_rows(queries.token_file_round_trip(spark, folder)) == expected


def test_source_mix_targets_match_reference(spark, folder, rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(extract_words(row["text"]))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    for source in sorted(
        word_counts, key=lambda source: word_counts[source] / weights[source]
    ):
        remaining_budget = word_counts.total() - sum(targets.values())
        remaining_weight = sum(weights.values())
        targets[source] = min(
            3 * word_counts[source],
            remaining_budget * weights.pop(source) / remaining_weight,
        )

    report = queries.source_mix(spark, folder).collect()
    assert {row.source: row.source_size for row in report} == word_counts
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(row.taken <= 3 * row.size for row in report)
    unused_budget = word_counts.total() - sum(row.taken for row in report)
    assert 0 <= unused_budget < max(row.size for row in report)
