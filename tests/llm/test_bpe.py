"""Tests that BPE encoding and decoding match the tokenizers library."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tradehouse.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tradehouse.llm.tokenizer import (
    STABLE_UNICODE_RANGES,
    WORD_BPE,
    Tokenizer,
    read_tokenizer,
)


@pytest.fixture(scope="module", params=[WORD_BPE, "byte_bpe_50k.json"])
def agrees(request):
    """Return a helper asserting that both encoders and the decoder match the library on a batch."""
    tokenizer_json = read_tokenizer(request.param)
    base_tokenizer = Tokenizer(tokenizer_json)
    codec = BytePairCodec(tokenizer_json)

    def assert_matches_reference(texts: list[str]) -> None:
        reference = base_tokenizer.library
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        for tokenizer in (base_tokenizer, codec):
            chunks = tokenizer.encode(pa.array(texts))
            assert [
                ids for _, id_lists in chunks for ids in id_lists.to_pylist()
            ] == expected
        decoded = codec.decode(pa.array(expected, pa.list_(pa.int32())))
        assert decoded.to_pylist() == reference.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


def test_stable_unicode_ranges_match_reference(agrees):
    characters = [
        chr(code_point)
        for low, high in STABLE_UNICODE_RANGES
        for code_point in range(low, high + 1)
    ]
    agrees([f"a{char}B {char}{char} {char}́" for char in characters])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(), min_size=1))
def test_arbitrary_text_matches_reference(agrees, texts):
    agrees(texts)


def test_special_tokens_contractions_and_whitespace_match_reference(agrees):
    agrees(["x<|endoftext|>y", "<|ENDOFTEXT|> <|startoftext|>", "It's 2026, WE'LL see"])
    agrees(["ΟΔΟΣ", " "])
    agrees([""])


def test_repeated_characters_and_long_words_match_reference(agrees):
    rng = random.Random(0)
    char_runs = [
        "".join(rng.choice("a.!-h") * rng.randint(1, 90) for _ in range(15))
        for _ in range(200)
    ]
    agrees(
        [*char_runs, "a" * 5001, "ab" * 3000, "".join(rng.choices("aaelt", k=200_000))]
    )


def test_encodes_and_decodes_each_edge_case_row(spark):
    tokenizer_json = read_tokenizer()
    reference = Tokenizer(tokenizer_json).library
    expected = Counter()
    for row in EDGE_CASE_ROWS:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        expected[
            row["doc_id"], tuple(ids), reference.decode(ids, skip_special_tokens=False)
        ] += 1
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS), tokenizer_json, decode=True
    )
    assert (
        Counter(
            (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
        )
        == expected
    )
    assert (
        decode_documents(encoded_df, tokenizer_json)
        .exceptAll(encoded_df.drop("ids"))
        .isEmpty()
    )


def test_handles_invalid_utf8_null_token_ids_and_empty_input(spark):
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF') AS text, NULL::array<int> AS ids"
    )
    assert (
        encode_documents(invalid_df, tokenizer_json, decode=True).first().decoded
        == "a�"
    )
    assert decode_documents(invalid_df, tokenizer_json).first().decoded == ""
    assert encode_documents(documents(spark, []), tokenizer_json).isEmpty()
