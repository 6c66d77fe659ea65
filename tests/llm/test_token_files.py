"""Tests for variable-length integer encoding and token file round trips."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, documents, make_random_text
from tests.support import collect_sorted_rows, session_settings
from tradehouse.llm.token_files import (
    MAGIC,
    pack,
    read_token_files,
    unpack,
    write_token_files,
)
from tradehouse.llm.tokenizer import Tokenizer, read_tokenizer


def test_pack_separates_control_and_data_bytes():
    control, data = pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@pytest.mark.parametrize("count", range(9))
def test_values_at_byte_length_boundaries_round_trip(count):
    values = np.array(
        [0, 2**8 - 1, 2**8, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1][:count]
    )
    assert unpack(*pack(values), count).tolist() == values.tolist()


def test_token_files_store_every_row_in_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        make_doc(n * 37 % 101, make_random_text(n, n)) for n in range(101)
    ]
    folder = tmp_path / "token files"
    tokenizer_definition = read_tokenizer()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), str(folder), tokenizer_definition, end_id=2
        )
    shards = sorted(folder.glob("shards/*.bin"))
    # Simulate a partial shard left behind by a task whose executor was lost.
    (folder / "shards/000000-0.bin").write_bytes(MAGIC + b"cut off")

    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    reference_tokenizer = Tokenizer(tokenizer_definition).library
    tokens = [
        (
            *reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids,
            2,
        )
        for row in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_rows
    ) == Counter(zip((row["doc_id"] for row in rows), tokens, strict=True))
    non_null_ids = sorted(row["doc_id"] for row in rows if row["doc_id"] is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    token_counts = Counter(token for ids in tokens for token in ids)
    tokens_by_frequency = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    ranks_df = spark.read.parquet(f"{folder}/ranks")
    assert collect_sorted_rows(ranks_df, "rank", "id") == [
        *enumerate(tokens_by_frequency)
    ]
    assert len(shards) > 1
    assert sum(shard.stat().st_size for shard in shards) < 1.3 * token_counts.total()

    shards[0].write_bytes(MAGIC)
    with pytest.raises(PythonException, match="manifest lists"):
        read_token_files(spark, str(folder)).collect()


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), read_tokenizer(), end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []), str(tmp_path), read_tokenizer(), end_id=2
        )
