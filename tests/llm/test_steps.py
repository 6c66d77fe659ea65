"""Tests for the steps shared by several operators."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import collect_sorted_rows
from tradehouse.llm.steps import sample_by_hash


@pytest.mark.parametrize("count", [0, 50, 30_000])
def test_sample_by_hash_returns_distinct_rows_with_smallest_hashes(spark, count):
    df = spark.range(count).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    hash_col = xxhash64("id")
    assert collect_sorted_rows(
        sample_by_hash(df, hash_col, 300)
    ) == collect_sorted_rows(df.distinct().orderBy(hash_col).limit(300))
