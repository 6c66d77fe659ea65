"""Tests that corpus queries with a SQL equivalent exactly match DuckDB's results."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    make_random_text,
    make_document_table,
)
from tests.support import assert_same_table
from tradehouse.llm import queries

QUERIES_WITH_SQL = [
    "host_quality",
    "near_duplicate_groups",
    "nearest_vectors",
    "common_line_removal",
]
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

FOOTER = "All rights reserved by the Éditions Example company"
EDGE_CASE_TEXTS = [
    *(
        f"{make_random_text(n, 55)}\n\t{FOOTER.replace('All', 'ALL', n % 2)} \r\n{FOOTER}"
        for n in range(5)
    ),
    *[
        FOOTER.upper(),
        "a b c a b c",
        "a a a a",
        "A a\na a\n\n\na a",
        "x\nx\n x",
        make_random_text(0, 55),
    ],
]
EDGE_CASE_VECTORS = [
    [0.5, -0.001],
    None,
    [0.5, None],
    [float("nan"), 1],
    [float("inf"), 1],
    [-1, 0],
]


@pytest.fixture(scope="module")
def comparisons(spark, start_cases, data_root, tmp_path_factory) -> dict:
    def write_dataset(rows: list[dict], vectors: list) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        embeddings = {
            "vec_id": [25 * n - 50 for n in range(len(vectors))],
            "embedding": vectors,
        }
        pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
        pq.write_table(
            pa.table(embeddings, EMBEDDING_SCHEMA), data_dir / "embeddings.parquet"
        )
        return str(data_dir)

    edge_case_rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_dataset(edge_case_rows, EDGE_CASE_VECTORS * 4),
        "empty": write_dataset([], []),
    }

    def assert_matches_sql(dataset: str, query_name: str) -> None:
        with duckdb.connect() as conn:
            for table in ("documents", "embeddings"):
                conn.read_parquet(f"{data_dirs[dataset]}/{table}.parquet").create_view(
                    table
                )
            expected = pa.table(conn.sql(queries.get_equivalent_sql(query_name)))
        result_df = getattr(queries, query_name)(spark, data_dirs[dataset])
        assert_same_table(
            result_df.select(result_df.columns[: expected.num_columns]), expected
        )

    return start_cases(assert_matches_sql, "tables", "name")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_equivalent_sql(comparisons, tables, name):
    comparisons[tables, name].result()
