"""Small synthetic corpora and helpers for building test documents."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

#: Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document key kept domain measures n_words line position hash dropped n_lines kept_text size
    queue epoch words target node tag root copy ids decoded score held_out row word count value path
""".split()


def make_random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible random text. Different seeds share words only by chance."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_doc(
    doc_id: int | None, text: str | None, source: str | None = "a", lang="en"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


#: Documents with edge-case texts and unique ids.
EDGE_CASE_DOCS = [
    make_doc(-(2**63), None, None, None),
    make_doc(-2, ""),
    make_doc(-3, " \t\n\x0b\x0c\r\n"),
    make_doc(-4, "One"),
    make_doc(
        -5, "  ÉCOLE\xa0école\x1fİ ΟΔΟΣ 😀\x00é \r\n\n<|endoftext|> 数据 #$%\n", "é"
    ),
    make_doc(2**63 - 1, make_random_text("long", 60_000) + "\n" + "x" * 100_000, None),
]

#: ``EDGE_CASE_DOCS`` plus null ids, a duplicate row, and two different texts with the same id.
EDGE_CASE_ROWS = [
    *EDGE_CASE_DOCS,
    make_doc(None, make_random_text("no id", 70)),
    make_doc(None, None),
    *[make_doc(-6, make_random_text("repeated", 80))] * 2,
    make_doc(-7, make_random_text("one text", 60)),
    make_doc(-7, make_random_text("another", 65)),
]


def make_document_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[dict], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return (
        spark.createDataFrame(make_document_table(rows))
        .repartition(partitions)
        .withColumns(conflicting_columns)
    )
