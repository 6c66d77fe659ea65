"""Column expressions over documents."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build the ``key`` struct, a join key that works even if ``doc_id`` is null or duplicated.

    Rows share a key if they have the same ``doc_id``, ``text`` and ``extra_cols`` values.
    """
    return struct(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    ).alias("key")


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark would re-evaluate it for every array element when a lambda references it.
    """
    return transform(array(value), body)[0]
