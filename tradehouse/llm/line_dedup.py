"""Line-level deduplication of boilerplate such as menus, footers and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tradehouse.llm.steps import store
from tradehouse.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    let,
    text_or_empty,
)
from tradehouse.operators.joins import join_skewed


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop each common line from all documents except the one with the largest ``doc_id``.

    Lines are split on ``\\n``, then trimmed and ASCII-lowercased for comparison. A normalised line
    is common if it has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. Each input row produces a row with the struct ``document`` (all input columns, nested
    to avoid name collisions), ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null text counts as one empty line. Rows that share a ``doc_id`` count as one document, and
    null is the smallest ID. Empty input gives an empty result. Finding common lines shuffles only
    hashes and positions; the texts are shuffled once, to join with the positions to drop.
    """
    line_hashes = store(_hash_lines(docs, min_length))
    common_lines = (
        line_hashes.select("hash", "check", "key.doc_id")
        .distinct()
        .groupBy("hash", "check")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(col("documents") >= min_documents)
    )
    drops_by_doc = store(
        join_skewed(line_hashes, common_lines, "hash", "check")
        .where(~col("key.doc_id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    keyed_docs = docs.select(struct("*").alias("document"), document_key())
    text = coalesce(col("document.text").cast("string"), lit(""))
    dropped_positions = col("dropped")
    # Use a sort-merge join: positions compress so well that file size understates broadcast size.
    return keyed_docs.join(drops_by_doc.hint("merge"), "key", "left").select(
        "document",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        zeroifnull(array_size(dropped_positions)).cast("long").alias("n_dropped"),
        when(dropped_positions.isNull(), text)
        .otherwise(_remove_lines_at(text, dropped_positions))
        .alias("kept_text"),
    )


def rewrite_documents(deduplicated: DataFrame) -> DataFrame:
    """Rebuild the input rows of ``drop_common_lines``, updating ``text`` and any ``n_chars``.

    Rows with no dropped lines are unchanged. If every line was dropped, the text is empty.
    """
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in deduplicated.schema["document"].dataType.names:
        updated_doc = updated_doc.withField("n_chars", length("kept_text"))
    document = when(col("n_dropped") > 0, updated_doc).otherwise(col("document"))
    return deduplicated.select(inline(array(document)))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and two 64-bit hashes of each normalised line meeting ``min_length``.

    The two hashes form a composite key for the line.
    """
    return (
        docs.select(document_key(), split(text_or_empty(), "\n").alias("lines"))
        .select("key", posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .where(length("line") >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .select(
            "key",
            "position",
            xxhash64("line").alias("hash"),
            xxhash64(lit(1), "line").alias("check"),
        )
    )


def _remove_lines_at(text: Column, dropped_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
