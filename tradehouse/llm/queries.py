"""Predefined queries for the corpus operators, each taking ``(spark, data_dir)``.

They read the full ``documents``, ``labels`` and ``embeddings`` tables from ``data_dir``. Queries
expressible in SQL have a DuckDB equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from tradehouse.llm import toxicity
from tradehouse.llm.bpe import encode_documents
from tradehouse.llm.jaccard_join import jaccard_join
from tradehouse.llm.language_model import score_documents
from tradehouse.llm.line_dedup import drop_common_lines
from tradehouse.llm.mixing import plan_mix
from tradehouse.llm.quality_rules import evaluate_documents
from tradehouse.llm.token_files import read_token_files, write_token_files
from tradehouse.llm.tokenizer import read_tokenizer
from tradehouse.llm.vector_search import quantize, top_inner_products
from tradehouse.session import make_scratch_folder

#: Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
#: End-of-document token id in the token files.
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of ``ids`` (as decimal text) and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after host-level filtering."""
    results = evaluate_documents(
        read_table(spark, data_dir, "documents"), carry="doc_id"
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.documents.select(
        "document.doc_id",
        *(f"measures.{metric}" for metric in metric_names),
        "base_failed",
        "kept",
        "domain",
        "host_failure_rate",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).report()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, read_tokenizer(), decode=True).select(
        "doc_id", *token_digests()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training.

    ``predicted`` uses a fixed threshold of 0.5, while ``flagged`` uses a per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_classifier(docs, labels))
    return toxicity.flag_documents(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity on 5-word shingles."""
    results = jaccard_join(read_table(spark, data_dir, "documents"))
    return results.documents.select("doc_id", "n_shingles", "component_id")


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    return score_documents(read_table(spark, data_dir, "documents"), _in_fold(2, of=7))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), scale=256).alias("vector")
    )
    return top_inner_products(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    output_dir = make_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, read_tokenizer(), END_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a digest of the remaining text."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
