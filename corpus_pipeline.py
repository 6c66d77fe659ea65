"""Preprocess raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including
any extra columns. The first stage filters out null and empty texts. Null ids and sources are
allowed, and empty input produces empty output. See each operator's docstring for details.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradehouse.llm.bpe import encode_documents
from tradehouse.llm.jaccard_join import jaccard_join
from tradehouse.llm.line_dedup import drop_common_lines, rewrite_documents
from tradehouse.llm.mixing import plan_mix
from tradehouse.llm.quality_rules import evaluate_documents
from tradehouse.llm.queries import SOURCE_WEIGHTS, read_table, token_digests
from tradehouse.llm.steps import store
from tradehouse.llm.tokenizer import read_tokenizer
from tradehouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or rejected by host-level quality rules."""
    return evaluate_documents(docs).kept()


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. Rows are retained even if their text becomes empty."""
    return rewrite_documents(drop_common_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return jaccard_join(docs).keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows in mix order, sampling each up to three times and skipping those with no words."""
    return (
        plan_mix(docs, SOURCE_WEIGHTS)
        .take(docs)
        .orderBy("words_so_far")
        .select("document.*")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, and digests of the ids and the decoded text."""
    encoded_df = encode_documents(docs, read_tokenizer(), decode=True)
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the encoded mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
