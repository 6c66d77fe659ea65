"""Toxicity scoring with a convolutional classifier and per-language threshold calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tradehouse.llm.batches import Batches, split_batches
from tradehouse.llm.convnet import ConvNet, NetSettings
from tradehouse.llm.steps import sample_by_hash, build_output_schema, store
from tradehouse.llm.text import document_key, valid_utf8_text, text_or_empty
from tradehouse.operators.joins import join_skewed

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Maximum training sample size per class."""

    documents: int = 10_000
    text_bytes: int = 16_000_000


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetSettings = NetSettings(),
) -> ConvNet:
    """Train the classifier on a bounded sample of full texts whose ``labels.toxic`` is 0 or 1.

    Sampling is hash-based for reproducibility, and sample weights restore the class distribution.
    Invalid labels and labels without a document are ignored, conflicting labels resolve to toxic,
    and rows are deduplicated. If either class has no examples, the model predicts a constant.
    """
    labelled = store(
        docs.select(
            "doc_id", document_key(), octet_length(text_or_empty()).alias("bytes")
        )
        .join(_deduplicate_labels(labels), "doc_id")
        .distinct()
        .withColumn("lot", xxhash64("key"))
    )
    negatives, positives = (
        sample_by_hash(
            labelled.where(col("toxic") == label), col("lot"), limits.documents
        )
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("lot", "key")
    )
    sampled_keys = (
        negatives.union(positives)
        .where(col("bytes") <= limits.text_bytes)
        .select("key", "toxic", "lot", cumulative_bytes.alias("bytes"))
        .where(col("bytes") <= limits.text_bytes)
    )
    sample = (
        docs.select(document_key(), valid_utf8_text())
        .join(broadcast(sampled_keys), "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("lot")
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    targets = sample["toxic"].to_numpy()
    weights = (
        np.array([class_counts[label] for label in targets])
        / np.bincount(targets)[targets]
    )
    return ConvNet(settings).fit(sample["text"].combine_chunks(), targets, weights)


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score`` for each row, scored on its full text alone.

    Null text is scored as an empty string. Empty input produces an empty result.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, limit=8 * 2**20):
            scores = pa.array(model.probabilities(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    texts = docs.select("doc_id", col("lang").cast("string"), valid_utf8_text())
    return store(
        texts.mapInArrow(
            score_batches,
            build_output_schema(texts, ["doc_id", "lang"], "score double"),
        )
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Select the ``threshold`` that maximises F1 over all labelled rows of each ``lang``.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_toxic`` toxic
    rows are omitted.
    """
    step, toxic = col("step"), col("toxic")
    histogram = (
        join_skewed(scored, _deduplicate_labels(labels), "doc_id")
        .groupBy("lang", floor(col("score") * THRESHOLD_STEPS).alias("bin"))
        .agg(count("*").alias("rows"), F.sum(toxic).alias("toxic"))
    )
    is_flagged = (col("bin") >= step).cast("int")
    f1 = try_divide(
        2 * F.sum(is_flagged * toxic), F.sum(is_flagged * col("rows") + toxic)
    )
    threshold = step / THRESHOLD_STEPS
    sort_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), step)
    return (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(f1.alias("f1"), F.sum(toxic).alias("toxic"))
        .where(toxic >= min_toxic)
        .groupBy("lang")
        .agg(max_by(threshold, sort_key).alias("threshold"))
    )


def flag_documents(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``flagged``. Null or unlisted languages use ``DEFAULT_THRESHOLD``."""
    return (
        join_skewed(scored, thresholds, "lang", how="left")
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    return (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
