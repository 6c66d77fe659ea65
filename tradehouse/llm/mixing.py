"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. An entry's virtual finish time is the
cumulative word count of its queue, divided by the source's target. Sorting all entries by finish
time interleaves the sources, so any contiguous range of the mix approximates the target
proportions. The mix is truncated at the word budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tradehouse.llm.steps import with_running_total, store
from tradehouse.llm.text import document_key, text_or_empty, words
from tradehouse.operators.joins import join_skewed

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan without the text. ``key`` identifies a document and ``queue`` a source.

    ``stream`` has one row each time a document is sampled, with its ``epoch``, its virtual
    ``finish`` time and the cumulative ``words_so_far``, which is the sort key of the mix.
    """

    documents: DataFrame
    targets: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        sample_counts = self.stream.groupBy("key").agg(count("*").alias("times"))
        return (
            join_skewed(self.documents, self.targets, "queue")
            .join(sample_counts, "key", "left")
            .withColumn("times", zeroifnull("times"))
            .withColumn("row", explode(sequence(lit(1), "rows")))
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                (col("size") * col("times")).alias("taken"),
                "times",
                "key.source",
            )
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from, returning each row once per sample.

        The input row is nested in the ``document`` struct. Sort by ``words_so_far`` for mix order.
        """
        keyed = docs.select(struct("*").alias("document"), document_key("source"))
        return keyed.join(self.stream, "key").select(
            "document", "epoch", "words_so_far"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_fraction`` of the corpus word count across ``source`` values by weight.

    If ``weights`` is a mapping, unlisted sources get weight 0. A sequence is assigned round-robin
    to the sources in code point order, nulls last. No source is read more than ``max_epochs``
    times; any shortfall is redistributed to the others by weight. Documents are never split.

    The plan depends only on the rows and the seed, not on row order or partitioning; ties in
    finish time go to the smaller ``doc_id``. Null is treated as a regular source and ``doc_id``
    may be null. Texts that are null or have no words are never sampled. Duplicate rows all count,
    and are sampled together. Empty input produces an empty mix.
    """
    documents = store(
        docs.select(
            document_key("source"),
            size(words(text_or_empty())).cast("long").alias("size"),
        )
        .groupBy("key", "size")
        .agg(count("*").alias("rows"))
        .withColumns(
            {"queue": struct("key.source"), "words": col("size") * col("rows")}
        )
    )
    sources = store(
        _assign_weights(
            documents.groupBy("queue").agg(F.sum("words").alias("source_size")), weights
        )
    )
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(sources, budget, max_epochs)

    epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs))
    entries = (
        join_skewed(documents.where("words > 0"), targets.where("target > 0"), "queue")
        .withColumn("epoch", explode(sequence(lit(1), epochs.cast("int"))))
        .select("queue", "key", "epoch", "words", "target")
    )
    sort_keys = ["queue", "epoch", xxhash64(lit(seed), "epoch", "key"), "key"]
    # Use one running total across all queues, so even a very large source spans many tasks.
    queued = with_running_total(entries, sort_keys, "words", "end")
    queue_offsets = queued.groupBy("queue").agg(
        F.min(col("end") - col("words")).alias("start")
    )
    finish_time = (col("end") - col("start")) / col("target")
    scheduled = join_skewed(queued, queue_offsets, "queue").select(
        "key", "epoch", "words", finish_time.alias("finish")
    )
    stream = with_running_total(scheduled, ["finish", "key"], "words", "words_so_far")
    return MixPlan(documents, targets, stream.where(col("words_so_far") <= budget))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            [((source,), float(weight)) for source, weight in weights.items()],
            "queue struct<source: string>, weight double",
        )
        return sources.join(weights_df, "queue", "left").fillna(0.0, ["weight"])
    sort_keys = [asc_nulls_last("queue.source")]
    numbered = with_running_total(
        sources.withColumn("one", lit(1)), sort_keys, "one", "number"
    )
    weight = get(
        lit([*map(float, values)]), ((col("number") - 1) % len(values)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source saturates."""
    capacity = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_saturated = capacity <= level * col("weight")
        saturated_words, remaining_weight = sources.agg(
            F.sum(when(is_saturated, capacity).otherwise(0)),
            F.sum(when(~is_saturated, col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (budget - saturated_words) / float(remaining_weight)
            if remaining_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(capacity, level * col("weight")))
        level = next_level
