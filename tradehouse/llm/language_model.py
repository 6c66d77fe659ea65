"""Document scoring with a hidden Markov language model trained on the corpus itself.

Each frequent token has its own symbol. All other tokens share the rare symbol, whose probability is
split among them by their add-one smoothed counts. The model therefore defines a proper distribution
over the same outcomes as the add-one unigram baseline: every training token plus an unknown token.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from tradehouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    from_binary,
    chunk_slices,
    split_batches,
    split_words,
    to_binary,
    to_lists,
)
from tradehouse.llm.markov import HiddenMarkovModel, split_sequences, seed_counts
from tradehouse.llm.steps import build_output_schema, store
from tradehouse.llm.text import text_or_empty
from tradehouse.operators.joins import join_skewed

RARE, END, FIRST_WORD = 0, 1, 2
_SYMBOL_DTYPE = np.dtype("<u2")
_BATCH_BYTES = 12 * 2**20
_SYMBOLS_PER_CHUNK = 2**17


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Up to ``model_words`` words get their own symbols. Counts for up to ``lookup_words`` words are
    sent to every task as a lookup table, and counts for rarer words are joined. Training reads every
    token, in sequences of at most ``stretch`` tokens to bound memory; scoring does not split texts.
    """

    states: int = 12
    iterations: int = 4
    model_words: int = 30_000
    lookup_words: int = 300_000
    stretch: int = 256

    def __post_init__(self) -> None:
        if FIRST_WORD + self.model_words > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("The model's words must fit 16-bit symbols")


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    Tokens are the ASCII-lowercased words followed by an end token. Each input row produces
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    the baseline's log10 probability ``base_score``, the model's ``score`` and its ``perplexity``.

    A null text yields only the end token. Rows where ``held_out`` is null are used for training,
    and repeated rows are not deduplicated. Without training rows the model is uniform. Empty input
    gives an empty result.
    """
    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    train_texts = texts.where("NOT held_out").select("text")
    word_counts = store(
        train_texts.mapInArrow(_count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = _Vocabulary.of(word_counts, train_texts.count(), settings)
    encoded_ddl = (
        "symbols binary, n_known long, log_counts double, rare_log_counts double"
    )
    schema = build_output_schema(
        texts, ["doc_id", "held_out"], f"{encoded_ddl}, unlisted array<string>"
    )
    row_id = monotonically_increasing_id()
    encoded = store(
        texts.mapInArrow(vocabulary.encode, schema).withColumn("row", row_id)
    )
    model = _train(
        encoded.where("NOT held_out").select("symbols"), vocabulary.kinds, settings
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "symbols", _BATCH_BYTES):
            symbols, offsets = from_binary(batch["symbols"], _SYMBOL_DTYPE)
            n_rare = np.add.reduceat(symbols == RARE, offsets[:-1], dtype=np.int64)
            log_probs = model.log10_likelihoods(symbols, offsets) - n_rare * np.log10(
                rare_total
            )
            yield (
                batch.drop_columns("symbols")
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column("path", pa.array(log_probs))
            )

    rare_total = vocabulary.rare_outcomes
    passthrough_cols = [
        "row",
        "doc_id",
        "held_out",
        "n_known",
        "log_counts",
        "rare_log_counts",
    ]
    scored = encoded.select(*passthrough_cols, "symbols").mapInArrow(
        score_batches,
        build_output_schema(encoded, passthrough_cols, "n_tokens long, path double"),
    )
    lookup_miss_stats = (
        join_skewed(
            encoded.select("row", explode("unlisted").alias("word")),
            word_counts,
            "word",
        )
        .groupBy("row")
        .agg(count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("joined"))
    )
    joined_log_counts = zeroifnull("joined")
    n_tokens = col("n_tokens")
    baseline = (
        col("log_counts")
        + joined_log_counts
        - n_tokens * log10(lit(vocabulary.outcomes))
    )
    log_likelihood = col("path") + col("rare_log_counts") + joined_log_counts
    return scored.join(lookup_miss_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("found")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        baseline.alias("base_score"),
        log_likelihood.alias("score"),
        F.pow(10, -log_likelihood / n_tokens).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A lookup table of counts for the most frequent training words, plus overall token totals."""

    words: pa.Array
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int
    kinds: int

    @classmethod
    def of(
        cls, word_counts: DataFrame, num_docs: int, settings: ModelSettings
    ) -> "_Vocabulary":
        # Safe to collect: n tokens produce fewer than sqrt(2n) distinct counts.
        histogram = (
            word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        freqs = histogram["count"].to_numpy()
        words_per_freq = histogram["words"].to_numpy()
        freq_cutoff = int(
            freqs[words_per_freq.cumsum() > settings.lookup_words].max(initial=0)
        )
        lookup = word_counts.where(col("count") > freq_cutoff).toArrow()
        lookup = lookup.sort_by([("count", "descending"), ("word", "ascending")])
        lookup_counts = lookup["count"].to_numpy()
        # Words seen once or twice map to RARE, so that the states learn the rate of unseen words.
        num_symbols = FIRST_WORD + min(
            settings.model_words, int((lookup_counts > 2).sum())
        )
        num_tokens = int(freqs @ words_per_freq) + num_docs
        num_distinct = int(words_per_freq.sum()) + (num_docs > 0)
        return cls(
            lookup["word"].combine_chunks(),
            lookup_counts,
            num_docs,
            num_tokens,
            num_distinct,
            num_symbols,
        )

    @property
    def outcomes(self) -> int:
        """The sum of add-one smoothed counts over all tokens."""
        return self.tokens + self.distinct + 1

    @property
    def rare_outcomes(self) -> int:
        """The sum of add-one smoothed counts over the tokens mapped to ``RARE``."""
        frequent_counts = self.counts[: self.kinds - FIRST_WORD] + 1
        return self.outcomes - int(frequent_counts.sum()) - self.ends - (self.ends > 0)

    def encode(self, batches: Batches) -> Batches:
        """Encode each text as symbols, summing log counts of lookup hits and listing the misses."""
        missing_id = len(self.words)
        end_id = len(self.words) + 1
        id_to_symbol = np.arange(FIRST_WORD, FIRST_WORD + end_id + 1)
        id_to_symbol[id_to_symbol >= self.kinds] = RARE
        id_to_symbol[end_id] = END
        id_to_symbol = id_to_symbol.astype(_SYMBOL_DTYPE)
        log_count = np.log10(np.append(self.counts, [0, self.ends]) + 1)
        rare_log_count = log_count * (id_to_symbol == RARE)
        for batch in split_batches(batches, limit=_BATCH_BYTES):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            token_ids = pc.index_in(words, self.words).fill_null(missing_id).to_numpy()
            missing_positions = np.flatnonzero(token_ids == missing_id)
            missing_offsets = np.searchsorted(missing_positions, offsets)
            n_known = np.diff(offsets) - np.diff(missing_offsets) + (self.ends > 0)
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = sizes_to_offsets(np.diff(offsets) + 1)
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": to_binary(id_to_symbol[token_ids], offsets),
                "n_known": n_known,
                "log_counts": np.add.reduceat(log_count[token_ids], offsets[:-1]),
                "rare_log_counts": np.add.reduceat(
                    rare_log_count[token_ids], offsets[:-1]
                ),
                "unlisted": to_lists(words.take(missing_positions), missing_offsets),
            }
            yield pa.record_batch(columns)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        words, _ = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "count"])


def _train(
    sequences: DataFrame, num_symbols: int, settings: ModelSettings
) -> HiddenMarkovModel:
    shape = (settings.states, num_symbols + settings.states + 1)
    count_fn = partial(seed_counts, settings.states, num_symbols)
    for _ in range(settings.iterations + 1):
        model = HiddenMarkovModel.from_counts(
            _aggregate_counts(sequences, count_fn, shape, settings.stretch)
        )
        count_fn = model.expected_counts
    return model


def _aggregate_counts(
    sequences: DataFrame, count_fn: Callable, shape: tuple, max_seq_len: int
) -> np.ndarray:
    """Sum count matrices within each partition, then column by column across partitions."""
    state_cols = [f"state_{i}" for i in range(shape[0])]

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(shape)
        for batch in batches:
            symbols, offsets = from_binary(batch["symbols"], _SYMBOL_DTYPE)
            offsets = split_sequences(offsets, max_seq_len)
            for chunk in chunk_slices(np.diff(offsets), _SYMBOLS_PER_CHUNK):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                totals += count_fn(
                    symbols[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
        nonzero_events = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_events, *totals.take(nonzero_events, axis=1)],
            names=["event", *state_cols],
        )

    schema = ", ".join(["event long", *(f"{state} double" for state in state_cols)])
    event_counts = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("event")
        .agg(*(F.sum(state).alias(state) for state in state_cols))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[:, event_counts["event"].to_numpy()] = [
        event_counts[state].to_numpy() for state in state_cols
    ]
    return totals
