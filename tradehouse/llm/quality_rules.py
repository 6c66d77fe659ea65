"""Rule-based quality filtering for documents and their hosts.

Each host's failure rates are shrunk towards the mean across hosts using an empirical beta prior.
As a result, two bad pages are not enough to reject a small host, but two hundred are.
All rules are implemented as DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tradehouse.llm.steps import store
from tradehouse.llm.text import WORD_PATTERN, let, text_or_empty, words
from tradehouse.operators.joins import join_skewed

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
ANY_RULE = "any_rule"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Short or repetitive documents are always rejected.

    Every failure counts against the document's host. A host is rejected if its overall pass rate
    is below ``min_relative_pass_rate`` times the mean across hosts. Legitimate content, such as a
    table or a refrain, can fail the other rules, so they reject a document only if its host's
    failure rate for that rule exceeds ``tolerated_rate``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_mean_word_length: int = 15
    min_relative_pass_rate: float = 0.5
    tolerated_rate: float = 0.05

    def failures(self) -> dict[str, Column]:
        """Return a failure predicate on ``measures`` for each rule, plus one for any rule."""
        metrics = col("measures")
        failed = {
            "short": metrics.n_words < self.min_words,
            "repetitive": 100 * metrics.n_repeat_words
            > self.max_repeat_percent * metrics.n_words,
            "symbols": 100 * metrics.n_symbols
            > self.max_symbol_percent * metrics.word_chars,
            "duplicate_lines": 100 * metrics.n_dup_lines
            > self.max_duplicate_line_percent * metrics.n_lines,
            "long_words": metrics.word_chars
            > self.max_mean_word_length * metrics.n_words,
        }
        return failed | {ANY_RULE: greatest(*failed.values())}


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates. ``strength`` is its pseudo-count of documents."""

    mean: float
    strength: float

    WEAKEST, STRONGEST = 4.0, 1000.0

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to host rates by the method of moments, correcting for sampling variance."""
        sampling_variance = mean * (1 - mean) * mean_inverse_size
        if variance <= sampling_variance:
            return cls(mean, cls.STRONGEST)
        strength = (mean * (1 - mean) - variance) / (variance - sampling_variance)
        return cls(mean, min(max(strength, cls.WEAKEST), cls.STRONGEST))

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


@dataclass(frozen=True)
class QualityResults:
    """Quality results for each input row (``documents``) and each ``domain`` (``hosts``).

    ``hosts`` holds the failure counts, failure rates and rejection flag.
    """

    documents: DataFrame
    hosts: DataFrame

    def kept(self) -> DataFrame:
        """Return the passthrough columns of the documents that pass the filter."""
        return self.documents.where("kept").select("document.*")


def extract_domain(url_or_host: Column) -> Column:
    """Return the URL's host, falling back to the value itself, lowercased and without ``www.``."""
    host = coalesce(try_parse_url(url_or_host, lit("HOST")), trim(url_or_host))
    return nullif(regexp_replace(lower(host), r"^www\.", ""), lit(""))


def compute_quality_metrics(docs: DataFrame, **passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and a ``measures`` struct with the counts used by the rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    all_words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        *(column.alias(name) for name, column in passthrough_cols.items()),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(
            all_words, _find_candidate_repeat_starts(col("marks"))
        ),
        "n_lines": size(lines),
    }
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    hashed = tokenized.withColumn("marks", _pack_ngram_hashes(all_words))
    return hashed.select(*passthrough_cols, metrics.alias("measures"))


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
    carry: str = "*",
) -> QualityResults:
    """Apply the rules to each full text, evaluate the hosts, and join the host results back.

    ``source_col`` holds a URL or a host name. Each row of ``QualityResults.documents`` has a
    ``document`` struct (the input columns in ``carry``, nested to avoid name collisions), a
    ``measures`` struct, ``domain``, ``base_failed``, ``host_failure_rate`` and ``kept``.

    Null text is treated as empty and fails. A row without a source has no host and is evaluated on
    its text alone. Duplicate rows are all counted and returned, ``doc_id`` is unconstrained, a host
    exactly at the threshold is kept, and empty input produces empty results.
    """
    domain = extract_domain(col(source_col).cast("string"))
    metrics_df = store(
        compute_quality_metrics(docs, document=struct(carry), domain=domain),
        compression="zstd",
    )
    hosts = store(_evaluate_hosts(metrics_df, thresholds))
    failed = thresholds.failures()
    base_failed = failed["short"] | failed["repetitive"]
    systematic_failures = [
        is_failed & (col(f"{rule}_rate") > thresholds.tolerated_rate)
        for rule, is_failed in failed.items()
        if rule != ANY_RULE
    ]
    documents = join_skewed(metrics_df, hosts, "domain", how="left").select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        col(f"{ANY_RULE}_rate").alias("host_failure_rate"),
        (~greatest(base_failed, col("rejected"), *systematic_failures)).alias("kept"),
    )
    return QualityResults(documents, hosts)


def _pack_ngram_hashes(all_words: Column) -> Column:
    """Return sorted longs, one per n-gram: hash in the upper 32 bits, start index in the lower."""

    def pack_ngram(last_word: Column, start: Column) -> Column:
        prefix_words = (
            all_words[start + offset] for offset in range(REPEAT_NGRAM_SIZE - 1)
        )
        return shiftleft(xxhash64(*prefix_words, last_word), 32) + start

    return sort_array(
        transform(F.slice(all_words, REPEAT_NGRAM_SIZE, size(all_words)), pack_ngram)
    )


def _find_candidate_repeat_starts(packed_hashes: Column) -> Column:
    """Return the start indices of n-grams with a duplicate hash. This prunes most n-grams."""

    def matches_previous_hash(i: Column) -> Column:
        return shiftright(packed_hashes[i - 1].bitwiseXOR(packed_hashes[i]), 32) == 0

    indices = when(size(packed_hashes) > 1, sequence(lit(1), size(packed_hashes) - 1))
    pairs = transform(
        F.filter(indices, matches_previous_hash), lambda i: F.slice(packed_hashes, i, 2)
    )
    candidates = array_distinct(flatten(pairs))
    return transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )


def _count_repeated_words(all_words: Column, starts: Column) -> Column:
    """Count the words covered by exact duplicates among the n-grams at ``starts``."""

    def get_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(all_words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return struct(text.alias("run"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        repeated = F.filter(
            ngrams,
            lambda ngram, i: (ngram["run"] == get(ngrams, i - 1)["run"])
            | (ngram["run"] == get(ngrams, i + 1)["run"]),
        )
        positions = transform(
            repeated["start"],
            lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1),
        )
        return array_size(array_distinct(flatten(positions)))

    return zeroifnull(
        let(sort_array(transform(starts, get_ngram)), count_covered_words)
    )


def _evaluate_hosts(metrics_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    failed = thresholds.failures()
    failure_counts = {rule: col(f"{rule}_failures") for rule in failed}
    doc_count = col("documents")
    hosts = (
        metrics_df.where(col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count("*").alias("documents"),
            *(
                count_if(is_failed).alias(f"{rule}_failures")
                for rule, is_failed in failed.items()
            ),
        )
    )

    # Weight hosts equally so that a single large host cannot dominate the prior.
    def compute_moments(rate: Column) -> Column:
        return array(*map(zeroifnull, (avg(rate), var_pop(rate), avg(1 / doc_count))))

    moments = hosts.agg(
        *(
            compute_moments(failure_counts[rule] / doc_count).alias(rule)
            for rule in failed
        )
    ).first()
    priors = {rule: BetaPrior.from_moments(*moments[rule]) for rule in failed}
    min_pass_rate = thresholds.min_relative_pass_rate * (1 - priors[ANY_RULE].mean)
    return hosts.withColumns(
        {
            f"{rule}_rate": prior.shrink(failure_counts[rule], doc_count)
            for rule, prior in priors.items()
        }
    ).withColumn("rejected", 1 - col(f"{ANY_RULE}_rate") < min_pass_rate)
