"""Scan text for secrets, using a random forest to filter out false positives.

A high-recall regex finds candidates: values assigned to a name such as ``password``, passwords in
URLs, and any long run of token characters. Most are checksums, ids, placeholders or long words.
The forest is trained on reviewed findings to classify them by length, character transitions,
dictionary coverage, path and surrounding words. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tradehouse.llm.steps import sample_by_hash, store
from tradehouse.llm.text import document_key, text_or_empty

#: Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 40

# Regex fragments for keywords that indicate a secret, a harmless random value or a placeholder.
SECRET_NAME_PATTERN = (
    "password|passwd|passphrase|pwd|secret|token|key|auth|bearer|credential"
)
NON_SECRET_NAME_PATTERN = (
    "sha|md5|hash|checksum|digest|integrity|commit|revision|etag|uuid|[_ -]id|image"
)
PLACEHOLDER_PATTERN = "example|sample|dummy|placeholder|your|here|change|replace|insert|redacted|test|none"

# Regex for each path category.
PATH_PATTERNS = {
    "sample_path": "test|spec|fixture|mock|example|sample|docs?/|readme",
    "settings_path": r"\.env|config|settings|credential|secret|\.(ya?ml|ini|toml|properties)$",
    "generated_path": r"lock|\.sum$|\.min\.|vendor|node_modules|changelog|\.log$",
}

# The first two lookbehinds are cheap and short-circuit the expensive ones at nearly all positions.
CANDIDATE_PATTERN = (
    r"""(?<=[=:"' ])(?<=[=:] ?["']?)(?:"""
    rf"""(?<=(?i:{SECRET_NAME_PATTERN})s?["']? ?[=:] ?["']?)[^\s"']{{6,}}+"""
    r"|(?<=://[^\s/:]{1,32}:)[^\s/@]{4,128}+(?=@))"
    r"|(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
)
_DELIMITER = "\x00"


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest (``None`` if the training data lacked a class) and its dictionary."""

    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``is_secret`` to the findings. Without a model, all are flagged."""
        scored = findings.select(
            struct("*").alias("finding"), _build_feature_vector(self.dictionary)
        )
        score = lit(1.0)
        if self.forest is not None:
            scored = self.forest.transform(scored)
            score = vector_to_array("probability")[1]
        finding = col("finding").withField("score", score)
        return scored.select(
            inline(array(finding.withField("is_secret", score >= threshold)))
        )


def scan_secrets(
    docs: DataFrame, labelled: DataFrame, path_col: str = "source"
) -> DataFrame:
    """Find candidates in each full text and classify them with a model trained on ``labelled``.

    Each row has ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``. To avoid leaking
    secrets, ``preview`` holds only the first characters of the value. See ``find_candidates`` and
    ``train_filter`` for edge cases; empty input produces an empty result.
    """
    classified = train_filter(labelled, find_common_words(docs)).judge(
        find_candidates(docs, path_col)
    )
    return classified.select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        substring("value", 1, 3).alias("preview"),
        "score",
        "is_secret",
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return each candidate's ``doc_id``, ``start``, ``value``, ``path``, ``before`` and ``after``.

    ``start`` is a zero-based code point offset, and the context stops at adjacent candidates. Null
    and empty texts have no candidates, NUL is treated as a space, candidates from duplicate rows
    are deduplicated, and ``doc_id`` and the path may be null. Only the candidates are shuffled.
    """
    # Run the regex once to wrap each match in delimiters, so gaps and candidates alternate.
    text = replace(text_or_empty(), lit(_DELIMITER), lit(" "))
    delimited = regexp_replace(text, CANDIDATE_PATTERN, f"{_DELIMITER}$0{_DELIMITER}")
    path = col(path_col).cast("string").alias("path")
    parts = col("parts")
    part_idx = col("number")
    length = F.length("value")
    match_indices = when(size(parts) > 1, sequence(lit(1), size(parts) - 1, lit(2)))
    doc_window = Window.partitionBy("key", "path").orderBy(part_idx)
    return (
        docs.select(document_key(), path, split(delimited, _DELIMITER).alias("parts"))
        .withColumn("number", explode(match_indices))
        .select(
            "key",
            "path",
            part_idx,
            parts[part_idx].alias("value"),
            F.length(parts[part_idx - 1]).alias("gap"),
            substring(parts[part_idx - 1], -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                "before"
            ),
            substring(parts[part_idx + 1], 1, CONTEXT_CHARS).alias("after"),
        )
        .distinct()
        .withColumn("start", F.sum(col("gap") + length).over(doc_window) - length)
        .select("key.doc_id", "start", "value", "path", "before", "after")
    )


def find_common_words(
    docs: DataFrame, max_words: int = 2000, min_documents: int = 5
) -> list[str]:
    """Return the words of 4 to 15 ASCII letters with the highest document frequency."""
    doc_words = regexp_extract_all(
        lower(text_or_empty()), lit(r"(?<!\w)[a-z]{4,15}+(?!\w)"), 0
    )
    top_words = (
        docs.select(explode(array_distinct(doc_words)).alias("word"))
        .groupBy("word")
        .count()
        .where(col("count") >= min_documents)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    return [row.word for row in store(top_words).collect()]


def train_filter(
    labelled: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Fit the forest on at most ``max_examples`` findings with a boolean ``is_secret`` label.

    Examples are sampled by hash for reproducibility. Rows with a null label or value are dropped,
    and duplicates count once.
    """
    columns = ["value", "path", "before", "after", "is_secret"]
    valid_df = labelled.select(*columns).dropna(subset=["value", "is_secret"])
    sampled_df = sample_by_hash(valid_df, xxhash64(lit(seed), *columns), max_examples)
    label = col("is_secret").cast("double").alias("label")
    examples = store(store(sampled_df).select(_build_feature_vector(dictionary), label))
    if examples.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    return SecretFilter(classifier.fit(examples), dictionary)


def build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Return a finding's feature expressions, keyed by name. Null fields are treated as empty."""
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = _build_alternation_pattern(
        [*dictionary, *SECRET_NAME_PATTERN.split("|"), *PLACEHOLDER_PATTERN.split("|")]
    )
    return {
        "length": F.length(value),
        "class_changes": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_changes": match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "separators": match_ratio(r"[-_/.${}<>\[\]()]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        **{
            category: lower(path).rlike(pattern)
            for category, pattern in PATH_PATTERNS.items()
        },
        "secret_name": before.rlike(
            rf"(?i)(({SECRET_NAME_PATTERN})\w{{0,8}}\W{{0,5}}|://[^\s/:]+:)$"
        ),
        "harmless_name": before.rlike(
            rf"(?i)({NON_SECRET_NAME_PATTERN})\S{{0,12}}\W{{0,5}}$"
        ),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "stand_in_nearby": concat_ws(" ", before, after).rlike(
            rf"(?i)\b({PLACEHOLDER_PATTERN})\b"
        ),
    }


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    values = [feature.cast("double") for feature in build_features(dictionary).values()]
    return array_to_vector(array(*values)).alias("features")


def _build_alternation_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, grouping alternatives by two-character prefix."""
    alnum_words = {word.lower() for word in words if word.isalnum()}
    sorted_words = sorted(alnum_words, key=lambda word: (word[:2], -len(word), word))
    return "|".join(
        f"{prefix}(?:{'|'.join(word[2:] for word in group)})"
        for prefix, group in groupby(sorted_words, key=lambda word: word[:2])
    )
