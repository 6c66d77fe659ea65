"""Join strategies for very large tables and skewed keys."""

import operator
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, pmod, xxhash64

MAX_KEY_RANGES = 32
_KEY_BINS = 4096


def mask_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning on ``key`` from the query planner without changing the data."""
    return df.withColumn(key, explode(array(key)))


def join_skewed(
    df: DataFrame, other: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets Spark split the partitions of hot keys in ``df``.

    Adaptive query execution (AQE) broadcasts ``other`` if it is small at runtime, and otherwise
    splits skewed partitions. It only splits them if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A plain join to per-key aggregates,
    or one followed by a group-by on the key, would therefore leave the hot key in a single task.
    """
    return mask_partitioning(
        df.join(mask_partitioning(other, keys[0]), list(keys), how), keys[0]
    )


def join_salted(
    df: DataFrame, other: DataFrame, *keys: str, by: str, tasks: int
) -> DataFrame:
    """Perform a salted inner join across at least ``tasks`` partitions.

    Intended for high fan-out joins on low-cardinality keys, which AQE would run in only a few
    tasks because it sizes them by input. ``df`` is salted with a hash of the ``by`` column, and
    each row of ``other`` is replicated for the salts that occur with its key. Reads ``df`` twice.
    """
    salted_keys = [*keys, "_lane"]
    salted = df.withColumn("_lane", pmod(xxhash64(by), lit(tasks)))
    replicated = salted.select(*salted_keys).distinct().join(other, list(keys))
    left, right = (
        side.repartition(tasks, *salted_keys) for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), salted_keys).drop("_lane")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large stored table to the rows whose non-null keys occur in ``keys_df``.

    Range predicates on the first key are pushed down to the scan. Ids increase over time, so this
    skips most historical data even if a few requested ids are old. Reads ``keys_df`` three times.
    """
    pruned = df.where(build_range_filter(keys_df, keys[0])(keys[0], keys[0]))
    return join_skewed(pruned, keys_df.select(*keys).distinct(), *keys, how="left_semi")


def build_range_filter(keys_df: DataFrame, key: str) -> Callable[[str, str], Column]:
    """Build a predicate for whether a min/max column range may contain a ``key`` of ``keys_df``."""
    ranges = _compute_key_ranges(keys_df, key)

    def may_contain_key(min_col: str, max_col: str) -> Column:
        overlaps = (
            (col(max_col) >= start) & (col(min_col) <= end) for start, end in ranges
        )
        return reduce(operator.or_, overlaps, lit(False))

    return may_contain_key


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[tuple]:
    """Cover all keys with at most ``MAX_KEY_RANGES`` closed ranges, split at the largest gaps."""
    min_max = F.min(key), F.max(key)
    min_key, max_key = keys_df.agg(*min_max).first()
    if not isinstance(min_key, int):
        return [] if min_key is None else [(min_key, max_key)]
    bin_id = floor((col(key) - float(min_key)) * (_KEY_BINS / (max_key - min_key + 1)))
    bins = sorted(
        row[1:]
        for row in keys_df.dropna(subset=key).groupBy(bin_id).agg(*min_max).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_KEY_RANGES - 1]), len(bins)]
    return [(bins[start][0], bins[end - 1][1]) for start, end in pairwise(split_points)]
