"""Trailing ranges of business dates, such as the last 1, 7 and 30 days."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode, inline, lit, struct

DEFAULT_RANGES = (1, 7, 30)


def validate_ranges(ranges: Sequence[int]) -> tuple[int, ...]:
    """Validate the range lengths and return them deduplicated in ascending order."""
    if not ranges or min(ranges) < 1:
        raise ValueError(
            f"Ranges must be one or more lengths of at least a day, not {ranges}"
        )
    return tuple(sorted(set(ranges)))


@dataclass(frozen=True)
class ReportPeriod:
    """Ranges that all end on the ``anchor`` day. Both ends of a range count."""

    anchor: date
    ranges: tuple[int, ...] = DEFAULT_RANGES

    def __post_init__(self) -> None:
        object.__setattr__(self, "ranges", validate_ranges(self.ranges))

    @property
    def widest(self) -> int:
        """The length of the longest range."""
        return self.ranges[-1]

    @property
    def longer(self) -> tuple[int, ...]:
        """The ranges longer than one day."""
        return tuple(days for days in self.ranges if days > 1)

    def days(self) -> list[date]:
        """Return every date in the widest range."""
        return [self.anchor - timedelta(offset) for offset in range(self.widest)]

    def covers(self, day: Column, days: int | None = None) -> Column:
        """Check whether ``day`` is within the last ``days`` days (default: the widest range)."""
        return day.between(
            self.anchor - timedelta((days or self.widest) - 1), self.anchor
        )


def explode_ranges(ranges: Sequence[int]) -> Column:
    """Explode ``ranges`` into one row per range, as ``recent_days``."""
    return explode(lit(list(ranges)).cast("array<long>")).alias("recent_days")


def range_dimension(
    spark: SparkSession, ranges: Sequence[int] = DEFAULT_RANGES
) -> DataFrame:
    """Create a DataFrame with one row per range."""
    return spark.range(1, numPartitions=1).select(explode_ranges(ranges))


def filter_to_range(
    df: DataFrame, period: ReportPeriod, days: int | None = None, day: str = "dt"
) -> DataFrame:
    """Filter to one range, by default the widest. The predicate is pushed down to the scan."""
    return df.where(period.covers(col(day), days))


def assign_ranges(df: DataFrame, period: ReportPeriod, day: str = "dt") -> DataFrame:
    """Repeat each row for every range that contains its date, adding ``recent_days``."""
    return (
        filter_to_range(df, period, day=day)
        .select("*", explode_ranges(period.ranges))
        .where(datediff(lit(period.anchor), day) < col("recent_days"))
    )


def with_anchor(df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Prepend the anchor date to per-range metrics as the ``dt`` column."""
    return df.select(lit(period.anchor).alias("dt"), "*")


def unpivot_ranges(
    wide_df: DataFrame,
    measures: Sequence[str],
    ranges: Sequence[int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns such as ``order_count_7d`` into one row per range, in a single pass."""
    range_structs = [
        struct(
            lit(days).cast("long").alias("recent_days"),
            *(col(f"{measure}_{days}d").alias(measure) for measure in measures),
        )
        for days in ranges
    ]
    return wide_df.select(*keep, inline(array(*range_structs)))
