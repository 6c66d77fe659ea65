"""Change data capture (CDC): changelogs of keyed tables for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"


def change_sign() -> Column:
    """Return -1 for retractions (update-before and delete rows) and 1 otherwise."""
    return when(col("row_kind").isin(UPDATE_BEFORE, DELETE), -1).otherwise(1)


def _to_changelog_rows(images: DataFrame) -> DataFrame:
    """Convert the ``before`` and ``after`` structs to an insert, a delete or an update pair."""

    def build_row(
        image: str, other_image: str, unpaired_kind: str, paired_kind: str
    ) -> Column:
        kind = (
            when(isnull(other_image), unpaired_kind)
            .otherwise(paired_kind)
            .alias("row_kind")
        )
        return when(isnotnull(image), struct(kind, f"{image}.*"))

    changes = array(
        build_row("before", "after", DELETE, UPDATE_BEFORE),
        build_row("after", "before", INSERT, UPDATE_AFTER),
    )
    changelog = images.select(*images.drop("before", "after").columns, inline(changes))
    return changelog.where(isnotnull("row_kind"))


def changelog_input(incoming: DataFrame) -> DataFrame:
    """Emit every incoming row as an insert. This is the cheapest mode: no lookup or merge."""
    return incoming.select(lit(INSERT).alias("row_kind"), "*")


def changelog_lookup(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    tombstone_col: str | None = None,
) -> DataFrame:
    """Return the before and after images from upserting ``updates`` into ``existing``.

    Both inputs must have one row per key. An update emits both images even if no value changes.
    With ``version_cols``, an update older than the existing row emits nothing, because it does
    not replace that row. A row whose ``tombstone_col`` is true marks its key as deleted.
    """
    image = struct(*updates.columns)
    images = updates.select(*keys, image.alias("after")).join(
        existing.select(*keys, image.alias("before")), list(keys), "left"
    )
    if version_cols:
        old, new = (
            struct(*(f"{side}.{v}" for v in version_cols))
            for side in ("before", "after")
        )
        images = images.where(col("before").isNull() | (new >= old))
    if tombstone_col:
        for side in ("before", "after"):
            is_active = ~col(side)[tombstone_col].eqNullSafe(True)
            images = images.withColumn(side, when(is_active, col(side)))
    return _to_changelog_rows(images.select("before", "after"))


def changelog_of_revisions(
    revisions: DataFrame, keys: Sequence[str], commit_col: str
) -> DataFrame:
    """Derive before and after images from a table with one row per key and ``commit_col``."""
    after = struct(*revisions.drop(commit_col).columns)
    before = lag(after).over(Window.partitionBy(*keys).orderBy(commit_col))
    return _to_changelog_rows(
        revisions.select(commit_col, before.alias("before"), after.alias("after"))
    )
