"""Append-only and keyed tables backed by a log of numbered commits.

Parquet has no ``MERGE``, so each write goes to its own directory and becomes visible once its
commit marker exists. Commits are atomic and idempotent, which makes ``foreachBatch`` sinks and
nightly loads safe to retry. Each table supports one writer at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, month, struct, year
from pyspark.sql.types import StructType, TimestampType

from tradehouse.operators.changelog import changelog_input, changelog_lookup
from tradehouse.operators.columns import (
    conform_to_schema,
    empty_dataframe,
    require_not_null,
)
from tradehouse.operators.joins import build_range_filter, filter_by_keys
from tradehouse.operators.ranking import latest_per_key
from tradehouse.schemas import LONG, TEXT, schema
from tradehouse.session import estimated_bytes, fits_broadcast
from tradehouse.sources import filesystem
from tradehouse.sources.streams import stream_files
from tradehouse.sources.tables import cluster_for_write

# Reserved for a table's initial load.
INITIAL_COMMIT = 0
NO_COMMIT = INITIAL_COMMIT - 1

MARKERS_PER_PAGE = 1000
ROWS_PER_PARQUET_PAGE = 4096
LAYER_GROWTH = 2


def day_commit(day: date) -> int:
    """Return the commit number of a daily write, such as 20260701."""
    return day.year * 10_000 + day.month * 100 + day.day


def day_commit_column(day: Column) -> Column:
    """Return the column expression equivalent of ``day_commit``."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that retains every committed row, including duplicates."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def markers(self) -> str:
        """The commit marker directory, paged so the latest are found without a full listing."""
        return f"{self.path}/commits"

    @property
    def data(self) -> str:
        """The data directory."""
        return f"{self.path}/data"

    def folder_of(self, commit_no: int) -> str:
        """Return the data directory of a commit."""
        return f"{self.data}/commit_no={commit_no}"

    def marker_of(self, commit_no: int) -> str:
        """Return the path of the file that marks a commit as complete."""
        return f"{self._page_of(commit_no)}/{commit_no}"

    def _page_of(self, commit_no: int) -> str:
        return f"{self.markers}/page={commit_no // MARKERS_PER_PAGE}"

    def paths_of(self, commit_nos: Sequence[int]) -> list[str]:
        """Return the commits' marker paths, followed by their data directories."""
        return [*map(self.marker_of, commit_nos), *map(self.folder_of, commit_nos)]

    def commits(self, after: int | None = None, before: int | None = None) -> list[int]:
        """List completed commits in ascending order, optionally between exclusive bounds."""
        newest_first = self._newest_first(before)
        return sorted(
            takewhile(lambda number: after is None or number > after, newest_first)
        )

    def last(self, before: int | None = None) -> int:
        """Return the latest completed commit, optionally ``before`` another, or ``NO_COMMIT``."""
        return next(self._newest_first(before), NO_COMMIT)

    def _newest_first(self, before: int | None) -> Iterator[int]:
        pages = filesystem.list_names(self.spark, self.markers)
        for page in sorted(pages, key=lambda name: -int(name.removeprefix("page="))):
            numbers = filesystem.list_numeric_entries(
                self.spark, f"{self.markers}/{page}"
            )
            yield from (
                number for number in numbers[::-1] if before is None or number < before
            )

    def has(self, commit_no: int) -> bool:
        """Return whether the commit is complete."""
        return filesystem.exists(self.spark, self.marker_of(commit_no))

    def append(
        self, commit_no: int, df: DataFrame, metadata: Sequence[int] = ()
    ) -> None:
        """Commit ``df`` and store ``metadata`` in its marker. No-op if already committed."""
        if not self.has(commit_no):
            self._write(conform_to_schema(df, self.schema), commit_no)
            filesystem.write_marker(
                self.spark, self._page_of(commit_no), commit_no, *metadata
            )

    def _write(self, df: DataFrame, commit_no: int) -> None:
        writer = df.write.option("parquet.page.row.count.limit", ROWS_PER_PARQUET_PAGE)
        writer.parquet(self.folder_of(commit_no), mode="overwrite")

    def size_of(self, commit_no: int) -> int:
        """Return the size of a commit in bytes."""
        return filesystem.size_of(self.spark, self.folder_of(commit_no))

    def append_many(self, commit_nos: Sequence[int], df: DataFrame) -> None:
        """Write several commits in one pass over ``df``, which needs a ``commit_no`` column."""
        pending = sorted(set(commit_nos) - set(self.commits()))
        if not pending:
            return
        df = conform_to_schema(df, schema(self.schema, commit_no=LONG))
        writer = cluster_for_write(
            df.where(col("commit_no").isin(pending)), "commit_no"
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.data, mode="overwrite", partitionBy="commit_no"
        )
        for commit_no in pending:
            filesystem.write_marker(self.spark, self._page_of(commit_no), commit_no)

    def read(self, commit_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the ``commit_no`` column."""
        read_schema = schema(self.schema, commit_no=LONG)
        commit_nos = self.commits() if commit_nos is None else commit_nos
        if not commit_nos:
            return empty_dataframe(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.data)
        return reader.parquet(*map(self.folder_of, commit_nos))

    def data_files(self, since: datetime) -> DataFrame:
        """Return the ``file_path`` and ``modified_at`` of non-empty committed files.

        Only files modified at or after ``since`` are included.
        """

        def is_recent(commit_no: int) -> bool:
            committed_at = filesystem.modified_at(self.spark, self.marker_of(commit_no))
            return committed_at >= since.timestamp()

        recent_commits = list(takewhile(is_recent, self._newest_first(None)))
        if not recent_commits:
            return empty_dataframe(
                self.spark, schema(file_path=TEXT, modified_at=TimestampType())
            )
        modified_at = col("_metadata.file_modification_time").alias("modified_at")
        files_df = self.read(recent_commits).select("_metadata.file_path", modified_at)
        return files_df.where(col("modified_at") >= since).distinct()


class FeedTable(AppendTable):
    """An append-only table that is safe to stream, as each commit's files are published once."""

    def _write(self, df: DataFrame, commit_no: int) -> None:
        if not filesystem.exists(self.spark, self.folder_of(commit_no)):
            staging_path = f"{self.data}/_{commit_no}.draft"
            df.write.parquet(staging_path, mode="overwrite")
            filesystem.publish(self.spark, staging_path, self.folder_of(commit_no))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream. Without a file limit, micro-batches hold whole commits."""
        filesystem.make_folder(self.spark, self.data)
        return stream_files(self.spark, self.data, self.schema, files_per_batch)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Writes append, and reads deduplicate.

    Reads keep the row with the highest ``version`` values, breaking ties by the latest commit.
    A null key fails the write, unless ``null_keys`` allows it as an ordinary key.
    A row whose ``deleted`` column is true is a tombstone: if it is the latest, its key is hidden.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    null_keys: bool = False
    deleted: str | None = None

    @property
    def log(self) -> AppendTable:
        """The commit log of incoming rows."""
        return AppendTable(self.spark, self.path, self.schema)

    @property
    def snapshots(self) -> AppendTable:
        """Compacted commits, sorted by key. Each marker lists the older layers it builds on."""
        return AppendTable(self.spark, f"{self.path}/snapshots", self.schema)

    @property
    def resets(self) -> str:
        """The directory of reset markers, one for each time the table was cleared."""
        return f"{self.path}/resets"

    @property
    def feed(self) -> FeedTable:
        """The change feed written by ``upsert_with_feed`` since the table was last cleared."""
        feed_schema = schema(schema(row_kind=TEXT), self.schema)
        return FeedTable(
            self.spark, f"{self.path}/feeds/{self.first_commit()}", feed_schema
        )

    def first_commit(self, before: int | None = None) -> int:
        """Return the lowest valid commit number since the table was last cleared."""
        resets = filesystem.list_numeric_entries(self.spark, self.resets)
        return 1 + max(
            (n for n in resets if before is None or n < before), default=NO_COMMIT
        )

    def last_commit(self) -> int:
        """Return the latest commit number, or ``first_commit`` if there is none."""
        return max(self.first_commit(), self.log.last(), self.snapshots.last())

    def clear(self) -> None:
        """Logically truncate the table and its change feeds. Earlier commits stay on disk."""
        if self._visible(None) != ([], []):
            filesystem.write_marker(self.spark, self.resets, self.last_commit() + 1)

    def start_from(self, df: DataFrame) -> None:
        """Bootstrap a new table with ``df`` as its initial snapshot. Idempotent."""
        if not self._visible(None)[0]:
            initial_df = self._checked(df).withColumn("commit_no", lit(INITIAL_COMMIT))
            self._fold(self.first_commit(), initial_df)

    def upsert(self, commit_no: int, df: DataFrame) -> None:
        """Insert or replace whole rows. The cost depends only on ``df``, not on the table size."""
        self.log.append(commit_no, self._checked(df))

    def upsert_many(self, commit_nos: Sequence[int], df: DataFrame) -> None:
        """Upsert several commits in one pass over ``df``, which needs a ``commit_no`` column."""
        self.log.append_many(commit_nos, self._checked(df))

    def upsert_with_feed(self, commit_no: int, df: DataFrame) -> None:
        """Upsert ``df`` and write the change records to ``feed`` under the same commit number."""
        self.upsert(commit_no, df)
        self.record_changes(commit_no)

    def record_changes(self, commit_no: int) -> None:
        """Append a completed commit's change records to ``feed``, unless already present."""
        if not self.feed.has(commit_no):
            commit_df = self.log.read([commit_no])
            old_df = self.lookup(commit_df, before=commit_no)
            new_df = self._merge(commit_df)
            changes_df = changelog_lookup(
                old_df, new_df, self.keys, self.version, self.deleted
            )
            self.feed.append(commit_no, changes_df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just ``before`` a commit.

        The base layer holds most rows. Those that later writes cannot affect are not shuffled.
        """
        layers, commits = self._visible(before)
        base_df = self._rows_of(layers[-1:], [])
        delta_df = self._rows_of(layers[:-1], commits)
        if len(layers) < 2 and not commits:
            df = base_df.drop("commit_no")
        elif layers and estimated_bytes(base_df) > estimated_bytes(delta_df):
            candidate_df, unchanged_df = self._split_by(base_df, delta_df)
            merged_df = self._merge(candidate_df.unionByName(delta_df))
            df = unchanged_df.drop("commit_no").unionByName(merged_df)
        else:
            df = self._merge(base_df.unionByName(delta_df))
        return df.where(~col(self.deleted).eqNullSafe(True)) if self.deleted else df

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Look up the non-null keys in ``keys_df`` ``before`` a commit, including tombstones."""
        layers, commits = self._visible(before)
        if not layers and not commits:
            return empty_dataframe(self.spark, self.schema)
        return self._merge(
            filter_by_keys(self._rows_of(layers, commits), keys_df, *self.keys)
        )

    def incoming(self, after: int | None = None) -> DataFrame:
        """Return the rows written ``after`` a commit as an insert-only changelog."""
        last_seen = max(NO_COMMIT if after is None else after, self.first_commit() - 1)
        return changelog_input(self.log.read(self.log.commits(after=last_seen)))

    def compact(self, before: int | None = None) -> None:
        """Compact all layers and the commits ``before`` a given one (default: all) into one layer.

        Readers switch to the snapshot once it is complete, and stop reading the files it replaces.
        """
        layers, commits = self._visible(before)
        if commits:
            self._fold(commits[-1], self._rows_of(layers, commits))

    def fold_recent(self, min_commits: int) -> None:
        """Once ``min_commits`` accumulate, compact them with the layers that are not much larger.

        Layer sizes grow geometrically, which keeps the layer count and write amplification low.
        """
        layers, commits = self._visible(None)
        if len(commits) < min_commits:
            return
        size = sum(map(self.log.size_of, commits))
        layers_to_compact = []
        while (
            layers
            and (layer_size := self.snapshots.size_of(layers[0])) <= LAYER_GROWTH * size
        ):
            size += layer_size
            layers_to_compact.append(layers.pop(0))
        self._fold(commits[-1], self._rows_of(layers_to_compact, commits), layers)

    def retired_paths(self) -> list[str]:
        """List the markers and directories superseded by snapshots, in a safe deletion order.

        The state before the latest commit is retained in case that commit is retried. Deletion is
        left to a retention policy, as feed readers and running queries may still use these paths.
        """
        latest_commit = self.last_commit()
        live_layers = self._visible(latest_commit)[0]
        cutoff = max([self.first_commit() - 1, *live_layers])
        live_layers += self._visible(None)[0]
        stale = [
            n for n in self.snapshots.commits(before=cutoff) if n not in live_layers
        ]
        return self.snapshots.paths_of(stale) + self.log.paths_of(
            self.log.commits(before=cutoff + 1)
        )

    def _visible(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot's layers, newest first, and the commits that follow it."""
        last_reset = self.first_commit(before) - 1
        snapshot = self.snapshots.last(before)
        commits = self.log.commits(after=max(last_reset, snapshot), before=before)
        if snapshot <= last_reset:
            return [], commits
        return (
            filesystem.read_marker(self.spark, self.snapshots.marker_of(snapshot)),
            commits,
        )

    def _rows_of(self, layers: Sequence[int], commits: Sequence[int]) -> DataFrame:
        if layers and commits:
            return self.snapshots.read(layers).unionByName(self.log.read(commits))
        return self.snapshots.read(layers) if layers else self.log.read(commits)

    def _split_by(
        self, df: DataFrame, delta_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows whose key may appear in ``delta_df`` and the rest.

        Broadcast the delta keys if they fit. Otherwise, fall back to a key range filter.
        """
        delta_keys_df = delta_df.select(struct(*self.keys).alias("_touched"))
        if fits_broadcast(delta_keys_df):
            join_args = (
                broadcast(delta_keys_df),
                struct(*self.keys) == col("_touched"),
            )
            return df.join(*join_args, "left_semi"), df.join(*join_args, "left_anti")
        key = self.keys[0]
        may_match = isnull(key) | build_range_filter(delta_df, key)(key, key)
        return df.where(may_match), df.where(~may_match)

    def _fold(
        self, commit_no: int, df: DataFrame, older_layers: Sequence[int] = ()
    ) -> None:
        # Sort by key so that lookups can skip Parquet pages that cannot contain their keys.
        self.snapshots.append(
            commit_no, self._merge(df).orderBy(*self.keys), older_layers
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        return df if self.null_keys else require_not_null(df, self.keys)

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(df, self.keys, [*self.version, "commit_no"])
        return latest_df.select(*self.schema.names)


class SummingTable(KeyedTable):
    """A keyed table in which upserts add to each key's running totals. Nulls are ignored."""

    def _merge(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return conform_to_schema(df.groupBy(*self.keys).agg(*sums), self.schema)

    def upsert(self, commit_no: int, df: DataFrame) -> None:
        super().upsert(commit_no, self._merge(df))
