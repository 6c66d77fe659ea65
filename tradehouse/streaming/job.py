"""Shared infrastructure for streaming jobs: checkpoints, triggers and idempotent writes."""

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tradehouse.operators.columns import empty_dataframe
from tradehouse.session import cached
from tradehouse.sources import filesystem
from tradehouse.sources.commits import KeyedTable
from tradehouse.sources.streams import Stream

DEFAULT_INTERVAL = "10 seconds"
COMMITS_PER_SNAPSHOT = 20
AMENDMENTS = "amendments"
# Prevents a small micro-batch from writing a tiny file for every partition.
MIN_ROWS_PER_TASK = 20_000
# A large micro-batch exceeds this many tasks per core only to stay within MAX_ROWS_PER_TASK.
TASKS_PER_CORE = 3
MAX_ROWS_PER_TASK = 1_000_000

# Exact counts keep a state row per order and buyer, which outgrows the default on-heap state store.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


class RunningJob:
    """A proxy for a job's ``StreamingQuery``.

    While a caller is waiting, a query that failed because its input was replaced is restarted.
    """

    def __init__(
        self, launch: Callable[[], tuple[StreamingQuery, Callable[[], bool]]]
    ) -> None:
        self._launch = launch
        self._lock = Lock()
        self._is_stopped = False
        self._query, self._is_outdated = launch()

    def __getattr__(self, name: str) -> Any:
        return getattr(self._query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        """Wait up to ``timeout`` seconds for the job to finish or fail."""
        return self._wait(lambda query: query.awaitTermination(timeout))

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed and written."""
        self._wait(StreamingQuery.processAllAvailable)

    def stop(self) -> None:
        """Stop the job and prevent automatic restarts."""
        with self._lock:
            self._is_stopped = True
            self._query.stop()

    def _wait(self, wait_fn: Callable[[StreamingQuery], Any]) -> Any:
        while True:
            query = self._query
            try:
                return wait_fn(query)
            except StreamingQueryException:
                with self._lock:
                    if query is self._query:
                        if self._is_stopped or not self._is_outdated():
                            raise
                        self._query, self._is_outdated = self._launch()


class LiveJob(ABC):
    """Base class for a streaming query that keeps keyed tables up to date.

    Every micro-batch becomes one commit, with the same number in each table. After a crash Spark
    replays the unfinished batch, and tables that already have its commit skip it.

    A *run* reads one generation of the source from the beginning, and has its own checkpoint
    subdirectory. Replacing the source or resetting the job starts a new run. Its records have a
    higher ``run_no``, so they supersede those of earlier runs regardless of offset.
    """

    #: All tables that the job writes.
    tables: Sequence[KeyedTable] = ()
    #: Tables that depend on a run's aggregation state and are cleared when a new run starts.
    running_tables: Sequence[KeyedTable] = ()
    #: Parameters that determine what is aggregated. A run cannot resume if they have changed.
    parameters: object = None

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming transformation, including any stateful operators."""

    @abstractmethod
    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        """Write one micro-batch of the plan's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main table."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by the job's tables."""
        return self.tables[0].spark

    def side_inputs(self) -> object:
        """Return a version token for the plan's side input tables; a change triggers replanning."""
        return None

    def start(
        self, source: Stream, checkpoint: str, interval: str | None = DEFAULT_INTERVAL
    ) -> RunningJob:
        """Start or resume from ``checkpoint``. Without an ``interval``, stop once caught up."""
        return RunningJob(lambda: self._launch(source, checkpoint, interval))

    def drain(self, source: Stream, checkpoint: str) -> Self:
        """Process all available data, then stop."""
        self.start(source, checkpoint, interval=None).awaitTermination()
        return self

    def reset(self) -> None:
        """Clear the job's tables and change feeds. The next start reprocesses the whole source."""
        self._mark("job_resets", len(self._marks("job_resets")) + 1)
        self._clear(self.tables)

    def completed_batches(self, source: Stream, checkpoint: str) -> list[int]:
        """Return the IDs of the recent micro-batches that Spark committed in the current run."""
        run = self._run_folder(source, checkpoint)
        return filesystem.list_numeric_entries(self.spark, f"{run}/commits")

    def _launch(
        self, source: Stream, checkpoint: str, interval: str | None
    ) -> tuple[StreamingQuery, Callable[[], bool]]:
        run = self._run_folder(source, checkpoint)
        side_inputs = self.side_inputs()
        self._check_parameters(run)
        first_commit = self._first_commit(run)
        # Skip the commit numbers used by amendments made while the run was stopped.
        amendment_count = sum(
            commit_no >= first_commit for commit_no in self._marks(AMENDMENTS)
        )

        def is_outdated() -> bool:
            return (self._run_folder(source, checkpoint), self.side_inputs()) != (
                run,
                side_inputs,
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_outdated():
                raise RuntimeError("The job's input was replaced; start it again")
            self._commit(batch_df, first_commit + amendment_count + batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(
                source.open().withColumn("run_no", lit(first_commit).cast("long"))
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", run)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        with _with_default_settings(
            self.spark, _STATE_SETTINGS | _state_partitions(self.spark)
        ):
            return writer.start(), is_outdated

    def _run_folder(self, source: Stream, checkpoint: str) -> str:
        return (
            f"{checkpoint}/run-{len(self._marks('job_resets'))}-{source.generation()}"
        )

    def _marks(self, kind: str) -> list[int]:
        return filesystem.list_numeric_entries(
            self.spark, f"{self.tables[0].path}/{kind}"
        )

    def _mark(self, kind: str, marker_no: int) -> None:
        if marker_no not in self._marks(kind):
            filesystem.write_marker(
                self.spark, f"{self.tables[0].path}/{kind}", marker_no
            )

    def _clear(self, tables: Sequence[KeyedTable]) -> None:
        for table in tables:
            table.clear()

    def _last_commit(self) -> int:
        return max(table.last_commit() for table in self.tables)

    def _check_parameters(self, run: str) -> None:
        marker_dir = f"{run}/parameters"
        checksum = zlib.crc32(repr(self.parameters).encode())
        stored_checksums = filesystem.list_numeric_entries(self.spark, marker_dir)
        if not stored_checksums:
            filesystem.write_marker(self.spark, marker_dir, checksum)
        elif stored_checksums != [checksum]:
            raise ValueError(f"{run} was not started with {self.parameters}")

    def _first_commit(self, run: str) -> int:
        """Return the commit number of batch 0, which follows all commits from earlier runs."""
        marker_dir = f"{run}/first_commit"
        if not filesystem.list_numeric_entries(self.spark, marker_dir):
            self._clear(self.running_tables)
            filesystem.write_marker(self.spark, marker_dir, self._last_commit() + 1)
        return filesystem.list_numeric_entries(self.spark, marker_dir)[0]

    def _commit(self, batch_df: DataFrame, commit_no: int) -> None:
        if self._last_commit() > commit_no:
            raise RuntimeError(
                "The tables were reset or rewritten since this checkpoint was used"
            )
        # count() materializes the whole batch, committing its state even if every write is skipped.
        with cached(batch_df):
            if row_count := batch_df.count():
                # Adaptive query execution is disabled in a stateful stream's session. The writes
                # need it, and a union inherits the session of its left side.
                adaptive_df = empty_dataframe(self.spark, batch_df.schema).union(
                    batch_df
                )
                self.write(
                    adaptive_df.coalesce(_write_tasks(self.spark, row_count)), commit_no
                )
        for table in self.tables:
            table.fold_recent(COMMITS_PER_SNAPSHOT)


def _write_tasks(spark: SparkSession, rows: int) -> int:
    """Return just enough write tasks to saturate the cores and limit the rows per task.

    Every task that reads a stateful micro-batch, even from the cache, sends the driver a metric
    for each state partition.
    """
    target_parallelism = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_tasks = max(target_parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))
    return min(num_tasks, math.ceil(rows / MIN_ROWS_PER_TASK))


def _state_partitions(spark: SparkSession) -> dict[str, str]:
    """Return the config for one shuffle partition per core.

    A cluster may still scale out, so it gets at least Spark's default partition count.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    return {
        "spark.sql.shuffle.partitions": str(max(min_partitions, sc.defaultParallelism))
    }


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
