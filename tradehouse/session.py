"""Spark session setup, shared scratch storage and execution helpers."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradehouse.sources import filesystem

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that write several tables exceed the default cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Opening one file per day costs more than 1 MB of rows, so even small writes need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Spark's defaults suit remote storage. On local disk it is faster to list files on the driver and
# to rename them without Hadoop's FileContext, which spawns a process for every file.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also accept a user-supplied session."""
    builder = SparkSession.builder.appName("tradehouse").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=settings or {}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradehouse-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return filesystem.make_temporary_folder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss.

    Row order is not preserved. Writing Parquet gives Spark accurate size statistics, whereas
    ``checkpoint()`` keeps the old estimate, which iterative joins square on every iteration.
    """
    path = f"{make_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. It is reliable only for plain scans."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a scan is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def refresh_file_listing(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a refreshed file index. A DataFrame caches its initial file listing."""
    rows._jdf.queryExecution().analyzed().refresh()
    return rows.select("*")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. A failure is raised only after all finish."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
