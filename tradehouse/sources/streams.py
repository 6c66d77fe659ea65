"""The source interface and file reader used by streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Stream:
    """A reopenable streaming source whose ``generation`` changes when the source is replaced.

    Progress and counts from one generation are not valid for the next.
    """

    open: Callable[[], DataFrame]
    generation: Callable[[], int] = lambda: 0


def stream_files(
    spark: SparkSession, pattern: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Stream the Parquet files that match or are nested under ``pattern``, oldest first."""
    # Effectively disable maxFileAge: by default Spark skips files a week older than the newest.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)
