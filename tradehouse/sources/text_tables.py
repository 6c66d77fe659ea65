"""Parquet tables of unparsed text, read as a batch or as a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradehouse.sources.streams import stream_files


@dataclass(frozen=True)
class TextTable:
    """A table backed by a single file or an append-only directory of files."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as an unbounded stream, oldest files first."""
        parent, _, name = self.path.rpartition("/")
        # The streaming file source accepts a single file only as a glob pattern.
        return stream_files(
            self.spark, f"{parent}/{{{name}}}", self.schema, files_per_batch
        )
