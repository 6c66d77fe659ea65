"""Raw warehouse inputs, stored as Parquet tables in a single directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradehouse import schemas
from tradehouse.operators.columns import conform_to_schema
from tradehouse.sources.streams import Stream
from tradehouse.sources.text_tables import TextTable
from tradehouse.sources.topic import FolderTopic


class BusinessSource(Protocol):
    """The interface for sources of the two business tables."""

    def events(self) -> DataFrame:
        """Read all order lines."""

    def skus(self) -> DataFrame:
        """Read all products."""


@dataclass(frozen=True)
class InputFolder:
    """A directory that holds each input as a Parquet file or directory, ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def events(self) -> DataFrame:
        """Read the business table of order lines."""
        return self._read("trade_order_events", schemas.SOURCE_EVENT)

    def event_loads(self) -> DataFrame:
        """Read the daily extracts of new and changed order lines."""
        return self._read("trade_order_loads", schemas.EVENT_LOAD)

    def skus(self) -> DataFrame:
        """Read the business table of products."""
        return self._read("sku_info", schemas.SOURCE_SKU)

    def sku_loads(self) -> DataFrame:
        """Read the daily extracts of new and changed products."""
        return self._read("sku_info_loads", schemas.SKU_LOAD)

    def _lines(self) -> TextTable:
        path = f"{self.path}/event_file_lines.parquet"
        return TextTable(self.spark, path, schemas.FILE_LINE)

    def file_lines(self) -> DataFrame:
        """Read the unvalidated lines of the delivered JSON Lines files."""
        return self._lines().read()

    def stream_file_lines(self, files_per_batch: int = 1000) -> Stream:
        """Stream the unvalidated lines, picking up new deliveries. The table must exist."""
        self.file_lines()
        return Stream(lambda: self._lines().stream(files_per_batch))

    def delivery_notes(self) -> DataFrame:
        """Read the file manifests provided by the senders."""
        return self._read("event_files", schemas.FILE_MANIFEST)

    def topic(self) -> FolderTopic:
        """Return the topic that stores the event stream."""
        return FolderTopic(self.spark, self.path)


def seed_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a typed DataFrame from literal rows. Dates, timestamps and amounts may be strings."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    string_schema = schemas.schema(**dict.fromkeys(schema.names, schemas.TEXT))
    return conform_to_schema(spark.createDataFrame(string_rows, string_schema), schema)
