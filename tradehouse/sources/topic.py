"""Event log sources: a Kafka topic, or a Parquet table that emulates one.

Both return ``record_offset``, ``appended_at`` and ``payload``, starting from the earliest offset.
Offsets are scoped to a ``partition_no``; the Parquet-backed topic has a single partition.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, get_json_object, lit
from pyspark.sql.types import StructType

from tradehouse.functions.clock import BUSINESS_ZONE
from tradehouse.schemas import TOPIC_RECORD
from tradehouse.sources import filesystem
from tradehouse.sources.streams import Stream
from tradehouse.sources.text_tables import TextTable


@dataclass(frozen=True)
class FolderTopic:
    """An event log stored as the Parquet table ``trade_order_topic`` under ``folder``.

    ``files_per_batch`` limits the micro-batch size, so a large backlog is processed incrementally.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    @property
    def path(self) -> str:
        """The path of the Parquet table."""
        return f"{self.folder}/trade_order_topic.parquet"

    def _records(self, schema: StructType = TOPIC_RECORD) -> TextTable:
        return TextTable(self.spark, self.path, schema)

    def read(self, schema: StructType = TOPIC_RECORD) -> DataFrame:
        """Read the log's current records as a batch DataFrame."""
        return self._records(schema).read()

    def stream(self) -> Stream:
        """Return the log as an unbounded stream. Raise ``ValueError`` if it was never written."""
        if not self.generation() and not filesystem.exists(self.spark, self.path):
            raise ValueError(f"The log {self.path} does not exist")

        def open_stream() -> DataFrame:
            return (
                self._records()
                .stream(self.files_per_batch)
                .withColumn("partition_no", lit(0))
            )

        return Stream(open_stream, self.generation)

    def generation(self) -> int:
        """Return the generation number, which changes whenever the log is replaced."""
        return max(
            filesystem.list_numeric_entries(self.spark, f"{self.folder}/generations"),
            default=0,
        )

    def append(self, records: DataFrame) -> None:
        """Append records to the log."""
        records.write.mode("append").parquet(self.path)

    def replace(self, records: DataFrame) -> None:
        """Overwrite the log with ``records``.

        The generation is bumped before truncating and again before appending, so a concurrent
        job never treats the old and new records as the same log.
        """
        self._renew_generation()
        records.limit(0).write.mode("overwrite").parquet(self.path)
        self._renew_generation()
        self.append(records)

    def _renew_generation(self) -> None:
        # Use a timestamp so that a recreated folder does not reuse a generation number.
        next_generation = max(self.generation() + 1, time.time_ns() // 1000)
        filesystem.write_marker(
            self.spark, f"{self.folder}/generations", next_generation
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka`` package.

    Offsets order records only within a partition. Records are therefore keyed by ``event_id``,
    which sends all versions of an event to one partition; other producers must do the same.
    """

    spark: SparkSession
    servers: str
    name: str = "trade_order_events"
    records_per_batch: int = 100_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _settings(self, **extra_options: object) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read the topic's currently retained records as a batch DataFrame."""
        options = self._settings(subscribe=self.name)
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def stream(self) -> Stream:
        """Return the topic as an unbounded stream. Reset its consumers if it is recreated."""
        options = self._settings(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.records_per_batch,
        )
        return Stream(
            lambda: from_kafka(self.spark.readStream.load(format="kafka", **options))
        )

    def append(self, records: DataFrame) -> None:
        """Publish the payloads; the brokers assign offsets and timestamps."""
        to_kafka(records).write.save(format="kafka", **self._settings(topic=self.name))

    def replace(self, records: DataFrame) -> None:
        """Publish to an empty topic. Raise if it has records, since Spark cannot truncate it."""
        if not self.read().isEmpty():
            raise ValueError(
                f"Topic {self.name} holds records; recreate it before publishing"
            )
        self.append(records)


Topic = FolderTopic | KafkaTopic


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    appended_at = convert_timezone(None, lit(BUSINESS_ZONE.key), "timestamp")
    return messages.select(
        col("offset").alias("record_offset"),
        appended_at.alias("appended_at"),
        col("value").cast("string").alias("payload"),
        col("partition").alias("partition_no"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to key/value rows for Spark's Kafka sink."""
    return records.select(
        get_json_object("payload", "$.event_id").alias("key"),
        col("payload").alias("value"),
    )
