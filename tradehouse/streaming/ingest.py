"""Streaming ingestion of event files that quarantines invalid lines instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from tradehouse.operators.records import OK, inspect_lines
from tradehouse.schemas import EVENT, FILE_LINE, LINE_POSITION, TEXT, schema
from tradehouse.session import run_concurrently
from tradehouse.sources.commits import KeyedTable
from tradehouse.streaming.job import LiveJob


class FileIngest(LiveJob):
    """Keeps each event's latest line, by file and line number, and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.events = KeyedTable(
            spark,
            f"{root}/ods/file_events",
            schema(EVENT, LINE_POSITION),
            keys=["event_id"],
            version=LINE_POSITION.names,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{root}/ods/quarantine",
            schema(FILE_LINE, reason=TEXT),
            LINE_POSITION.names,
        )
        self.tables = [self.events, self.quarantine]

    def plan(self, source: DataFrame) -> DataFrame:
        is_rejected = col("status") != OK
        return inspect_lines(source, require_key=True).select(
            *self.events.schema.names,
            when(is_rejected, col("status")).alias("reason"),
            when(is_rejected, col("line_text")).alias("line_text"),
        )

    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.events.upsert(commit_no, batch_df.where(isnull("reason"))),
            lambda: self.quarantine.upsert(
                commit_no, batch_df.where(isnotnull("reason"))
            ),
        )

    def read(self) -> DataFrame:
        return self.events.read()
