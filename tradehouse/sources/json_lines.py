"""Read and write event files in JSON Lines format, one record per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    monotonically_increasing_id,
    regexp_replace,
    xxhash64,
)

from tradehouse.operators.ranking import number_rows
from tradehouse.operators.records import encode_events


def _file_id() -> Column:
    # Normalize the URI, as Spark reports local files as either file:/ or file:///.
    return xxhash64(regexp_replace("file_name", ":/+", ":/")).alias("file_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the text files at ``path``, including blanks, numbered from 1 per file.

    ``file_id`` is a hash of the file's path. Large files are split and read in parallel.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line_text"),
    )
    return number_rows(
        lines_df, "file_name", ["block", "place_in_block"], "line_no"
    ).select(_file_id(), "line_no", "line_text")


def delivery_notes(
    spark: SparkSession, path: str, expected_lines: int | None = None
) -> DataFrame:
    """Build a manifest row with ``expected_lines`` for each file at ``path``, even if empty."""
    manifest_rows = [
        (name, expected_lines) for name in spark.read.text(path).inputFiles()
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, "file_name string, expected_lines long"
    )
    return manifest_df.select(_file_id(), "*")


def export_events(events_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the JSON Lines export in ``output_dir`` and return its records as stored."""
    path = f"{output_dir}/trade_order_events.jsonl"
    encode_events(events_df).write.mode("overwrite").text(path)
    return events_df.sparkSession.read.text(path).select(
        get_json_object("value", "$.event_id").cast("long").alias("event_id"),
        col("value").alias("payload"),
    )
