"""Validate delivered event files and publish them to the event topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradehouse.functions.clock import business_now, wall_clock_literal
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.quality import validate_event_files
from tradehouse.operators.ranking import number_rows
from tradehouse.schemas import LINE_POSITION, TOPIC_RECORD, schema
from tradehouse.session import materialize
from tradehouse.sources.topic import Topic

log = logging.getLogger(__name__)

PUBLISHED_RECORD = schema(LINE_POSITION, TOPIC_RECORD)


def publish_events(lines: DataFrame, manifest: DataFrame, topic: Topic) -> DataFrame:
    """Overwrite ``topic`` with the raw lines of the files that pass validation.

    A file with any error is rejected in full. Returns the validation results for rejected files.
    """
    rejected = materialize(validate_event_files(lines, manifest).where(~col("passed")))
    if rejected_count := rejected.count():
        log.warning("Refusing %d event files that failed validation", rejected_count)
    # Assign each accepted file an offset range, so only file IDs are sorted rather than payloads.
    valid_files = (
        lines.select("file_id").distinct().join(rejected, "file_id", "left_anti")
    )
    single_group = valid_files.withColumn("list", lit(0))
    accepted = materialize(number_rows(single_group, "list", ["file_id"], "turn"))
    max_line_no = lines.agg(F.max("line_no")).scalar()
    topic.replace(
        join_skewed(lines, accepted, "file_id").select(
            "file_id",
            "line_no",
            ((col("turn") - 1) * max_line_no + col("line_no")).alias("record_offset"),
            wall_clock_literal(business_now()).alias("appended_at"),
            col("line_text").alias("payload"),
        )
    )
    return rejected
