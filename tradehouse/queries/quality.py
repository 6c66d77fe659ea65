"""Event file processing and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import deliveries
from tradehouse.operators import quality, records
from tradehouse.plans import publishing
from tradehouse.queries import PERIOD
from tradehouse.session import make_scratch_folder
from tradehouse.sources.inputs import InputFolder
from tradehouse.sources.json_lines import export_events
from tradehouse.sources.topic import FolderTopic


def decode_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into typed columns, with its parse status and any error reason."""
    return records.decode_lines(InputFolder(spark, data_dir).file_lines())


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source events as JSON Lines files and return the written records."""
    return export_events(
        InputFolder(spark, data_dir).events(), make_scratch_folder(spark, "export")
    )


def validate_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event file's validation errors by type and its pass/fail status."""
    inputs = InputFolder(spark, data_dir)
    return quality.validate_event_files(inputs.file_lines(), inputs.delivery_notes())


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files that pass validation to a new topic and return its records."""
    inputs = InputFolder(spark, data_dir)
    topic = FolderTopic(spark, make_scratch_folder(spark, "log"))
    publishing.publish_events(inputs.file_lines(), inputs.delivery_notes(), topic)
    return topic.read(publishing.PUBLISHED_RECORD).drop("appended_at")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required event fields missing from each JSON line."""
    return quality.check_required_fields(InputFolder(spark, data_dir).file_lines())


def check_event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source order lines with an inconsistent total or an invalid refund flag."""
    return quality.check_event_rules(InputFolder(spark, data_dir).events())


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the topic, whether from replays or updates."""
    topic = InputFolder(spark, data_dir).topic()
    return quality.check_unique_key(records.decode_events(topic.read()))


def check_expected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics from the event files with the expected values from the source table."""
    inputs = InputFolder(spark, data_dir)
    return quality.check_file_metrics(inputs.file_lines(), inputs.events(), PERIOD)


def check_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that span multiple dates or buyers."""
    return quality.check_split_orders(InputFolder(spark, data_dir).events())


def check_unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered SKUs that are missing from the SKU dimension."""
    inputs = InputFolder(spark, data_dir)
    return quality.check_unknown_skus(
        inputs.events(), inputs.skus(), inputs.sku_loads()
    )


def check_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category and brand names that differ only in case or whitespace."""
    return quality.check_name_variants(InputFolder(spark, data_dir).skus())


def check_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that appear in multiple valid files and would be published as duplicates."""
    inputs = InputFolder(spark, data_dir)
    return deliveries.check_redelivered_events(
        inputs.file_lines(), inputs.delivery_notes()
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and GMV by arrival delay in days, to help choose the allowed lateness."""
    topic = InputFolder(spark, data_dir).topic()
    return deliveries.arrival_delay_profile(records.decode_events(topic.read()))
