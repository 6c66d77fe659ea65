"""Data quality checks. Each returns all its results as rows instead of failing fast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    first,
    greatest,
    inline,
    lit,
    lower,
    size,
    struct,
    trim,
)

from tradehouse.functions.money import money_sum, coalesce_zero, subtotal
from tradehouse.functions.trade import is_refunded
from tradehouse.operators import records
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.metrics import trade_stats_direct
from tradehouse.operators.ranges import ReportPeriod, range_dimension
from tradehouse.schemas import DISTINCT_COUNTS, EVENT, METRICS

FILE_ERROR_COLUMNS = [
    "blank_lines",
    "malformed_lines",
    "bad_value_lines",
    "missing_field_lines",
    "bad_amount_lines",
    "bad_flag_lines",
    "bad_id_lines",
]


def _amount_due() -> Column:
    """Return the original amount minus the activity and coupon discounts."""
    return (
        coalesce_zero("split_original_amount")
        - coalesce_zero("split_activity_amount")
        - coalesce_zero("split_coupon_amount")
    )


def _has_wrong_total() -> Column:
    return coalesce_zero("split_total_amount") != _amount_due()


def _has_invalid_flag() -> Column:
    return col("is_refund").isNull() | ~col("is_refund").isin(0, 1)


def validate_event_files(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count validation errors per file and add a ``passed`` flag.

    A file passes if it has no errors and matches the line count in its manifest, if any.
    Event ids must be unique within a file, but may repeat across files.
    """
    return summarise_files(records.inspect_lines(lines), manifests)


def summarise_files(inspected_lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build the ``validate_event_files`` summary from lines that have already been inspected."""
    status = col("status")
    is_ok = status == records.OK
    error_counts = inspected_lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(status == records.BLANK).alias("blank_lines"),
        count_if(status == records.MALFORMED).alias("malformed_lines"),
        count_if(status == records.BAD_VALUE).alias("bad_value_lines"),
        count_if(size("missing_keys") > 0).alias("missing_field_lines"),
        count_if(is_ok & _has_wrong_total()).alias("bad_amount_lines"),
        count_if(is_ok & _has_invalid_flag()).alias("bad_flag_lines"),
        (count_if(is_ok) - count_distinct("event_id")).alias("bad_id_lines"),
    )
    files = manifests.select("file_id", "expected_lines").join(
        error_counts, "file_id", "full"
    )
    is_complete = coalesce("expected_lines", "line_count") == col("line_count")
    return files.fillna(0, ["line_count", *FILE_ERROR_COLUMNS]).withColumn(
        "passed", is_complete & (greatest(*FILE_ERROR_COLUMNS) == 0)
    )


def check_required_fields(lines: DataFrame) -> DataFrame:
    """Find lines that are JSON objects but lack required event fields, and list those fields."""
    return (
        records.inspect_lines(lines)
        .where(size("missing_keys") > 0)
        .select(
            "file_id",
            "line_no",
            array_join("missing_keys", ", ").alias("missing_fields"),
            size("missing_keys").alias("missing_count"),
        )
    )


def check_event_rules(events: DataFrame) -> DataFrame:
    """Return one row per line and violated rule: a wrong total or a refund flag not in (0, 1)."""

    def build_result(
        rule: str, is_violated: Column, actual: Column, expected: Column
    ) -> Column:
        return struct(
            is_violated.alias("broken"),
            lit(rule).alias("rule_name"),
            actual.cast("decimal(18,2)").alias("found_value"),
            expected.cast("decimal(18,2)").alias("expected_value"),
        )

    wrong_total = _has_wrong_total()
    invalid_flag = _has_invalid_flag()
    rule_results = array(
        build_result(
            "amount_identity", wrong_total, col("split_total_amount"), _amount_due()
        ),
        build_result("refund_flag", invalid_flag, col("is_refund"), lit(None)),
    )
    return (
        events.where(wrong_total | invalid_flag)
        .select("event_id", "dt", inline(rule_results))
        .where("broken")
        .select("event_id", "rule_name", "dt", "found_value", "expected_value")
    )


def check_unique_key(stream_events: DataFrame) -> DataFrame:
    """Find event ids with multiple topic records. A ``version_count`` of 1 means exact replays."""
    return (
        stream_events.groupBy(*EVENT.names)
        .agg(
            count("*").alias("copies"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("version_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .where(col("record_count") > 1)
    )


def check_expected_metrics(
    actual: DataFrame, expected: DataFrame, ranges: Sequence[int]
) -> DataFrame:
    """Compare actual and expected metrics exactly, returning one row per range and metric.

    A range missing from either side is treated as empty: its counts are 0 and its amounts null.
    """

    def get_value(side: str, metric: str) -> Column:
        value = col(f"{side}.{metric}")
        value = coalesce_zero(value) if metric in DISTINCT_COUNTS.names else value
        return value.cast("decimal(20,2)").alias(f"{side}_value")

    joined = range_dimension(actual.sparkSession, ranges)
    for side, metrics in {"expected": expected, "actual": actual}.items():
        side_metrics = metrics.select("recent_days", struct(*METRICS.names).alias(side))
        joined = joined.join(side_metrics, "recent_days", "left")
    pairs = [
        struct(
            lit(name).alias("metric_name"),
            get_value("expected", name),
            get_value("actual", name),
        )
        for name in METRICS.names
    ]
    return joined.select("recent_days", inline(array(*pairs))).withColumn(
        "is_match", equal_null("expected_value", "actual_value")
    )


def check_file_metrics(
    lines: DataFrame, events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compare the metrics of all decodable file lines with those of the business ``events``."""
    actual = trade_stats_direct(records.decode_lines(lines), period)
    return check_expected_metrics(
        actual, trade_stats_direct(events, period), period.ranges
    )


def check_split_orders(events: DataFrame) -> DataFrame:
    """Find orders that span multiple days or buyers, which the layered report overcounts."""
    # Split orders are rare, so filter to them before computing the expensive distinct counts.
    is_split = (F.min("dt") < F.max("dt")) | (F.min("user_id") < F.max("user_id"))
    split_orders = (
        events.groupBy("order_id").agg(is_split.alias("spans")).where("spans")
    )
    return (
        join_skewed(events, split_orders, "order_id", how="left_semi")
        .groupBy("order_id", "user_id", "dt")
        .agg(
            subtotal("split_total_amount").alias("amount"),
            bool_or(is_refunded()).alias("refunded"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("times_counted"),
            count_if("refunded").alias("refund_times_counted"),
            count_distinct("dt").alias("day_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            money_sum("amount").alias("order_total_amount"),
        )
    )


def check_unknown_skus(
    events: DataFrame, skus: DataFrame, sku_loads: DataFrame
) -> DataFrame:
    """Report sales of SKUs missing from the dimension, and whether each appears in an extract."""
    unknown_skus = (
        join_skewed(events, skus, "sku_id", how="left_anti")
        .groupBy("sku_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            money_sum("split_total_amount").alias("order_total_amount"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    loaded_skus = sku_loads.select(
        "sku_id", lit(True).alias("found_in_loads")
    ).distinct()
    return unknown_skus.join(loaded_skus, "sku_id", "left").fillna(
        {"found_in_loads": False}
    )


def check_name_variants(skus: DataFrame) -> DataFrame:
    """Find category and brand names that differ from a more common one only in case or padding.

    Reports compare names exactly, so each variant forms a separate group. Frequency ties for
    ``usual_spelling`` are broken by ascending sort order.
    """
    spellings = (
        skus.unpivot([], ["category_name", "brand_name"], "name_column", "spelling")
        .groupBy("name_column", "spelling")
        .agg(count("*").alias("sku_count"))
    )
    name_window = Window.partitionBy("name_column", lower(trim("spelling")))
    canonical = first("spelling").over(
        name_window.orderBy(desc("sku_count"), "spelling")
    )
    return spellings.withColumn("usual_spelling", canonical).where(
        "spelling != usual_spelling"
    )
