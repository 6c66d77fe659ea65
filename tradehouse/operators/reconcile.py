"""Reconcile the batch (offline) pipeline with the streaming (realtime) pipeline.

The comparisons go from coarse to fine grain: ranges, days, buyers and individual events. All
are exact, and none repairs data. ``stream_events`` always refers to decoded topic records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    format_string,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tradehouse.functions.clock import format_timestamp_seconds
from tradehouse.functions.money import (
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
    subtotal,
)
from tradehouse.operators.joins import filter_by_keys
from tradehouse.operators.metrics import trade_metrics, with_avg_order_amount
from tradehouse.operators.ranges import (
    ReportPeriod,
    assign_ranges,
    filter_to_range,
    unpivot_ranges,
)
from tradehouse.operators.ranking import latest_per_key
from tradehouse.operators.summaries import user_days
from tradehouse.schemas import EVENT, MONEY, RANGE_KEY
from tradehouse.session import materialize

PASS = "PASS"
FAIL = "FAIL"
MISSING_REALTIME = "MISSING_REALTIME"
MISSING_OFFLINE = "MISSING_OFFLINE"

SIDES = ("offline", "realtime")

# Maps each compared metric to its report column.
COMPARED_METRICS = {
    "gmv": "order_total_amount",
    "order_count": "order_count",
    "user_count": "order_user_count",
    "refund_count": "order_refund_count",
    "refund_user_count": "order_refund_user_count",
    "avg_order_amount": "avg_order_amount",
}
# Labels for formatted report lines, in the same order as COMPARED_METRICS.
LINE_LABELS = ("gmv", "orders", "users", "refunds", "refund_users", "avg_order")


def align_reports(
    offline: DataFrame,
    realtime: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Align offline and realtime metrics with a null-safe join on ``keys``.

    ``in_offline`` and ``in_realtime`` indicate which sides contain the row.
    """
    left, right = (
        report.withColumn("present", lit(True)).alias(side)
        for side, report in zip(SIDES, (offline, realtime), strict=True)
    )
    join_conditions = [equal_null(f"offline.{key}", f"realtime.{key}") for key in keys]
    return left.join(right, join_conditions, how).select(
        *(coalesce(f"offline.{key}", f"realtime.{key}").alias(key) for key in keys),
        *(
            col(f"{side}.{column}").alias(f"{side}_{name}")
            for name, column in metrics.items()
            for side in SIDES
        ),
        *(col(f"{side}.present").isNotNull().alias(f"in_{side}") for side in SIDES),
    )


def _with_status(aligned: DataFrame, is_match: Column) -> DataFrame:
    status = (
        when(~col("in_realtime"), MISSING_REALTIME)
        .when(~col("in_offline"), MISSING_OFFLINE)
        .when(is_match, PASS)
        .otherwise(FAIL)
    )
    return aligned.withColumn("compare_status", status).drop(
        "in_offline", "in_realtime"
    )


def _compare_all_metrics(metrics: Sequence[str], operator: str) -> Column:
    return expr(
        " AND ".join(f"offline_{name} {operator} realtime_{name}" for name in metrics)
    )


def reconcile(
    offline: DataFrame,
    realtime: DataFrame,
    keys: Sequence[str] = tuple(RANGE_KEY.names),
) -> DataFrame:
    """Compare each offline row with realtime and add ``compare_status``, sorting by key.

    A null metric cannot confirm a match, so it fails even if it is null on both sides.
    """
    aligned = align_reports(offline, realtime, keys, COMPARED_METRICS)
    return _with_status(
        aligned, _compare_all_metrics(list(COMPARED_METRICS), "=")
    ).orderBy(*keys)


def format_report_lines(reconciled: DataFrame) -> DataFrame:
    """Format each reconciled range as a line of text: ``... gmv=10.00/12.50 ... status=FAIL``."""

    def format_value(name: str) -> Column:
        return coalesce(col(name).cast("string"), lit("NULL"))

    metrics_template = " ".join(f"{label}=%s/%s" for label in LINE_LABELS)
    metric_cols = [f"{side}_{name}" for name in COMPARED_METRICS for side in SIDES]
    line = format_string(
        f"%s recent_days=%s {metrics_template} status=%s",
        *map(format_value, [*RANGE_KEY.names, *metric_cols, "compare_status"]),
    )
    return reconciled.select(
        *RANGE_KEY.names, "compare_status", line.alias("report_line")
    )


def reconcile_daily(events: DataFrame, stream_events: DataFrame) -> DataFrame:
    """Reconcile metrics per business date, using each pipeline's own order-counting rules."""
    offline = (
        user_days(events)
        .groupBy(col("k1").alias("dt"))
        .agg(
            money_sum("order_total_amount_1d").alias("order_total_amount"),
            F.sum("order_count_1d").alias("order_count"),
            count("user_id").alias("order_user_count"),
            F.sum("order_refund_count_1d").alias("order_refund_count"),
            count_if(col("order_refund_count_1d") > 0).alias("order_refund_user_count"),
        )
    )
    return reconcile(
        with_avg_order_amount(offline), trade_metrics(stream_events, ["dt"]), ["dt"]
    )


def reconcile_user_days(
    events: DataFrame, stream_events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the (buyer, date) rows in the period that differ or are missing from one side."""
    metrics = {
        "gmv": "order_total_amount_1d",
        "order_count": "order_count_1d",
        "refund_count": "order_refund_count_1d",
    }
    offline, realtime = (
        user_days(filter_to_range(df, period)).withColumnRenamed("k1", "dt")
        for df in (events, stream_events)
    )
    aligned = align_reports(offline, realtime, ["user_id", "dt"], metrics, "full")
    compared = _with_status(aligned, _compare_all_metrics(list(metrics), "<=>"))
    return compared.where(col("compare_status") != PASS)


def _get_comparable_events(
    events: DataFrame, stream_ids: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return offline events in the period, plus the few that only the stream dates within it."""
    in_period = filter_to_range(events, period)
    unmatched_ids = materialize(stream_ids.join(in_period, "event_id", "left_anti"))
    return in_period.unionByName(filter_by_keys(events, unmatched_ids, "event_id"))


def reconcile_events(
    events: DataFrame, stream_events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Find events whose offline row and latest topic record differ, listing the differing fields.

    An event is compared if either version is in the period. Timestamps use second precision.
    """
    fields = [name for name in EVENT.names if name != "event_id"]

    def differs(name: str) -> Column:
        offline, realtime = (col(f"{side}_{name}") for side in SIDES)
        mismatch = ~offline.eqNullSafe(realtime)
        if name == "event_time":
            return mismatch & ~format_timestamp_seconds(offline).eqNullSafe(
                format_timestamp_seconds(realtime)
            )
        return mismatch

    records = stream_events.select(*EVENT.names, "record_offset")
    latest = materialize(latest_per_key(records, ["event_id"], ["record_offset"]))
    offline_events = _get_comparable_events(
        events, filter_to_range(latest, period).select("event_id"), period
    )
    aligned = align_reports(
        offline_events.withColumn("record_offset", lit(None).cast("long")),
        latest,
        ["event_id"],
        {name: name for name in [*fields, "record_offset"]},
        "full",
    )
    in_period = aligned.where(
        period.covers(col("offline_dt")) | period.covers(col("realtime_dt"))
    ).withColumn(
        "differing", concat_ws(",", *(when(differs(name), name) for name in fields))
    )
    status = col("compare_status")
    differing_fields = col("differing")
    return (
        _with_status(in_period, differing_fields == "")
        .where(status != PASS)
        .select(
            "event_id",
            status,
            when(status == FAIL, differing_fields).alias("differing_fields"),
            col("realtime_record_offset").alias("record_offset"),
        )
    )


def reconcile_gap_causes(
    events: DataFrame, stream_events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Break down each range's GMV discrepancy by cause.

    ``realtime - offline = superseded + extra - missing + changed``: records replaced by a later
    version, events only in the topic, events only in the business table, and changed values.
    """

    def get_range_amount(days: int, version: str) -> Column:
        return when(period.covers(col(f"{version}.dt"), days), col(f"{version}.amount"))

    record = struct("dt", col("split_total_amount").alias("amount"))
    stream_totals = materialize(
        stream_events.withColumn("record", record)
        .groupBy("event_id")
        .agg(
            max_by("record", "record_offset").alias("latest"),
            *(
                subtotal(get_range_amount(days, "record")).alias(f"sent_{days}d")
                for days in period.ranges
            ),
        )
    )
    stream_ids = filter_to_range(stream_totals, period, day="latest.dt").select(
        "event_id"
    )
    offline_events = _get_comparable_events(events, stream_ids, period)
    per_event = stream_totals.join(
        offline_events.select("event_id", record.alias("booked")), "event_id", "full"
    )

    def build_amount_exprs(days: int) -> dict[str, Column]:
        offline = get_range_amount(days, "booked")
        latest = get_range_amount(days, "latest")
        return {
            "offline": offline,
            "realtime": col(f"sent_{days}d"),
            "latest": latest,
            "extra": when(col("booked").isNull(), latest),
            "missing": when(col("latest").isNull(), offline),
        }

    wide_df = per_event.agg(
        *(
            money_sum_or_zero(amount).alias(f"{name}_{days}d")
            for days in period.ranges
            for name, amount in build_amount_exprs(days).items()
        )
    )
    measures = list(build_amount_exprs(period.widest))
    offline, realtime, latest, extra, missing = map(col, measures)
    return unpivot_ranges(wide_df, measures, period.ranges).select(
        "recent_days",
        offline.alias("offline_gmv"),
        realtime.alias("realtime_gmv"),
        (realtime - latest).cast(MONEY).alias("superseded_amount"),
        extra.alias("extra_amount"),
        missing.alias("missing_amount"),
        ((latest - extra) - (offline - missing)).cast(MONEY).alias("changed_amount"),
    )


def reconcile_order_gap_causes(
    events: DataFrame, stream_events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Break down the order count discrepancy for each range with orders on either side.

    ``realtime - offline = extra - missing - repeated``: within the range, orders only in the
    topic, orders only in the business table, and the layered report's overcount of orders that
    span multiple days or buyers.
    """
    keys = ["recent_days", "order_id"]
    offline_orders = (
        assign_ranges(events, period)
        .groupBy(*keys)
        .agg(count_distinct("user_id", "dt").alias("times_counted"))
    )
    realtime_orders = (
        assign_ranges(stream_events.dropna(subset="order_id"), period)
        .groupBy(*keys)
        .count()
    )
    return (
        offline_orders.join(realtime_orders, keys, "full")
        .groupBy("recent_days")
        .agg(
            coalesce_zero(F.sum("times_counted")).alias("offline_order_count"),
            count("count").alias("realtime_order_count"),
            count_if(isnull("times_counted")).alias("extra_orders"),
            count_if(isnull("count")).alias("missing_orders"),
            coalesce_zero(F.sum(col("times_counted") - 1)).alias("repeated_counts"),
        )
    )
