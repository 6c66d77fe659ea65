"""Ingestion analytics: late-arriving data, duplicates and restatements of published metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from tradehouse.functions.money import money_sum, money_sum_or_zero, coalesce_zero
from tradehouse.functions.trade import days_late, is_refunded
from tradehouse.operators.changelog import change_sign, changelog_of_revisions
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.quality import summarise_files
from tradehouse.operators.records import inspect_lines
from tradehouse.schemas import EVENT, MONEY
from tradehouse.session import materialize


def arrival_delay_profile(streamed: DataFrame) -> DataFrame:
    """Aggregate event counts and sales by how many days late each event first arrived.

    This shows what a given grace period would drop. Replays and corrections do not count as
    late arrivals, and events whose first record has no business date are excluded.
    """
    arrival = struct(days_late().alias("days_late"), "split_total_amount")
    return (
        streamed.groupBy("event_id")
        .agg(min_by(arrival, "record_offset").alias("first"))
        .select("first.*")
        .dropna(subset="days_late")
        .groupBy("days_late")
        .agg(
            count("*").alias("event_count"),
            money_sum_or_zero("split_total_amount").alias("order_total_amount"),
        )
    )


def check_redelivered_events(lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Find events duplicated across valid files, which the live report counts more than once.

    ``surplus_amount`` sums all copies except the one with the highest ``file_id``.
    """
    inspected = materialize(inspect_lines(lines).drop("line_text"))
    rejected_files = summarise_files(inspected, notes).where(~col("passed"))
    amount = col("split_total_amount")
    surplus = money_sum_or_zero(amount) - coalesce_zero(max_by(amount, "file_id"))
    return (
        join_skewed(inspected, rejected_files, "file_id", how="left_anti")
        .groupBy("event_id")
        .agg(
            count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            surplus.cast(MONEY).alias("surplus_amount"),
        )
        .where(col("file_count") > 1)
    )


def _get_event_versions(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each loaded event's original row (null ``load_date``) plus one row per load."""
    originals = events.join(
        loads.select("event_id").distinct(), "event_id", "left_semi"
    )
    return loads.distinct().unionByName(originals, allowMissingColumns=True)


def load_change_summary(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Count new, changed and unchanged events per daily load under last-write-wins upserts.

    ``stale_events`` counts changes with an earlier ``updated_at`` than the row they overwrite.
    """
    version_window = Window.partitionBy("event_id").orderBy("load_date")
    event_struct = struct(*EVENT.names)
    change_flags = _get_event_versions(events, loads).select(
        "load_date",
        (lag(event_struct).over(version_window) != event_struct).alias("changed"),
        (lag("updated_at").over(version_window) > col("updated_at")).alias("older"),
    )
    changed = col("changed")
    return (
        change_flags.dropna(subset="load_date")
        .groupBy("load_date")
        .agg(
            count_if(changed.isNull()).alias("new_events"),
            count_if(changed).alias("changed_events"),
            count_if(~changed).alias("unchanged_events"),
            count_if(changed & col("older")).alias("stale_events"),
        )
    )


def load_restatements(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute each load's net change in order lines, refunds and sales per business date.

    The nightly run never revises published reports, so this identifies the ones that are stale.
    """
    changelog = changelog_of_revisions(
        _get_event_versions(events, loads), ["event_id"], "load_date"
    )
    sign = change_sign()
    return (
        changelog.dropna(subset="load_date")
        .groupBy("load_date", "dt")
        .agg(
            F.sum(sign).alias("line_change"),
            F.sum(when(is_refunded(), sign).otherwise(0)).alias("refunded_line_change"),
            money_sum(sign * col("split_total_amount")).alias("amount_change"),
        )
        .where("line_change != 0 OR refunded_line_change != 0 OR amount_change != 0")
    )
