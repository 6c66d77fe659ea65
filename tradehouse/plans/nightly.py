"""Nightly incremental load of the batch warehouse: merge an extract and rebuild affected dates."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tradehouse.functions.trade import is_refunded
from tradehouse.operators import facts, summaries
from tradehouse.operators.columns import conform_to_schema, require_not_null
from tradehouse.operators.joins import build_range_filter
from tradehouse.plans.batch_warehouse import BatchWarehouse
from tradehouse.schemas import DAY, EVENT, FLAG, LONG, schema
from tradehouse.session import materialize, run_concurrently
from tradehouse.sources import filesystem
from tradehouse.sources.commits import INITIAL_COMMIT, AppendTable, day_commit
from tradehouse.sources.tables import Table, cluster_for_write, apply_in_day_groups


def apply_load(warehouse: BatchWarehouse, loads: DataFrame, load_date: date) -> None:
    """Merge the extract for ``load_date`` and build the previous day's report.

    Merged partitions are staged before any table is modified. An interrupted run can be resumed
    by rerunning it, even if the affected dates can no longer be derived from the stored events.
    Each load overwrites the previous load's staging data.

    A min/max index of event IDs per date is used for partition pruning. The first load after a
    full refresh builds the index; later loads do not even list the pruned partitions.
    """
    spark = warehouse.spark
    commit_no = day_commit(load_date)
    # Stored in the event table's folder so a full refresh deletes it. Readers ignore this path.
    journal_path = f"{warehouse.events.path}/_loads"
    staging_table = Table(
        spark, f"{journal_path}/days", schema(EVENT, replaced=FLAG, loaded=FLAG)
    )
    id_index = AppendTable(
        spark, f"{journal_path}/id_ranges", schema(dt=DAY, low=LONG, high=LONG)
    )
    staged_commits = filesystem.list_numeric_entries(spark, f"{journal_path}/staged")
    applied_commits = filesystem.list_numeric_entries(spark, f"{journal_path}/applied")
    if staged_commits and staged_commits[-1] > commit_no:
        raise ValueError(f"A load later than {load_date} has already been applied")
    if pending_commits := set(staged_commits).difference(applied_commits, [commit_no]):
        raise ValueError(
            f"The load of {min(pending_commits)} stopped part-way; repeat it first"
        )
    if commit_no in applied_commits:
        return

    if commit_no not in staged_commits:
        extract = loads.where(col("load_date") == load_date)
        if extract.isEmpty():
            raise ValueError(f"The extract of {load_date} has not arrived")
        incoming = require_not_null(
            conform_to_schema(extract, EVENT), ["event_id", "dt"]
        )
        if not id_index.has(INITIAL_COMMIT):
            id_index.append(INITIAL_COMMIT, _id_ranges(warehouse.events.read()))
        staging_table.replace(
            _merge_touched_days(warehouse.events, incoming, id_index.read())
        )
        filesystem.write_marker(spark, f"{journal_path}/staged", commit_no)
    merged = staging_table.read()
    run_concurrently(
        spark,
        lambda: _overwrite_day_partitions(warehouse, merged),
        lambda: id_index.append(commit_no, _id_ranges(merged.where("loaded"))),
    )
    warehouse.build_report(anchor=load_date - timedelta(days=1))
    filesystem.write_marker(spark, f"{journal_path}/applied", commit_no)


def _id_ranges(events: DataFrame) -> DataFrame:
    return events.groupBy("dt").agg(
        F.min("event_id").alias("low"), F.max("event_id").alias("high")
    )


def _merge_touched_days(
    events: Table, incoming: DataFrame, id_ranges: DataFrame
) -> DataFrame:
    """Return all rows of affected dates, flagged ``loaded`` if new or ``replaced`` if superseded.

    Rows stay clustered by date, so the raw and fact tables can be written without a shuffle.
    """
    may_contain = build_range_filter(incoming, "event_id")
    candidate_dates = (
        id_ranges.where(may_contain("low", "high")).select("dt").distinct().collect()
    )
    candidates = events.read_days(row.dt for row in candidate_dates).where(
        may_contain("event_id", "event_id")
    )
    # Materialize so Spark knows this side is small before shuffling whole partitions for the join.
    superseded = materialize(
        candidates.join(incoming, "event_id", "left_semi").select("event_id", "dt")
    )
    affected_dates = (
        superseded.select("dt").union(incoming.select("dt")).distinct().collect()
    )
    replaced_ids = superseded.select("event_id", lit(True).alias("replaced")).distinct()
    existing = events.read_days(row.dt for row in affected_dates)
    flagged = apply_in_day_groups(
        existing,
        len(affected_dates),
        lambda df: df.join(replaced_ids, "event_id", "left"),
    )
    loaded = cluster_for_write(incoming.distinct(), "dt").withColumn(
        "loaded", lit(True)
    )
    return flagged.unionByName(loaded, allowMissingColumns=True).fillna(False)


def _overwrite_day_partitions(warehouse: BatchWarehouse, staged: DataFrame) -> None:
    """Overwrite the staged date partitions in the raw, fact and daily summary tables."""
    is_current = ~col("replaced")
    daily_counts = (
        staged.groupBy("dt")
        .agg(
            count_if(is_current).alias("lines"),
            count_if(is_current & is_refunded()).alias("refunds"),
        )
        .collect()
    )
    dates_without_events = [row.dt for row in daily_counts if not row.lines]
    dates_without_refunds = [row.dt for row in daily_counts if not row.refunds]

    def make_overwrite_task(
        table: Table, df: DataFrame, empty_dates: list[date]
    ) -> Callable[[], None]:
        return lambda: table.replace_partitions(df).empty_days(empty_dates)

    events = staged.where(is_current)
    detail = warehouse.detail_of(events, len(daily_counts))
    refunds = facts.refund_facts(events)
    daily_orders = summaries.user_orders_1d(events.withColumnRenamed("dt", "k1"))
    daily_refunds = summaries.user_refunds_1d(refunds)
    run_concurrently(
        warehouse.spark,
        make_overwrite_task(warehouse.events, events, dates_without_events),
        make_overwrite_task(warehouse.order_detail, detail, dates_without_events),
        make_overwrite_task(
            warehouse.user_orders_1d,
            cluster_for_write(daily_orders, "k1"),
            dates_without_events,
        ),
        make_overwrite_task(warehouse.refund_facts, refunds, dates_without_refunds),
        make_overwrite_task(
            warehouse.user_refunds_1d,
            cluster_for_write(daily_refunds, "k1"),
            dates_without_refunds,
        ),
    )
