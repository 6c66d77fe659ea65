"""Streaming reports with exact counts that include late-arriving and duplicate records."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from tradehouse.functions.clock import truncate_to_hour
from tradehouse.functions.money import coalesce_zero
from tradehouse.functions.trade import distinct_count_keys, days_late
from tradehouse.operators.metrics import finalise_metrics
from tradehouse.operators.ranges import (
    DEFAULT_RANGES,
    ReportPeriod,
    assign_ranges,
    validate_ranges,
    filter_to_range,
)
from tradehouse.operators.rolling import rolling_partial_aggregates
from tradehouse.schemas import (
    DAY,
    EVENT,
    INT,
    LONG,
    METRICS,
    MONEY,
    RANGE_KEY,
    TEXT,
    TIME,
    schema,
)
from tradehouse.session import fits_broadcast, refresh_file_listing, run_concurrently
from tradehouse.sources.commits import KeyedTable
from tradehouse.streaming import increments
from tradehouse.streaming.branches import (
    select_branch,
    decode_for_branches,
    multiplex_streams,
)
from tradehouse.streaming.job import LiveJob

DIMENSION_WAIT_SECONDS = 1800


class RunningReport(LiveJob):
    """A small aggregate table that is updated incrementally by each micro-batch."""

    maxima: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        metrics_schema: StructType = METRICS,
    ) -> None:
        self.report = KeyedTable(
            spark, path, schema(key, metrics_schema), key.names, null_keys=True
        )
        self.tables = self.running_tables = [self.report]

    def finish(self, totals: DataFrame) -> DataFrame:
        """Compute the derived metrics from the running totals."""
        return finalise_metrics(totals)

    def write(self, batch: DataFrame, commit_no: int) -> None:
        previous_totals = self.report.read(before=commit_no)
        totals = increments.add_increments(
            previous_totals, batch, self.report.keys, self.maxima
        )
        self.report.upsert(commit_no, self.finish(totals))

    def read(self) -> DataFrame:
        return self.report.read()


class HourlyReport(RunningReport):
    """The six trade metrics per one-hour tumbling window of ``event_time``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, f"{root}/ads/hourly_trade_stats", schema(hour_start=TIME)
        )

    def plan(self, source: DataFrame) -> DataFrame:
        events = decode_for_branches(source).dropna(subset="event_time")
        hourly_events = events.withColumn(
            "hour_start", truncate_to_hour(col("event_time"))
        )
        return increments.metric_increments(hourly_events, self.report.keys)


class CategoryReport(RunningReport):
    """The six trade metrics per range and category. Unknown and null SKUs share a null category.

    A small SKU dimension is broadcast; a larger one needs a shuffle join. Spark does not split
    skewed joins in a stateful stream, so the join key is salted into ``num_salts`` buckets per SKU.
    When the dimension is overwritten, subsequent records are enriched from the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: ReportPeriod,
        skus: DataFrame,
        num_salts: int = 16,
    ) -> None:
        key = schema(recent_days=LONG, category_name=TEXT)
        super().__init__(spark, f"{root}/ads/category_trade_stats", key)
        self.period = self.parameters = period
        self.skus = skus
        self.salts = num_salts
        self._is_in_files = bool(skus.inputFiles())

    def side_inputs(self) -> list[str]:
        """List the SKU dimension's files, polling while an in-progress overwrite leaves none."""
        deadline = time.monotonic() + DIMENSION_WAIT_SECONDS
        while (
            not (files := refresh_file_listing(self.skus).inputFiles())
            and self._is_in_files
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("The SKU dimension has no files")
            time.sleep(1)
        return sorted(files)

    def plan(self, source: DataFrame) -> DataFrame:
        categories = self.skus.select("sku_id", "category_name")
        events = filter_to_range(decode_for_branches(source), self.period)
        if fits_broadcast(categories):
            enriched = events.join(broadcast(categories), "sku_id", "left")
        else:
            salt_values = explode(sequence(lit(0), lit(self.salts - 1)))
            salted = categories.withColumn("salt", salt_values).hint("merge")
            salt = pmod(F.hash("record_offset"), lit(self.salts))
            enriched = events.withColumn("salt", salt).join(
                salted, ["sku_id", "salt"], "left"
            )
        return increments.metric_increments(
            assign_ranges(enriched, self.period), self.report.keys
        )


class RollingReport(RunningReport):
    """The six trade metrics for every anchor date and range, so a new day needs no replay."""

    def __init__(
        self, spark: SparkSession, root: str, ranges: Sequence[int] = DEFAULT_RANGES
    ) -> None:
        super().__init__(spark, f"{root}/ads/rolling_trade_stats", RANGE_KEY)
        self.ranges = self.parameters = validate_ranges(ranges)

    def plan(self, source: DataFrame) -> DataFrame:
        return increments.track_days(decode_for_branches(source), [], "dt")

    def write(self, batch: DataFrame, commit_no: int) -> None:
        super().write(
            rolling_partial_aggregates(increments.revised_days(batch, []), self.ranges),
            commit_no,
        )


class ClosedDaysReport(RunningReport):
    """The six trade metrics per business day, finalised ``grace_days`` after that day.

    Records past the grace period or with a null ``dt`` go to the dead-letter table ``set_aside``.
    Lateness uses each record's ``appended_at``, as a watermark would depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 1) -> None:
        metrics_schema = schema(METRICS, rejected_records=LONG)
        super().__init__(
            spark, f"{root}/ads/closed_day_trade_stats", schema(dt=DAY), metrics_schema
        )
        self.grace_days = self.parameters = grace_days
        record_key = schema(partition_no=INT, record_offset=LONG)
        record_schema = schema(EVENT, record_key, appended_at=TIME)
        self.set_aside = KeyedTable(
            spark, f"{root}/ods/set_aside", record_schema, record_key.names
        )
        self.tables = self.running_tables = [self.report, self.set_aside]

    def plan(self, source: DataFrame) -> DataFrame:
        events = decode_for_branches(source)
        within_grace = days_late() <= self.grace_days
        deltas = increments.track_increments(
            events.dropna(subset="dt"),
            self.report.keys,
            distinct={
                name: when(within_grace, ids)
                for name, ids in distinct_count_keys().items()
            },
            sums={
                "order_total_amount": when(within_grace, col("split_total_amount")),
                "rejected_records": (~within_grace).cast(LONG),
            },
        )
        return multiplex_streams(
            increment=deltas, set_aside=events.where(isnull("dt") | ~within_grace)
        )

    def write(self, batch: DataFrame, commit_no: int) -> None:
        write_report = super().write
        run_concurrently(
            batch.sparkSession,
            lambda: write_report(select_branch(batch, "increment"), commit_no),
            lambda: self.set_aside.upsert(commit_no, select_branch(batch, "set_aside")),
        )


class LatenessReport(RunningReport):
    """Per-range metrics on late data: records that arrived after their business day.

    An order stops being late-only once an on-time record for it is processed. The job therefore
    keeps two monotonic distinct counts, all IDs and on-time IDs, and reports the difference.
    """

    maxima = ("max_days_late",)

    def __init__(self, spark: SparkSession, root: str, period: ReportPeriod) -> None:
        metrics_schema = schema(
            record_count=LONG,
            order_total_amount=MONEY,
            late_records=LONG,
            late_amount=MONEY,
            late_only_orders=LONG,
            late_only_users=LONG,
            max_days_late=INT,
            orders=LONG,
            users=LONG,
            punctual_orders=LONG,
            punctual_users=LONG,
        )
        super().__init__(
            spark, f"{root}/ads/late_records", schema(recent_days=LONG), metrics_schema
        )
        self.period = self.parameters = period

    def plan(self, source: DataFrame) -> DataFrame:
        delay_days = days_late()
        amount = coalesce_zero("split_total_amount")
        order_id = col("order_id")
        user_id = col("user_id")
        return increments.track_increments(
            assign_ranges(decode_for_branches(source), self.period),
            self.report.keys,
            distinct={
                "orders": order_id,
                "users": user_id,
                "punctual_orders": when(delay_days == 0, order_id),
                "punctual_users": when(delay_days == 0, user_id),
            },
            sums={
                "record_count": lit(1),
                "order_total_amount": amount,
                "late_records": (delay_days > 0).cast(LONG),
                "late_amount": when(delay_days > 0, amount).otherwise(0),
            },
            maxima={"max_days_late": delay_days},
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {
                "late_only_orders": col("orders") - col("punctual_orders"),
                "late_only_users": col("users") - col("punctual_users"),
            }
        )

    def read(self) -> DataFrame:
        return (
            super().read().drop("orders", "users", "punctual_orders", "punctual_users")
        )
