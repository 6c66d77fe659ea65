"""Streaming jobs that upsert aggregation output without reading back the target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, min_by, struct, when

from tradehouse.analytics.estimates import (
    ESTIMATES_SCHEMA,
    sketch_metrics,
    with_estimates,
)
from tradehouse.functions.clock import millis_between
from tradehouse.functions.money import money_sum_or_zero, coalesce_zero
from tradehouse.functions.trade import is_refunded
from tradehouse.operators.facts import with_sku_attributes
from tradehouse.operators.ranges import ReportPeriod, assign_ranges, with_anchor
from tradehouse.operators.ranking import top_n
from tradehouse.operators.records import decode_events
from tradehouse.operators.summaries import daily_amounts
from tradehouse.schemas import (
    INT,
    LONG,
    MONEY,
    RANGE_KEY,
    TEXT,
    TIME,
    USER_DAY,
    USER_ORDERS_1D,
    schema,
)
from tradehouse.session import refresh_file_listing
from tradehouse.sources.commits import KeyedTable, SummingTable
from tradehouse.streaming.branches import decode_for_branches
from tradehouse.streaming.increments import track_increments
from tradehouse.streaming.job import LiveJob


class LiveAggregate(LiveJob):
    """Upserts the updated rows of a streaming aggregation into one table."""

    def __init__(self, table: KeyedTable) -> None:
        self.table = table
        self.tables = self.running_tables = [table]

    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        self.table.upsert(commit_no, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class UserDaySummary(LiveAggregate):
    """Maintains the daily order summary per buyer, dropping records with a null buyer or date.

    The table is too large to read back in every micro-batch, so it sums the increments itself.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        path = f"{root}/dws/dws_trade_user_order_1d"
        super().__init__(SummingTable(spark, path, USER_ORDERS_1D, USER_DAY.names))

    def plan(self, source: DataFrame) -> DataFrame:
        events = decode_for_branches(source).withColumnRenamed("dt", "k1")
        return track_increments(
            events.dropna(subset=USER_DAY.names),
            USER_DAY.names,
            distinct={"order_count_1d": col("order_id")},
            sums={"order_num_1d": col("sku_num"), **daily_amounts()},
        )


class EstimatedReport(LiveAggregate):
    """Reports approximate distinct counts. The state is four fixed-size sketches per date range."""

    def __init__(self, spark: SparkSession, root: str, period: ReportPeriod) -> None:
        path = f"{root}/ads/estimated_trade_stats"
        super().__init__(
            KeyedTable(
                spark, path, schema(RANGE_KEY, ESTIMATES_SCHEMA), RANGE_KEY.names
            )
        )
        self.period = self.parameters = period

    def plan(self, source: DataFrame) -> DataFrame:
        events = assign_ranges(decode_events(source), self.period)
        return with_anchor(
            with_estimates(sketch_metrics(events, ["recent_days"])), self.period
        )


class TopSkus(LiveAggregate):
    """Maintains the top N SKUs by sales amount for each date range.

    Each micro-batch ranks the previous top N together with the updated SKUs. Any other SKU can
    enter only if a negative amount lowers a top SKU's total, in which case all SKUs are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: ReportPeriod,
        skus: DataFrame,
        top: int = 10,
    ) -> None:
        key = schema(recent_days=LONG, sales_rank=INT)
        columns = schema(
            key, sku_id=LONG, sku_name=TEXT, order_total_amount=MONEY, unit_count=LONG
        )
        super().__init__(KeyedTable(spark, f"{root}/ads/top_skus", columns, key.names))
        totals_schema = schema(
            recent_days=LONG, sku_id=LONG, order_total_amount=MONEY, unit_count=LONG
        )
        self.totals = KeyedTable(
            spark, f"{root}/dws/sku_totals", totals_schema, ["recent_days", "sku_id"]
        )
        self.tables = self.running_tables = [self.table, self.totals]
        self.period, self.top = self.parameters = period, top
        self.skus = skus

    def plan(self, source: DataFrame) -> DataFrame:
        events = assign_ranges(
            decode_events(source).dropna(subset="sku_id"), self.period
        )
        return events.groupBy("recent_days", "sku_id").agg(
            money_sum_or_zero("split_total_amount").alias("order_total_amount"),
            coalesce_zero(F.sum("sku_num")).alias("unit_count"),
        )

    def write(self, batch_df: DataFrame, commit_no: int) -> None:
        self.totals.upsert(commit_no, batch_df)
        keys = list(self.totals.keys)
        previous_top = self.table.read(before=commit_no).select(*batch_df.columns)
        previous_amounts = previous_top.select(
            *keys, col("order_total_amount").alias("amount_before")
        )
        if (
            batch_df.join(previous_amounts, keys)
            .where("order_total_amount < amount_before")
            .isEmpty()
        ):
            candidates = previous_top.join(batch_df, keys, "left_anti").unionByName(
                batch_df
            )
        else:
            candidates = self.totals.read()
        sort_order = [desc("order_total_amount"), "sku_id"]
        top_skus = top_n(
            candidates, ["recent_days"], sort_order, self.top, "sales_rank"
        )
        # Filter the dimension to the few top SKU IDs so the left join does not shuffle all of it.
        is_top_sku = col("sku_id").isin([row.sku_id for row in top_skus.collect()])
        super().write(
            with_sku_attributes(
                top_skus, refresh_file_listing(self.skus).where(is_top_sku)
            ),
            commit_no,
        )


class RefundDelays(LiveAggregate):
    """Tracks the refund delay of order lines that were first seen unrefunded and later refunded.

    The state is two records per event and never expires, since a refund can be arbitrarily late.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        columns = schema(
            event_id=LONG,
            order_id=LONG,
            user_id=LONG,
            split_total_amount=MONEY,
            first_seen_at=TIME,
            refund_seen_at=TIME,
            delay_ms=LONG,
            first_flag=INT,
        )
        super().__init__(
            KeyedTable(spark, f"{root}/dwd/refund_delays", columns, ["event_id"])
        )

    def plan(self, source: DataFrame) -> DataFrame:
        offset = col("record_offset")
        first_record = struct(
            col("appended_at").alias("first_seen_at"),
            col("is_refund").alias("first_flag"),
        )
        refund_record = struct(
            col("appended_at").alias("refund_seen_at"),
            "order_id",
            "user_id",
            "split_total_amount",
        )
        return (
            decode_events(source)
            .groupBy("event_id")
            .agg(
                min_by(first_record, offset).alias("first"),
                min_by(
                    when(is_refunded(), refund_record), when(is_refunded(), offset)
                ).alias("refund"),
            )
            .where(isnotnull("refund"))
            .select("event_id", "first.*", "refund.*")
            .withColumn(
                "delay_ms", millis_between(col("first_seen_at"), col("refund_seen_at"))
            )
        )

    def read(self) -> DataFrame:
        # Filter at read time, because a late-arriving earlier record can still change the flag.
        return super().read().where(col("first_flag") == 0).drop("first_flag")
