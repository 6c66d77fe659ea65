"""The batch (offline) warehouse: persisted layers from raw data (ODS) to reports (ADS)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tradehouse import schemas
from tradehouse.operators import facts, report, summaries
from tradehouse.operators.columns import conform_to_schema, with_lineage_columns
from tradehouse.operators.ranges import DEFAULT_RANGES, ReportPeriod, validate_ranges
from tradehouse.session import run_concurrently
from tradehouse.sources import filesystem
from tradehouse.sources.inputs import BusinessSource
from tradehouse.sources.tables import Table, apply_in_day_groups

SOURCE_SYSTEM = "spark_offline"

# A SKU has at most 256 characters of text, so this caps the broadcast at about 100 MB.
MAX_BROADCAST_SKUS = 100_000

# Warehouse layers: raw data, dimensions, detail facts, summaries and reports.
LAYERS = ("ods", "dim", "dwd", "dws", "ads")

# Table names in the SQL catalog.
EVENTS = "ods.ods_trade_order_event_offline"
SKUS = "dim.dim_sku_info"
ORDER_DETAIL = "dwd.dwd_trade_order_detail_inc"
REFUND_FACTS = "dwd.dwd_trade_order_refund_inc"
USER_ORDERS_1D = "dws.dws_trade_user_order_1d"
USER_ORDERS_ND = "dws.dws_trade_user_order_nd"
USER_REFUNDS_1D = "dws.dws_trade_user_order_refund_1d"
USER_REFUNDS_ND = "dws.dws_trade_user_order_refund_nd"
USER_RANGE_TOTALS = "dws.dws_trade_user_range_totals"
REPORT = "ads.ads_trade_stats_offline"


class BatchWarehouse:
    """The batch tables, stored at ``<layer>/<table>`` under ``root``.

    All tables except the dimension are partitioned by date, so a report reads only the partitions
    in its ranges and a nightly load overwrites only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, ranges: tuple[int, ...] = DEFAULT_RANGES
    ) -> None:
        self.spark = spark
        self.root = root
        self.ranges = validate_ranges(ranges)
        self.tables: dict[str, Table] = {}
        multi_day_ranges = tuple(days for days in self.ranges if days > 1)
        orders_nd_schema = schemas.trailing_schema(
            schemas.ORDER_MEASURES, multi_day_ranges
        )
        refunds_nd_schema = schemas.trailing_schema(
            schemas.REFUND_MEASURES, multi_day_ranges
        )

        self.events = self._declare(EVENTS, schemas.EVENT, "dt")
        self.skus = self._declare(SKUS, schemas.SKU)
        self.order_detail = self._declare(ORDER_DETAIL, schemas.ORDER_DETAIL, "k1")
        self.refund_facts = self._declare(REFUND_FACTS, schemas.REFUND_FACT, "k1")
        self.user_orders_1d = self._declare(
            USER_ORDERS_1D, schemas.USER_ORDERS_1D, "k1"
        )
        self.user_orders_nd = self._declare(USER_ORDERS_ND, orders_nd_schema, "k1")
        self.user_refunds_1d = self._declare(
            USER_REFUNDS_1D, schemas.USER_REFUNDS_1D, "k1"
        )
        self.user_refunds_nd = self._declare(USER_REFUNDS_ND, refunds_nd_schema, "k1")
        # Partitioned by the full key, so that a partition overwrite acts as an upsert.
        self.report = self._declare(REPORT, schemas.REPORT, "dt", "recent_days")

    def _declare(
        self, name: str, table_schema: StructType, *partition_by: str
    ) -> Table:
        path = f"{self.root}/{name.replace('.', '/')}"
        self.tables[name] = Table(self.spark, path, table_schema, partition_by)
        return self.tables[name]

    def create_layers(self) -> None:
        """Create each layer's folder if it does not exist."""
        for layer in LAYERS:
            filesystem.make_folder(self.spark, f"{self.root}/{layer}")

    def register(self, prefix: str = "") -> None:
        """Register the tables in the session catalog, with one database per layer."""
        root = filesystem.qualify_path(self.spark, self.root)
        for layer in LAYERS:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                args={"name": prefix + layer, "path": f"{root}/{layer}"},
            )
        for name, table in self.tables.items():
            table.register(prefix + name)

    def sync(self, source: BusinessSource) -> None:
        """Overwrite the raw events and SKU dimension with all source rows, without cleansing."""
        self.create_layers()
        run_concurrently(
            self.spark,
            lambda: self.events.replace(source.events()),
            lambda: self.skus.replace(source.skus()),
        )

    def detail_of(self, events: DataFrame, day_count: int) -> DataFrame:
        """Build write-ready order detail facts from ``events`` already clustered by date.

        No shuffle is needed unless the dimension is too large to broadcast. In that case each row
        is shuffled only once, before the SKU text columns are joined in.
        """
        skus = self.skus.read()
        if skus.count() <= MAX_BROADCAST_SKUS:
            return facts.order_detail(events, broadcast(skus))
        return apply_in_day_groups(
            events, day_count, lambda df: facts.order_detail(df, skus)
        )

    def build_daily_layers(self) -> None:
        """Rebuild the facts and daily summaries from the stored raw events and SKU dimension."""
        events = self.events.read()

        def build_order_tables() -> None:
            detail = self.detail_of(events, self.events.day_count())
            self.order_detail.replace(detail, clustered=True)
            self.user_orders_1d.replace(
                summaries.user_orders_1d(self.order_detail.read())
            )

        def build_refund_tables() -> None:
            self.refund_facts.replace(facts.refund_facts(events), clustered=True)
            self.user_refunds_1d.replace(
                summaries.user_refunds_1d(self.refund_facts.read())
            )

        run_concurrently(self.spark, build_order_tables, build_refund_tables)

    def build_report(self, anchor: date, now: datetime | None = None) -> None:
        """Write the trailing summaries and report for ``anchor``, preserving other anchor dates."""
        period = ReportPeriod(anchor, self.ranges)

        def build_order_totals() -> DataFrame:
            daily = self.user_orders_1d.read_days(period.days())
            self.user_orders_nd.replace_day(
                anchor, summaries.user_orders_nd(daily, period)
            )
            return report.range_order_totals(
                daily, self.user_orders_nd.read_days([anchor]), period
            )

        def build_refund_totals() -> DataFrame:
            daily = self.user_refunds_1d.read_days(period.days())
            self.user_refunds_nd.replace_day(
                anchor, summaries.user_refunds_nd(daily, period)
            )
            return report.range_refund_totals(
                daily, self.user_refunds_nd.read_days([anchor]), period
            )

        metrics = report.join_refund_totals(
            *run_concurrently(self.spark, build_order_totals, build_refund_totals),
            period,
        )
        self.report.replace_partitions(
            with_lineage_columns(metrics, SOURCE_SYSTEM, now)
        )

    def rebuild(
        self, source: BusinessSource, anchor: date, now: datetime | None = None
    ) -> DataFrame:
        """Run a full refresh of every layer from ``source`` and return the stored report."""
        self.sync(source)
        self.build_daily_layers()
        for table in (self.user_orders_nd, self.user_refunds_nd, self.report):
            table.empty()
        self.build_report(anchor, now)
        return self.report.read()


def layer_views(source: BusinessSource, period: ReportPeriod) -> dict[str, DataFrame]:
    """Register every layer as temporary views over ``source``, without writing any data.

    Each view uses the unqualified table name, such as ``dws_trade_user_order_1d``.
    """
    events = conform_to_schema(source.events(), schemas.EVENT)
    skus = conform_to_schema(source.skus(), schemas.SKU)
    detail = facts.order_detail(events, skus)
    refunds = facts.refund_facts(events)
    orders_1d = summaries.user_orders_1d(detail)
    refunds_1d = summaries.user_refunds_1d(refunds)
    views = {
        EVENTS: events,
        SKUS: skus,
        ORDER_DETAIL: detail,
        REFUND_FACTS: refunds,
        USER_ORDERS_1D: orders_1d,
        USER_ORDERS_ND: summaries.user_orders_nd(orders_1d, period),
        USER_REFUNDS_1D: refunds_1d,
        USER_REFUNDS_ND: summaries.user_refunds_nd(refunds_1d, period),
        USER_RANGE_TOTALS: summaries.user_range_totals(events, period),
        REPORT: with_lineage_columns(
            report.layered_report(events, period), SOURCE_SYSTEM
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name.partition(".")[2])
    return views
