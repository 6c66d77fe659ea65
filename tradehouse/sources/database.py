"""JDBC access to the business database and the serving database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tradehouse.operators.columns import conform_to_schema, empty_dataframe
from tradehouse.schemas import EVENT, RANGE_KEY, REPORT, SKU


@dataclass(frozen=True)
class BusinessDatabase:
    """A JDBC source for the two business tables at ``url``.

    ``options`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    ``connections`` is the number of key range partitions read in parallel.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        return reader.options(
            url=self.url, preferTimestampNTZ=True, fetchsize=10_000
        ).options(**self.options)

    def snapshot(self, table: str, schema: StructType, key: str) -> DataFrame:
        """Read all of ``table``, range-partitioned on ``key`` and conformed to ``schema``."""
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        reader = self._reader()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=key,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return conform_to_schema(reader.load(dbtable=table), schema)

    def events(self) -> DataFrame:
        """Read all order lines."""
        return self.snapshot("trade_order_events", EVENT, "event_id")

    def skus(self) -> DataFrame:
        """Read all products."""
        return self.snapshot("sku_info", SKU, "sku_id")


@dataclass(frozen=True)
class ServingDatabase:
    """A JDBC sink for the real-time report. The target ``table`` is created if it is missing.

    Spark stages each batch in ``<table>_delivery``, and a single transaction applies it to the
    target. Readers therefore never see missing rows, and retries are idempotent.
    """

    spark: SparkSession
    url: str
    table: str = "ads_trade_stats_realtime"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def upsert(self, report_df: DataFrame) -> None:
        """Upsert report rows, keyed on ``dt`` and ``recent_days``."""
        staging_table = self._deliver(report_df)
        columns = ", ".join(map(self._quoted, REPORT.names))
        self._in_one_transaction(
            self._deletion(staging_table, RANGE_KEY.names),
            f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}",
        )

    def clear(self, anchor_date: date) -> None:
        """Delete the report rows for ``anchor_date``."""
        self._write(empty_dataframe(self.spark, REPORT), self.table, "ignore")
        null_columns = dict.fromkeys(REPORT.names, lit(None))
        columns = null_columns | {"dt": lit(anchor_date), "source_system": lit("")}
        staging_table = self._deliver(self.spark.range(1).withColumns(columns))
        self._in_one_transaction(self._deletion(staging_table, ["dt"]))

    def read(self) -> DataFrame:
        """Read the current contents of the serving table."""
        reader = self.spark.read.option("preferTimestampNTZ", True)
        return conform_to_schema(
            reader.jdbc(self.url, self.table, properties=dict(self.options)), REPORT
        )

    def _deliver(self, df: DataFrame) -> str:
        self._write(df, f"{self.table}_delivery", "overwrite")
        return f"{self.table}_delivery"

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = (
            conform_to_schema(df, REPORT).coalesce(1).write.option("truncate", True)
        )
        writer.jdbc(self.url, table, mode, dict(self.options))

    def _deletion(self, staging: str, keys: list[str]) -> str:
        conditions = (
            f"{staging}.{key} = {self.table}.{key}" for key in map(self._quoted, keys)
        )
        subquery = f"SELECT 1 FROM {staging} WHERE {' AND '.join(conditions)}"
        return f"DELETE FROM {self.table} WHERE EXISTS ({subquery})"

    def _quoted(self, column: str) -> str:
        dialects = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    def _in_one_transaction(self, *statements: str) -> None:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
