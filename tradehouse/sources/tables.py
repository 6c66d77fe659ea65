"""Tables that batch jobs overwrite, either in full or by date partition."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tradehouse.operators.columns import conform_to_schema, empty_dataframe
from tradehouse.sources import filesystem

DAYS_PER_GROUP = 32


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. The first partition column, if any, is a date."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        return self._scan(
            [self.path] if filesystem.exists(self.spark, self.path) else []
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files in other partitions."""
        return self._scan(
            [f"{self.path}/{self._folder_name(day)}" for day in self._stored(days)]
        )

    def day_count(self) -> int:
        """Return the number of date partitions."""
        names = filesystem.list_names(self.spark, self.path)
        return sum(name.startswith(f"{self.partition_by[0]}=") for name in names)

    def replace(self, df: DataFrame, clustered: bool = False) -> Self:
        """Overwrite the whole table with ``df``, which must not read from this table.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by date.
        """
        return self._overwrite(df, "static", clustered)

    def replace_partitions(self, df: DataFrame) -> Self:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Each task writes one file per date it holds; use ``cluster_for_write`` to limit file count.
        """
        return self._overwrite(df, "dynamic", clustered=True)

    def replace_day(self, day: date, df: DataFrame) -> Self:
        """Overwrite one date partition with ``df``. Unlike a multi-day write, needs no shuffle."""
        day_column, *subpartition_columns = self.partition_by
        writer = conform_to_schema(df, self.schema).drop(day_column).write
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{self._folder_name(day)}",
            mode="overwrite",
            partitionBy=subpartition_columns,
        )
        return self

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate the partitions for ``days``, which ``replace_partitions`` cannot do."""
        for day in self._stored(days):
            self.replace_day(day, empty_dataframe(self.spark, self.schema))

    def empty(self) -> None:
        """Truncate the table."""
        if filesystem.exists(self.spark, self.path):
            self.replace(empty_dataframe(self.spark, self.schema))

    def register(self, name: str) -> None:
        """Register the data in the catalog as the external table ``name``, for SQL access."""
        partitions = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        filesystem.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING parquet {partitions} LOCATION :path",
            args={"name": name, "path": filesystem.qualify_path(self.spark, self.path)},
        )
        if self.partition_by:
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
            )
        self.spark.catalog.refreshTable(name)

    def _stored(self, days: Iterable[date]) -> list[date]:
        partition_dirs = set(filesystem.list_names(self.spark, self.path))
        return [day for day in days if self._folder_name(day) in partition_dirs]

    def _folder_name(self, day: date) -> str:
        return f"{self.partition_by[0]}={day}"

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _overwrite(self, df: DataFrame, mode: str, clustered: bool) -> Self:
        df = conform_to_schema(df, self.schema)
        if self.partition_by and not clustered:
            df = cluster_for_write(df, self.partition_by[0])
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.parquet(self.path, partitionBy=list(self.partition_by))
        return self


def cluster_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance for a partitioned write: one file per small partition, many tasks if skewed."""
    return df.hint("rebalance", column)


def apply_in_day_groups(
    df: DataFrame, day_count: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, such as a join, to groups of about ``DAYS_PER_GROUP`` days each.

    A shuffle in the transform then mixes only those days, so the result can be written to few
    files without a second shuffle. ``day_count`` is the number of distinct ``dt`` values in ``df``.
    """
    num_groups = max(1, math.ceil(day_count / DAYS_PER_GROUP))
    group_id = pmod(F.hash("dt"), lit(num_groups))
    return reduce(
        DataFrame.union, (transform(df.where(group_id == i)) for i in range(num_groups))
    )


def write_bucketed(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    key: str,
    num_buckets: int,
    file_format: str = "orc",
    hot_keys: bool = False,
) -> DataFrame:
    """Overwrite a catalog table in ``output_dir``, bucketed by ``key``, and read it back.

    Identically bucketed tables are grouped and joined on the key without a shuffle, using one task
    per bucket. If skew makes a bucket too large, set ``hot_keys`` to read the files unbucketed.
    """
    spark = df.sparkSession
    path = f"{output_dir}/{table_name}"
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(key), lit(num_buckets)))
    writer = cluster_for_write(bucketed_df, "_bucket").drop("_bucket").write
    writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        table_name, format=file_format, mode="overwrite", path=path
    )
    table = spark.table(table_name)
    return (
        spark.read.load(path, format=file_format, schema=table.schema)
        if hot_keys
        else table
    )
