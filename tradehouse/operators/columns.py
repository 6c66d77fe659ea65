"""Column operations that prepare a DataFrame for its target table."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from tradehouse.functions.clock import business_now, wall_clock_literal


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then select and cast the columns of ``schema``, matching by name."""
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the query plan."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the job on a null in ``columns``, instead of storing or dropping the row."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )


def with_lineage_columns(
    df: DataFrame, source_system: str, now: datetime | None = None
) -> DataFrame:
    """Add ``source_system`` and an ``updated_at`` timestamp in the business time zone."""
    return df.withColumns(
        {
            "source_system": lit(source_system),
            "updated_at": wall_clock_literal(now or business_now()),
        }
    )
