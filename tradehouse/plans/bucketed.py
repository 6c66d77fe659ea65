"""Fact tables bucketed by ``order_id``, for joins and aggregations on that key."""

import hashlib

from pyspark.sql import DataFrame

from tradehouse.operators import facts
from tradehouse.session import run_concurrently
from tradehouse.sources.inputs import BusinessSource
from tradehouse.sources.tables import write_bucketed


def write_bucketed_facts(
    source: BusinessSource,
    folder: str,
    num_buckets: int | None = None,
    hot_keys: bool = False,
) -> list[DataFrame]:
    """Write the order detail and refund facts with matching bucketing and return both tables.

    Defaults to one bucket per shuffle partition. Spark stores bucketing metadata in the catalog,
    so the tables are registered there under names that include a hash of ``folder``.
    """
    events = source.events()
    spark = events.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix = hashlib.sha256(folder.encode()).hexdigest()[:12]

    def write_table(df: DataFrame, name: str) -> DataFrame:
        table_name = f"{name}_{suffix}"
        return write_bucketed(
            df, folder, table_name, "order_id", num_buckets, hot_keys=hot_keys
        )

    return run_concurrently(
        spark,
        lambda: write_table(facts.order_detail(events, source.skus()), "order_detail"),
        lambda: write_table(facts.refund_facts(events), "refund_facts"),
    )
