"""Export tables as ``INSERT`` statements for warehouses that are loaded through SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
)

from tradehouse.functions.sql_text import sql_tuple


def export_insert_batches(
    df: DataFrame, table_name: str, key: str, chunk_size: int = 1000
) -> DataFrame:
    """Build one ``INSERT`` per chunk of ``chunk_size`` consecutive keys, with rows in key order.

    ``key`` must be a unique integer column, which limits each statement to ``chunk_size`` rows.
    """
    key_col = col(key)
    # Use integer floor division: a double cannot represent every 64-bit key exactly.
    truncated_quotient = call_function("div", key_col, lit(chunk_size))
    chunk_no = truncated_quotient - (key_col % chunk_size < 0).cast("int")
    tuples = sort_array(collect_list(struct(key, "tuple")))["tuple"]
    statement = concat(
        lit(f"INSERT INTO {table_name} VALUES "), array_join(tuples, ","), lit(";")
    )
    return (
        df.select(chunk_no.alias("chunk_no"), key, sql_tuple(df.schema).alias("tuple"))
        .groupBy("chunk_no")
        .agg(count("*").alias("row_count"), statement.alias("load_sql"))
        .select(lit(table_name).alias("table_name"), "*")
    )
