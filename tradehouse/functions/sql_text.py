"""Format column values as SQL literals."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import NumericType, StructField, StructType, TimestampNTZType

from tradehouse.functions.clock import format_timestamp_seconds


def sql_literal(field: StructField) -> Column:
    """Format a field as a number, ``NULL``, or a quoted string with single quotes doubled."""
    value = col(field.name)
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    text = format_timestamp_seconds(value) if is_timestamp else value.cast("string")
    if not isinstance(field.dataType, NumericType):
        quote = lit("'")
        text = concat(quote, replace(text, quote, lit("''")), quote)
    return coalesce(text, lit("NULL"))


def sql_tuple(schema: StructType) -> Column:
    """Format a row as a ``VALUES`` tuple, such as ``(7,'it''s',0.50)``."""
    return concat(lit("("), concat_ws(",", *map(sql_literal, schema)), lit(")"))
