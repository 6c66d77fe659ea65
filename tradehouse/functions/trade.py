"""Column expressions for deriving trade metrics from order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when


def is_refunded() -> Column:
    """Check whether the refund flag is exactly 1; invalid flags such as 2 or -1 are not refunds."""
    return col("is_refund") == 1


def distinct_count_keys() -> dict[str, Column]:
    """Return the key for each distinct-count metric, null for rows that the metric excludes."""
    order_id = col("order_id")
    user_id = col("user_id")
    return {
        "order_count": order_id,
        "order_user_count": user_id,
        "order_refund_count": when(is_refunded(), order_id),
        "order_refund_user_count": when(is_refunded(), user_id),
    }


def days_late() -> Column:
    """Return the days from business date to arrival: 0 if on time, null if the date is null."""
    delay = datediff(col("appended_at").cast("date"), "dt")
    return when(delay < 0, 0).otherwise(delay)
