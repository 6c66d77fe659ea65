"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tradehouse.schemas import MONEY


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def subtotal(amount: Column | str) -> Column:
    """Return an exact partial sum for further aggregation, which may exceed the ``MONEY`` range.

    Sums integer cents: Spark's decimal sum buffer does not fit in a long and is about half as fast.
    """
    value = col(amount) if isinstance(amount, str) else amount
    return F.sum((value * 100).cast("long")) * Decimal("0.01")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to the cent, ignoring nulls; return null if there are no non-null values."""
    return subtotal(amount).cast(MONEY.simpleString())


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts to the cent, ignoring nulls; return 0 if there are no non-null values."""
    return coalesce_zero(money_sum(amount)).cast(MONEY)


def average_amount(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded half away from zero to the cent; null if ``count`` is 0."""
    return F.round(try_divide(total, count), 2).cast(MONEY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
