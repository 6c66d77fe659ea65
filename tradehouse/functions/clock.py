"""Helpers for wall-clock timestamps without a time zone.

``date_format`` and ``date_trunc`` convert their argument through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, substring_index

from tradehouse.schemas import TIME

BUSINESS_ZONE = ZoneInfo("Asia/Shanghai")


def business_now() -> datetime:
    """Return the current time in the business time zone as a naive datetime."""
    return datetime.now(BUSINESS_ZONE).replace(tzinfo=None)


def wall_clock_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast(TIME)


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return timestamp.cast("date").cast(TIME) + make_dt_interval(lit(0), hour(timestamp))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole milliseconds."""
    return ((end - start).cast("decimal(20,6)") * 1000).cast("long")
