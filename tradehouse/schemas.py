"""Explicit schemas for the inputs and warehouse layers. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY = DateType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(16, 2)
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# One order line. ``dt`` is its business date, which may differ from the date of ``event_time``.
EVENT = schema(
    event_id=LONG,
    order_id=LONG,
    user_id=LONG,
    sku_id=LONG,
    event_time=TIME,
    dt=DAY,
    sku_num=INT,
    split_original_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
    is_refund=INT,
)
AMOUNTS = StructType([field for field in EVENT if field.dataType == MONEY])
SKU_ATTRIBUTES = schema(sku_name=TEXT, category_name=TEXT, brand_name=TEXT)
SKU = schema(schema(sku_id=LONG), SKU_ATTRIBUTES)

# Inputs.
SOURCE_EVENT = schema(EVENT, updated_at=TIME)
SOURCE_SKU = schema(SKU, updated_at=TIME)
EVENT_LOAD = schema(SOURCE_EVENT, load_date=DAY)
SKU_LOAD = schema(SOURCE_SKU, load_date=DAY)
TOPIC_RECORD = schema(record_offset=LONG, appended_at=TIME, payload=TEXT)
LINE_POSITION = schema(file_id=LONG, line_no=LONG)
FILE_LINE = schema(LINE_POSITION, line_text=TEXT)
FILE_MANIFEST = schema(
    file_id=LONG, file_name=TEXT, delivered_at=TIME, expected_lines=LONG
)

# Detail facts. From this layer on, the batch tables name the business date column ``k1``.
ORDER_DETAIL = schema(
    schema(order_id=LONG, user_id=LONG), SKU, schema(k1=DAY, sku_num=INT), AMOUNTS
)
REFUND_FACT = schema(order_id=LONG, user_id=LONG, k1=DAY, refund_count=LONG)
REFUND_EVENT = schema(
    event_id=LONG,
    order_id=LONG,
    user_id=LONG,
    event_time=TIME,
    dt=DAY,
    refund_count=LONG,
)

# Summaries per buyer.
USER_DAY = schema(user_id=LONG, k1=DAY)
USER_ORDERS_1D = schema(
    USER_DAY,
    order_count_1d=LONG,
    order_num_1d=LONG,
    order_original_amount_1d=MONEY,
    activity_reduce_amount_1d=MONEY,
    coupon_reduce_amount_1d=MONEY,
    order_total_amount_1d=MONEY,
)
USER_REFUNDS_1D = schema(USER_DAY, order_refund_count_1d=LONG)
ORDER_MEASURES = schema(order_count=LONG, order_total_amount=MONEY)
REFUND_MEASURES = schema(order_refund_count=LONG)


def trailing_schema(measures: StructType, ranges: tuple[int, ...]) -> StructType:
    """Build the schema of a trailing-window summary keyed by buyer and anchor date.

    It has one column per date range and measure, such as ``order_count_7d``.
    """
    columns = {
        f"{field.name}_{days}d": field.dataType for days in ranges for field in measures
    }
    return schema(USER_DAY, **columns)


# Reports.
DISTINCT_COUNTS = schema(
    order_count=LONG,
    order_user_count=LONG,
    order_refund_count=LONG,
    order_refund_user_count=LONG,
)
METRICS = schema(
    schema(order_total_amount=MONEY), DISTINCT_COUNTS, avg_order_amount=MONEY
)
RANGE_KEY = schema(dt=DAY, recent_days=LONG)
RANGE_METRICS = schema(RANGE_KEY, METRICS)
REPORT = schema(RANGE_METRICS, source_system=TEXT, updated_at=TIME)
