"""Golden dataset of ten valid order lines and their hand-calculated report."""

from decimal import Decimal

from tests.support import (
    ANCHOR,
    make_file_manifest,
    file_lines,
    make_order_line,
    make_product,
    make_topic_records,
)

# Order id, user id, days before anchor date, original amount, promotion, coupon, paid, refund flag.
_LINES = [
    (1001, 1, 0, "120.00", "0.00", "0.00", "120.00", 0),
    (1002, 2, 0, "95.50", "10.00", "0.00", "85.50", 1),
    (1003, 1, 0, "50.00", "0.00", "10.00", "40.00", 0),
    (1004, 3, 0, "220.00", "20.00", "0.00", "200.00", 0),
    (1005, 4, 0, "75.00", "5.00", "10.00", "60.00", 1),
    (1006, 2, 1, "300.00", "0.00", "0.00", "300.00", 0),
    (1007, 5, 1, "55.00", "0.00", "10.00", "45.00", 1),
    (1008, 6, 2, "88.00", "10.00", "0.00", "78.00", 0),
    (1009, 1, 2, "160.00", "0.00", "10.00", "150.00", 0),
    (1010, 7, 11, "500.00", "0.00", "0.00", "500.00", 1),
]

EVENTS = [
    make_order_line(
        order_id,
        user_id,
        age_days,
        paid_amount,
        refund_flag,
        sku=order_id - 500,
        event_id=order_id - 1000,
        split_original_amount=Decimal(original_amount),
        split_activity_amount=Decimal(promotion),
        split_coupon_amount=Decimal(coupon),
    )
    for order_id, user_id, age_days, original_amount, promotion, coupon, paid_amount, refund_flag in _LINES
]

TABLES = {
    "trade_order_events": EVENTS,
    "sku_info": [make_product(event["sku_id"]) for event in EVENTS],
    "trade_order_topic": make_topic_records(EVENTS),
    "event_file_lines": file_lines(1, EVENTS),
    "event_files": [make_file_manifest(1, len(EVENTS))],
}

# Anchor date, window days, GMV, orders, buyers, refunded orders, refunded buyers, avg order value.
EXPECTED_REPORT = [
    (ANCHOR, 1, "505.50", 5, 4, 2, 2, "101.10"),
    (ANCHOR, 7, "1078.50", 9, 6, 3, 3, "119.83"),
    (ANCHOR, 30, "1578.50", 10, 7, 4, 4, "157.85"),
]
