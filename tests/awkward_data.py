"""Small synthetic input tables that cover edge cases.

Ids have low cardinality and include the int64 bounds, so orders span days and buyers, versions
collide and amounts tie. The topic has nulls in every field and out-of-order arrival times.
"""

import random
from datetime import datetime, time, timedelta
from decimal import Decimal

from tests.support import (
    days_ago,
    make_file_manifest,
    file_lines,
    make_order_line,
    make_payload,
    make_product,
    make_topic_records,
)
from tradehouse.schemas import EVENT

EXTREME_IDS = [-(2**63), -1001, -1, 0, 2**53 + 1, 2**63 - 1]
AGE_DAYS = [-2, -1, 0, 0, 0, 1, 6, 7, 8, 29, 30, 31, 45, 70]
TOTALS = ["0.00", "-7.55", "10.01", "10.00", "99999999.99"]
HOUR = timedelta(hours=1)
DELAY_HOURS = [-30, 0, 0, 23, 24, 47, 48, 300]
NAMES = [
    "",
    "NULL",
    "tea",
    "Tea",
    " tea",
    "d\u00e9cor",
    "de\u0301cor",
    'it\'s\\\n\t"茶" 📦',
]
# Falls in the test session time zone's DST gap, when clocks skip from 02:00 to 03:00.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30, 15)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all seven input tables, enforcing only the constraints that real inputs guarantee."""
    rng = random.Random(seed)
    ids = [*EXTREME_IDS, *range(1, 300)]
    events = [_make_random_order_line(rng, event_id) for event_id in ids[:220]]
    events[0] |= {"event_time": DST_GAP_TIME}
    order_loads = [
        _make_random_order_line(rng, event_id) | {"load_date": days_ago(age_days)}
        for age_days in (-1, -3, -50)
        for event_id in rng.sample(ids, 25)
    ]
    sku_loads = [
        _make_random_product(rng, sku) | {"load_date": days_ago(age_days)}
        for age_days in (60, 20, 5, -2)
        for sku in rng.sample(ids[:16], 9)
    ]
    stream_events = [
        _make_random_topic_record(rng, rng.choice(events), ids) for _ in range(330)
    ]
    stream_events.append(events[0])
    return {
        "trade_order_events": events,
        "trade_order_loads": order_loads + rng.sample(order_loads, 15),
        "sku_info": [_make_random_product(rng, sku) for sku in ids[1:13]],
        "sku_info_loads": sku_loads + rng.sample(sku_loads, 6),
        "trade_order_topic": make_topic_records(stream_events, first_offset=-5),
        **_make_event_file_tables(rng, events, stream_events),
    }


def _make_random_order_line(rng: random.Random, event_id: int) -> dict:
    age_days = rng.choice([rng.choice(AGE_DAYS), rng.randrange(70)])
    total = rng.choice([*TOTALS, f"{rng.randrange(90)}.05"])
    discount = Decimal(rng.choice(["0.00", "0.00", "1.50", "-0.25"]))
    discrepancy = Decimal(rng.choice(["0.00"] * 15 + ["0.01"]))
    return make_order_line(
        event_id=event_id,
        order=rng.choice([*EXTREME_IDS, *range(1, 50)]),
        user=rng.choice([7] * 20 + [*EXTREME_IDS, *range(1, 40)]),
        sku=rng.choice([1, 2, 3] * 4 + [*EXTREME_IDS, *range(1, 10)]),
        age=age_days,
        total=total,
        refund=rng.choice([0] * 12 + [1] * 5 + [2, -1]),
        sku_num=rng.choice([1, 2, -1]),
        split_original_amount=Decimal(total) + 2 * discount + discrepancy,
        split_activity_amount=discount,
        split_coupon_amount=discount,
        event_time=datetime.combine(days_ago(age_days), time())
        + rng.choice([-1, 0, 0, 23]) * HOUR,
    )


def _make_random_product(rng: random.Random, sku: int) -> dict:
    updated_at = datetime.combine(days_ago(rng.choice([90, 30, 7, 0])), time())
    name = rng.choice(NAMES[-2:])
    category = NAMES[sku % len(NAMES)]
    brand = rng.choice(NAMES[:3])
    return make_product(sku, name, category, brand, updated_at=updated_at)


def _make_random_topic_record(rng: random.Random, event: dict, ids: list[int]) -> dict:
    """Build a topic record for an unchanged, modified or new event; fields may be null or missing."""
    record = dict(
        event if rng.random() < 0.6 else _make_random_order_line(rng, rng.choice(ids))
    )
    delay = rng.choice(DELAY_HOURS) * HOUR + timedelta(milliseconds=rng.randrange(9))
    record["appended_at"] = datetime.combine(record["dt"], time()) + delay
    record["event_time"] += timedelta(milliseconds=rng.choice([0, 0, 999]))
    for field_name in EVENT.names[1:]:
        if rng.random() < 0.04:
            record[field_name] = None
        elif rng.random() < 0.02:
            del record[field_name]
    return record


def _make_event_file_tables(
    rng: random.Random, events: list[dict], stream_events: list[dict]
) -> dict[str, list[dict]]:
    valid_payload = make_payload(events[1])
    invalid_payloads = [
        "",
        " \t\u3000",
        valid_payload[:-9],
        valid_payload + valid_payload,
        f"[{valid_payload}]",
        "null",
        "{}",
        make_payload(events[1], dt='"2026-06-31"'),
        make_payload(events[1], user_id='"7"'),
        make_payload(events[1], split_total_amount='"1.00"'),
        make_payload(events[1], event_id="null"),
    ]
    lines = []
    for file_id in range(40):
        records = rng.sample(events, 3)
        if file_id < len(invalid_payloads):
            records.append(invalid_payloads[file_id])
        elif file_id < 20:
            records += [records[0], *rng.sample(stream_events, 4)]
        lines += file_lines(file_id, records)
    manifests = [
        make_file_manifest(file_id, rng.choice([None, 0, 3, 3, 3]))
        for file_id in range(5, 45)
    ]
    return {"event_file_lines": lines, "event_files": manifests}
