"""Fuzz test comparing the decoder with a pure Python reference implementation.

The input lines are synthetic, generated by randomly mutating valid records.
"""

import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import file_lines, make_dataframe, make_order_line, make_payload
from tradehouse.operators.records import inspect_lines
from tradehouse.schemas import DAY, EVENT, FILE_LINE, INT, LONG, MONEY, TIME

FUZZ_FRAGMENTS = [
    *'{}[]",:.-+eE0199 \t\\/ux茶',
    "null",
    "true",
    "NaN",
    '""',
    "e9",
    "\\u0064",
    "0" * 9,
]
HIGH_PRECISION_CONTEXT = Context(prec=100, traps=[])
INTEGER_BITS = {LONG: 64, INT: 32}
TEXT_FORMATS = {
    DAY: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TIME: (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?", datetime.fromisoformat),
}


def make_fuzzed_lines(count: int) -> list[str]:
    rng = random.Random(3)
    event = make_order_line(event_id=2**62, total="1234567.895")
    seed_payloads = [
        make_payload(event),
        make_payload(
            event,
            event_time='"2024-02-29 23:59:59.999"',
            origin='{"dt":"x","tags":[1,{}]}',
        ),
        '{ "remark": "a}\\"b", "split_total_amount": -0.5, "is_refund": 2147483647 }',
    ]
    texts = []
    for _ in range(count):
        text = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *FUZZ_FRAGMENTS])
                + text[pos + rng.choice([0, 0, 1]) :]
            )
        texts.append(text)
    return texts


def cast_json_value(value: object, data_type: object) -> object:
    """Cast a JSON value to a column type. Raise ValueError if it is invalid for that type."""
    if value is None:
        return None
    if data_type in INTEGER_BITS and type(value) is int:
        if (
            -(2 ** (INTEGER_BITS[data_type] - 1))
            <= value
            < 2 ** (INTEGER_BITS[data_type] - 1)
        ):
            return value
    if data_type == MONEY and type(value) in (int, Decimal):
        if Decimal(value).copy_abs() < Decimal("99999999999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if data_type in TEXT_FORMATS and isinstance(value, str):
        pattern, parse = TEXT_FORMATS[data_type]
        if re.fullmatch(pattern, value, re.ASCII):
            return parse(value)
    raise ValueError(value)


def compute_expected_row(text: str) -> tuple:
    nulls = [None] * len(EVENT)
    try:
        record = json.loads(
            text, parse_float=HIGH_PRECISION_CONTEXT.create_decimal, parse_constant=int
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, *nulls
    missing_keys = [name for name in EVENT.names if name not in record]
    try:
        return (
            "ok",
            missing_keys,
            *[
                cast_json_value(record.get(field.name), field.dataType)
                for field in EVENT
            ],
        )
    except ValueError:
        return "bad_value", missing_keys, *nulls


def test_decoder_matches_python_reference_on_fuzzed_records(spark):
    lines_df = make_dataframe(
        spark, file_lines(1, make_fuzzed_lines(30_000)), FILE_LINE
    ).repartition("line_no")
    decoded = inspect_lines(lines_df).drop("file_id", "line_no").toArrow().to_pylist()
    actual_by_text = {
        text: tuple(values) for text, *values in map(dict.values, decoded)
    }
    assert {values[0] for values in actual_by_text.values()} == {
        "ok",
        "malformed",
        "bad_value",
    }
    assert [
        text
        for text, values in actual_by_text.items()
        if values != compute_expected_row(text)
    ] == []
