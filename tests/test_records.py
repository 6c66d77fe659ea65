"""Tests for decoding and encoding event records. The invalid records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.awkward_data import DST_GAP_TIME, make_edge_case_tables
from tests.support import (
    file_lines,
    make_dataframe,
    make_order_line,
    make_payload,
    collect_sorted_rows,
    make_topic_records,
)
from tradehouse.operators import records
from tradehouse.schemas import EVENT, FILE_LINE, TOPIC_RECORD

EVENT_LINE = make_order_line(event_id=5)
VALID_PAYLOAD = make_payload(EVENT_LINE)


def make_payload_with_raw_values(**values: str) -> str:
    return make_payload(EVENT_LINE, **values)


LINES_BY_STATUS = {
    "blank": ["", " ", "\t", "\r", "\u3000\u00a0\u2028\u0085"],
    "malformed": [
        "\u200b",
        "{",
        "}",
        "42",
        "null",
        '"{}"',
        "plain text",
        VALID_PAYLOAD[:-1],
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD} trailing",
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + "] {}",
        VALID_PAYLOAD + ',{"digest":"0"}] {}',
        VALID_PAYLOAD + "\r",
        "\ufeff" + VALID_PAYLOAD,
        "\u3000" + VALID_PAYLOAD,
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD.replace('"', "'"),
        "{event_id:1}",
        '{"event_id":1/* note */}',
        '{"origin":{"event_id":1}',
        make_payload_with_raw_values(event_id="05"),
        make_payload_with_raw_values(event_id="+5"),
        make_payload_with_raw_values(user_id="guest"),
        make_payload_with_raw_values(split_total_amount="NaN"),
        make_payload_with_raw_values(split_total_amount=".5"),
        make_payload_with_raw_values(split_total_amount="5."),
        make_payload_with_raw_values(remark='"raw\ttab"'),
        make_payload_with_raw_values(remark=r'"bad \q escape"'),
        make_payload_with_raw_values(remark=r'"bad \u00茶4 escape"'),
        make_payload_with_raw_values(user_id='"guest"') + "{}",
    ],
    "bad_value": [
        make_payload_with_raw_values(event_id='"5"'),
        make_payload_with_raw_values(event_id='""'),
        make_payload_with_raw_values(event_id="5.0"),
        make_payload_with_raw_values(event_id="5e0"),
        make_payload_with_raw_values(order_id=str(2**63)),
        make_payload_with_raw_values(sku_id="[1]"),
        make_payload_with_raw_values(sku_id='{"id":1}'),
        make_payload_with_raw_values(sku_num=str(2**31)),
        make_payload_with_raw_values(is_refund="true"),
        make_payload_with_raw_values(split_total_amount='"10.00"'),
        make_payload_with_raw_values(split_coupon_amount=' \t"0"'),
        make_payload_with_raw_values(split_total_amount='""'),
        make_payload_with_raw_values(split_total_amount="false"),
        make_payload_with_raw_values(split_total_amount="99999999999999.995"),
        make_payload_with_raw_values(split_total_amount="1e14"),
        make_payload_with_raw_values(split_total_amount="1e400"),
        make_payload_with_raw_values(split_total_amount="1e234567895"),
        '{"split_total_amoun\\u0074":"1.00"}',
        make_payload_with_raw_values(dt='"2026-06-31"'),
        make_payload_with_raw_values(dt='"2026-02-29"'),
        make_payload_with_raw_values(dt='"2026-7-1"'),
        make_payload_with_raw_values(dt='"0000-01-01"'),
        make_payload_with_raw_values(dt='" 2026-07-01"'),
        make_payload_with_raw_values(dt='"2026-07-01\\n"'),
        make_payload_with_raw_values(dt='"2026-07-01 00:00:00"'),
        make_payload_with_raw_values(dt='""'),
        make_payload_with_raw_values(dt="20260701"),
        make_payload_with_raw_values(event_time='"2026-07-01"'),
        make_payload_with_raw_values(event_time='"2026-07-01T12:00:00"'),
        make_payload_with_raw_values(event_time='"2026-07-01 24:00:00"'),
        make_payload_with_raw_values(event_time='"2026-07-01 23:59:60"'),
        make_payload_with_raw_values(event_time='"2026-07-01 12:00:00.5"'),
        make_payload_with_raw_values(event_time='"2026-07-01 12:00:00Z"'),
        make_payload_with_raw_values(event_time="1782900000"),
    ],
    "ok": [
        VALID_PAYLOAD,
        f" \t{VALID_PAYLOAD}\t ",
        "{}",
        '{"EVENT_ID":"other key"}',
        make_payload_with_raw_values(event_id=str(-(2**63))),
        make_payload_with_raw_values(
            dt="null", event_time="null", split_total_amount="null"
        ),
        make_payload_with_raw_values(dt='"2024-02-29"'),
        make_payload_with_raw_values(remark=r'"C:\\users \u8336 1e123456"'),
        make_payload_with_raw_values(
            remark='"' + '}{ \\"split_total_amount\\":\\" 茶 ' * 2000 + '"'
        ),
        make_payload_with_raw_values(
            origin='{"event_id":"x","split_total_amount":"n/a","a":1,"a":[{}]}'
        ),
        make_payload_with_raw_values(
            _unreadable='"a key like any other"', digest='{"nested":true}'
        ),
    ],
}


def inspect_texts(spark, texts):
    return records.inspect_lines(
        make_dataframe(spark, file_lines(1, texts), FILE_LINE)
    ).orderBy("line_no")


@pytest.mark.parametrize("status", LINES_BY_STATUS)
def test_lines_are_classified(spark, status):
    lines = inspect_texts(spark, LINES_BY_STATUS[status]).collect()
    assert len(lines) == len(LINES_BY_STATUS[status])
    assert [(row.line_text, row.status) for row in lines if row.status != status] == []
    if status != "ok":
        assert {row[name] for row in lines for name in EVENT.names} == {None}


def test_amounts_parse_exactly_and_round_half_away_from_zero(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "7": "7.00",
        "1.5E+2": "150.00",
        "1e-9": "0.00",
        "7e-999999999": "0.00",
        "7e+00000002": "700.00",
        "99999999999999.99": "99999999999999.99",
    }
    decoded = inspect_texts(
        spark,
        [make_payload_with_raw_values(split_total_amount=text) for text in amounts],
    ).collect()
    assert [row.split_total_amount for row in decoded] == list(
        map(Decimal, amounts.values())
    )


def test_timestamps_preserve_wall_clock_time_and_milliseconds(spark):
    texts = [
        make_payload_with_raw_values(
            event_time='"2026-03-08 02:30:15.007"', dt='"2026-03-07"'
        )
    ]
    assert collect_sorted_rows(inspect_texts(spark, texts), "event_time", "dt") == [
        (DST_GAP_TIME.replace(microsecond=7000), date(2026, 3, 7))
    ]


def test_missing_keys_are_top_level_and_case_sensitive(spark):
    partial_event = {
        name: value
        for name, value in EVENT_LINE.items()
        if name not in ("dt", "user_id")
    }
    texts = [
        VALID_PAYLOAD,
        make_payload_with_raw_values(dt="null", user_id='"guest"'),
        make_payload(partial_event, DT='"2026-07-01"', origin='{"user_id":1}'),
        make_payload(partial_event, sku_num='"two"'),
        "{",
    ]
    missing_keys = [row.missing_keys for row in inspect_texts(spark, texts).collect()]
    assert missing_keys == [[], [], ["user_id", "dt"], ["user_id", "dt"], None]


def test_strict_decoding_error_reports_file_and_line(spark):
    lines_df = make_dataframe(spark, file_lines(9, [VALID_PAYLOAD, ""]), FILE_LINE)
    assert records.decode_lines(lines_df.where("line_no = 1"), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="line 2 of file 9: blank"):
        records.decode_lines(lines_df, strict=True).count()


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (VALID_PAYLOAD[:-4], "malformed"),
        (make_payload_with_raw_values(sku_num='"two"'), "bad_value"),
        (make_payload_with_raw_values(event_id="null"), "null_key"),
    ],
)
def test_invalid_record_raises_even_if_filtered_out_downstream(spark, text, reason):
    events_df = records.decode_events(
        make_dataframe(spark, make_topic_records([VALID_PAYLOAD, text]), TOPIC_RECORD)
    )
    with pytest.raises(SparkRuntimeException, match=f"offset 1: {reason}"):
        events_df.where(col("dt") == date(2001, 1, 1)).count()


def test_multiline_topic_payload_is_decoded(spark):
    multiline_payload = "\n" + VALID_PAYLOAD.replace(",", ",\r\n  ") + "\n"
    events_df = records.decode_events(
        make_dataframe(spark, make_topic_records([multiline_payload]), TOPIC_RECORD)
    )
    assert collect_sorted_rows(events_df, "event_id", "event_time") == [
        (5, datetime(2026, 7, 1, 12))
    ]


def test_encode_decode_round_trip_preserves_values(spark):
    lines = [
        *make_edge_case_tables(seed=3)["trade_order_events"],
        make_order_line(user=None, total=None),
    ]
    events_df = make_dataframe(spark, lines, EVENT)
    encoded_df = records.encode_events(events_df).withColumn("record_offset", lit(0))
    assert collect_sorted_rows(
        records.decode_events(encoded_df), *EVENT.names
    ) == collect_sorted_rows(events_df)
