"""Tests for the layered and direct calculations of the six metrics, and their reconciliation."""

from dataclasses import dataclass

import pytest

from tests import golden
from tests.support import (
    ANCHOR,
    PERIOD,
    make_dataframe,
    make_order_line,
    collect_sorted_rows,
)
from tradehouse.operators import facts, summaries
from tradehouse.operators.metrics import trade_stats_direct
from tradehouse.operators.ranges import ReportPeriod
from tradehouse.operators.reconcile import reconcile, format_report_lines
from tradehouse.plans.batch_warehouse import REPORT, layer_views
from tradehouse.schemas import METRICS, RANGE_METRICS

NO_ORDER_METRICS = (None, None, None, 0, 0, None)


@dataclass
class MetricsCase:
    lines: list[dict]
    layered: dict[int, tuple]
    direct: dict[int, tuple]
    statuses: str


def repeat_for_all_ranges(*metrics) -> dict[int, tuple]:
    return dict.fromkeys(PERIOD.ranges, metrics)


def make_passing_case(lines: list[dict], metrics: dict[int, tuple]) -> MetricsCase:
    return MetricsCase(lines, metrics, metrics, "PASS PASS PASS")


CASES = {
    "ten clean lines": make_passing_case(
        golden.EVENTS, {row[1]: row[2:] for row in golden.EXPECTED_REPORT}
    ),
    "refunded lines of one order stay in the sales value": make_passing_case(
        [make_order_line(refund=1), make_order_line(total="5.00", refund=1)],
        repeat_for_all_ranges("15.00", 1, 1, 1, 1, "15.00"),
    ),
    "odd flags are no refunds": make_passing_case(
        [make_order_line(refund=2), make_order_line(refund=-1)],
        repeat_for_all_ranges("20.00", 1, 1, 0, 0, "20.00"),
    ),
    "half a cent goes up": make_passing_case(
        [make_order_line(), make_order_line(order=2, total="10.01")],
        repeat_for_all_ranges("20.01", 2, 1, 0, 0, "10.01"),
    ),
    "half a negative cent goes down": make_passing_case(
        [make_order_line(total="0.00"), make_order_line(order=2, total="-0.01")],
        repeat_for_all_ranges("-0.01", 2, 1, 0, 0, "-0.01"),
    ),
    "both ends of a range count": make_passing_case(
        [
            make_order_line(n, n, age, f"{2**n}.00")
            for n, age in enumerate([-1, 0, 6, 7, 29, 30])
        ],
        {
            1: ("2.00", 1, 1, 0, 0, "2.00"),
            7: ("6.00", 2, 2, 0, 0, "3.00"),
            30: ("30.00", 4, 4, 0, 0, "7.50"),
        },
    ),
    "an order spans days": MetricsCase(
        [make_order_line(), make_order_line(age=1, total="20.00")],
        repeat_for_all_ranges("30.00", 2, 1, 0, 0, "15.00")
        | {1: ("10.00", 1, 1, 0, 0, "10.00")},
        repeat_for_all_ranges("30.00", 1, 1, 0, 0, "30.00")
        | {1: ("10.00", 1, 1, 0, 0, "10.00")},
        "PASS FAIL FAIL",
    ),
    "an order spans buyers": MetricsCase(
        [make_order_line(), make_order_line(user=2, total="20.00")],
        repeat_for_all_ranges("30.00", 2, 2, 0, 0, "15.00"),
        repeat_for_all_ranges("30.00", 1, 2, 0, 0, "30.00"),
        "FAIL FAIL FAIL",
    ),
    "only old lines": MetricsCase(
        [make_order_line(age=21)],
        {
            1: NO_ORDER_METRICS,
            7: ("0.00", 0, 0, 0, 0, None),
            30: ("10.00", 1, 1, 0, 0, "10.00"),
        },
        {30: ("10.00", 1, 1, 0, 0, "10.00")},
        "MISSING_REALTIME MISSING_REALTIME PASS",
    ),
    "nothing in range": MetricsCase(
        [make_order_line(age=170)], {1: NO_ORDER_METRICS}, {}, "MISSING_REALTIME"
    ),
}


def collect_metrics_by_range(report) -> dict[int, tuple]:
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(report, "recent_days", *METRICS.names)
    }


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_layered_and_direct_metrics(inputs, case):
    source = inputs(trade_order_events=case.lines)
    layered = layer_views(source, PERIOD)[REPORT]
    direct = trade_stats_direct(source.events(), PERIOD)
    assert collect_metrics_by_range(layered) == case.layered
    assert collect_metrics_by_range(direct) == case.direct
    statuses = [row.compare_status for row in reconcile(layered, direct).collect()]
    assert statuses == case.statuses.split()


@pytest.mark.parametrize("ranges", [(1,), (2,), (14, 3, 3)])
def test_layered_and_direct_metrics_match_for_custom_ranges(inputs, ranges):
    source = inputs(**golden.TABLES)
    period = ReportPeriod(ANCHOR, ranges)
    layered = collect_metrics_by_range(layer_views(source, period)[REPORT])
    assert set(layered) == set(ranges)
    assert layered == collect_metrics_by_range(
        trade_stats_direct(source.events(), period)
    )


@pytest.mark.parametrize("ranges", [(), (0, 7)])
def test_invalid_ranges_are_rejected(ranges):
    with pytest.raises(ValueError, match="at least a day"):
        ReportPeriod(ANCHOR, ranges)


def test_layers_can_be_queried_by_name(spark, inputs):
    layer_views(inputs(**golden.TABLES), PERIOD)
    inactive_users = spark.sql(
        "SELECT * FROM dws_trade_user_order_nd WHERE order_count_7d = 0"
    )
    assert collect_sorted_rows(inactive_users) == [(7, ANCHOR, 0, "0.00", 1, "500.00")]
    totals_sql = "SELECT recent_days, sum(order_count) FROM dws_trade_user_range_totals GROUP BY 1"
    assert collect_sorted_rows(spark.sql(totals_sql)) == [(1, 5), (7, 9), (30, 10)]


def test_only_discounts_coalesce_null_to_zero(spark, inputs):
    events = make_dataframe(
        spark,
        [
            make_order_line(
                total=None, split_activity_amount=None, split_coupon_amount=None
            )
        ],
    )
    daily_summary = summaries.user_orders_1d(
        facts.order_detail(events, inputs().skus())
    )
    assert collect_sorted_rows(daily_summary) == [
        (1, ANCHOR, 1, 1, None, "0.00", "0.00", None)
    ]


def test_null_metric_on_both_sides_fails_reconciliation_and_prints_as_null(spark):
    report = trade_stats_direct(
        make_dataframe(spark, [make_order_line(age=20, total=None)]), PERIOD
    )
    assert collect_sorted_rows(
        format_report_lines(reconcile(report, report)), "report_line"
    ) == [
        (
            "2026-07-01 recent_days=30 gmv=NULL/NULL orders=1/1 users=1/1 refunds=0/0 "
            "refund_users=0/0 avg_order=NULL/NULL status=FAIL",
        )
    ]


def test_reconcile_excludes_realtime_only_ranges(spark):
    realtime = trade_stats_direct(make_dataframe(spark, [make_order_line()]), PERIOD)
    assert reconcile(make_dataframe(spark, [], RANGE_METRICS), realtime).count() == 0
