"""Tests that compare reports against manually calculated values."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from daybook import Ledger
from daybook.functions import money
from daybook.functions.days import date_range, utc
from daybook.operators import reports, summaries
from tests.support import sort_rows, plan, collect_sorted_rows

START = utc("2024-01-01 12:00:00")
END = utc("2024-01-03 12:00:00")


def get_segment_totals(ledger, start, end) -> dict[str, tuple]:
    summary = summaries.build_daily_summary(
        ledger.operations, ledger.users, by_currency=False
    )
    report = collect_sorted_rows(
        reports.build_segmented_report(ledger, summary, utc(start), utc(end))
    )
    return {row[0]: row[3:] for row in report if row[1] == "TOTAL"}


def test_period_report(small):
    null_country_amounts = (Decimal("33.833333"), Decimal("0.5"), Decimal("33.333333"))
    assert collect_sorted_rows(
        reports.build_period_report(small, START, END)
    ) == sort_rows(
        [
            ("Sudmark", "Deposit", 2030, 30, 2000),
            ("Sudmark", "Withdrawal", 1530, 30, 1500),
            ("Sudmark", "TOTAL", 3560, 60, 3500),
            ("Norland", "Deposit", 203, 3, 200),
            ("Norland", "Withdrawal", 51, 1, 50),
            ("Norland", "Withdrawal", 30, 0, 30),
            ("Norland", "Withdrawal", None, None, 10),
            ("Norland", "TOTAL", 284, 4, 290),
            (None, "Deposit", *null_country_amounts),
            (None, "TOTAL", *null_country_amounts),
            (
                "TOTAL",
                "TOTAL",
                Decimal("3877.833333"),
                Decimal("64.5"),
                Decimal("3823.333333"),
            ),
        ]
    )


def test_user_report(small):
    assert collect_sorted_rows(reports.build_user_report(small, 2, START, END)) == [
        ("Cash-out", 1530, 30, 1500),
        ("Top-up", 2030, 30, 2000),
    ]


def test_segmented_report_multiplies_by_rate_only_on_boundary_days(small):
    assert get_segment_totals(small, START, END) == {
        "head": (Decimal("203.102"), Decimal("3.002"), Decimal("200.1")),
        "middle": (Decimal("314.45"), Decimal("4.45"), 310),
        "tail": (Decimal("0.051"), Decimal("0.001"), Decimal("10.05")),
    }


@pytest.mark.parametrize(
    ("start", "end", "nets"),
    [
        pytest.param(
            "2024-01-03", END, {"head": 10}, id="one day stops short of the end"
        ),
        pytest.param(END, START, {"tail": 300}, id="reversed bounds keep their tail"),
        pytest.param("2024-02-01", "2024-02-05", {}, id="no operations"),
    ],
)
def test_segmented_report_handles_edge_case_ranges(small, start, end, nets):
    totals = get_segment_totals(small, start, end)
    assert {segment: amounts[2] for segment, amounts in totals.items()} == nets


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        (START, END, date_range(date(2024, 1, 1), date(2024, 1, 3))),
        (START, END, []),
        ("2023-12-01", "2024-02-01", [date(2024, 1, 1), date(2024, 1, 3)]),
        ("2024-01-03", END, [date(2024, 1, 3)]),
        (END, START, [date(2024, 1, 2)]),
    ],
)
def test_reconciled_report_equals_period_report(small, start, end, days):
    summary = summaries.build_daily_summary(small.operations, small.users)
    reconciled = reports.build_reconciled_report(
        small, summary, days, utc(start), utc(end)
    )
    assert collect_sorted_rows(reconciled) == collect_sorted_rows(
        reports.build_period_report(small, utc(start), utc(end))
    )


def test_reconciled_report_reads_full_days_from_summary(small):
    empty_summary = summaries.build_daily_summary(small.operations, small.users).limit(
        0
    )
    report = collect_sorted_rows(
        reports.build_reconciled_report(
            small, empty_summary, [date(2024, 1, 2)], START, END
        )
    )
    assert [row[4] for row in report if row[0] == "TOTAL"] == [200 + 1000 + 10 + 500]


@pytest.mark.parametrize(
    ("amount", "rate", "net"),
    [
        ("0.01", "20000", "0.000001"),
        ("-0.01", "20000", "-0.000001"),
        ("0.01", "20000.00001", "0"),
        ("99999999999999999.99", "0.00007", "1428571428571428571285.714286"),
    ],
)
def test_conversion_rounds_once_half_away_from_zero(spark, amount, rate, net):
    df = spark.sql(
        f"SELECT {amount} AS amount, CAST({rate} AS DECIMAL(15,5)) AS base_rate"
    )
    assert collect_sorted_rows(df.select(money.divided_by_rate("amount"))) == [
        (Decimal(net),)
    ]


@pytest.mark.parametrize("digits", [1, 12, 35])
def test_commission_is_exact_for_net_amounts_of_any_magnitude(spark, digits):
    rng = random.Random(digits)
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        input_rows = [
            (
                Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-6),
                Decimal(rng.choice([5000, -5000, 4999, 99999, 33])).scaleb(-2),
            )
            for _ in range(60)
        ]
        exact_rows = [
            (net + net * percent / 100, net * percent / 100, net)
            for net, percent in input_rows
        ]
        expected_rows = [
            tuple(round(amount, 6) for amount in row) for row in exact_rows
        ]
        expected_totals = tuple(round(sum(column), 6) for column in zip(*exact_rows))
    df = spark.createDataFrame(
        input_rows, f"net {money.VALUE_TYPE}, commission decimal(5,2)"
    )
    assert collect_sorted_rows(df.select(*money.amount_columns())) == sort_rows(
        expected_rows
    )
    assert collect_sorted_rows(df.agg(*money.sum_amount_columns())) == [expected_totals]


def test_user_and_time_range_filters_are_pushed_down(spark, awkward_folder):
    query_plan = plan(
        reports.build_user_report(
            Ledger.from_folder(spark, awkward_folder), 2, START, END
        )
    )
    [pushed_filters] = [
        line
        for line in query_plan.splitlines()
        if "PushedFilters" in line and "(dt" in line
    ]
    assert all(
        predicate in pushed_filters
        for predicate in ("GreaterThanOrEqual", "LessThanOrEqual", "(id_user,2)")
    )
    assert "id_operation" not in query_plan
