"""Tests for turnover rankings, breakdowns and batch reports against hand-calculated values."""

from decimal import Decimal

import pytest

from daybook.operators import batch_reports, reports, turnover
from daybook.sources import schemas
from tests import ledgers
from tests.support import collect_sorted_rows

ONE_THIRD_PERCENT = Decimal("33.333333")


def test_top_users_breaks_turnover_ties_by_lowest_user_id(spark, small):
    journal_df = ledgers.journal(
        spark, ("01", 6, 1, 9), ("01", 3, 1, 4), ("02", 3, -1, 5), ("01", 1, 1, 8)
    )
    top_users_df = turnover.get_top_users_by_country(
        small.replacing(user_operations=journal_df), top=2
    )
    assert [row[2:] for row in collect_sorted_rows(top_users_df)] == [
        (1, 3, 9, 2),
        (2, 6, 9, 1),
    ]


def test_trend_includes_inactive_days_and_uses_seven_day_lookback(spark, small):
    journal_df = ledgers.journal(spark, ("01", 1, 1, 4), ("08", 1, -1, 6))
    trend_df = turnover.compute_turnover_trend(
        small.replacing(user_operations=journal_df)
    )
    assert [row[2:] for row in collect_sorted_rows(trend_df)] == [
        (4, 4, 4, None),
        *[(0, 4, 4, None)] * 6,
        (6, 6, 10, 1.5),
    ]


def test_mislabelled_inflow_counts_only_reported_operations(small):
    def get_norland_flows(ledger) -> tuple:
        return collect_sorted_rows(turnover.compute_net_flows(ledger))[0][2:]

    assert get_norland_flows(small) == (1339, 50, 1289, 40)
    assert (
        get_norland_flows(
            small.replacing(type_opers=small.types.filter("id_type_oper != 3"))
        )[3]
        == 10
    )
    assert get_norland_flows(small.replacing(countries=small.countries.limit(0))) == (
        1339,
        50,
        1289,
        0,
    )


def test_cube_counts_distinct_users_across_operation_types(small):
    cube_df = turnover.build_turnover_cube(small).filter(
        "month_start IS NULL AND id_currency IS NULL"
    )
    assert [
        row[3:] for row in collect_sorted_rows(cube_df.filter("id_country = 2"))
    ] == [
        (1, 1, 1, 2030, 30, 2000),
        (2, 2, 1, 1530, 30, 1500),
        (None, 3, 1, 3560, 60, 3500),
    ]


def test_cumulative_commission_share_ends_at_one(small):
    assert collect_sorted_rows(turnover.compute_commission_concentration(small)) == [
        (1, Decimal("20.485"), 2, pytest.approx(80.485 / 80.985)),
        (2, 60, 1, pytest.approx(60 / 80.985)),
        (4, Decimal("0.5"), 3, 1.0),
    ]


def test_computes_per_operation_and_monthly_amounts(small):
    operation_rows = collect_sorted_rows(
        reports.value_operations(small).filter("id_operation BETWEEN 7 AND 10")
    )
    assert operation_rows == [
        (7, ONE_THIRD_PERCENT + Decimal("0.5"), Decimal("0.5"), ONE_THIRD_PERCENT),
        (8, None, None, None),
        (10, None, None, 10),
    ]
    monthly_rows = collect_sorted_rows(
        reports.build_monthly_user_reports(small).filter("id_user = 2")
    )
    assert [row[2:] for row in monthly_rows] == [
        (1, "Top-up", 1, 2030, 30, 2000),
        (2, "Cash-out", 2, 1530, 30, 1500),
    ]


def test_user_report_batch_keeps_duplicate_calls_and_skips_invalid_calls(spark, small):
    bounds = "2024-01-01 23:59:59", "2024-01-02 00:00:00"
    calls = [
        (1, 2, *bounds),
        (2, 2, *bounds),
        (3, 2, *bounds[::-1]),
        (4, None, *bounds),
    ]
    reports_df = batch_reports.build_user_report_batch(
        small, ledgers.create_df(spark, schemas.USER_REPORT_CALLS, calls)
    )
    expected_rows = [(1, "Top-up", 2030, 30, 2000), (2, "Cash-out", 1020, 20, 1000)]
    assert collect_sorted_rows(reports_df) == [
        (call_id, *row) for call_id in (1, 2) for row in expected_rows
    ]


def test_identical_periods_produce_identical_reports(spark, small):
    timestamp = "2024-01-02 09:00:00"
    periods = [
        (1, timestamp, timestamp),
        (2, timestamp, timestamp),
        (3, None, timestamp),
    ]
    reports_df = batch_reports.build_period_report_batch(
        small, ledgers.create_df(spark, schemas.REPORT_PERIODS, periods)
    )
    labels = [("Norland", "TOTAL"), ("Norland", "Withdrawal"), ("TOTAL", "TOTAL")]
    assert collect_sorted_rows(reports_df) == [
        (period_id, *label, 51, 1, 50) for period_id in (1, 2) for label in labels
    ]


def test_report_gap_results_from_multiplying_by_exchange_rate(spark, small):
    periods = [(1, "2024-01-01 23:00:00", "2024-01-02 01:00:00")]
    gap_df = batch_reports.compute_report_gap(
        small, ledgers.create_df(spark, schemas.REPORT_PERIODS, periods)
    )
    assert collect_sorted_rows(gap_df) == [
        (1, 3000, Decimal("0.1"), 0, Decimal("0.2"), Decimal("-2999.7"))
    ]
