"""Tests for historical balances and revaluation against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from daybook.operators import balances, revaluation
from tests import ledgers
from tests.ledgers import make_january_timestamp
from tests.support import collect_sorted_rows


def test_statement_opening_balance_equals_previous_closing_balance(small):
    rows = collect_sorted_rows(
        balances.build_account_statements(small.operations, small.users).filter(
            "id_user = 2"
        )
    )
    assert [row[3:] for row in rows] == [
        (1, -10, 45, 35),
        (2, 20, 35, 55),
        (3, -5, 55, 50),
    ]


def test_overdraft_period_ends_at_operation_that_repays_it(small):
    periods_df = balances.find_overdraft_periods(small.operations, small.users)
    assert collect_sorted_rows(periods_df) == [
        (
            1,
            1,
            make_january_timestamp("01 08:00"),
            make_january_timestamp("03 12:00:01"),
            5,
            -1089,
        )
    ]


def test_as_of_balance_includes_operation_at_cutoff(small):
    balances_df = balances.get_balances_as_of(
        small.operations, small.users, make_january_timestamp("02")
    )
    assert collect_sorted_rows(balances_df.filter("id_user <= 4")) == [
        (1, 1, -889, make_january_timestamp("01 12:00")),
        (2, 2, 55, make_january_timestamp("02")),
        (4, 3, -100, None),
    ]


def test_aging_ignores_operations_after_as_of_date(spark, small):
    journal_df = ledgers.journal(
        spark, ("01", 1, 1, 30), ("14", 1, 1, 20), ("21", 1, 1, 40)
    )
    aging_df = balances.compute_balance_aging(
        journal_df, small.users.filter("id_user = 1"), date(2024, 1, 20)
    )
    assert collect_sorted_rows(aging_df) == [(1, 1, 60, 20, 30, 0, 10)]


def test_balance_is_carried_forward_on_inactive_days(small):
    averages_df = balances.compute_average_daily_balance(
        small.operations, small.users, date(2024, 1, 1), 2
    )
    assert [
        row[2:] for row in collect_sorted_rows(averages_df.filter("id_user = 1"))
    ] == [
        (pytest.approx((-889 - 909 + 29 * 100) / 31), -909, 100, 2),
        (100, 100, 100, 0),
    ]


def test_trial_balance_rolls_forward_to_current_balances(small):
    trial_balance_df = balances.compute_daily_trial_balance(
        small.operations, small.users
    ).filter("id_currency = 2")
    assert [row[2:] for row in collect_sorted_rows(trial_balance_df)] == [
        (45, 0, 10, 35),
        (35, 20, 0, 55),
        (55, 0, 5, 50),
    ]


def test_revaluation_splits_value_change_into_flows_and_fx_effect(small):
    revaluation_df = revaluation.compute_monthly_revaluation(
        small, date(2023, 12, 31), date(2024, 2, 1)
    )
    flows = -10 * 50 + 20 * 20 - 5 * 20
    assert [
        row[2:]
        for row in collect_sorted_rows(revaluation_df.filter("id_user IN (2, 4)"))
    ] == [
        (None, 0, None, 45 * 50),
        (45 * 50, flows, 50 * 20 - 45 * 50 - flows, 50 * 20),
        (1000, 0, 0, 1000),
        (None, 0, None, None),
        (None, None, None, 0),
        (0, 0, 0, 0),
    ]


def test_historical_report_uses_corrected_daily_rates(small):
    report_df = revaluation.build_historical_rate_report(
        small, make_january_timestamp("01"), make_january_timestamp("04")
    )
    assert collect_sorted_rows(
        report_df.filter("country_name = 'Sudmark' OR country_name IS NULL")
    ) == [
        ("Sudmark", 1, "Deposit", 406, 6, 400, -1624, -24, -1600),
        ("Sudmark", 2, "Withdrawal", 612, 12, 600, -918, -18, -900),
        ("Sudmark", None, "TOTAL", 1018, 18, 1000, -2542, -42, -2500),
        (None, 1, "Deposit", *[None] * 6),
        (None, None, "TOTAL", *[None] * 6),
    ]
    [total] = collect_sorted_rows(report_df.filter("country_name = 'TOTAL'"))
    assert (total[5], total[8]) == (1389 + 1000, Decimal("-2533.333333"))
