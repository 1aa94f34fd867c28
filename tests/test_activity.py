"""Tests for user activity metrics against hand-computed results."""

from datetime import date

from daybook.operators import activity
from tests import ledgers
from tests.ledgers import make_january_timestamp, make_audit_payload
from tests.support import collect_sorted_rows


def test_user_counts_as_weekly_active_for_exactly_seven_days(spark):
    journal_df = ledgers.journal(
        spark, ("01", 1, 1, 5), ("01", 1, 1, 5), ("02", 2, 1, 5), ("08", 2, 1, 5)
    )
    assert [
        row[1:] for row in collect_sorted_rows(activity.count_active_users(journal_df))
    ] == [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        *[(0, 2, 2, 0)] * 5,
        (1, 1, 2, 0),
    ]


def test_cohorts_start_at_full_retention_and_include_inactive_weeks(spark):
    journal_df = ledgers.journal(
        spark, ("01", 1, 1, 5), ("07", 2, 1, 5), ("08", 3, 1, 5), ("15", 1, 1, 5)
    )
    assert [
        (week.day, *rest)
        for week, *rest in collect_sorted_rows(
            activity.compute_cohort_retention(journal_df)
        )
    ] == [
        (1, 0, 2, 2, 1.0),
        (1, 1, 2, 0, 0.0),
        (1, 2, 2, 1, 0.5),
        (8, 0, 1, 1, 1.0),
        (8, 1, 1, 0, 0.0),
    ]


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark):
    log_df = ledgers.log(
        spark,
        *[("01 23:45:00", 1, 2, make_audit_payload("denied"))] * 2,
        ("02 00:15:00", 1, 1, make_audit_payload("executed")),
        ("02 00:45:01", 1, 3, None),
    )
    assert collect_sorted_rows(activity.sessionize_log(log_df)) == [
        (
            1,
            make_january_timestamp("01 23:45"),
            make_january_timestamp("02 00:15"),
            3,
            1,
            2,
        ),
        (
            1,
            make_january_timestamp("02 00:45:01"),
            make_january_timestamp("02 00:45:01"),
            1,
            0,
            0,
        ),
    ]


def test_outcome_rates_sum_to_one_per_day_and_action(spark):
    denied_payload = make_audit_payload("denied", error='"not enough funds"')
    entries = [
        (1, denied_payload),
        (1, denied_payload),
        (2, denied_payload),
        (1, make_audit_payload("executed")),
        (1, "{}"),
    ]
    rates_df = activity.compute_outcome_rates(
        ledgers.log(
            spark, *(("01", user_id, 2, payload) for user_id, payload in entries)
        )
    )
    assert [row[2:] for row in collect_sorted_rows(rates_df)] == [
        ("executed", 1, 1, 0.25),
        ("not enough funds", 3, 2, 0.75),
    ]


def test_denial_recovery_requires_retry_within_one_day(spark):
    denied_payload = make_audit_payload("denied", amount_oper=9, id_type_oper=2)
    log_df = ledgers.log(
        spark,
        *(
            (time, 1, 2, denied_payload)
            for time in ("01 09:59", "01 10:00", "02 10:00")
        ),
    )
    journal_df = ledgers.journal(
        spark, ("01 10:00", 1, 1, 1), ("01 11:00", 1, 1, 8), ("02 10:00", 1, -1, 9)
    )
    actual = [
        row[4:]
        for row in collect_sorted_rows(
            activity.find_denial_recoveries(log_df, journal_df)
        )
    ]
    assert actual == [(None, None, None), (3, 86_400, 1), (None, None, None)]


def test_account_is_dormant_after_thirty_inactive_days(small):
    assert collect_sorted_rows(
        activity.find_dormant_accounts(small, date(2024, 2, 1))
    ) == [
        (5, 10, make_january_timestamp("02 12:00"), 30, None),
        (6, ledgers.MAX_AMOUNT, None, None, None),
    ]
