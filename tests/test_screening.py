"""Tests that compare journal screening results against manually calculated values."""

from daybook.operators import screening
from tests import ledgers
from tests.support import collect_sorted_rows


def create_sequential_credits(spark, *amounts):
    """Create a journal of credits for user 1, one second apart."""
    postings = (
        (f"01 00:00:{second:02}", 1, 1, amount) for second, amount in enumerate(amounts)
    )
    return ledgers.journal(spark, *postings)


def test_detects_duplicate_postings_within_one_minute(spark):
    times = ("01 10:00:00", "01 10:00:00", "01 10:01:00", "01 10:02:01")
    journal = ledgers.journal(
        spark, *((time, 1, 1, 5) for time in times), (times[0], 2, 1, 5)
    )
    assert collect_sorted_rows(screening.find_duplicate_postings(journal)) == [
        (2, 1, 1, 5, 0),
        (3, 2, 1, 5, 60),
    ]


def test_reversals_match_originals_one_to_one(spark):
    journal = create_sequential_credits(spark, -10, 10, 10, -10, -10, -10, 10, -7, -10)
    assert [
        (row[0], *row[3:])
        for row in collect_sorted_rows(screening.match_reversals(journal))
    ] == [
        (1, None, None, False),
        (4, 3, 1, False),
        (5, 2, 3, False),
        (6, None, None, True),
        (8, None, None, False),
        (9, 7, 2, False),
    ]


def test_debit_velocity_window_includes_ties_and_excludes_start(spark):
    journal = ledgers.journal(
        spark,
        ("01", 1, -1, 1),
        ("01 00:00:01", 1, -1, 2),
        ("02", 1, -1, 4),
        ("02", 1, -1, -8),
        ("02", 1, 1, 99),
    )
    velocity_rows = collect_sorted_rows(screening.compute_debit_velocity(journal))
    assert [row[2:] for row in velocity_rows] == [(1, 1), (2, 3), (3, -2), (3, -2)]


def test_outliers_exceed_fifty_times_the_lower_median(spark):
    journal = create_sequential_credits(
        spark, 101, 100, 1, 1, 2, 2, 2, 3, 3, 3, 0, -500
    )
    assert collect_sorted_rows(screening.find_amount_outliers(journal)) == [
        (1, 1, 101, 2, 50.5)
    ]
    assert (
        collect_sorted_rows(screening.find_amount_outliers(journal, min_history=11))
        == []
    )


def test_audit_sample_hits_sum_to_number_of_sampling_points(spark, small):
    sample = screening.select_audit_sample(
        create_sequential_credits(spark, 4, 1, 9, -3, 986), small.users
    )
    assert collect_sorted_rows(sample) == [(2, 1, 1, 5, 1), (5, 1, 986, 1000, 99)]
