"""Tests that summary updates are idempotent and rewrite only the affected date partitions."""

from datetime import date
from pathlib import Path

import pytest

from daybook.operators import summaries
from daybook.plans.consolidation import DailySummary, IncrementalSummary
from daybook.sources import schemas
from tests import ledgers
from tests.support import reopen_in_new_catalog, collect_sorted_rows, stopped_after

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def list_partition_files(warehouse, day: date) -> set[Path]:
    return set(Path(warehouse.location).rglob(f"dt_date={day}/*.parquet"))


@pytest.fixture
def summary(warehouse, small) -> DailySummary:
    daily_summary = DailySummary(warehouse)
    daily_summary.open_with(small.summary)
    return daily_summary


def test_consolidate_day_overwrites_partition_idempotently(warehouse, summary, small):
    original_files = list_partition_files(warehouse, date(2023, 12, 30))
    for _ in range(2):
        summary.open_with(small.summary)
        summary.consolidate_day(small.operations, small.users, SECOND)

    stored_rows = collect_sorted_rows(summary.table.read())
    day_rows = [
        (country, type_id, amount)
        for country, day, type_id, amount in stored_rows
        if day == SECOND
    ]
    assert day_rows == [
        (1, 1, 40),
        (1, 2, 50),
        (1, 3, 30),
        (2, 1, 20),
        (3, 1, 100),
        (4, 1, 70),
    ]
    assert len(stored_rows) == len(day_rows) + 3
    assert (
        original_files
        and list_partition_files(warehouse, date(2023, 12, 30)) == original_files
    )


def test_day_without_operations_stays_cleared_across_sessions(
    warehouse, summary, small
):
    empty_operations = small.operations.limit(0)
    DailySummary(reopen_in_new_catalog(warehouse)).consolidate_day(
        empty_operations, small.users, SECOND
    )
    reopened_table = DailySummary(reopen_in_new_catalog(warehouse)).table
    assert SECOND not in [row[1] for row in collect_sorted_rows(reopened_table.read())]


def test_nightly_run_consolidates_only_previous_day(warehouse, small):
    summary = DailySummary(warehouse, by_currency=True)
    summary.consolidate_closed_days(small.operations, small.users, THIRD)
    assert summary.table.periods() == [SECOND]


def test_restarted_backfill_matches_nightly_runs(warehouse, summary, small):
    backfill_args = (small.operations, small.users, THIRD, date(2023, 12, 31))
    with stopped_after(1):
        summary.consolidate_closed_days(*backfill_args)
    summary.consolidate_closed_days(*backfill_args)

    nightly_summary = DailySummary(warehouse.scratch(warehouse.spark))
    nightly_summary.open_with(small.summary)
    for as_of in (FIRST, SECOND, THIRD):
        nightly_summary.consolidate_closed_days(small.operations, small.users, as_of)
    assert collect_sorted_rows(summary.table.read()) == collect_sorted_rows(
        nightly_summary.table.read()
    )
    assert summary.table.periods() == [date(2023, 12, 30), FIRST, SECOND]


@pytest.mark.parametrize("n_changes", [0, 1, 2])
def test_late_row_is_merged_exactly_once_after_interruption(
    spark, warehouse, small, n_changes
):
    late_operations = ledgers.create_df(
        spark, schemas.OPERATIONS, [(13, "2024-01-01 09:00:00", 1, 1, 1, "1.00")]
    )
    journal = small.operations.union(late_operations)
    IncrementalSummary(warehouse).merge_new(small.operations, small.users)
    original_files = list_partition_files(warehouse, SECOND)
    with stopped_after(n_changes):
        IncrementalSummary(warehouse).merge_new(journal, small.users)

    restarted = IncrementalSummary(reopen_in_new_catalog(warehouse))
    restarted.merge_new(journal, small.users)
    restarted.merge_new(journal, small.users)
    expected = summaries.build_daily_summary(journal, small.users)
    assert collect_sorted_rows(
        restarted.table.read().select(expected.columns)
    ) == collect_sorted_rows(expected)
    assert original_files and list_partition_files(warehouse, SECOND) == original_files
