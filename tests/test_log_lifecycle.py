"""Tests for audit log migration, cutover and retention."""

from datetime import date
from pathlib import Path

import pytest

from daybook.functions.days import calendar, parse_partition_date
from daybook.operators import audit_log
from daybook.plans.log_lifecycle import (
    PartitionedAuditLog,
    IncompleteCopyError,
    RetentionError,
)
from daybook.sources import schemas
from tests import ledgers
from tests.support import (
    reopen_in_new_catalog,
    plan,
    collect_sorted_rows,
    stopped_after,
)

AS_OF = date(2024, 1, 10)


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.location).rglob("*.parquet"))


def test_partitions_include_empty_days(small):
    stats = collect_sorted_rows(audit_log.compute_partition_stats(small.log))
    assert (stats[0][0], stats[-1][0]) == ("p20240101", "p20240110")
    assert [row[1] for row in stats] == [1, 2, 1, 0, 0, 0, 0, 0, 0, 1]


def test_rotation_plan(small):
    actions = [
        row[2]
        for row in collect_sorted_rows(
            audit_log.plan_rotation(calendar(small.log), AS_OF)
        )
    ]
    assert actions == ["drop"] * 2 + ["keep"] * 8 + ["create"] * 2


@pytest.mark.parametrize("name", ["20240102", "p2024012", "p20241302"])
def test_rejects_malformed_partition_names(name):
    with pytest.raises(ValueError):
        parse_partition_date(name)


def test_read_partition_prunes_other_partitions(warehouse, small):
    log = PartitionedAuditLog(warehouse)
    log.migrate(small.log)
    partition = log.read_partition("p20240102")
    [partition_filters] = [
        line
        for line in plan(partition).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "= 2024-01-02" in partition_filters
    assert [row[3] for row in collect_sorted_rows(partition)] == [None, '{"n":2}']


@pytest.mark.parametrize("n_changes", [1, 2])
def test_restarted_migration_writes_no_duplicates(warehouse, small, n_changes):
    with stopped_after(n_changes):
        PartitionedAuditLog(warehouse).migrate(small.log)
    restarted = PartitionedAuditLog(reopen_in_new_catalog(warehouse))
    assert not restarted.is_published()
    restarted.migrate(small.log)
    assert restarted.published().count() == 5


def test_incomplete_copy_is_not_published_until_backfilled(spark, warehouse, small):
    log = PartitionedAuditLog(warehouse)
    log.add_missing_keys(small.log)
    copied_rows = collect_sorted_rows(log.read())
    new_entries = [
        ("2024-01-01 00:00:00", 1, 1, '{"n":0}'),
        ("2024-01-11 00:00:00", 3, 1, None),
    ]
    source = small.log.union(ledgers.create_df(spark, schemas.USER_LOG, new_entries))

    with pytest.raises(IncompleteCopyError) as exc_info:
        log.publish(source)
    assert [row[3] for row in collect_sorted_rows(exc_info.value.comparison)] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert not spark.catalog.tableExists(warehouse.qualified("log_users"))

    log.migrate(source)
    assert (
        collect_sorted_rows(spark.table(warehouse.qualified("log_users")))[:-1]
        == copied_rows
    )


def test_rotation_drops_only_expired_partitions(warehouse, small):
    log = PartitionedAuditLog(warehouse)
    log.append(small.log, "history")
    retained_files = {
        path
        for path in list_data_files(warehouse)
        if path.parent.name >= "dt_date=2024-01-03"
    }

    assert log.rotate(AS_OF) == [date(2024, 1, 1), date(2024, 1, 2)]
    assert log.rotate(AS_OF) == []
    log.append(small.log, "history")
    assert [row[3] for row in collect_sorted_rows(log.read())] == ['{"n":4}', '{"n":5}']
    assert list_data_files(warehouse) == retained_files


def test_interrupted_rotation_hides_expired_partitions_and_retry_drops_them(
    warehouse, small
):
    PartitionedAuditLog(warehouse).append(small.log, "history")
    with stopped_after(1):
        PartitionedAuditLog(warehouse).rotate(AS_OF)
    assert PartitionedAuditLog(warehouse).read().count() == 2
    assert (
        len(PartitionedAuditLog(warehouse).rotate(AS_OF))
        == len(list_data_files(warehouse))
        == 2
    )


def test_rotation_fails_on_every_attempt_if_files_cannot_be_deleted(warehouse, small):
    PartitionedAuditLog(warehouse).append(small.log, "history")
    original_files = list_data_files(warehouse)
    unmanaged_log = PartitionedAuditLog(reopen_in_new_catalog(warehouse))
    for _ in range(2):
        with pytest.raises(RetentionError) as exc_info:
            unmanaged_log.rotate(AS_OF)
        assert [folder[-10:] for folder in exc_info.value.folders] == [
            "2024-01-01",
            "2024-01-02",
        ]
    assert PartitionedAuditLog(reopen_in_new_catalog(warehouse)).read().count() == 2
    assert list_data_files(warehouse) == original_files


def test_lists_stored_partitions_and_never_recreates_expired_ones(warehouse, small):
    def get_row_counts_by_day() -> dict[int, int]:
        partitions = collect_sorted_rows(
            PartitionedAuditLog(reopen_in_new_catalog(warehouse)).partitions()
        )
        return {int(name[-2:]): n_rows for name, n_rows, _ in partitions}

    log = PartitionedAuditLog(warehouse)
    log.migrate(small.log.filter("dt < '2024-01-10'"))
    assert get_row_counts_by_day() == {1: 1, 2: 2, 3: 1}
    log.rotate(AS_OF)
    assert get_row_counts_by_day() == {3: 1, 10: 0, 11: 0, 12: 0}
    log.migrate(small.log)
    assert get_row_counts_by_day() == dict.fromkeys(range(3, 13), 0) | {3: 1, 10: 1}
    assert len(list_data_files(warehouse)) == 2


def test_rotated_log_accepts_entries_for_upcoming_days(spark, warehouse):
    log = PartitionedAuditLog(warehouse)
    log.rotate(AS_OF)
    upcoming_entries = [
        (f"2024-01-{day} 23:59:59", 1, 1, None) for day in (10, 11, 12, 12)
    ]
    log.append(
        ledgers.create_df(spark, schemas.USER_LOG, upcoming_entries), "today's / first"
    )
    log.append(
        ledgers.create_df(spark, schemas.USER_LOG, upcoming_entries), "today's / first"
    )
    assert log.read().count() == 4
