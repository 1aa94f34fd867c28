"""Tests for ledger loading: validation before writing, atomic replacement and partition pruning."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.functions.days import utc
from daybook.operators import reports
from daybook.plans.loading import ConstraintError, StoredLedger
from tests import ledgers
from tests.support import (
    reopen_in_new_catalog,
    plan,
    collect_sorted_rows,
    stopped_after,
)


def test_load_reports_all_constraint_violations_and_writes_nothing(spark, warehouse):
    invalid_tables = {
        "users": [(1, None, 1, 1), (1, "2.00", 1, 1)],
        "log_users": [(None, 1, 1, None)],
    }
    stored_ledger = StoredLedger(warehouse)
    with pytest.raises(
        ConstraintError, match="users has 1 .* repeated id_user; log_.* null dt"
    ):
        stored_ledger.load(ledgers.ledger(spark, ledgers.SMALL_LEDGER | invalid_tables))
    assert not list(Path(warehouse.location).rglob("*.parquet"))
    with pytest.raises(LookupError):
        stored_ledger.ledger()


def test_missing_column_is_rejected_instead_of_read_as_null(warehouse, tmp_path):
    folder = ledgers.write_ledger_tables(tmp_path / "delivery", ledgers.SMALL_LEDGER)
    users_path = f"{folder}/users.parquet"
    pq.write_table(pq.read_table(users_path).drop_columns("user_balance"), users_path)
    with pytest.raises(ConstraintError, match="users has no user_balance"):
        StoredLedger(warehouse).load_folder(folder)


def test_interrupted_load_keeps_previous_snapshot_and_retry_replaces_it(
    warehouse, small
):
    stored_ledger = StoredLedger(warehouse)
    stored_ledger.load(small)
    totals = collect_sorted_rows(stored_ledger.control_totals())
    n_files = len(list(Path(warehouse.location).rglob("*.parquet")))

    with stopped_after(4):
        stored_ledger.load(small)
    assert (
        collect_sorted_rows(
            StoredLedger(reopen_in_new_catalog(warehouse)).control_totals()
        )
        == totals
    )

    stored_ledger.load(small)
    assert collect_sorted_rows(stored_ledger.control_totals()) == totals
    assert len(list(Path(warehouse.location).rglob("*.parquet"))) == n_files


def test_reports_on_stored_ledger_prune_date_partitions(warehouse, small):
    stored_ledger = StoredLedger(warehouse)
    stored_ledger.load(small)
    bounds = utc("2024-01-02 09:00:00"), utc("2024-01-02 23:00:00")
    report = reports.build_period_report(stored_ledger.ledger(), *bounds)
    partition_filters = [
        line
        for line in plan(report).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert any(
        ">= 2024-01-02" in line and "<= 2024-01-02" in line
        for line in partition_filters
    )
    assert collect_sorted_rows(report) == collect_sorted_rows(
        reports.build_period_report(small, *bounds)
    )
