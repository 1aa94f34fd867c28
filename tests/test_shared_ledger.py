"""Tests that jobs on a stored ledger compute row counts without extra scans."""

import pytest
from pyspark.sql import functions as F

from daybook.operators import controls, posting, reports
from daybook.operators.joins import BROADCAST_ROWS_SETTING
from daybook.plans.books import BatchPoster
from daybook.plans.loading import StoredLedger, check_constraints
from daybook.sources import schemas
from tests import ledgers
from tests.by_hand import ReferenceLedger
from tests.ledgers import SMALL_LEDGER
from tests.support import plan, collect_sorted_rows, settings, tallied

# Operations with a null account, an unknown account, a null type and a null amount.
EDGE_CASE_OPERATIONS = [
    (101, "2024-01-05", None, 1, 1, "1.00"),
    (102, "2024-01-05", 404, 1, 1, "2.00"),
    (103, "2024-01-05", 1, None, 1, "3.00"),
    (103, None, 1, 1, 1, None),
]


def test_ledger_totals_scan_journal_once(small):
    (journal, journal_reads), (users, user_reads) = map(
        tallied, (small.operations, small.users)
    )
    ledger = small.replacing(user_operations=journal, users=users)
    [totals] = collect_sorted_rows(
        controls.compute_ledger_totals(ledger, small.summary)
    )
    assert totals[0] == journal_reads.value == len(SMALL_LEDGER["user_operations"])
    assert user_reads.value == 2 * len(SMALL_LEDGER["users"])


@pytest.mark.parametrize(
    ("changes", "broadcast_rows"),
    [
        ({}, 100),
        ({}, 0),
        ({"users": SMALL_LEDGER["users"] * 2}, 100),
        ({"users": [*SMALL_LEDGER["users"], (None, "5.00", 1, 1)]}, 100),
        ({"users": []}, 100),
        ({"user_operations": []}, 100),
    ],
)
def test_ledger_totals_count_every_row_once(spark, changes, broadcast_rows):
    tables = (
        SMALL_LEDGER
        | {"user_operations": SMALL_LEDGER["user_operations"] + EDGE_CASE_OPERATIONS}
        | changes
    )
    ledger = ledgers.ledger(spark, tables)
    with settings(spark, {BROADCAST_ROWS_SETTING: str(broadcast_rows)}):
        totals = controls.compute_ledger_totals(ledger, ledger.summary).first()
    report = reports.build_period_report(ledger, None, None).filter(
        "oper_name != 'TOTAL'"
    )
    assert totals.n_operations == len(tables["user_operations"])
    assert totals.balance_total == sum(
        user[1] or 0 for user in collect_sorted_rows(ledger.users)
    )
    assert totals.report_net == (
        report.agg(F.sum("amount_no_comiss_rub")).first()[0] or 0
    )


def test_posting_counts_requests_once(warehouse, small):
    StoredLedger(warehouse).load(small)
    poster, (requests, reads) = BatchPoster(warehouse), tallied(small.requests)
    poster.post(requests)
    # Three scans: compute the batch bounds, find the referenced accounts, and post the requests.
    assert reads.value == 3 * len(SMALL_LEDGER["requests"])
    assert (
        collect_sorted_rows(poster.outcomes().select(*posting.DECISION))
        == ReferenceLedger(SMALL_LEDGER).post_all()
    )


def test_log_null_checks_are_pushed_down(spark, tmp_path, monkeypatch):
    entries = [(None, None, 1, None), (None, 1, None, None), ("2024-01-01", 1, 1, None)]
    folder = ledgers.write_ledger_tables(tmp_path, {"log_users": entries})
    log = spark.read.parquet(schemas.USER_LOG.path(folder))
    plans = []
    monkeypatch.setattr(
        type(log), "first", lambda df: plans.append(plan(df)) or df.head()
    )
    assert check_constraints(schemas.USER_LOG, log) == [
        "log_users has 2 rows with null dt",
        "log_users has 1 rows with null iduser",
        "log_users has 1 rows with null idaction",
    ]
    assert (
        "PushedFilters: [Or(Or(IsNull(dt),IsNull(iduser)),IsNull(idaction))]"
        in plans[0]
    )
