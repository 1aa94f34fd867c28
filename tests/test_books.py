"""Tests that batch posting stays consistent across reruns, failures and restarts."""

import re
from datetime import date
from pathlib import Path

import pytest

from daybook import Ledger
from daybook.operators import posting, summaries
from daybook.operators.joins import BROADCAST_ROWS_SETTING
from daybook.plans.books import BatchPoster
from daybook.plans.consolidation import IncrementalSummary
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.sources import schemas
from daybook.sources.batches import MERGE_AFTER_SETTING
from daybook.sources.scratch import ScratchDir
from daybook.sources.store import JOURNAL
from daybook.sources.warehouse import Table
from tests import ledgers
from tests.by_hand import ReferenceLedger
from tests.support import (
    reopen_in_new_catalog,
    plan,
    collect_sorted_rows,
    settings,
    stopped_after,
)


def get_ledger_state(books: BatchPoster) -> tuple:
    """Return the first two balances and the journal, audit log and outcome row counts."""
    balances = [row[1] for row in collect_sorted_rows(books.balances())[:2]]
    return (
        balances,
        books.journal().count(),
        books.audit_log().count(),
        books.outcomes().count(),
    )


AFTER_TWO_REQUESTS = ([150, 50], 1, 2, 2)
AFTER_ALL_REQUESTS = ([-15, 0], 5, 12, 16)


def test_posting_is_idempotent(warehouse, small):
    poster = BatchPoster(warehouse, small.users, small.types)
    poster.post(small.requests)
    poster.post(small.requests)
    assert get_ledger_state(poster) == AFTER_ALL_REQUESTS


@pytest.mark.parametrize("n_changes", [1, 3, 4])
def test_interrupted_batch_is_not_visible_and_completes_on_restart(
    warehouse, small, n_changes
):
    poster = BatchPoster(warehouse, small.users, small.types)
    poster.post(small.requests.filter("request_id <= 2"))
    with stopped_after(n_changes):
        poster.post(small.requests)
    assert get_ledger_state(poster) == AFTER_TWO_REQUESTS

    restarted = BatchPoster(reopen_in_new_catalog(warehouse), small.users, small.types)
    restarted.post(small.requests)
    assert get_ledger_state(restarted) == AFTER_ALL_REQUESTS


def test_uncommitted_rows_do_not_leak_into_next_batch(warehouse, small):
    poster = BatchPoster(warehouse, small.users, small.types)
    with stopped_after(4):
        poster.post(small.requests)
    poster.post(small.requests.filter("request_id = 8"))
    assert get_ledger_state(poster) == ([100, 50], 0, 1, 1)


def test_adds_new_accounts_without_overwriting_posted_balances(spark, warehouse, small):
    BatchPoster(warehouse, small.users, small.types).post(
        small.requests.filter("request_id = 1")
    )
    users = ledgers.create_df(
        spark, schemas.USERS, [(1, "0.00", 1, 2), (404, "25.00", 1, 1)]
    )
    poster = BatchPoster(warehouse, users, small.types)
    poster.post(small.requests.filter("request_id = 9"))
    assert collect_sorted_rows(poster.balances()) == [
        (1, 150, 1, 2),
        *collect_sorted_rows(small.users)[1:],
        (404, 15, 1, 1),
    ]


def test_rejects_changing_record_tables_between_batches(warehouse, small):
    BatchPoster(warehouse, small.users, small.types, [JOURNAL]).open_with(
        journal=small.operations
    )
    with pytest.raises(ValueError, match="Earlier batches kept"):
        BatchPoster(warehouse, small.users, small.types).post(small.requests)


def test_daily_posting_matches_single_batch_after_interruption(
    spark, warehouse, awkward_folder
):
    ledger = Ledger.from_folder(spark, awkward_folder)
    poster = BatchPoster(warehouse, ledger.users, ledger.types, records=())
    poster.post_days(ledger.requests, until=date(2026, 4, 14))
    with stopped_after(5):
        poster.post_days(ledger.requests)
    assert poster.posted_through() == date(2026, 4, 15)

    poster.post_days(ledger.requests, until=date(2026, 4, 15))
    poster.post_days(ledger.requests)
    assert poster.posted_through() == date(2026, 4, 23)
    assert (
        collect_sorted_rows(poster.outcomes().select(*posting.DECISION))
        == ReferenceLedger(ledgers.generate_edge_case_ledger()).post_all()
    )
    batch_days = spark.table(warehouse.qualified("outcomes")).selectExpr(
        "batch_no", "date(dt)"
    )
    batch_numbers, days = zip(*collect_sorted_rows(batch_days.distinct()))
    assert len(set(batch_numbers)) == len(set(days)) == len(days)


def test_late_arriving_request_is_posted_by_next_run(warehouse, small):
    poster = BatchPoster(warehouse, small.users, small.types, records=())
    poster.post_days(small.requests.filter("request_id IN (2, 3)"))
    poster.post_days(small.requests.filter("request_id <= 3"))
    decisions = collect_sorted_rows(
        poster.outcomes().select("request_id", "exec_state", "balance_after")
    )
    assert decisions == [(1, "executed", 150), (2, "denied", 100), (3, "denied", 100)]


def test_batch_writes_only_affected_accounts_without_listing_partitions(
    spark, warehouse, small, monkeypatch
):
    poster = BatchPoster(warehouse, small.users, small.types)
    poster.post(small.requests.filter("request_id <= 2"))
    monkeypatch.setattr(
        Table, "partitions", lambda _: pytest.fail("listed earlier batches")
    )
    poster.post(small.requests.filter("request_id IN (11, 15)"))
    written_accounts = spark.table(warehouse.qualified("accounts")).filter(
        "batch_no = 2"
    )
    assert collect_sorted_rows(written_accounts.select("id_user", "user_balance")) == [
        (2, 0)
    ]
    assert get_ledger_state(poster) == ([150, 0], 2, 4, 4)


@pytest.mark.parametrize(
    ("limit", "expected"), [(11, []), (12, [["id_user"], ["id_user"]])]
)
def test_daily_batches_share_broadcast_limit_and_never_broadcast_balances(
    spark, warehouse, monkeypatch, limit, expected
):
    broadcasts = []

    def record_broadcasts(write):
        def wrapper(target, frame, *options):
            frame.collect()
            exchanges = [
                node
                for node in plan(frame).split("\n\n")
                if ") BroadcastExchange\n" in node
            ]
            columns = set(re.findall(r"(\w+)#", "".join(exchanges))) - {
                "id_type_oper",
                "direction",
            }
            if columns:
                broadcasts.append(sorted(columns))
            return write(target, frame, *options)

        return wrapper

    monkeypatch.setattr(Table, "overwrite", record_broadcasts(Table.overwrite))
    monkeypatch.setattr(ScratchDir, "keep", record_broadcasts(ScratchDir.keep))
    accounts = [(1, "50.00", 1, 1), (2, "7.00", 1, 1), (3, "100.00", 1, 1)]
    types = spark.createDataFrame([(1, -1)], "id_type_oper int, direction int")
    debits = spark.range(12).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id * 6 * 3600) AS dt",
        "1 + id % 2 * 2 AS id_user",
        "1 AS id_type_oper",
        "10.00 AS amount_oper",
    )
    poster = BatchPoster(
        warehouse, ledgers.create_df(spark, schemas.USERS, accounts), types, records=()
    )
    with settings(spark, {BROADCAST_ROWS_SETTING: str(limit)}):
        poster.post_days(debits)
    assert broadcasts == expected
    assert [row[1] for row in collect_sorted_rows(poster.balances())] == [0, 7, 40]
    assert collect_sorted_rows(
        poster.outcomes().filter("exec_state != 'executed'").select("request_id")
    ) == [(10,)]


def test_small_batches_are_compacted_without_double_counting_downstream(
    spark, warehouse, small
):
    poster = BatchPoster(warehouse, small.users, small.types)
    summary = IncrementalSummary(warehouse)
    with settings(spark, {MERGE_AFTER_SETTING: "2"}):
        poster.post(small.requests.filter("request_id <= 1"))
        summary.follow(poster)
        with stopped_after(7):
            poster.post(small.requests.filter("request_id <= 2"))
        assert get_ledger_state(poster) == AFTER_TWO_REQUESTS
        poster.post(small.requests)
    files = [
        path.relative_to(warehouse.location)
        for path in Path(warehouse.location).rglob("*.parquet")
    ]
    assert (
        len({path.parts[1] for path in files if path.parts[0] != "running_summary"})
        == 1
    )
    assert (
        get_ledger_state(BatchPoster(reopen_in_new_catalog(warehouse)))
        == AFTER_ALL_REQUESTS
    )
    summary.follow(poster)
    assert (
        sum(
            row[0]
            for row in collect_sorted_rows(summary.table.read().select("n_operations"))
        )
        == 5
    )


def test_daily_posting_skips_already_posted_requests(warehouse, small):
    poster = BatchPoster(warehouse, small.users, small.types)
    poster.post(small.requests.filter("request_id <= 2"))
    poster.post_days(small.requests)
    assert get_ledger_state(poster) == AFTER_ALL_REQUESTS


def test_full_pipeline_is_idempotent(warehouse, small):
    # The tables are unmanaged in the second catalog, but no expired partitions remain to delete.
    for _ in range(2):
        reopened = reopen_in_new_catalog(warehouse)
        poster = BatchPoster(reopened, small.users, small.types)
        summary = IncrementalSummary(reopened)
        poster.open_with(journal=small.operations, audit_log=small.log)
        poster.post(small.requests)
        summary.follow(poster)
        PartitionedAuditLog(reopened).rotate(date(2024, 1, 10))

        assert poster.journal().count() == 12 + 5
        assert poster.audit_log().count() == 2
        expected = summaries.build_daily_summary(poster.journal(), small.users)
        assert collect_sorted_rows(
            summary.table.read().select(expected.columns)
        ) == collect_sorted_rows(expected)
