"""Tests that streaming results are unaffected by batch boundaries, late data and restarts."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.functions.days import MONTH_COL, utc
from daybook.operators import posting, reports, summaries
from daybook.operators.slices import SLICE_ROWS_SETTING
from daybook.plans.books import BatchPoster
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.sources import schemas
from daybook.sources.ledger import read_stream
from daybook.sources.replay import run_available_now
from daybook.sources.warehouse import Table
from daybook.streaming.alerts import DenialAlerts, UnloggedOperations
from daybook.streaming.posting import ingest_log, post_continuously
from daybook.streaming.totals import ContinuousConsolidation, LiveMonthlyReport
from tests import ledgers
from tests.by_hand import ReferenceLedger
from tests.ledgers import SMALL_LEDGER, make_audit_payload
from tests.support import plan, collect_sorted_rows, settings, stopped_after


class StreamInputDir:
    """Input directory for a Parquet file stream source."""

    def __init__(self, spark, spec, base_dir: Path):
        self._spec = spec
        self._folder = base_dir / spec.name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_stream(spark, spec, str(self._folder))

    def add(self, *rows) -> None:
        file_path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(ledgers.table(self._spec, rows), file_path)


def make_deposit(operation_id: int, timestamp: str, user: int = 1) -> tuple:
    return operation_id, timestamp, user, 1, 1, "10.00"


def test_posting_preserves_balances_across_restart(spark, tmp_path, warehouse, small):
    source = StreamInputDir(spark, schemas.REQUESTS, tmp_path)
    poster = BatchPoster(warehouse, small.users, small.types)
    source.add(*SMALL_LEDGER["requests"][:2])
    run_available_now(post_continuously(source.stream, poster))
    source.add(*SMALL_LEDGER["requests"][1:])
    with stopped_after(3):
        run_available_now(post_continuously(source.stream, poster))
    run_available_now(post_continuously(source.stream, poster))
    assert (
        collect_sorted_rows(poster.outcomes().select(*posting.DECISION))
        == ReferenceLedger(SMALL_LEDGER).post_all()
    )
    assert poster.journal().count() == 5


@pytest.mark.parametrize("n_changes", [1, 3])
def test_daily_summary_is_published_at_day_close_and_updated_by_late_data(
    spark, tmp_path, warehouse, small, n_changes
):
    source = StreamInputDir(spark, schemas.OPERATIONS, tmp_path)
    job = ContinuousConsolidation(warehouse, small.users)
    unknown_user_deposit = make_deposit(3, "2024-01-05 00:00:00", user=404)
    source.add(
        make_deposit(1, "2024-01-01 10:00:00"),
        make_deposit(2, "2024-01-02 02:59:59"),
        unknown_user_deposit,
    )
    run_available_now(job.writer(source.stream))
    assert collect_sorted_rows(job.summary()) == []

    source.add(make_deposit(4, "2024-01-02 03:00:00"))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_rows(job.summary()) == [(1, date(2024, 1, 1), 1, 1, 10)]

    source.add(make_deposit(5, "2024-01-01 23:00:00"))
    with stopped_after(n_changes):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_rows(job.summary()) == [(1, date(2024, 1, 1), 1, 1, 20)]


def test_live_report_is_independent_of_batch_boundaries(
    spark, tmp_path, warehouse, small
):
    source = StreamInputDir(spark, schemas.OPERATIONS, tmp_path)
    job = LiveMonthlyReport(warehouse, small)
    # Converting 10 at an exchange rate of 3 is inexact, which exposes any per-batch rounding.
    deposits = [
        make_deposit(operation_id, f"2024-0{month}-05", 4)
        for operation_id, month in enumerate((1, 2, 1))
    ]
    source.add(*deposits[:2])
    run_available_now(job.writer(source.stream))
    assert job.report().count() == 2

    source.add(deposits[2])
    with stopped_after(2):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))
    journal_df = ledgers.create_df(spark, schemas.OPERATIONS, deposits)
    totals_df = summaries.aggregate_by_account(
        journal_df, small.users, [MONTH_COL, "id_type_oper"]
    )
    assert collect_sorted_rows(job.report()) == collect_sorted_rows(
        reports.build_totals_report(totals_df, small, MONTH_COL)
    )


def test_ingest_keeps_existing_row_when_duplicate_arrives_late(
    spark, tmp_path, warehouse
):
    source = StreamInputDir(spark, schemas.USER_LOG, tmp_path)
    audit_log = PartitionedAuditLog(warehouse)
    source.add(("2020-01-01", 1, 1, '"second"'), ("2024-01-01", 1, 1, None))
    run_available_now(ingest_log(source.stream, audit_log))
    source.add(("2020-01-01", 1, 1, '"first"'), ("2019-01-01", 1, 1, '"late"'))
    with stopped_after(1):
        run_available_now(ingest_log(source.stream, audit_log))
    run_available_now(ingest_log(source.stream, audit_log))
    assert [row[3] for row in collect_sorted_rows(audit_log.read())] == [
        '"late"',
        '"second"',
        None,
    ]


def test_denials_accumulate_into_one_alert_per_window_across_batches(
    spark, tmp_path, warehouse
):
    def make_denial(time: str, amount: int | None) -> tuple:
        return (
            f"2024-01-01 {time}",
            1,
            2,
            make_audit_payload("denied", amount_oper=amount),
        )

    source = StreamInputDir(spark, schemas.USER_LOG, tmp_path)
    job = DenialAlerts(warehouse)
    source.add(
        make_denial("10:00:00", None),
        make_denial("10:00:00", None),
        make_denial("10:05:00", None),
    )
    run_available_now(job.writer(source.stream))
    assert collect_sorted_rows(job.alerts()) == [
        (1, utc("2024-01-01 10:00:00"), 3, None)
    ]

    source.add(make_denial("10:09:59", 4), make_denial("10:10:00", 5))
    with stopped_after(2):
        run_available_now(job.writer(source.stream))
    run_available_now(job.writer(source.stream))
    source.add(make_denial("10:14:59", 6))
    run_available_now(job.writer(source.stream))
    assert collect_sorted_rows(job.alerts()) == [
        (1, utc("2024-01-01 10:00:00"), 4, 4),
        (1, utc("2024-01-01 10:05:00"), 4, 15),
    ]


@pytest.mark.parametrize("journal_first", [True, False])
def test_unlogged_alerts_are_independent_of_stream_arrival_order(
    spark, tmp_path, warehouse, journal_first
):
    journal_source, log_source = (
        StreamInputDir(spark, spec, tmp_path)
        for spec in (schemas.OPERATIONS, schemas.USER_LOG)
    )
    job = UnloggedOperations(warehouse)
    days = ["2024-01-01", "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    executed_payload = make_audit_payload("executed", amount_oper=10, id_type_oper=1)
    batches = [
        (
            journal_source,
            [
                make_deposit(operation_id, day)
                for operation_id, day in enumerate(days, 1)
            ],
        ),
        (
            log_source,
            [
                ("2024-01-01", 1, 1, executed_payload),
                ("2024-01-03", 1, 1, executed_payload),
            ],
        ),
    ]
    (leading_source, early_rows), (lagging_source, late_rows) = (
        batches if journal_first else batches[::-1]
    )

    leading_source.add(*early_rows)
    run_available_now(job.writer(journal_source.stream, log_source.stream))
    assert collect_sorted_rows(job.alerts()) == []

    lagging_source.add(*late_rows)
    with stopped_after(2):
        run_available_now(job.writer(journal_source.stream, log_source.stream))
    run_available_now(job.writer(journal_source.stream, log_source.stream))
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [3]

    job.finish()
    job.finish()
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [3, 5]


def test_late_denials_raise_alerts_without_rewriting_files(spark, tmp_path, warehouse):
    source = StreamInputDir(spark, schemas.USER_LOG, tmp_path)
    job = DenialAlerts(warehouse)
    source.add(*[("2024-01-01 15:00:00", 1, 2, make_audit_payload("denied"))] * 3)
    run_available_now(job.writer(source.stream))
    existing_files = set(Path(warehouse.location).rglob("*.parquet"))
    source.add(
        *[("2024-01-01 10:00:00", 2, 2, make_audit_payload("denied", amount_oper=2))]
        * 3
    )
    run_available_now(job.writer(source.stream))
    assert [row[2:] for row in collect_sorted_rows(job.alerts())] == [
        (3, None),
        (3, None),
        (3, 6),
        (3, 6),
    ]
    assert existing_files < set(Path(warehouse.location).rglob("*.parquet"))


def test_any_log_row_advances_watermark_and_late_operations_still_match(
    spark, tmp_path, warehouse
):
    journal_source, log_source = (
        StreamInputDir(spark, spec, tmp_path)
        for spec in (schemas.OPERATIONS, schemas.USER_LOG)
    )
    job = UnloggedOperations(warehouse)
    journal_source.add(
        make_deposit(1, "2024-01-01 10:00:05"), make_deposit(2, "2024-02-01")
    )
    log_source.add(
        (
            "2024-01-01 10:00:00",
            1,
            1,
            make_audit_payload("executed", amount_oper=10, id_type_oper=1),
        )
    )
    run_available_now(job.writer(journal_source.stream, log_source.stream))
    pending_dir = Path(warehouse.location, "waiting_operations")
    pending_files = set(pending_dir.rglob("*.parquet"))

    log_source.add(("2024-01-01 11:00:00", 1, 2, make_audit_payload("denied")))
    run_available_now(job.writer(journal_source.stream, log_source.stream))
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [1]

    journal_source.add(
        make_deposit(3, "2024-01-01 10:00:00"), make_deposit(4, "2024-01-01 09:00:00")
    )
    run_available_now(job.writer(journal_source.stream, log_source.stream))
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [1, 4]
    assert pending_files and set(pending_dir.rglob("*.parquet")) == pending_files


@pytest.fixture
def alert_plans(monkeypatch) -> list[str]:
    """Capture the query plans used to write unlogged operations."""
    plans, original_overwrite = [], Table.overwrite

    def overwrite_spy(table, df):
        if "unlogged_operations" in table.name:
            plans.append(plan(df))
        original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    return plans


def test_log_is_read_once_and_joined_once(spark, tmp_path, warehouse, alert_plans):
    journal_source, log_source = (
        StreamInputDir(spark, spec, tmp_path)
        for spec in (schemas.OPERATIONS, schemas.USER_LOG)
    )
    job = UnloggedOperations(warehouse)
    journal_source.add(make_deposit(1, "2024-01-01 10:00:00"))
    run_available_now(job.writer(journal_source.stream, log_source.stream))

    journal_source.add(make_deposit(2, "2024-01-01 10:30:00"))
    executed_payload = make_audit_payload("executed", amount_oper=10, id_type_oper=1)
    log_source.add(
        ("2024-01-01 10:00:00", 1, 1, executed_payload),
        ("2024-01-01 11:00:00", 1, 1, None),
    )
    query = (
        job.writer(journal_source.stream, log_source.stream)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [2]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert [plan_text.count("Join type:") for plan_text in alert_plans] == [1]


@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_only_complete_executed_log_entries_match_operations(
    spark, tmp_path, warehouse, alert_plans, slice_rows
):
    journal_source, log_source = (
        StreamInputDir(spark, spec, tmp_path)
        for spec in (schemas.OPERATIONS, schemas.USER_LOG)
    )
    job = UnloggedOperations(warehouse)
    timestamp = "2024-01-01 10:00:00"
    executed_payload = make_audit_payload("executed", amount_oper=10, id_type_oper=1)
    # Synthetic payloads that must not match: null, truncated, denied, or missing a field.
    non_matching_payloads = [
        None,
        executed_payload[:-1],
        make_audit_payload(
            "denied", amount_oper=10, id_type_oper=1, error='"not executed"'
        ),
        make_audit_payload("executed", amount_oper=10),
        make_audit_payload("executed", id_type_oper=1),
    ]
    unlogged_rows = [make_deposit(user, timestamp, user) for user in (2, 2, 3, 4, 5, 6)]
    unlogged_rows += [make_deposit(7, timestamp, None), (8, timestamp, 6, 1, 1, None)]
    journal_source.add(*[make_deposit(1, timestamp)] * 20, *unlogged_rows)
    log_source.add(
        *[(timestamp, user, 1, executed_payload) for user in (1, 1, None)],
        *[
            (timestamp, user, 1, payload)
            for user, payload in enumerate(non_matching_payloads, 2)
        ],
        ("2024-01-01 11:00:00", None, None, None),
    )
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        run_available_now(job.writer(journal_source.stream, log_source.stream))
    assert [row[0] for row in collect_sorted_rows(job.alerts())] == [
        row[0] for row in unlogged_rows
    ]
    assert spark.table(warehouse.qualified("logged_postings")).count() == 2
    assert ("slice_no" in alert_plans[0]) == (slice_rows < 20)
