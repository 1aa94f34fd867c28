"""Tests for data quality checks and reconciliations against hand-calculated results."""

import pytest

from daybook.operators import chains, controls, posting, reconciliation, summaries
from daybook.operators.audit_log import deduplicate_with_counts
from daybook.plans.books import BatchPoster
from daybook.sources import schemas
from tests import ledgers
from tests.ledgers import make_january_timestamp, make_audit_payload
from tests.support import reopen_in_new_catalog, collect_sorted_rows, stopped_after


def make_debit_payload(state: str, amount, **balances) -> str:
    return make_audit_payload(state, amount_oper=amount, id_type_oper=2, **balances)


def test_late_operation_cutoff_is_3am(spark):
    times = ("02 02:59:59", "01 23:00:00", "02 03:00:00", "01 22:00:00")
    journal = ledgers.journal(spark, *((time, 1, 1, 7) for time in times))
    daily_counts = collect_sorted_rows(controls.count_late_operations(journal))
    assert [row[1:] for row in daily_counts] == [(2, 1, 7, 5 * 3600), (2, 0, 0, 0)]


def test_denied_and_executed_entries_in_same_second_collide_on_log_key(spark):
    journal = ledgers.journal(
        spark, ("01", 1, -1, 5), ("01", 2, -1, 6), ("01", 3, -1, 7)
    )
    entries = [
        (1, make_debit_payload("executed", 5)),
        (1, make_debit_payload("denied", 9)),
        (2, make_debit_payload("executed", 6)),
    ]
    log = ledgers.log(spark, *(("01", user, 2, payload) for user, payload in entries))
    assert [
        row[1:]
        for row in collect_sorted_rows(controls.count_log_key_collisions(journal, log))
    ] == [(3, 1, 5)]


def test_report_exclusions_reconcile_with_journal(small):
    assert [
        row[1:]
        for row in collect_sorted_rows(controls.summarise_report_exclusions(small))
    ] == [
        ("counted", 9, 3, 1514),
        ("no commission", 1, 1, 10),
        ("no rate", 1, 1, 70),
        ("unknown currency", 1, 1, 40),
    ]


def test_integrity_check_counts_violations_per_rule(small):
    assert collect_sorted_rows(
        controls.check_ledger_integrity(small).filter("n_failed > 0")
    ) == [
        ("currency_rate", 4, 1),
        ("log_key", 6, 1),
        ("summary_key", 4, 1),
        ("type_direction", 5, 1),
        ("user_balance", 7, 1),
        ("user_currency", 7, 1),
    ]


def test_journal_and_log_are_compared_by_count(spark):
    journal = ledgers.journal(spark, *(("01", user, -1, 5) for user in (1, 2, 3, 3)))
    log = ledgers.log(
        spark,
        *(("01", user, 2, make_debit_payload("executed", 5)) for user in (1, 3, 4))
    )
    differences = reconciliation.find_journal_log_differences(journal, log).select(
        "id_user", "status"
    )
    assert collect_sorted_rows(differences) == [
        (2, "not_logged"),
        (3, "count_differs"),
        (4, "not_journaled"),
    ]


def test_balance_chain_is_valid_if_any_entry_in_same_second_continues_it(spark):
    transitions = [("01", 9, 8), ("02", 7, 6), ("02", 8, 7), ("03", 5, 4), ("03", 5, 4)]
    entries = [
        (
            day,
            1,
            2,
            make_debit_payload(
                "executed", 1, balance_before=before, balance_after=after
            ),
        )
        for day, before, after in transitions
    ]
    breaks = chains.find_balance_chain_breaks(ledgers.log(spark, *entries[::-1]))
    assert collect_sorted_rows(breaks) == [
        (1, make_january_timestamp("03"), make_january_timestamp("02"), 2)
    ]


def test_detects_summary_drift_and_deduplicates_summary(spark, small):
    summary_rows = [
        (1, 1, "2024-01-01", 1, "5"),
        (2, 1, "2024-01-02", 1, "4"),
        (3, 9, "2024-01-02", 1, "1"),
    ]
    summary_rows += [(5, 1, "2024-01-03", 1, "2"), (4, 1, "2024-01-03", 1, "3")]
    summary = ledgers.create_df(spark, schemas.OPERATION_AGGREGATES, summary_rows)
    journal = ledgers.journal(
        spark, *((day, 1, 1, 5) for day in ("01", "02", "03", "04"))
    )
    drift = collect_sorted_rows(
        summaries.compute_summary_drift(summary, journal, small.users)
    )
    assert [row[-1] for row in drift] == [
        "current",
        "stale",
        "obsolete",
        "repeated",
        "missing",
    ]
    assert collect_sorted_rows(summaries.deduplicate_summary(summary))[2][3:] == (
        2,
        5,
        1,
        3,
    )


def test_deduplication_keeps_minimum_payload_per_key(small):
    assert [
        row[3:] for row in collect_sorted_rows(deduplicate_with_counts(small.log))[1:3]
    ] == [(None, 1, 0), ('{"n":2}', 2, 2)]


def test_validation_reports_first_error_and_ignores_insufficient_funds(small):
    validated = posting.validate_requests(small.requests, small.users, small.types)
    assert collect_sorted_rows(
        validated.filter("request_id IN (2, 9, 10, 12, 13)")
    ) == [
        (2, -1, 2, 100, None),
        (9, -1, 2, None, "invalid id_user"),
        (10, None, 0, None, "invalid id_type_oper"),
        (12, -1, 2, 50, "constraint violation"),
        (13, 0, None, 50, "constraint violation"),
    ]


def test_late_credit_changes_outcome_of_dependent_debit(spark, small):
    request_rows = [(1, "2024-01-02", 1, 2, "120.00"), (2, "2024-01-01", 1, 1, "20.00")]
    requests = ledgers.create_df(spark, schemas.REQUESTS, request_rows)
    changes = posting.find_arrival_order_changes(requests, small.users, small.types)
    assert collect_sorted_rows(changes) == [(1, 1, 120, "executed", "denied")]


@pytest.mark.parametrize("n_changes", [0, 1])
def test_missing_operations_are_restored_once_with_stable_ids(
    spark, warehouse, small, n_changes
):
    entries = [
        *[("02", 1, 2, make_debit_payload("executed", "5.0", balance_before=9))] * 2,
        ("02", 1, 2, make_debit_payload("executed", 5, balance_before=14)),
        ("02", 1, 2, make_debit_payload("executed", 5)),
        ("01", 404, 2, make_debit_payload("executed", 3)),
        ("01", 1, 3, make_debit_payload("executed", 3)),
        ("01", 1, 2, make_debit_payload("denied", 3)),
    ]
    BatchPoster(warehouse).open_with(
        ledgers.journal(spark, ("02", 1, -1, 5)), ledgers.log(spark, *entries)
    )
    with stopped_after(n_changes):
        BatchPoster(warehouse).restore_journal()
    poster = BatchPoster(reopen_in_new_catalog(warehouse), small.users, small.types)
    for _ in range(2):
        journal_rows = collect_sorted_rows(
            poster.restore_journal().select("id_operation", "id_user", "restored")
        )
        assert journal_rows == [
            (1, 1, False),
            (2, 404, True),
            (3, 1, True),
            (4, 1, True),
        ]
    poster.post(small.requests.filter("request_id = 1"))
    assert [row[0] for row in collect_sorted_rows(poster.journal())] == [1, 2, 3, 4, 5]
