"""Tests for the posting rules, including that slicing a skewed account never changes a decision."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from daybook import Ledger
from daybook.functions.days import utc
from daybook.operators import posting
from daybook.operators.relay import TASK_ROWS_SETTING
from daybook.operators.slices import SLICE_ROWS_SETTING
from tests import ledgers
from tests.by_hand import ReferenceLedger
from tests.ledgers import MAX_AMOUNT
from tests.support import collect_sorted_rows, settings

START = utc("2024-01-01")


def compute_outcomes(ledger):
    return posting.post_requests(ledger.requests, ledger.users, ledger.types)


def make_single_account_ledger(opening, transactions) -> dict[str, list]:
    """Build ledger tables in which user 1 makes the given (type, amount) requests, three per second."""
    requests = [
        (request_id, START + timedelta(seconds=request_id // 3), 1, type_id, amount)
        for request_id, (type_id, amount) in enumerate(transactions, 1)
    ]
    users = [(1, opening, 1, 1)]
    return {
        "users": users,
        "type_opers": ledgers.SMALL_LEDGER["type_opers"],
        "requests": requests[::-1],
    }


def test_posting_rules_produce_expected_decisions(small):
    insufficient_funds = "not enough funds"
    violation = "constraint violation"
    assert collect_sorted_rows(compute_outcomes(small).select(*posting.DECISION)) == [
        (1, "executed", None, 100, 150),
        (2, "denied", insufficient_funds, 150, 150),
        (3, "executed", None, 150, 0),
        (4, "denied", insufficient_funds, 0, 0),
        (5, "executed", None, 0, 5),
        (6, "executed", None, 5, -15),
        (7, "denied", insufficient_funds, -15, -15),
        (8, "error", "invalid id_type_oper", None, None),
        (9, "error", "invalid id_user", None, None),
        (10, "error", "invalid id_type_oper", None, None),
        (11, "error", "invalid id_user", None, None),
        (12, "error", violation, 50, None),
        (13, "error", violation, 50, None),
        (14, "error", violation, MAX_AMOUNT, None),
        (15, "executed", None, 50, 0),
        (16, "error", violation, None, None),
    ]


def test_only_executed_requests_update_balances_and_journal(small):
    outcomes = compute_outcomes(small)
    balances = [
        row[1]
        for row in collect_sorted_rows(
            posting.compute_closing_balances(small.users, outcomes)
        )
    ]
    assert balances == [-15, 0, None, 0, 10, MAX_AMOUNT, 0]
    assert [
        row[0] for row in collect_sorted_rows(posting.build_journal_entries(outcomes))
    ] == [1, 3, 5, 6, 15]


def test_audit_payloads_have_fixed_keys_and_full_precision(spark):
    ledger = ledgers.ledger(
        spark,
        make_single_account_ledger(
            "0.00", [(1, MAX_AMOUNT), (None, None), (1, "0.01")]
        ),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            posting.build_audit_entries(compute_outcomes(ledger))
        )
    ] == [
        (
            0,
            '{"exec_state":"error","error":"invalid id_type_oper",'
            '"amount_oper":null,"id_type_oper":null}',
        ),
        (
            1,
            f'{{"exec_state":"executed","amount_oper":{MAX_AMOUNT},"id_type_oper":1,'
            f'"balance_before":0.00,"balance_after":{MAX_AMOUNT}}}',
        ),
    ]


@pytest.mark.parametrize(
    ("opening", "debit_share", "extremes"),
    [
        pytest.param("1000000.00", 0.5, 0, id="ample funds"),
        pytest.param("0.00", 0.3, 0, id="growing from nothing"),
        pytest.param("50.00", 0.7, 0, id="always short"),
        pytest.param(MAX_AMOUNT, 0.4, 0.1, id="at the limit"),
        pytest.param(None, 0.5, 0, id="no balance"),
    ],
)
def test_skewed_account_matches_sequential_posting(
    spark, opening, debit_share, extremes
):
    rng = random.Random(1)

    def generate_amount():
        if rng.random() < extremes:
            return rng.choice([MAX_AMOUNT, -MAX_AMOUNT, None])
        return Decimal(rng.randrange(-500, 9000)).scaleb(-2)

    transactions = [
        (2 if rng.random() < debit_share else 1, generate_amount()) for _ in range(1500)
    ]
    tables = make_single_account_ledger(opening, transactions)
    small_slice_conf = {
        SLICE_ROWS_SETTING: "100",
        TASK_ROWS_SETTING: "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, small_slice_conf):
        decisions = collect_sorted_rows(
            compute_outcomes(ledgers.ledger(spark, tables)).select(*posting.DECISION)
        )
    assert decisions == ReferenceLedger(tables).post_all()


def test_adaptive_skew_handling_never_splits_an_account(spark):
    aggressive_skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    tables = ledgers.generate_edge_case_ledger()
    with settings(spark, aggressive_skew_conf):
        decisions = collect_sorted_rows(
            compute_outcomes(ledgers.ledger(spark, tables)).select(*posting.DECISION)
        )
    assert decisions == ReferenceLedger(tables).post_all()


def test_posting_is_independent_of_decimal_scale(small):
    requests = small.requests.withColumn(
        "amount_oper", col("amount_oper").cast("decimal(30,4)")
    )
    users = small.users.withColumn(
        "user_balance", col("user_balance").cast("decimal(30,6)")
    )
    assert collect_sorted_rows(
        posting.post_requests(requests, users, small.types)
    ) == collect_sorted_rows(compute_outcomes(small))


def test_retries_continue_while_negative_debits_increase_balance(spark):
    transactions = [
        (2, "40.00"),
        (2, "-50.00"),
        (2, "-70.00"),
        (2, "999.00"),
        (1, "40.00"),
    ]
    ledger = ledgers.ledger(spark, make_single_account_ledger("-100.00", transactions))
    assert collect_sorted_rows(
        posting.retry_denied(ledger.requests, ledger.users, ledger.types)
    ) == [
        (1, 1, 4, 20),
        (2, 1, 3, 60),
        (3, 1, 2, 10),
        (4, 1, None, None),
    ]


def test_retries_keep_only_their_result_in_scratch_space(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("daybook.sources.scratch._shared_root", lambda _: str(tmp_path))
    ledger = ledgers.ledger(
        spark, make_single_account_ledger("0.00", [(2, "40.00"), (1, "50.00")])
    )
    retried = posting.retry_denied(ledger.requests, ledger.users, ledger.types)
    assert len(list(tmp_path.iterdir())) == 1
    assert collect_sorted_rows(retried) == [(1, 1, 2, 10)]


def test_retries_match_reference_on_edge_cases(spark, as_if_large):
    tables = ledgers.generate_edge_case_ledger()
    ledger = ledgers.ledger(spark, tables)
    retried = collect_sorted_rows(
        posting.retry_denied(ledger.requests, ledger.users, ledger.types)
    )
    assert retried == ReferenceLedger(tables).retry_denied()


def test_retries_match_reference_on_sample_tables(spark, sample_tables):
    ledger = Ledger.from_folder(spark, str(sample_tables / "sf0.01"))
    inputs = {
        "requests": ledger.requests,
        "users": ledger.users,
        "type_opers": ledger.types,
    }
    expected = ReferenceLedger(
        {name: collect_sorted_rows(df) for name, df in inputs.items()}
    ).retry_denied()
    assert collect_sorted_rows(posting.retry_denied(*inputs.values())) == expected


def test_required_funding_is_the_minimum_to_avoid_denials(spark):
    transactions = [(2, "30.00"), (1, "50.00"), (2, "70.00"), (1, "5.00"), (2, "5.00")]
    ledger = ledgers.ledger(spark, make_single_account_ledger("10.00", transactions))
    funding = posting.compute_required_funding(
        ledger.requests, ledger.users, ledger.types
    )
    assert collect_sorted_rows(funding) == [(1, 40, 3, 1)]
    for opening, states in (("50.00", {"executed"}), ("49.99", {"executed", "denied"})):
        assert {
            row[1]
            for row in ReferenceLedger(
                make_single_account_ledger(opening, transactions)
            ).post_all()
        } == states
