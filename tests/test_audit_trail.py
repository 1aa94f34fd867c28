"""Tests for audit payload parsing, posting order recovery and balance reconciliation."""

from decimal import Decimal

from daybook.operators import audit_log, chains, reconciliation
from daybook.sources import schemas
from tests import ledgers
from tests.ledgers import MAX_AMOUNT
from tests.support import collect_sorted_rows

EVENT_TIME = "2024-01-01 10:00:00"


def create_audit_log_df(spark, *balances: tuple[int, int]):
    """Create a log entry for user 1 per (before, after) balance pair, all at the same timestamp."""
    rows = [
        (
            EVENT_TIME,
            1,
            1,
            ledgers.make_audit_payload(
                "executed", balance_before=before, balance_after=after
            ),
        )
        for before, after in balances
    ]
    return ledgers.create_df(spark, schemas.USER_LOG, rows)


def test_parses_top_level_fields_strictly_and_independently(spark):
    # Synthetic payloads, several of them deliberately malformed.
    cases = {
        None: ("none", None, None, None),
        '[{"exec_state": "a"}]': ("other", None, None, None),
        "{'exec_state': 'a'}": ("other", None, None, None),
        '{"exec_state": "a", "amo': ("other", None, None, None),
        '{"Exec_State": "a", "x": {"exec_state": "a"}, "amount_oper": 1}': (
            "other",
            None,
            None,
            1,
        ),
        f'{{"amount_oper":{MAX_AMOUNT},"exec_state":" \\u00e9"}}': (
            "posting",
            " é",
            None,
            MAX_AMOUNT,
        ),
        '{"amount_oper": 1e17, "exec_state": "a", "id_type_oper": 2.0}': (
            "posting",
            "a",
            2,
            None,
        ),
        '{"amount_oper": [1], "id_type_oper": 2.5, "exec_state": ""}': (
            "posting",
            "",
            None,
            None,
        ),
        f'{{"id_type_oper": {2**63}, "amount_oper": 15e-1}}': (
            "other",
            None,
            None,
            Decimal("1.5"),
        ),
        '{"amount_oper":"12,50","id_type_oper" : "1,2"}': ("other", None, None, None),
        '{"exec_state": "a", "amount_oper": "12.50"}': ("posting", "a", None, None),
        '{"\\u0061mount\\u005Foper": "7", "id_type_oper": 3}': ("other", None, 3, None),
        '{"x": {"amount_oper": "1"}, "amount_oper": 2}': ("other", None, None, 2),
        '{"exec_state": "\\"amount_oper\\": \\""}': (
            "posting",
            '"amount_oper": "',
            None,
            None,
        ),
        '{"exec_state": "a"} junk': ("other", None, None, None),
        '{"exec_state": "a"}}': ("other", None, None, None),
        '{"exec_state": "a"} {}': ("other", None, None, None),
        '{"exec_state": "a"}, "x": {}': ("other", None, None, None),
        ' {"exec_state": "a"}\n': ("posting", "a", None, None),
    }
    rows = [(EVENT_TIME, user_id, 1, payload) for user_id, payload in enumerate(cases)]
    parsed_df = audit_log.parse_log(ledgers.create_df(spark, schemas.USER_LOG, rows))
    result_df = parsed_df.select(
        "iduser", "payload_kind", "exec_state", "id_type_oper", "amount_oper"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_recovers_posting_order_for_long_chains_but_not_cycles(spark):
    chain = [(step, step + 1) for step in range(70)]
    cycle = [(100, 101), (101, 102), (102, 100)]
    fork = [(200, 201), (201, 202), (201, 203)]
    no_change = [(300, 300)]
    order_df = chains.recover_posting_order(
        create_audit_log_df(spark, *chain, *chain, *cycle, *fork, *no_change)
    )
    assert [row[4:] for row in collect_sorted_rows(order_df)] == [
        *((step + 1, 0) for step in range(70)),
        *[(None, None)] * 3,
        (1, 200),
        (1, 201),
        (1, 201),
        (1, 300),
    ]


def test_duplicates_of_single_entry_do_not_form_group(spark):
    assert (
        collect_sorted_rows(
            chains.recover_posting_order(create_audit_log_df(spark, (1, 2), (1, 2)))
        )
        == []
    )


def test_uses_closest_logged_balance_and_prefers_positive_difference_on_tie(
    spark, small
):
    log_df = create_audit_log_df(spark, (0, 103), (0, 97), (0, 500))
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            reconciliation.compute_balance_differences(small.users, log_df)
        )
    ]
    assert actual[:3] == [(3, "differs"), (None, "no_history"), (None, "no_balance")]
