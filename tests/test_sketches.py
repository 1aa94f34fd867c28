"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from daybook import Ledger
from daybook.functions.days import utc
from daybook.queries import estimates
from tests import ledgers
from tests.ledgers import MAX_AMOUNT
from tests.support import collect_sorted_rows


def make_high_cardinality_ledger() -> dict[str, list]:
    """Build ledger tables with more distinct users and amounts than the sketches can retain.

    Some amounts are too large for a double to represent to the cent.
    """
    rng, start = random.Random(5), utc("2026-03-15")

    def generate_user_id() -> int:
        skewed_id = int(rng.paretovariate(0.6))
        return skewed_id if rng.random() < 0.4 else rng.randrange(40_000)

    def generate_amount(type_id: int) -> Decimal:
        amount = Decimal(rng.randrange(10**6)).scaleb(-2)
        return (
            amount
            if type_id == 1 or rng.random() < 0.3
            else (MAX_AMOUNT - amount) * (-1) ** type_id
        )

    operations = [
        (
            op_id,
            start + timedelta(seconds=5 * op_id),
            generate_user_id(),
            type_id,
            1,
            generate_amount(type_id),
        )
        for op_id, type_id in enumerate(rng.choices([1, 2, 3], [98, 1, 1], k=80_000))
    ]
    return {
        "user_operations": operations,
        "log_users": [
            (timestamp, user_id, type_id, None)
            for _, timestamp, user_id, type_id, *_ in operations
        ],
        "users": [
            (user_id, None, 1, 1 + (user_id % 50 == 0)) for user_id in range(40_000)
        ],
        "report_periods": ledgers.generate_edge_case_ledger()["report_periods"],
    }


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded"])
def folder(request, sample_tables, awkward_folder, tmp_path_factory) -> str:
    if request.param == "crowded":
        return ledgers.write_ledger_tables(
            tmp_path_factory.mktemp("crowded"), make_high_cardinality_ledger()
        )
    return (
        awkward_folder if request.param == "awkward" else str(sample_tables / "sf0.01")
    )


def test_approx_period_users_within_error_bounds(spark, folder):
    ledger = Ledger.from_folder(spark, folder)
    joined = ledger.operations.join(ledger.users, "id_user")
    activity_rows = collect_sorted_rows(
        joined.selectExpr("date(dt)", "id_country", "id_user")
    )
    expected = defaultdict(list)
    for period, start, end in collect_sorted_rows(
        ledger.report_periods.filter("p_from <= p_to")
    ):
        for day, country, user_id in activity_rows:
            if start.date() <= day <= end.date():
                expected[period, country].append(user_id)

    estimated = collect_sorted_rows(estimates.approx_period_users(spark, folder))
    assert [row[:2] for row in estimated] == sorted(expected)
    for period, country, n_operations, n_users in estimated:
        exact_count = len(set(expected[period, country]))
        assert n_operations == len(expected[period, country])
        assert n_users >= 1 and abs(n_users - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_amount_quantiles_within_error_bounds(spark, folder):
    ledger = Ledger.from_folder(spark, folder)
    joined = ledger.operations.join(ledger.users, "id_user")
    groups = defaultdict(list)
    for currency, type_id, amount in collect_sorted_rows(
        joined.select("id_currency", "id_type_oper", "amount_oper")
    ):
        groups[currency, type_id].append(amount)

    estimated = collect_sorted_rows(estimates.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in estimated] == list(groups)
    for currency, type_id, n, min_amount, *percentiles, max_amount in estimated:
        amounts = groups[currency, type_id]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_approx_heavy_users_within_error_bounds(spark, folder):
    entries = collect_sorted_rows(
        Ledger.from_folder(spark, folder).log.select("idaction", "iduser")
    )
    user_counts = Counter(entries)
    action_counts = Counter(action for action, _ in entries)

    estimated = collect_sorted_rows(estimates.approx_heavy_users(spark, folder))
    heavy_hitters = {
        key for key, n in user_counts.items() if n > 0.001 * action_counts[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimated}
    for action, user_id, n_entries, n_total in estimated:
        assert n_total == action_counts[action]
        assert (
            abs(n_entries - user_counts[action, user_id])
            <= 0.0005 * n_total
            <= user_counts[action, user_id]
        )
