"""Tests for resolving the opening balances of a skewed account's slices, run without Spark."""

import random
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.operators import fold
from daybook.operators.relay import AccountReplayState, ReplayResult

cents = st.integers(-20, 60) | st.sampled_from(
    [
        fold.MAX_BALANCE_CENTS,
        -fold.MAX_BALANCE_CENTS,
        fold.MAX_BALANCE_CENTS - 30,
        2**63,
    ]
)
movements = st.lists(
    st.tuples(st.sampled_from([1, -1, -1, 0]), cents), min_size=1, max_size=12
)


def apply_requests_sequentially(balance: int, requests: list[tuple[int, int]]) -> int:
    for direction, amount in requests:
        has_funds = direction != -1 or balance >= amount
        if has_funds and abs(balance + direction * amount) <= fold.MAX_BALANCE_CENTS:
            balance += direction * amount
    return balance


def replay_trials(
    slices: dict[int, list], opening_guess: int
) -> dict[int, ReplayResult]:
    """Replay consecutive slices from a guessed opening balance, simulating a single task."""
    requests = [
        (slice_no, *request)
        for slice_no, slice_requests in slices.items()
        for request in slice_requests
    ]
    slice_numbers, directions, amounts = zip(*requests)
    decimal_amounts = pa.array(
        [Decimal(amount).scaleb(-2) for amount in amounts], pa.decimal128(19, 2)
    )
    columns = {
        "slice_no": slice_numbers,
        "direction": directions,
        "amount_oper": decimal_amounts,
    }
    [packed] = fold.pack_movements(
        [pa.record_batch({"id_user": [1] * len(slice_numbers), **columns})]
    )
    guesses = pa.array(
        [opening_guess] + [None] * (len(packed) - 1), pa.decimal128(38, 0)
    )
    results = pa.Table.from_batches(
        fold.try_openings([packed.append_column("guess", guesses)])
    )
    return {
        row["slice_no"]: ReplayResult(
            *(int(row[name]) for name in ReplayResult._fields)
        )
        for row in results.to_pylist()
    }


def resolve_opening_balances(
    opening: int, slices: list[list], leg_length: int
) -> tuple[list[int], int, int]:
    """Return the opening balances, the number of passes and the number of slices replayed."""
    state = AccountReplayState(opening, list(range(len(slices))), leg_length)
    n_passes = n_replayed = 0
    while state.waiting:
        n_passes += 1
        for task in state.next_legs():
            n_replayed += len(task.slices)
            for slice_no, result in replay_trials(
                {n: slices[n] for n in task.slices}, task.guess
            ).items():
                state.trials[slice_no].append(result)
        state.advance()
    return list(state.openings.values()), n_passes, n_replayed


def generate_random_slices(
    debit_share: float, amount_limit: int, length: int = 40
) -> list[list]:
    rng = random.Random(3)
    return [
        [
            (-1 if rng.random() < debit_share else 1, rng.randrange(amount_limit))
            for _ in range(length)
        ]
        for _ in range(200)
    ]


@settings(database=None, deadline=None)
@given(cents, movements)
def test_replay_result_is_valid_at_range_bounds(opening_guess, requests):
    result = replay_trials({1: requests}, opening_guess)[1]
    for opening in (
        max(result.lowest, -fold.MAX_BALANCE_CENTS),
        opening_guess,
        result.highest,
    ):
        assert (
            apply_requests_sequentially(opening, requests) - opening
            == result.closing - result.opening
        )


@settings(database=None, deadline=None)
@given(cents, st.lists(movements, min_size=1, max_size=10), st.integers(1, 3))
def test_opening_balances_match_sequential_replay(opening, slices, leg_length):
    expected = [opening]
    for requests in slices[:-1]:
        expected.append(apply_requests_sequentially(expected[-1], requests))
    assert resolve_opening_balances(opening, slices, leg_length)[0] == expected


def test_well_funded_account_converges_in_one_pass():
    assert resolve_opening_balances(
        10**12, generate_random_slices(0.5, 10_000), leg_length=2
    )[1:] == (1, 200)


def test_underfunded_account_converges_in_few_passes():
    assert (
        resolve_opening_balances(
            0, generate_random_slices(0.7, 20, length=400), leg_length=2
        )[1]
        <= 4
    )


def test_replay_cost_stays_linear_when_speculation_fails():
    _, n_passes, n_replayed = resolve_opening_balances(
        0, generate_random_slices(0.7, 10**9), leg_length=2
    )
    assert n_passes <= 100
    assert n_replayed <= 6 * 200
