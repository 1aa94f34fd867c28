"""Sequential balance computation, the only posting step that SQL cannot express.

Whether a debit executes depends on every earlier rejection, so the balance is not a running sum.
These functions run inside ``mapInArrow`` on sorted partitions and hold one Arrow batch at a time.
Amounts are held in cents as Python integers, because the maximum balance overflows int64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The largest value of decimal(19,2), in cents.
MAX_BALANCE_CENTS = 10**19 - 1

PACKED_SCHEMA = (
    "id_user long, slice_no int, part_no long, amounts binary, directions binary"
)
REPLAY_RESULT_SCHEMA = (
    "id_user long, slice_no int, "
    "opening decimal(38,0), closing decimal(38,0), lowest decimal(38,0), highest decimal(38,0)"
)


def add_balances_met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``balance_before`` to sorted requests, starting each slice at its ``opening_balance``."""
    current_key, balance = None, 0
    for batch in filter(len, batches):
        starts = _find_slice_starts(batch)
        if _get_slice_key(batch, 0) == current_key:
            starts = starts[1:]
        openings = np.full(len(batch), None)
        openings[starts] = _words_to_cents(
            _decimals_to_words(batch["opening_balance"])[starts]
        )
        deltas, floors = _decode_movements(
            _decimals_to_words(batch["amount_oper"]), _get_directions(batch)
        )
        balances_before, balance = _fold(balance, deltas, floors, openings)
        current_key = _get_slice_key(batch, len(batch) - 1)
        balance_column = pc.if_else(
            batch["opening_balance"].is_valid(),
            _cents_to_decimals(balances_before),
            None,
        )
        yield batch.drop_columns(["slice_no", "opening_balance"]).append_column(
            "balance_before", balance_column
        )


def pack_movements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted requests into a few binary rows per slice, so replays need not re-sort them."""
    for part_no, batch in enumerate(filter(len, batches)):
        starts = _find_slice_starts(batch)
        amounts = np.split(_decimals_to_words(batch["amount_oper"]), starts[1:])
        directions = np.split(_get_directions(batch), starts[1:])
        yield pa.record_batch(
            {
                "id_user": batch["id_user"].take(starts),
                "slice_no": batch["slice_no"].take(starts),
                "part_no": [part_no] * len(starts),
                "amounts": [part.tobytes() for part in amounts],
                "directions": [part.tobytes() for part in directions],
            }
        )


def try_openings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay each packed slice from its ``guess``, or from the previous closing balance if null.

    Yields one row per slice, in cents: its opening and closing balance, and the lowest and highest
    opening balance for which every request would have the same outcome.
    """
    parts = (part for batch in batches for part in batch.to_pylist())
    slices = groupby(parts, itemgetter("id_user", "slice_no", "guess"))
    balance = 0
    for (id_user, slice_no, estimate), slice_parts in slices:
        opening = balance = balance if estimate is None else int(estimate)
        lower_margin = upper_margin = 2 * MAX_BALANCE_CENTS
        for part in slice_parts:
            amounts = np.frombuffer(part["amounts"], np.int64).reshape(-1, 2)
            deltas, floors = _decode_movements(
                amounts, np.frombuffer(part["directions"], np.int8)
            )
            balance, lower_margin, upper_margin = _fold_with_margins(
                balance, deltas, floors, lower_margin, upper_margin
            )
        cents = {
            "opening": opening,
            "closing": balance,
            "lowest": opening - lower_margin,
            "highest": opening + upper_margin,
        }
        yield pa.record_batch(
            {
                "id_user": pa.array([id_user], pa.int64()),
                "slice_no": pa.array([slice_no], "int32"),
            }
            | {
                name: pa.array([value], pa.decimal128(38, 0))
                for name, value in cents.items()
            }
        )


def _fold(
    balance: int, deltas: list[int], floors: list[int], openings: Iterable[int | None]
) -> tuple[list[int], int]:
    """Return the balance before each request and the balance after the last one."""
    balances_before = []
    for delta, floor, opening in zip(deltas, floors, openings):
        if opening is not None:
            balance = opening
        balances_before.append(balance)
        if floor <= balance + delta <= MAX_BALANCE_CENTS:
            balance += delta
    return balances_before, balance


def _fold_with_margins(
    balance: int,
    deltas: list[int],
    floors: list[int],
    lower_margin: int,
    upper_margin: int,
) -> tuple[int, int, int]:
    """Return the closing balance and the updated lower and upper margins.

    The margins are how far the opening balance could fall or rise without changing any outcome.
    """
    peak_balance = balance
    for delta, floor in zip(deltas, floors):
        new_balance = balance + delta
        if new_balance < floor:
            upper_margin = min(upper_margin, floor - new_balance - 1)
        elif new_balance > MAX_BALANCE_CENTS:
            lower_margin = min(lower_margin, new_balance - MAX_BALANCE_CENTS - 1)
        else:
            balance = new_balance
            if new_balance > peak_balance:
                peak_balance = new_balance
            if new_balance - floor < lower_margin:
                lower_margin = new_balance - floor
    return balance, lower_margin, min(upper_margin, MAX_BALANCE_CENTS - peak_balance)


def _decode_movements(
    amounts: np.ndarray, directions: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return each request's balance delta and floor, the minimum balance allowed after it."""
    deltas = _words_to_cents(amounts) * directions.astype(object)
    floors = np.array([-MAX_BALANCE_CENTS, 0], dtype=object)[
        (directions == -1).astype(np.intp)
    ]
    return deltas.tolist(), floors.tolist()


def _get_directions(batch: pa.RecordBatch) -> np.ndarray:
    """Return 1 or -1 for each request that can change a balance, and 0 otherwise."""
    directions = batch["direction"].fill_null(0).to_numpy()
    has_amount = batch["amount_oper"].is_valid().to_numpy(zero_copy_only=False)
    return np.where((np.abs(directions) == 1) & has_amount, directions, 0).astype(
        np.int8
    )


def _find_slice_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row indices at which the account or the slice changes, starting with 0."""
    users = batch["id_user"]
    slices = batch["slice_no"]
    same_key = pc.and_(
        pc.equal(users[1:], users[:-1]), pc.equal(slices[1:], slices[:-1])
    )
    continues_slice = same_key.fill_null(False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, ~continues_slice])


def _get_slice_key(batch: pa.RecordBatch, row_index: int) -> tuple[int | None, int]:
    return batch["id_user"][row_index].as_py(), batch["slice_no"][row_index].as_py()


def _decimals_to_words(decimals: pa.Array) -> np.ndarray:
    """Convert a decimal column to pairs of low and high 64-bit words, with 0 for null."""
    filled = decimals.fill_null(0)
    words = np.frombuffer(
        filled.buffers()[1], np.int64, 2 * (filled.offset + len(filled))
    )
    return words.reshape(-1, 2)[filled.offset :]


def _words_to_cents(words: np.ndarray) -> np.ndarray:
    low, high = words.T
    cents = low.astype(object)
    overflow = high - (low >> 63)
    has_overflow = overflow != 0
    cents[has_overflow] += overflow[has_overflow].astype(object) << 64
    return cents


def _cents_to_decimals(cents: list[int]) -> pa.Array:
    data = b"".join([value.to_bytes(16, "little", signed=True) for value in cents])
    return pa.Array.from_buffers(
        pa.decimal128(19, 2), len(cents), [None, pa.py_buffer(data)]
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
