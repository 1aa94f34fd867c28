"""Exact opening balances for the slices of hot accounts, so they can be posted in parallel.

A slice can be posted independently once its opening balance is known, but that depends on every
earlier rejection. The slices are therefore sorted and packed in parallel, once, and then replayed
in *replay tasks*: runs of consecutive slices, small enough for one Spark task. The first task
starts from the actual balance while the others run speculatively from an estimate.

A replay also reports the range of opening balances for which its decisions are valid. If the actual
opening balance is in that range, adding the slice's net change gives its closing balance. An
account with ample funds is resolved in one pass this way. Otherwise the next pass starts from
better estimates. Every pass resolves at least one task, and speculation backs off while it is
unsuccessful, so the total work stays linear.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit

from daybook.operators import fold
from daybook.operators.slices import SLICE, Slices
from daybook.sources.scratch import briefly_staged

# Number of packed requests replayed per task; the default takes a few seconds.
TASK_ROWS_SETTING = "spark.daybook.legRows"
TASK_ROWS = 16_000_000


class ReplayResult(NamedTuple):
    """One slice's replay result in cents, valid for opening balances in ``[lowest, highest]``."""

    opening: int
    closing: int
    lowest: int
    highest: int


class ReplayTask(NamedTuple):
    """Consecutive slices to replay in one task, and their estimated opening balance."""

    slices: list[int]
    guess: int


@dataclass
class AccountReplayState:
    """Replay progress for one account.

    ``balance`` is the opening balance of the first ``waiting`` slice. ``leg_length`` is the task
    size and ``reach`` is the lookahead window, both in slices.
    """

    balance: int
    waiting: list[int]
    leg_length: int
    openings: dict[int, int] = field(default_factory=dict)
    trials: dict[int, list[ReplayResult]] = field(
        default_factory=lambda: defaultdict(list)
    )
    reach: int = field(init=False)

    def __post_init__(self) -> None:
        self.reach = 2 * len(self.waiting)

    def next_legs(self) -> list[ReplayTask]:
        """Return the tasks in the lookahead window that lack results for their best estimate."""
        tasks, estimate = [], self.balance
        for start in range(0, min(self.reach, len(self.waiting)), self.leg_length):
            task = ReplayTask(self.waiting[start : start + self.leg_length], estimate)
            is_covered = True
            for slice_no in task.slices:
                closing = self._closing(slice_no, estimate)
                if closing is None:
                    # Once funds run out, the closing balance barely depends on the opening balance.
                    results = self.trials[slice_no]
                    closing = results[-1].closing if results else estimate
                    is_covered = False
                estimate = closing
            if not is_covered:
                tasks.append(task)
        return tasks

    def advance(self) -> None:
        """Resolve waiting slices in order while a result covers their actual opening balance."""
        n_resolved = 0
        for slice_no in self.waiting:
            closing = self._closing(slice_no, self.balance)
            if closing is None:
                break
            self.openings[slice_no], self.balance = self.balance, closing
            n_resolved += 1
        del self.waiting[:n_resolved]
        self.reach = max(2 * n_resolved, self.reach // 2)

    def _closing(self, slice_no: int, opening: int) -> int | None:
        for result in self.trials[slice_no]:
            if result.lowest <= opening <= result.highest:
                return opening + result.closing - result.opening
        return None


def compute_slice_opening_balances(
    requests: DataFrame, balances: DataFrame, slices: Slices
) -> DataFrame:
    """Compute ``opening_balance`` for every slice, keyed by ``slices.partition``.

    ``requests`` must be the output of ``slices.assign``; ``balances`` has each account's
    ``opening_balance``. Only rows per hot account or per slice are collected to the driver.
    """
    if slices.cuts is None:
        return balances
    unsliced_balances = balances.withColumn(SLICE, lit(0))
    hot_balances = (
        balances.dropna().join(broadcast(slices.cuts), "id_user", "left_semi").collect()
    )
    if not hot_balances:
        return unsliced_balances

    with briefly_staged(_pack_requests(requests, slices), "movements") as packed:
        states = _init_replay_states(packed, dict(hot_balances), slices.slice_rows)
        while any(state.waiting for state in states.values()):
            _run_replay_pass(packed, states)

    slice_balances = [
        {
            "id_user": id_user,
            SLICE: slice_no,
            "opening_balance": Decimal(cents).scaleb(-2),
        }
        for id_user, state in states.items()
        for slice_no, cents in state.openings.items()
    ]
    column_types = {
        "id_user": pa.int64(),
        SLICE: pa.int32(),
        "opening_balance": pa.decimal128(19, 2),
    }
    table = pa.Table.from_pylist(slice_balances, pa.schema(column_types))
    return unsliced_balances.unionByName(requests.sparkSession.createDataFrame(table))


def _pack_requests(requests: DataFrame, slices: Slices) -> DataFrame:
    sorted_requests = (
        slices.only_busy(requests.filter("id_user IS NOT NULL"))
        .repartition(*slices.partition)
        .sortWithinPartitions(*slices.partition, *slices.order)
        .select(*slices.partition, "amount_oper", "direction")
    )
    return sorted_requests.mapInArrow(fold.pack_movements, fold.PACKED_SCHEMA)


def _init_replay_states(
    packed: DataFrame, balances: dict[int, Decimal], slice_rows: int
) -> dict[int, AccountReplayState]:
    """Create the replay state for each hot account that has a balance and requests."""
    task_rows = int(packed.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    slices_per_task = max(task_rows // slice_rows, 1)
    return {
        id_user: AccountReplayState(
            int(balances[id_user] * 100), sorted(slice_numbers), slices_per_task
        )
        for id_user, slice_numbers in packed.groupBy("id_user")
        .agg(collect_set(SLICE))
        .collect()
        if id_user in balances
    }


def _run_replay_pass(packed: DataFrame, states: dict[int, AccountReplayState]) -> None:
    """Run the next replay tasks of all hot accounts in one Spark job and advance their states."""
    tasks = [
        (id_user, task)
        for id_user, state in states.items()
        for task in state.next_legs()
    ]
    plan_rows = [
        {
            "leg_no": task_no,
            "id_user": id_user,
            SLICE: slice_number,
            "guess": None if index else task.guess,
        }
        for task_no, (id_user, task) in enumerate(tasks)
        for index, slice_number in enumerate(task.slices)
    ]
    column_types = {
        "leg_no": "int32",
        "id_user": "int64",
        SLICE: "int32",
        "guess": pa.decimal128(38, 0),
    }
    plan = packed.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, pa.schema(column_types))
    )
    slice_numbers = [row[SLICE] for row in plan_rows]
    results = (
        packed.filter(col(SLICE).between(min(slice_numbers), max(slice_numbers)))
        .join(broadcast(plan), ["id_user", SLICE])
        .repartitionById(len(tasks), "leg_no")
        .sortWithinPartitions("leg_no", SLICE, "part_no")
        .mapInArrow(fold.try_openings, fold.REPLAY_RESULT_SCHEMA)
    )
    for id_user, slice_no, *cents in results.collect():
        states[id_user].trials[slice_no].append(ReplayResult(*map(int, cents)))
    for state in states.values():
        state.advance()
