"""Balance continuity checks and posting order recovery for the audit log.

The log has no sequence number and its timestamps have one-second precision. A user's executed
entries with the same timestamp therefore form a *group* whose internal order is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from daybook.functions.payloads import EXECUTED, parse_complete_entries
from daybook.operators.joins import Lookup
from daybook.operators.slices import preceding_max, running
from daybook.sources.scratch import ScratchDir, materialize

_GROUP_KEY = ["iduser", "dt"]
_ENTRY_COLUMNS = [*_GROUP_KEY, "balance_before", "balance_after"]


def find_balance_chain_breaks(log: DataFrame) -> DataFrame:
    """Find groups where no opening balance matches a closing balance of the user's previous group.

    Entries are never compared pairwise. Each opening balance is matched to the last time the user
    had that closing balance; the chain is intact if any match has the previous group's timestamp.
    """
    n_rows = log.count()
    balance_counts = (
        _unpivot_balances(_get_executed_entries(log))
        .groupBy(*_GROUP_KEY, "balance", "closes")
        .count()
    )
    opening_balances = running(
        balance_counts,
        keys=["iduser", "balance"],
        order=["dt", "closes"],
        derived_from=n_rows,
        closed_at=preceding_max(when(col("closes"), col("dt"))),
    ).filter("NOT closes")
    groups = opening_balances.groupBy(*_GROUP_KEY).agg(
        F.max("closed_at").alias("closed_at"), F.sum("count").alias("n_entries")
    )
    return (
        running(
            groups,
            ["iduser"],
            ["dt"],
            derived_from=n_rows,
            previous_dt=preceding_max("dt"),
        )
        .filter("closed_at IS DISTINCT FROM previous_dt")
        .select(*_GROUP_KEY, "previous_dt", "n_entries")
    )


def recover_posting_order(log: DataFrame) -> DataFrame:
    """Assign sequence numbers within each group of two or more entries by chaining their balances.

    Two entries are linked by a value that occurs in their group exactly once as a closing and once
    as an opening balance. Entries in a cycle get a null number. Chains are traversed by pointer
    doubling, so a chain of length n takes log2(n) passes and is never collected into one task.
    """
    with ScratchDir(log.sparkSession, "chains") as scratch:
        # Only parse rows that share a user and timestamp with another row.
        entries = scratch.keep(
            _get_executed_entries(_filter_tied_timestamps(log, scratch)).distinct()
        )
        return materialize(_number_entries(entries, scratch), "posting-order")


def _number_entries(entries: DataFrame, scratch: ScratchDir) -> DataFrame:
    # ``points_at`` holds the closing balance of the entry ``step_no`` steps earlier. Once it passes
    # the head of the chain it becomes null, and ``step_no`` is the final sequence number.
    pointers = scratch.keep(_init_pointers(entries, scratch))
    is_unresolved = isnotnull("points_at")
    resolved = pointers.filter(~is_unresolved)
    n_unresolved = pointers.filter(is_unresolved).count()
    while n_unresolved:
        # Only unresolved entries are rewritten on each pass, and long chains are rare.
        updated = scratch.keep(_jump_pointers(pointers))
        pointers = resolved.union(updated)
        resolved = resolved.union(updated.filter(~is_unresolved))
        n_unresolved, prev_n_unresolved = (
            updated.filter(is_unresolved).count(),
            n_unresolved,
        )
        if n_unresolved == prev_n_unresolved:
            break
    resolved_cols = [
        when(~is_unresolved, col(name)).alias(name)
        for name in ("step_no", "chain_opening")
    ]
    return pointers.select(*_ENTRY_COLUMNS, *resolved_cols)


def _get_executed_entries(log: DataFrame) -> DataFrame:
    return parse_complete_entries(log, EXECUTED, "balance_before", "balance_after")


def _unpivot_balances(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into opening and closing balance rows, distinguished by ``closes``."""
    stack_expr = (
        "stack(2, balance_before, false, balance_after, true) AS (balance, closes)"
    )
    return entries.selectExpr(*_GROUP_KEY, stack_expr)


def _filter_tied_timestamps(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    tied_keys = scratch.keep(df.groupBy(*_GROUP_KEY).count().filter("count > 1"))
    return Lookup(tied_keys, _GROUP_KEY, df).join(df, "left_semi")


def _init_pointers(entries: DataFrame, scratch: ScratchDir) -> DataFrame:
    links = (
        _unpivot_balances(entries)
        .groupBy(*_GROUP_KEY, col("balance").alias("balance_before"))
        .agg(expr("count_if(closes) = 1 AND count(*) = 2").alias("is_link"))
    )
    has_predecessor = col("is_link") & (col("balance_before") != col("balance_after"))
    return (
        _filter_tied_timestamps(entries, scratch)
        .join(links, [*_GROUP_KEY, "balance_before"])
        .select(
            *_ENTRY_COLUMNS,
            when(has_predecessor, col("balance_before")).alias("points_at"),
            lit(1).alias("step_no"),
            col("balance_before").alias("chain_opening"),
        )
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, returning each unresolved entry with its target's pointer."""
    targets = pointers.select(
        *_GROUP_KEY,
        col("balance_after").alias("points_at"),
        struct("points_at", "step_no", "chain_opening").alias("target"),
    )
    return pointers.join(targets, [*_GROUP_KEY, "points_at"]).select(
        *_ENTRY_COLUMNS,
        "target.points_at",
        (col("step_no") + col("target.step_no")).alias("step_no"),
        "target.chain_opening",
    )
