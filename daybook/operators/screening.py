"""Screening checks that flag journal operations for review, since posting accepts any amount."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from daybook.functions.days import ONE_MICROSECOND, seconds_between
from daybook.functions.money import DEBIT, TOTAL
from daybook.operators.balances import JOURNAL_ORDER
from daybook.operators.joins import Lookup, prefilter_by_keys
from daybook.operators.slices import (
    SLICE,
    Slices,
    preceding_max,
    running_max,
    running_min,
    running,
    sum_over_key,
    running_sum,
)
from daybook.sources.scratch import materialize

# Limits the rows that a single task sums per currency during audit sampling.
MAX_SAMPLE_BLOCKS = 1_000_000


def find_duplicate_postings(
    operations: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find likely double submits: repeats of the same user, type and amount within ``max_gap``."""
    lagged_df = running(
        operations,
        keys=["id_user", "id_type_oper", "amount_oper"],
        order=JOURNAL_ORDER,
        previous=preceding_max(struct(*JOURNAL_ORDER)),
    )
    return lagged_df.filter(col("dt") <= col("previous.dt") + lit(max_gap)).select(
        "id_operation",
        col("previous.id_operation").alias("previous_operation"),
        "id_user",
        "amount_oper",
        seconds_between("previous.dt", "dt").alias("gap_seconds"),
    )


def match_reversals(operations: DataFrame) -> DataFrame:
    """Match each operation with a negative amount to the original that it presumably reverses.

    The original is the latest earlier unmatched operation with the same user, type and absolute
    amount. Unmatched reversals should be reviewed; ``already_reversed`` means that originals exist
    but all were matched to other reversals.

    Unmatched originals form a stack whose height is a running count floored at zero. A reversal
    matches the last original pushed at the current stack height.
    """
    keys = ["id_user", "id_type_oper", "size"]
    nonzero_df = operations.filter("amount_oper != 0").withColumn(
        "size", F.abs("amount_oper")
    )
    reversal_keys = materialize(
        nonzero_df.filter("amount_oper < 0").select(keys).distinct(), "reversed"
    )
    candidates = materialize(
        prefilter_by_keys(nonzero_df, reversal_keys, keys), "reversible"
    )
    is_original = col("amount_oper") > 0
    stack_delta = when(is_original, 1).otherwise(-1)
    slices = Slices.sample(candidates, keys, JOURNAL_ORDER)
    running_counts = slices.running(
        candidates,
        count=running_sum(stack_delta),
        any_original=running_max(is_original),
    )
    # Each earlier reversal on an empty stack has lowered the count's running minimum by one.
    counts_with_floor = slices.running(
        running_counts, floor=running_min(col("count") - stack_delta)
    )
    stack_height = col("count") - col("floor") + when(is_original, 0).otherwise(1)
    matches = running(
        counts_with_floor.withColumn("height", stack_height).drop(SLICE),
        keys=[*keys, "height"],
        order=JOURNAL_ORDER,
        derived_from=slices.n_rows,
        original=preceding_max(when(is_original, struct(*JOURNAL_ORDER))),
    )
    return matches.filter(~is_original).select(
        "id_operation",
        "id_user",
        "amount_oper",
        col("original.id_operation").alias("original_operation"),
        seconds_between("original.dt", "dt").alias("delay_seconds"),
        expr("original IS NULL AND any_original AS already_reversed"),
    )


def compute_debit_velocity(
    operations: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each debit, count and sum its account's debits over the trailing ``lookback`` window.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-volume account.
    Instead, each debit emits three events: one adds it to a running sum, one subtracts it after
    ``lookback``, and one reads the sum once all changes at the debit's timestamp are applied.
    """
    event_time = "unix_micros(dt)"
    expiry_time = f"unix_micros(dt) + {lookback // ONE_MICROSECOND}"
    events = operations.filter(col("direction") == DEBIT).selectExpr(
        "id_operation",
        "id_user",
        f"""stack(
            3,
            {event_time}, false, 1, amount_oper,
            {expiry_time}, false, -1, -amount_oper,
            {event_time}, true, NULL, NULL
        ) AS (at, is_reading, n_debits, amount)""",
    )
    running_totals = running(
        events,
        keys=["id_user"],
        order=["at", "is_reading", "id_operation"],
        n_in_span=running_sum("n_debits"),
        amount_in_span=running_sum("amount"),
    )
    return running_totals.filter("is_reading").select(
        "id_operation",
        "id_user",
        col("n_in_span").alias("n_debits"),
        col("amount_in_span").cast(TOTAL).alias("amount_debited"),
    )


def find_amount_outliers(
    operations: DataFrame, factor: int = 50, min_history: int = 10
) -> DataFrame:
    """Find operations above ``factor`` times the exact lower median of their account's amounts.

    Only positive amounts are considered, and only accounts with at least ``min_history`` of them.
    """
    positive_df = operations.filter("amount_oper > 0")
    ranked_df = running(
        materialize(positive_df.groupBy("id_user", "amount_oper").count(), "amounts"),
        keys=["id_user"],
        order=["amount_oper"],
        place=running_sum("count"),
        n=sum_over_key("count"),
    )
    upper_half = ranked_df.filter(col("n") >= min_history).filter(
        "place >= (n + 1) div 2"
    )
    medians = upper_half.groupBy("id_user").agg(
        F.min("amount_oper").alias("median_amount")
    )
    return (
        Lookup(materialize(medians, "medians"), ["id_user"], positive_df)
        .join(positive_df)
        .filter(col("amount_oper") > col("median_amount") * factor)
        .selectExpr(
            "id_operation",
            "id_user",
            "amount_oper",
            "median_amount",
            "double(amount_oper) / double(median_amount) AS times_median",
        )
    )


def select_audit_sample(
    operations: DataFrame, users: DataFrame, n_points: int = 100
) -> DataFrame:
    """Select a monetary unit sample per currency, using evenly spaced sampling points.

    Positive amounts are accumulated in id order, and their total is split into ``n_points`` equal
    intervals with a sampling point at each midpoint. The sample is deterministic and always
    includes any operation at least as large as the sampling interval.

    To avoid a full sort, the journal is aggregated in blocks of ids, and per-operation running sums
    are computed only for blocks that contain a sampling point.
    """
    id_stats = operations.selectExpr(
        "count(*)", "min(id_operation)", "max(id_operation)"
    ).first()
    n_rows, min_id, max_id = (value or 0 for value in id_stats)
    n_blocks = min(math.isqrt(n_rows * n_points) // 4 + 1, MAX_SAMPLE_BLOCKS)
    block_id = expr(f"id_operation div {(max_id - min_id) // n_blocks + 1}")
    positive_df = operations.filter("amount_oper > 0").withColumn("block", block_id)
    account_lookup = Lookup(
        users.select("id_user", "id_currency"), ["id_user"], operations
    )

    currency_window = Window.partitionBy("id_currency")
    blocks = (
        account_lookup.join(positive_df)
        .groupBy("id_currency", "block")
        .agg(F.sum("amount_oper").alias("amount"))
        .withColumn("through", F.sum("amount").over(currency_window.orderBy("block")))
        .withColumn("total", F.sum("amount").over(currency_window))
        .filter(_count_sampling_points("amount", "through", n_points) > 0)
        .selectExpr("id_currency", "block", "through - amount AS earlier", "total")
    )
    blocks = materialize(blocks, "sample-blocks")
    candidates = account_lookup.join(positive_df.join(blocks, "block", "left_semi"))
    running_totals = running(
        candidates.join(blocks, ["id_currency", "block"]),
        keys=["id_currency", "block"],
        order=["id_operation"],
        derived_from=n_rows,
        in_block=running_sum("amount_oper"),
    )
    return (
        running_totals.withColumn(
            "running_amount", expr(f"CAST(earlier + in_block AS {TOTAL})")
        )
        .withColumn(
            "n_hits", _count_sampling_points("amount_oper", "running_amount", n_points)
        )
        .filter("n_hits > 0")
        .select(
            "id_operation", "id_currency", "amount_oper", "running_amount", "n_hits"
        )
    )


def _count_sampling_points(
    amount_col: str, cumulative_col: str, n_points: int
) -> Column:
    """Count the sampling points of ``total`` in ``(cumulative_col - amount_col, cumulative_col]``."""

    def count_points_up_to(position: str) -> str:
        return f"({2 * n_points} * ({position}) + total) div (2 * total)"

    return expr(
        f"int({count_points_up_to(cumulative_col)} - {count_points_up_to(f'{cumulative_col} - {amount_col}')})"
    )
