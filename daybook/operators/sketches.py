"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    to_date,
    unix_micros,
    when,
)

from daybook.functions.days import DAY_COL, start_of_next_day
from daybook.functions.money import AMOUNT_TYPE
from daybook.operators.joins import Lookup
from daybook.operators.ranges import SPAN, join_range_totals
from daybook.operators.slices import running, sum_over_key, running_sum
from daybook.operators.summaries import aggregate_by_account
from daybook.sources.scratch import materialize

# 2^14 registers take 8 KiB and give a standard error of 0.8%.
DISTINCT_PRECISION = 14

PERCENTILES = (50, 90, 99)
# The rank error of an estimated percentile is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 2_000
# Spark's percentile sketch stores doubles, which preserve cent precision only below this amount.
MAX_SKETCHED_AMOUNT = 10**13

# A heavy hitter is a user with more than 1 / HEAVY_HITTER_DENOMINATOR of an action's entries.
HEAVY_HITTER_DENOMINATOR = 1_000
# With this many counters, a count is overestimated by at most 0.022% of the action's entries.
HEAVY_HITTER_COUNTERS = 10_000

_AMOUNT_GROUP = ["id_currency", "id_type_oper"]


def build_daily_user_sketches(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Count operations and build a HyperLogLog sketch of their users per day and country."""
    return (
        aggregate_by_account(operations, users, [DAY_COL])
        .groupBy(DAY_COL, "id_country")
        .agg(
            F.sum("n_operations").alias("n_operations"),
            hll_sketch_agg("id_user", DISTINCT_PRECISION).alias("users_sketch"),
        )
    )


def estimate_period_users(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Count operations and estimate distinct users per period and country.

    Periods are expanded to whole days. Those covering the same days share one estimate, which keeps
    their results consistent.
    """
    ranges = periods.filter("p_from <= p_to").select(
        "period_id",
        unix_micros(date_trunc("day", "p_from")).alias("lo"),
        unix_micros(start_of_next_day(to_date("p_to"))).alias("hi"),
    )
    daily_sketches = sketches.withColumn(
        "cell", unix_micros(col(DAY_COL).cast("timestamp"))
    )
    n_operations = F.sum("n_operations")
    n_users = least(hll_sketch_estimate(hll_union_agg("users_sketch")), n_operations)

    def merge_sketches(spans: DataFrame) -> DataFrame:
        merged_sketch = hll_union_agg("users_sketch").alias("users_sketch")
        return spans.groupBy(SPAN, "id_country").agg(
            n_operations.alias("n_operations"), merged_sketch
        )

    return (
        join_range_totals(
            daily_sketches, ranges.select("lo", "hi").distinct(), merge_sketches
        )
        .groupBy("lo", "hi", "id_country")
        .agg(n_operations.alias("n_operations"), n_users.alias("n_users"))
        .join(ranges, ["lo", "hi"])
        .select("period_id", "id_country", "n_operations", "n_users")
    )


def estimate_amount_percentiles(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate amount percentiles per currency and type, with the exact count, min and max.

    Every percentile is an amount that occurs in its group. Amounts too large for the sketch are
    rare; if there are any, they are ranked exactly.
    """
    account_lookup = Lookup(
        users.select("id_user", "id_currency"), ["id_user"], operations
    )
    enriched_df = account_lookup.join(operations)
    limit = MAX_SKETCHED_AMOUNT
    is_extreme = expr(f"amount_oper >= {limit} OR amount_oper <= -{limit}")
    in_range_amount = when(~is_extreme, col("amount_oper"))
    clamped_amount = expr(f"least(greatest(double(amount_oper), -{limit}), {limit})")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    group_stats = enriched_df.groupBy(_AMOUNT_GROUP).agg(
        count("*").alias("n_operations"),
        F.min("amount_oper").alias("min_amount"),
        F.max("amount_oper").alias("max_amount"),
        F.min(in_range_amount).alias("min_ordinary"),
        F.max(in_range_amount).alias("max_ordinary"),
        percentile_approx(clamped_amount, probabilities, PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    # Approximation error may yield a clamped value; the nearest in-range amount is closer in rank.
    estimates = {
        f"p{percentile}": expr(
            f"least(greatest(CAST(estimates[{index}] AS {AMOUNT_TYPE}), min_ordinary), max_ordinary)"
        )
        for index, percentile in enumerate(PERCENTILES)
    }
    if not (extreme_df := operations.filter(is_extreme)).isEmpty():
        group_stats = materialize(group_stats, "percentiles")
        exact_percentiles = _compute_extreme_percentiles(
            account_lookup.join(extreme_df), group_stats
        )
        group_stats = group_stats.join(exact_percentiles, _AMOUNT_GROUP, "left")
        estimates = {
            name: coalesce(name, estimate) for name, estimate in estimates.items()
        }
    return group_stats.withColumns(estimates).select(
        *_AMOUNT_GROUP, "n_operations", "min_amount", *estimates, "max_amount"
    )


def find_heavy_hitters(log: DataFrame) -> DataFrame:
    """Find the users with more than 0.1% of each action's entries, using a frequent-items sketch.

    Counts are never underestimated, so there are no false negatives; users with more than 0.078%
    may appear as false positives.
    """
    top_users = expr(
        f"approx_top_k(iduser, {2 * HEAVY_HITTER_DENOMINATOR}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        log.groupBy("idaction")
        .agg(top_users.alias("top"), count("*").alias("n_total"))
        .selectExpr("idaction", "inline(top) AS (iduser, n_entries)", "n_total")
        .filter(col("n_entries") * HEAVY_HITTER_DENOMINATOR > col("n_total"))
    )


def _compute_extreme_percentiles(
    extreme_df: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute the exact percentiles that fall on extreme amounts in either tail of a group."""
    ranked_df = running(
        extreme_df.select(*_AMOUNT_GROUP, "amount_oper", "id_operation"),
        keys=_AMOUNT_GROUP,
        order=["amount_oper", "id_operation"],
        among_huge=running_sum(lit(1)),
        n_huge=sum_over_key(lit(1)),
    )
    group_rank = expr("among_huge + IF(amount_oper > 0, n_operations - n_huge, 0)")
    percentile_exprs = [
        expr(
            f"max(amount_oper) FILTER (WHERE place = (n_operations * {p} + 99) div 100) AS p{p}"
        )
        for p in PERCENTILES
    ]
    group_ranked_df = ranked_df.join(group_stats, _AMOUNT_GROUP).withColumn(
        "place", group_rank
    )
    return group_ranked_df.groupBy(_AMOUNT_GROUP).agg(*percentile_exprs)
