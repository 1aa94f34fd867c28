"""Historical balances, reconstructed from current balances by reversing journal operations.

``user_balance`` is an account's balance after all journal operations; accounts where it is null
are excluded. Each operation is reversed using its own direction, not its type's current direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    to_date,
    when,
)

from daybook.functions.days import (
    DAY_COL,
    day_of,
    get_date_sequence,
    filter_date_range,
    month_of,
    utc,
)
from daybook.functions.money import TOTAL, signed_amount, sum_or_zero
from daybook.operators.slices import (
    Slices,
    running_max,
    running,
    sum_over_key,
    running_sum,
)

JOURNAL_ORDER = ("dt", "id_operation")


def build_account_statements(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Return each operation as a numbered statement line, with the balance before and after it."""
    slices = Slices.sample(operations, ["id_user"], JOURNAL_ORDER)
    money_cols = ("signed_amount", "balance_before", "balance_after")
    return _build_statement_lines(operations, users, slices).select(
        "id_operation",
        "id_user",
        "dt",
        "line_no",
        *(col(name).cast(TOTAL) for name in money_cols),
    )


def find_overdraft_periods(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Find each run of consecutive operations that left an account overdrawn, and its end time."""
    slices = Slices.sample(operations, ["id_user"], JOURNAL_ORDER)
    is_overdrawn = col("balance_after") < 0
    was_overdrawn = (col("balance_before") < 0) & (col("line_no") > 1)
    # Tag every line of an overdraft period, including the one ending it, with its first line number.
    lines = _build_statement_lines(operations, users, slices).filter(
        is_overdrawn | was_overdrawn
    )
    period_lines = running(
        lines.select(
            "id_user", "line_no", *JOURNAL_ORDER, "balance_before", "balance_after"
        ),
        keys=["id_user"],
        order=["line_no"],
        derived_from=slices.n_rows,
        spell=running_max(when(~was_overdrawn, col("line_no"))),
    )
    return (
        period_lines.groupBy("id_user", "spell")
        .agg(
            min_by("id_operation", "line_no").alias("first_operation"),
            F.min("dt").alias("start_dt"),
            F.max(when(~is_overdrawn, col("dt"))).alias("end_dt"),
            count_if(is_overdrawn).alias("n_operations"),
            F.min("balance_after").cast(TOTAL).alias("lowest_balance"),
        )
        .select(
            "first_operation",
            "id_user",
            "start_dt",
            "end_dt",
            "n_operations",
            "lowest_balance",
        )
    )


def get_balances_as_of(
    operations: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each account's balance at ``as_of`` and the time of its last operation up to then."""
    is_later = col("dt") > utc(as_of)
    history = operations.groupBy("id_user").agg(
        F.sum(when(is_later, signed_amount())).alias("moved_since"),
        F.max(when(~is_later, col("dt"))).alias("last_dt"),
    )
    balance = expr(
        f"CAST(user_balance - coalesce(moved_since, 0) AS {TOTAL}) AS balance"
    )
    accounts = _drop_null_balances(users).join(history, "id_user", "left")
    return accounts.select("id_user", "id_currency", balance, "last_dt")


def compute_balance_aging(
    operations: DataFrame,
    users: DataFrame,
    as_of: date,
    age_buckets: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Split each positive balance at the end of ``as_of`` into aging buckets by inflow date.

    Outflows are assumed to be FIFO, so a balance consists of the latest inflows. Buckets do not
    overlap: ``held_30d`` covers funds under 30 days old that fall in no shorter bucket.
    ``held_longer`` includes funds that predate the journal.
    """
    age_buckets = sorted(age_buckets)
    age = datediff(lit(as_of), to_date("dt"))
    inflow = when((age >= 0) & (signed_amount() > 0), signed_amount())
    history = (
        filter_date_range(operations, as_of - timedelta(days=age_buckets[-1] - 1), None)
        .groupBy("id_user")
        .agg(
            F.sum(when(age < 0, signed_amount())).alias("moved_since"),
            *(
                F.sum(when(age < bucket, inflow)).alias(f"in_{bucket}")
                for bucket in age_buckets
            ),
        )
    )
    cumulative_exprs = [
        f"least(user_balance, coalesce(in_{bucket}, 0))" for bucket in age_buckets
    ]
    bucket_cols = [*(f"held_{bucket}d" for bucket in age_buckets), "held_longer"]
    bucket_exprs = [
        f"CAST({upper} - {lower} AS {TOTAL}) AS {name}"
        for name, (lower, upper) in zip(
            bucket_cols, pairwise(["0", *cumulative_exprs, "user_balance"])
        )
    ]
    balance = expr(f"CAST(user_balance - coalesce(moved_since, 0) AS {TOTAL})")
    accounts = users.join(history, "id_user", "left").withColumn(
        "user_balance", balance
    )
    return accounts.filter("user_balance > 0").selectExpr(
        "id_user", "id_currency", "user_balance", *bucket_exprs
    )


def compute_average_daily_balance(
    operations: DataFrame, users: DataFrame, first_month: date, n_months: int
) -> DataFrame:
    """Compute the mean, min and max end-of-day balance and days overdrawn per account and month.

    The full calendar is never generated. An account has a row for each day with operations and for
    the first of each month, weighted by the number of days until its next row.
    """
    first_day = first_month.replace(day=1)
    month_starts = array(
        *(add_months(lit(first_day), month) for month in range(n_months))
    )
    end = add_months(lit(first_day), n_months)
    daily_changes = (
        filter_date_range(operations, first_day, None)
        .groupBy("id_user", least(to_date("dt"), end).alias(DAY_COL))
        .agg(F.sum(signed_amount()).alias("moved"))
    )
    month_spine = _drop_null_balances(users).select(
        "id_user", "user_balance", explode(month_starts).alias(DAY_COL)
    )
    desc_window = Window.partitionBy("id_user").orderBy(desc(DAY_COL))
    balance_intervals = (
        daily_changes.unionByName(month_spine, allowMissingColumns=True).withColumns(
            {
                "closing": _closing(desc_window),
                "n_days": datediff(
                    coalesce(lag(DAY_COL).over(desc_window), end), DAY_COL
                ),
            }
        )
        # If two rows share a day, the first in sort order gets the closing balance and full weight.
        .filter("closing IS NOT NULL AND n_days > 0")
    )
    return balance_intervals.groupBy("id_user", month_of(DAY_COL)).agg(
        expr("double(sum(closing * n_days)) / sum(n_days)").alias("mean_balance"),
        F.min("closing").alias("min_balance"),
        F.max("closing").alias("max_balance"),
        expr("int(sum(IF(closing < 0, n_days, 0)))").alias("days_overdrawn"),
    )


def compute_daily_trial_balance(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Total users' opening balances, credits, debits and closing balances per currency and day."""
    accounts = _drop_null_balances(users)
    direction = col("direction")
    daily_changes = (
        operations.groupBy("id_user", day_of())
        .agg(
            F.sum(when(direction > 0, signed_amount())).alias("credits"),
            F.sum(when(direction < 0, -signed_amount())).alias("debits"),
        )
        .join(accounts.select("id_user", "id_currency"), "id_user")
    )
    currency_balances = (
        accounts.groupBy("id_currency")
        .agg(F.sum("user_balance").alias("user_balance"))
        .withColumn("days", get_date_sequence(operations).scalar())
        .select("id_currency", "user_balance", explode("days").alias(DAY_COL))
    )
    desc_window = Window.partitionBy("id_currency").orderBy(desc(DAY_COL))
    return (
        daily_changes.unionByName(currency_balances, allowMissingColumns=True)
        .groupBy("id_currency", DAY_COL)
        .agg(
            sum_or_zero("credits").alias("credits"),
            sum_or_zero("debits").alias("debits"),
            F.max("user_balance").alias("user_balance"),
        )
        .withColumn("moved", expr("credits - debits"))
        .withColumn("closing", _closing(desc_window))
        .withColumn("opening", expr(f"CAST(closing - moved AS {TOTAL})"))
        .select("id_currency", DAY_COL, "opening", "credits", "debits", "closing")
    )


def _build_statement_lines(
    operations: DataFrame, users: DataFrame, slices: Slices
) -> DataFrame:
    lines = slices.running(
        operations.withColumn("signed_amount", signed_amount()),
        line_no=running_sum(lit(1)),
        moved_so_far=running_sum("signed_amount"),
        moved_overall=sum_over_key("signed_amount"),
    )
    return (
        slices.join(lines, _drop_null_balances(users).select("id_user", "user_balance"))
        .withColumn(
            "balance_after", expr("user_balance - moved_overall + moved_so_far")
        )
        .withColumn("balance_before", expr("balance_after - signed_amount"))
    )


def _closing(desc_window: WindowSpec) -> Column:
    """Compute the closing balance as ``user_balance`` minus the sum of ``moved`` on later days.

    ``desc_window`` must be ordered by day, descending.
    """
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_change = F.sum("moved").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        F.max("user_balance").over(unbounded_window) - coalesce(later_change, lit(0))
    ).cast(TOTAL)


def _drop_null_balances(users: DataFrame) -> DataFrame:
    return users.filter(isnotnull("user_balance"))
