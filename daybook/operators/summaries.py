"""Journal aggregates in each account's currency, and audits of the stored daily summary.

Totals represent turnover: direction is ignored and no currency conversion is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from daybook.functions.days import DAY_COL, MONTH_COL, calendar, day_of, month_of
from daybook.functions.money import TOTAL, total
from daybook.operators.joins import is_broadcastable

SUMMARY_GROUP = ("id_country", DAY_COL, "id_type_oper")
CURRENCY_SUMMARY_GROUP = (*SUMMARY_GROUP, "id_currency")

# Maps each measure to its SQL aggregate over operations and the function merging partial results.
_MEASURES = {
    "amount_aggregate": (f"CAST(sum(amount_oper) AS {TOTAL})", total),
    "n_operations": ("count(*)", F.sum),
    "first_operation": ("min(id_operation)", F.min),
    "last_operation": ("max(id_operation)", F.max),
    "latest_dt": ("max(dt)", F.max),
}
_ACCOUNT_COLUMNS = ("id_user", "id_country", "id_currency")


def aggregate_by_account(
    operations: DataFrame,
    users: DataFrame,
    group_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Aggregate measures per existing account and ``group_cols``, adding country and currency.

    ``group_cols`` may contain operation columns, ``dt_date`` or ``month_start``. Aggregating before
    the join reduces a high-volume account to a few rows. Measures that the caller does not select
    are never computed. With ``how="left"``, unknown accounts are kept too.
    """
    account_totals = _aggregate_measures(operations, ["id_user", *group_cols])
    return account_totals.join(users.select(*_ACCOUNT_COLUMNS), "id_user", how)


def aggregate_by_group(
    operations: DataFrame,
    users: DataFrame,
    group: Sequence[str],
    how: str = "inner",
    n_users: int | None = None,
) -> DataFrame:
    """Aggregate existing accounts' measures by ``group``, which may include country and currency.

    If the accounts can be broadcast, only the groups' partial aggregates are shuffled.
    Pass ``n_users`` to skip counting the accounts. With ``how="left"``, the operations of unknown
    accounts are kept, with a null country and currency.
    """
    if is_broadcastable(users, n_users):
        accounts = broadcast(users.select(*_ACCOUNT_COLUMNS))
        return _aggregate_measures(operations.join(accounts, "id_user", how), group)
    operation_cols = [column for column in group if column not in _ACCOUNT_COLUMNS]
    return regrouped(
        aggregate_by_account(operations, users, operation_cols, how), group
    )


def regrouped(totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per ``group``."""
    measure_cols = [name for name in _MEASURES if name in totals.columns]
    return totals.groupBy(*group).agg(
        *(_MEASURES[name][1](name).alias(name) for name in measure_cols)
    )


def compute_daily_totals(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate all measures per country, day, type and currency."""
    return aggregate_by_group(operations, users, CURRENCY_SUMMARY_GROUP)


def build_daily_summary(
    operations: DataFrame, users: DataFrame, by_currency: bool = True
) -> DataFrame:
    """Sum turnover per country, day and type. Later currency conversion needs ``by_currency``."""
    group = CURRENCY_SUMMARY_GROUP if by_currency else SUMMARY_GROUP
    return aggregate_by_group(operations, users, group).select(
        *group, "amount_aggregate"
    )


def compute_summary_drift(
    summary: DataFrame, operations: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare the stored summary with recomputed totals per group, over the journal's days."""
    stored_totals = (
        summary.join(calendar(operations), DAY_COL, "left_semi")
        .groupBy(*SUMMARY_GROUP)
        .agg(
            count("*").alias("n_stored"),
            total("amount_aggregate").alias("stored_amount"),
        )
    )
    journal_totals = build_daily_summary(operations, users, by_currency=False)
    status = (
        when(isnull("n_stored"), "missing")
        .when(isnull("amount_aggregate"), "obsolete")
        .when(col("n_stored") > 1, "repeated")
        .when(col("stored_amount") != col("amount_aggregate"), "stale")
        .otherwise("current")
    )
    return stored_totals.join(journal_totals, list(SUMMARY_GROUP), "full").select(
        DAY_COL,
        "id_country",
        "id_type_oper",
        coalesce("n_stored", lit(0)).alias("n_stored"),
        "stored_amount",
        col("amount_aggregate").alias("journal_amount"),
        status.alias("status"),
    )


def deduplicate_summary(summary: DataFrame) -> DataFrame:
    """Keep the latest row in each group, and report the count and amount of dropped duplicates."""
    latest_amount = max_by("amount_aggregate", "id_aggr_oper")
    return summary.groupBy(*SUMMARY_GROUP).agg(
        latest_amount.alias("amount_aggregate"),
        F.max("id_aggr_oper").alias("id_aggr_oper"),
        (count("*") - 1).alias("n_dropped"),
        (F.sum("amount_aggregate") - latest_amount).cast(TOTAL).alias("amount_dropped"),
    )


def _aggregate_measures(operations: DataFrame, group: Sequence[str]) -> DataFrame:
    dated_df = operations.withColumns({DAY_COL: day_of(), MONTH_COL: month_of()})
    measures = [expr(agg_expr).alias(name) for name, (agg_expr, _) in _MEASURES.items()]
    return dated_df.groupBy(*group).agg(*measures)
