"""Currency conversion and revaluation at historical exchange rates.

The effective rate for a day has the latest ``valid_from`` on or before that day, with ties resolved
by the most recent entry. A missing, null or zero rate yields a null value.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from daybook.functions.days import (
    DAY_COL,
    MONTH_COL,
    ONE_DAY,
    day_of,
    filter_time_range,
    filter_date_range,
    month_of,
    utc,
)
from daybook.functions.money import TOTAL, VALUE_TYPE, divided_by_rate, signed_amount
from daybook.operators.joins import Lookup
from daybook.operators.reports import (
    CONVERSION_GROUP,
    convert_to_base_currency,
    rollup_with_keys,
)
from daybook.operators.summaries import aggregate_by_group, regrouped
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize

# Maps each amount column to the column holding its difference from the amount at current rates.
_DIFFERENCES = {
    "amount_rub": "gross_difference",
    "amount_comiss_rub": "fee_difference",
    "amount_no_comiss_rub": "net_difference",
}


def build_daily_rates(
    rate_history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each currency's ``base_rate`` over a date range, from its first rate onwards."""
    deduplicated_rates = rate_history.groupBy("id_currency", "valid_from").agg(
        max_by("base_rate", "id_rate").alias("base_rate")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("id_currency").orderBy("valid_from")
    )
    validity_periods = deduplicated_rates.withColumns(
        {
            "since": greatest("valid_from", lit(start_date)),
            "through": least(date_sub(next_valid_from, 1), lit(end_date)),
        }
    )
    days = explode(sequence("since", "through")).alias(DAY_COL)
    return validity_periods.filter("since <= through").select(
        "id_currency", days, "base_rate"
    )


def build_historical_rate_report(
    ledger: Ledger, start: datetime, end: datetime
) -> DataFrame:
    """Build the period report at historical rates, with differences from that at current rates.

    Amounts are summed per rate before conversion. The journal is aggregated by day once, and both
    reports derive from those totals.
    """
    operations = filter_time_range(ledger.operations, start, end)
    daily_totals = aggregate_by_group(
        operations, ledger.users, [*CONVERSION_GROUP, DAY_COL]
    )
    daily_totals = materialize(
        daily_totals.select(*CONVERSION_GROUP, DAY_COL, "amount_aggregate"),
        "daily-totals",
    )
    rates = build_daily_rates(ledger.rate_history, utc(start).date(), utc(end).date())
    matched_df = daily_totals.join(ledger.currencies, "id_currency", "left_semi")
    historical_df = regrouped(
        matched_df.join(rates, ["id_currency", DAY_COL], "left"),
        [*CONVERSION_GROUP, "base_rate"],
    )
    historical_df = historical_df.withColumn("net", divided_by_rate("amount_aggregate"))
    current_df = convert_to_base_currency(
        regrouped(daily_totals, CONVERSION_GROUP), ledger
    )
    union_cols = ["id_country", "id_type_oper", "net"]
    historical_df = historical_df.select(*union_cols, lit(True).alias("historical"))
    combined_df = historical_df.union(current_df.select(*union_cols, lit(False)))

    def pivot_amount(name: str, is_historical: bool) -> Column:
        return F.max(when(col("historical") == is_historical, col(name)))

    return (
        rollup_with_keys(combined_df, ledger, "historical")
        .groupBy("name_country", "country_name", "id_type_oper", "oper_name")
        .agg(
            *(pivot_amount(name, True).alias(name) for name in _DIFFERENCES),
            *(
                (pivot_amount(name, True) - pivot_amount(name, False)).alias(
                    difference_col
                )
                for name, difference_col in _DIFFERENCES.items()
            ),
        )
        .drop("name_country")
    )


def compute_monthly_revaluation(
    ledger: Ledger, start_month: date, end_month: date
) -> DataFrame:
    """Compute each account's opening and closing value per month, including both boundary months.

    The change splits into ``flow_value``, the operations converted at their historical rates, and
    ``rate_effect``, the exchange rate gain or loss. Accounts with a null balance are excluded.
    """
    start_month = start_month.replace(day=1)
    end_month = end_month.replace(day=1)
    end_exclusive = (end_month + 31 * ONE_DAY).replace(day=1)
    rates = build_daily_rates(
        ledger.rate_history, start_month - ONE_DAY, end_exclusive - ONE_DAY
    )
    accounts = ledger.users.filter(isnotnull("user_balance"))
    operations = filter_date_range(ledger.operations, start_month, None)

    # Operations after the last month are only needed as one sum, to subtract from the balance.
    monthly_flows = (
        Lookup(accounts.select("id_user", "id_currency"), ["id_user"], operations)
        .join(operations.select("id_user", day_of(), signed_amount().alias("worth")))
        .join(rates, ["id_currency", DAY_COL], "left")
        .withColumn("value", divided_by_rate("worth"))
        .groupBy(
            "id_user", least(month_of(DAY_COL), lit(end_exclusive)).alias(MONTH_COL)
        )
        .agg(
            F.sum("worth").cast(TOTAL).alias("moved"),
            when(count("value") == count("*"), F.sum("value")).alias("flow_value"),
        )
    )
    months = explode(
        sequence(lit(start_month), lit(end_exclusive), expr("INTERVAL 1 MONTH"))
    )
    net_change = coalesce("moved", lit(0))
    change_since_opening = F.sum(net_change).over(
        Window.partitionBy("id_user").orderBy(desc(MONTH_COL))
    )
    balances = (
        accounts.withColumn(MONTH_COL, months)
        .join(monthly_flows, ["id_user", MONTH_COL], "left")
        .withColumn("opening", col("user_balance") - change_since_opening)
        .withColumn("closing", col("opening") + net_change)
        .filter(col(MONTH_COL) < end_exclusive)
    )
    for balance_col, rate_date in (
        ("opening", date_sub(MONTH_COL, 1)),
        ("closing", last_day(MONTH_COL)),
    ):
        balances_with_rates = balances.withColumn(DAY_COL, rate_date).join(
            rates, ["id_currency", DAY_COL], "left"
        )
        balances = balances_with_rates.withColumn(
            f"{balance_col}_value", divided_by_rate(balance_col)
        ).drop("base_rate")
    flow_value = when(isnull("moved"), 0).otherwise(col("flow_value")).cast(VALUE_TYPE)
    return balances.withColumn("flow_value", flow_value).selectExpr(
        "id_user",
        MONTH_COL,
        "opening_value",
        "flow_value",
        "closing_value - opening_value - flow_value AS rate_effect",
        "closing_value",
    )
