"""Rankings, trends and breakdowns of turnover in the base currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    grouping,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from daybook.functions.days import DAY_COL, MONTH_COL, get_date_sequence
from daybook.functions.money import CREDIT, DEBIT, sum_commission, sum_amount_columns
from daybook.operators.reports import (
    CONVERSION_GROUP,
    DEPOSIT_TYPE,
    convert_to_base_currency,
    with_type,
)
from daybook.operators.slices import running, sum_over_key, running_sum
from daybook.operators.summaries import aggregate_by_account, aggregate_by_group
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize


def get_top_users_by_country(ledger: Ledger, top: int = 10) -> DataFrame:
    """Return the top users by turnover per country and month, breaking ties by lowest user id."""
    monthly = _with_net(
        aggregate_by_account(ledger.operations, ledger.users, [MONTH_COL]), ledger
    )
    # Spark applies the rank filter in every task before the shuffle, so country skew is harmless.
    rank_window = Window.partitionBy(MONTH_COL, "id_country").orderBy(
        desc("net"), "id_user"
    )
    return (
        monthly.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(MONTH_COL, "id_country", "rank_no", "id_user", "net", "n_operations")
    )


def compute_turnover_trend(ledger: Ledger) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and week-over-week turnover per country."""
    totals = aggregate_by_group(
        ledger.operations, ledger.users, ["id_country", DAY_COL, "id_currency"]
    )
    daily = _with_net(totals, ledger)

    # Explode the journal's full date range on each country's first row to fill in missing days.
    day_window = Window.partitionBy("id_country").orderBy(DAY_COL)
    all_days = get_date_sequence(ledger.operations).scalar()
    days = when(col("is_first"), all_days).otherwise(array("day_of_net"))
    series = (
        daily.withColumn("is_first", row_number().over(day_window) == 1)
        .withColumnRenamed(DAY_COL, "day_of_net")
        .withColumn("days", days)
        .withColumn(DAY_COL, explode("days"))
        .groupBy("id_country", DAY_COL)
        .agg(expr(f"sum(IF({DAY_COL} = day_of_net, net, 0)) AS net"))
    )
    month_window = Window.partitionBy("id_country", trunc(DAY_COL, "month")).orderBy(
        DAY_COL
    )
    net = col("net").cast("double")
    return series.withColumns(
        {
            "net_7d": F.sum("net").over(day_window.rowsBetween(-6, 0)),
            "net_month": F.sum("net").over(month_window),
            "week_ratio": try_divide(net, lag(net, 7).over(day_window)),
        }
    )


def compute_net_flows(ledger: Ledger) -> DataFrame:
    """Compute inflow and outflow per month and country from each operation's direction.

    Turnover ignores direction, and the country reports classify every non-deposit type as a
    withdrawal. ``inflow_as_withdrawal`` is the inflow they misclassify this way. It excludes
    unknown countries and operation types, which those reports omit.
    """
    group_cols = [MONTH_COL, *CONVERSION_GROUP, "direction"]
    totals = _with_net(
        aggregate_by_group(ledger.operations, ledger.users, group_cols), ledger
    )
    countries = ledger.countries.selectExpr("id_country", "true AS known_country")
    types = ledger.types.selectExpr("id_type_oper", "true AS known_type")
    totals = totals.join(countries, "id_country", "left").join(
        types, "id_type_oper", "left"
    )
    is_credit = col("direction") == CREDIT
    is_debit = col("direction") == DEBIT
    is_reported = col("known_country") & col("known_type")
    is_misclassified = is_credit & is_reported & (col("id_type_oper") != DEPOSIT_TYPE)

    def sum_net_if(condition: Column) -> Column:
        return F.sum(when(condition, col("net")).otherwise(0))

    return (
        totals.filter(is_credit | is_debit)
        .groupBy(MONTH_COL, "id_country")
        .agg(
            sum_net_if(is_credit).alias("inflow"),
            sum_net_if(is_debit).alias("outflow"),
            (sum_net_if(is_credit) - sum_net_if(is_debit)).alias("net_flow"),
            sum_net_if(is_misclassified).alias("inflow_as_withdrawal"),
        )
    )


def build_turnover_cube(ledger: Ledger) -> DataFrame:
    """Build a cube of totals and exact distinct user counts by month, country, currency and type.

    Each user has one country and one currency, so user counts are additive across those
    dimensions. For month and type, one row per user and group is flagged up front to avoid double
    counting. The cube's 16x row expansion then applies only to the small pre-aggregated table.
    """
    account_totals = (
        aggregate_by_account(
            ledger.operations, ledger.users, [MONTH_COL, "id_type_oper"]
        )
        .join(ledger.types, "id_type_oper", "left_semi")
        .join(ledger.countries, "id_country", "left_semi")
    )

    def is_first_user_row(*partition_cols: str) -> Column:
        window = Window.partitionBy("id_user", *partition_cols).orderBy(
            MONTH_COL, "id_type_oper"
        )
        return row_number().over(window) == 1

    # Keyed by the grouping bits of month and type; a set bit means the column is rolled up.
    user_flags = {
        0b00: lit(True),
        0b01: is_first_user_row(MONTH_COL),
        0b10: is_first_user_row("id_type_oper"),
        0b11: is_first_user_row(),
    }
    dimensions = [MONTH_COL, "id_country", "id_currency", "id_type_oper"]
    pre_aggregated = (
        account_totals.withColumns(
            {f"counts_{bits}": flag for bits, flag in user_flags.items()}
        )
        .groupBy(dimensions)
        .agg(
            F.sum("amount_aggregate").alias("amount_aggregate"),
            F.sum("n_operations").alias("n_operations"),
            *(count_if(f"counts_{bits}").alias(f"users_{bits}") for bits in user_flags),
        )
    )
    grouping_bits = grouping(MONTH_COL) * 2 + grouping("id_type_oper")
    n_users = get(
        array(*(F.sum(f"users_{bits}") for bits in user_flags)), grouping_bits
    )
    return (
        with_type(convert_to_base_currency(pre_aggregated, ledger), ledger)
        .cube(*dimensions)
        .agg(
            F.sum("n_operations").alias("n_operations"),
            n_users.alias("n_users"),
            *sum_amount_columns(),
        )
    )


def compute_commission_concentration(ledger: Ledger) -> DataFrame:
    """Rank users with positive commission and compute the cumulative share at each rank."""
    type_totals = aggregate_by_account(
        ledger.operations, ledger.users, ["id_type_oper"]
    )
    commissions = (
        with_type(convert_to_base_currency(type_totals, ledger), ledger)
        .groupBy("id_user")
        .agg(sum_commission())
        .filter("amount_comiss_rub > 0")
    )
    ranked = running(
        materialize(commissions, "commission").withColumn(
            "descending", expr("0 - amount_comiss_rub")
        ),
        keys=[],
        order=["descending", "id_user"],
        rank_no=running_sum(lit(1)),
        so_far=running_sum("amount_comiss_rub"),
        overall=sum_over_key("amount_comiss_rub"),
    )
    share = expr("double(so_far) / double(overall) AS cumulative_share")
    return ranked.select("id_user", "amount_comiss_rub", "rank_no", share)


def _with_net(totals: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``net`` in the base currency, dropping rows with a null or zero exchange rate."""
    return convert_to_base_currency(totals, ledger).filter("base_rate != 0")
