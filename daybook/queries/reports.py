"""Turnover and commission reports in the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import batch_reports, reports, revaluation, turnover
from daybook.plans.consolidation import DailySummary
from daybook.queries import sql
from daybook.queries.arguments import (
    REPORT_END,
    REPORT_START,
    REPORT_USER,
    SUMMARISED_THROUGH,
)
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse

_VALUED = """user_operations JOIN users USING (id_user) JOIN currencies USING (id_currency)
    JOIN type_opers USING (id_type_oper)"""
_REPORTED = f"{_VALUED} JOIN countries USING (id_country)"
_CONVERTIBLE = """user_operations JOIN users USING (id_user) JOIN currencies USING (id_currency)
    WHERE base_rate <> 0"""
_IN_RANGE = (
    f"{sql.utc_timestamp()} BETWEEN '2026-01-05 12:00:00' AND '2026-03-20 12:00:00'"
)
_CONVERSION_GROUP = (
    "id_country, name_country, id_type_oper, commission, id_currency, base_rate"
)
_NET = f"{sql.divide_by_rate('sum(amount_oper)')} AS net"


def _net_rollup_sql(by: str = "") -> str:
    return f"""
SELECT {by}
       CASE WHEN grouping(name_country) = 1 THEN 'TOTAL' ELSE name_country END AS country_name,
       CASE WHEN grouping(id_type_oper) = 1 THEN 'TOTAL' WHEN id_type_oper = 1 THEN 'Deposit'
            ELSE 'Withdrawal' END AS oper_name, {sql.FIGURE_TOTALS}
FROM nets GROUP BY {by} ROLLUP (name_country, id_type_oper) HAVING count(*) > 0"""


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate one time range by country and operation type, with subtotals and a grand total."""
    return reports.build_period_report(
        Ledger.from_folder(spark, folder), REPORT_START, REPORT_END
    )


PERIOD_REPORT_SQL = f"""
WITH nets AS (
    SELECT {_CONVERSION_GROUP}, {_NET}
    FROM {_REPORTED} WHERE {_IN_RANGE} GROUP BY {_CONVERSION_GROUP})
{_net_rollup_sql()}
"""


def historical_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the period report at historical daily rates and compare it with current rates."""
    ledger = Ledger.from_folder(spark, folder)
    return revaluation.build_historical_rate_report(ledger, REPORT_START, REPORT_END)


HISTORICAL_RATE_REPORT_SQL = f"""
WITH reported AS (SELECT * FROM {_REPORTED} WHERE {_IN_RANGE}),
rated AS (
    SELECT * REPLACE ({sql.rate_as_of(sql.day(), "reported")} AS base_rate), true AS historical
    FROM reported UNION ALL SELECT *, false FROM reported),
nets AS (
    SELECT historical, {_CONVERSION_GROUP}, {_NET}
    FROM rated GROUP BY historical, {_CONVERSION_GROUP}),
report AS (
    SELECT historical, name_country, id_type_oper, grouping(name_country) AS is_overall,
           {sql.FIGURE_TOTALS}
    FROM nets GROUP BY historical, ROLLUP (name_country, id_type_oper))
SELECT CASE WHEN h.is_overall = 1 THEN 'TOTAL' ELSE h.name_country END AS country_name,
       h.id_type_oper,
       CASE WHEN h.id_type_oper IS NULL THEN 'TOTAL' WHEN h.id_type_oper = 1 THEN 'Deposit'
            ELSE 'Withdrawal' END AS oper_name,
       h.amount_rub, h.amount_comiss_rub, h.amount_no_comiss_rub,
       h.amount_rub - c.amount_rub AS gross_difference,
       h.amount_comiss_rub - c.amount_comiss_rub AS fee_difference,
       h.amount_no_comiss_rub - c.amount_no_comiss_rub AS net_difference
FROM report h JOIN report c ON h.historical AND NOT c.historical AND h.is_overall = c.is_overall
 AND h.name_country IS NOT DISTINCT FROM c.name_country
 AND h.id_type_oper IS NOT DISTINCT FROM c.id_type_oper
"""


def collated_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the period report, grouping country names case- and accent-insensitively."""
    ledger = reports.normalise_country_names(Ledger.from_folder(spark, folder))
    return reports.build_period_report(ledger, REPORT_START, REPORT_END)


COLLATED_PERIOD_REPORT_SQL = f"""
WITH merged AS (
    SELECT id_country,
           min(name_country) OVER (PARTITION BY lower(strip_accents(name_country))) AS name_country
    FROM countries),
nets AS (
    SELECT {_CONVERSION_GROUP}, {_NET}
    FROM {_VALUED} JOIN merged USING (id_country) WHERE {_IN_RANGE} GROUP BY {_CONVERSION_GROUP})
{_net_rollup_sql()}
"""


def segmented_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report boundary days from the journal and full days from the summary as separate segments."""
    ledger = Ledger.from_folder(spark, folder)
    return reports.build_segmented_report(
        ledger, ledger.summary, REPORT_START, REPORT_END
    )


SEGMENTED_REPORT_SQL = f"""
WITH nets AS (
    SELECT CASE {sql.day()} WHEN '2026-01-05' THEN 'head' ELSE 'tail' END AS segment,
           name_country, id_type_oper, commission, {sql.multiply_by_rate("sum(amount_oper)")} AS net
    FROM {_REPORTED} WHERE {_IN_RANGE} AND {sql.day()} IN ('2026-01-05', '2026-03-20')
    GROUP BY segment, {_CONVERSION_GROUP}
    UNION ALL
    SELECT 'middle', name_country, id_type_oper, commission, CAST(amount_aggregate AS DECIMAL(38,6))
    FROM operations_aggregates JOIN countries USING (id_country)
    JOIN type_opers USING (id_type_oper)
    WHERE dt_date BETWEEN '2026-01-06' AND '2026-03-19')
{_net_rollup_sql("segment,")}
"""


def reconciled_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the period report from a stored per-currency summary, falling back to the journal."""
    ledger = Ledger.from_folder(spark, folder)
    summary = DailySummary(Warehouse.scratch(spark), by_currency=True)
    summary.consolidate(ledger.operations, ledger.users, None, SUMMARISED_THROUGH)
    summary_df = summary.table.read()
    covered_days = summary.table.periods()
    return reports.build_reconciled_report(
        ledger, summary_df, covered_days, REPORT_START, REPORT_END
    )


RECONCILED_REPORT_SQL = PERIOD_REPORT_SQL


def user_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one user's totals by operation type for one time range."""
    ledger = Ledger.from_folder(spark, folder)
    return reports.build_user_report(ledger, REPORT_USER, REPORT_START, REPORT_END)


USER_REPORT_SQL = f"""
WITH nets AS (
    SELECT name_oper, commission, {_NET} FROM {_VALUED} WHERE id_user = 1 AND {_IN_RANGE}
    GROUP BY id_type_oper, name_oper, commission, base_rate)
SELECT name_oper, {sql.FIGURES} FROM nets
"""


def value_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net amount, commission and gross amount of each operation."""
    return reports.value_operations(Ledger.from_folder(spark, folder))


VALUE_AMOUNTS_SQL = f"""
WITH nets AS (SELECT id_operation, commission, {sql.divide_by_rate("amount_oper")} AS net FROM {_VALUED})
SELECT id_operation, {sql.FIGURES} FROM nets
"""


def monthly_user_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user report for each user and calendar month."""
    return reports.build_monthly_user_reports(Ledger.from_folder(spark, folder))


MONTHLY_USER_REPORTS_SQL = f"""
WITH nets AS (
    SELECT id_user, {sql.trunc_month()} AS month_start, id_type_oper, name_oper, commission,
           count(*) AS n_operations, {_NET}
    FROM {_VALUED} GROUP BY id_user, month_start, id_type_oper, name_oper, commission, base_rate)
SELECT id_user, month_start, id_type_oper, name_oper, n_operations, {sql.FIGURES} FROM nets
"""


def user_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user report for each row of ``user_report_calls``."""
    ledger = Ledger.from_folder(spark, folder)
    return batch_reports.build_user_report_batch(ledger, ledger.user_report_calls)


USER_REPORT_BATCH_SQL = f"""
WITH nets AS (
    SELECT call_id, id_type_oper, name_oper, commission, {_NET}
    FROM {_VALUED} JOIN user_report_calls USING (id_user) WHERE dt BETWEEN p_from AND p_to
    GROUP BY call_id, id_type_oper, name_oper, commission, base_rate)
SELECT call_id, id_type_oper, name_oper, {sql.FIGURES} FROM nets
"""


def period_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build the period report for each range in ``report_periods``. Ranges may overlap."""
    ledger = Ledger.from_folder(spark, folder)
    return batch_reports.build_period_report_batch(ledger, ledger.report_periods)


PERIOD_REPORT_BATCH_SQL = f"""
WITH nets AS (
    SELECT period_id, {_CONVERSION_GROUP}, {_NET}
    FROM {_REPORTED} JOIN report_periods ON dt BETWEEN p_from AND p_to
    GROUP BY period_id, {_CONVERSION_GROUP})
{_net_rollup_sql("period_id,")}
"""


def report_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the grand total difference between the segmented and period reports, per range."""
    ledger = Ledger.from_folder(spark, folder)
    return batch_reports.compute_report_gap(ledger, ledger.report_periods)


def _net_per_period_sql(name: str, net_expr: str, join_condition: str) -> str:
    return f"""(
    SELECT period_id, sum(net) AS {name} FROM (
        SELECT period_id, {net_expr} AS net FROM journal JOIN periods ON {join_condition}
        GROUP BY period_id, {_CONVERSION_GROUP})
    GROUP BY period_id)"""


_DIRECT = _net_per_period_sql(
    "direct", sql.divide_by_rate("sum(amount_oper)"), "t BETWEEN lo AND hi"
)
_HEAD = _net_per_period_sql(
    "head",
    sql.multiply_by_rate("sum(amount_oper)"),
    "t >= lo AND t < hi AND t::DATE = lo::DATE",
)
_TAIL = _net_per_period_sql(
    "tail",
    sql.multiply_by_rate("sum(amount_oper)"),
    "t BETWEEN hi::DATE AND hi AND hi::DATE <> lo::DATE",
)
REPORT_GAP_SQL = f"""
WITH periods AS (
    SELECT period_id, {sql.utc_timestamp("p_from")} AS lo, {sql.utc_timestamp("p_to")} AS hi
    FROM report_periods WHERE p_from IS NOT NULL AND p_to IS NOT NULL),
journal AS (SELECT {sql.utc_timestamp()} AS t, amount_oper, {_CONVERSION_GROUP} FROM {_REPORTED}),
whole_days AS (
    SELECT period_id, CAST(sum(amount_aggregate) AS DECIMAL(38,6)) AS middle
    FROM operations_aggregates JOIN countries USING (id_country)
    JOIN type_opers USING (id_type_oper) JOIN periods ON dt_date > lo::DATE AND dt_date < hi::DATE
    GROUP BY period_id)
SELECT period_id, coalesce(direct, 0) AS net_direct, coalesce(head, 0) AS net_head,
       coalesce(middle, 0) AS net_middle, coalesce(tail, 0) AS net_tail,
       net_head + net_middle + net_tail - net_direct AS gap
FROM periods LEFT JOIN {_DIRECT} USING (period_id) LEFT JOIN {_HEAD} USING (period_id)
LEFT JOIN whole_days USING (period_id) LEFT JOIN {_TAIL} USING (period_id)
"""


def top_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by turnover for each country and month."""
    return turnover.get_top_users_by_country(Ledger.from_folder(spark, folder))


TOP_USERS_BY_COUNTRY_SQL = f"""
WITH nets AS (
    SELECT {sql.trunc_month()} AS month_start, id_country, id_user, {_NET}, count(*) AS n_operations
    FROM {_CONVERTIBLE} GROUP BY month_start, id_country, id_user, base_rate)
SELECT month_start, id_country,
       CAST(row_number() OVER (PARTITION BY month_start, id_country ORDER BY net DESC, id_user)
            AS INT) AS rank_no,
       id_user, CAST(net AS DECIMAL(38,6)) AS net, n_operations
FROM nets QUALIFY rank_no <= 10
"""


def turnover_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily turnover per country, with rolling 7-day and month-to-date totals."""
    return turnover.compute_turnover_trend(Ledger.from_folder(spark, folder))


TURNOVER_TREND_SQL = f"""
WITH nets AS (
    SELECT id_country, {sql.day()} AS dt_date, {_NET}
    FROM {_CONVERTIBLE} GROUP BY id_country, dt_date, id_currency, base_rate),
grid AS (
    SELECT id_country,
           unnest((SELECT list(dt_date) FROM {sql.calendar("user_operations")})) AS dt_date
    FROM (SELECT DISTINCT id_country FROM nets)),
series AS (
    SELECT id_country, dt_date, coalesce(sum(net), 0) AS net
    FROM grid LEFT JOIN nets USING (id_country, dt_date) GROUP BY ALL)
SELECT *, sum(net) OVER (by_day ROWS 6 PRECEDING) AS net_7d,
       sum(net) OVER (PARTITION BY id_country, last_day(dt_date) ORDER BY dt_date) AS net_month,
       net / nullif(lag(net, 7) OVER by_day, 0) AS week_ratio
FROM series WINDOW by_day AS (PARTITION BY id_country ORDER BY dt_date)
"""


def net_flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly inflow and outflow per country, and the inflow reported as withdrawals."""
    return turnover.compute_net_flows(Ledger.from_folder(spark, folder))


NET_FLOW_REPORT_SQL = f"""
WITH nets AS (
    SELECT {sql.trunc_month()} AS month_start, id_country, id_type_oper, direction, {_NET}
    FROM {_CONVERTIBLE} AND direction IN (1, -1)
    GROUP BY month_start, id_country, id_type_oper, direction, id_currency, base_rate)
SELECT month_start, id_country,
       coalesce(sum(net) FILTER (direction = 1), 0) AS inflow,
       coalesce(sum(net) FILTER (direction = -1), 0) AS outflow,
       sum(net * direction) AS net_flow,
       coalesce(sum(net) FILTER (direction = 1 AND id_type_oper <> 1 AND is_reported), 0)
           AS inflow_as_withdrawal
FROM (SELECT *, id_country IN (SELECT id_country FROM countries)
                AND id_type_oper IN (SELECT id_type_oper FROM type_opers) AS is_reported FROM nets)
GROUP BY ALL
"""


def turnover_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of amounts and user counts by month, country, currency and operation type."""
    return turnover.build_turnover_cube(Ledger.from_folder(spark, folder))


TURNOVER_CUBE_SQL = f"""
WITH nets AS (
    SELECT {sql.trunc_month()} AS month_start, {_CONVERSION_GROUP}, {_NET},
           count(*) AS n, list(DISTINCT id_user) AS ids
    FROM {_REPORTED} GROUP BY month_start, {_CONVERSION_GROUP})
SELECT month_start, id_country, id_currency, id_type_oper, CAST(sum(n) AS BIGINT) AS n_operations,
       len(list_distinct(flatten(list(ids)))) AS n_users, {sql.FIGURE_TOTALS}
FROM nets GROUP BY CUBE (month_start, id_country, id_currency, id_type_oper) HAVING count(*) > 0
"""


def commission_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users by commission generated and compute their cumulative share of the total."""
    return turnover.compute_commission_concentration(Ledger.from_folder(spark, folder))


COMMISSION_CONCENTRATION_SQL = f"""
WITH nets AS (
    SELECT id_user, commission, {_NET}
    FROM {_VALUED} GROUP BY id_user, id_type_oper, commission, base_rate),
per_user AS (SELECT id_user, {sql.FIGURE_TOTALS} FROM nets GROUP BY id_user)
SELECT id_user, amount_comiss_rub, row_number() OVER ranking AS rank_no,
       sum(amount_comiss_rub) OVER ranking / sum(amount_comiss_rub) OVER () AS cumulative_share
FROM per_user WHERE amount_comiss_rub > 0
WINDOW ranking AS (ORDER BY amount_comiss_rub DESC, id_user)
"""
