"""Queries for account statements and historical balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import balances, revaluation
from daybook.queries import sql
from daybook.queries.arguments import AS_OF, BALANCE_TIMESTAMP, QUARTER_START
from daybook.sources.ledger import Ledger

_WORTH = "CAST(amount_oper AS DECIMAL(30,2)) * direction"
_ACCOUNTS = "(SELECT * FROM users WHERE user_balance IS NOT NULL)"


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """List each account's operations with the balance before and after each one."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.build_account_statements(ledger.operations, ledger.users)


ACCOUNT_STATEMENTS_SQL = f"""
SELECT id_operation, id_user, dt,
       row_number() OVER (PARTITION BY id_user ORDER BY dt, id_operation) AS line_no,
       CAST({_WORTH} AS DECIMAL(38,2)) AS signed_amount,
       user_balance - sum({_WORTH})
           OVER (PARTITION BY id_user ORDER BY dt DESC, id_operation DESC) AS balance_before,
       balance_before + signed_amount AS balance_after
FROM user_operations JOIN {_ACCOUNTS} USING (id_user)
"""


def overdrawn_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when an account's balance was negative despite the overdraft check."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.find_overdraft_periods(ledger.operations, ledger.users)


OVERDRAWN_SPELLS_SQL = f"""
WITH lines AS (
    SELECT *, count(*) FILTER (balance_after >= 0) OVER account AS run_no,
           lead(dt) OVER account AS next_dt
    FROM ({ACCOUNT_STATEMENTS_SQL}) WINDOW account AS (PARTITION BY id_user ORDER BY line_no))
SELECT first(id_operation ORDER BY line_no) AS first_operation, id_user, min(dt) AS start_dt,
       last(next_dt ORDER BY line_no) AS end_dt,
       count(*) AS n_operations, min(balance_after) AS lowest_balance
FROM lines WHERE balance_after < 0 GROUP BY id_user, run_no
"""


def balances_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct point-in-time balances from the current balances and the journal."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.get_balances_as_of(
        ledger.operations, ledger.users, BALANCE_TIMESTAMP
    )


BALANCES_AS_OF_SQL = f"""
SELECT id_user, id_currency,
       user_balance - coalesce(
           sum({_WORTH}) FILTER ({sql.utc_timestamp()} > '2026-02-28 23:59:59'), 0) AS balance,
       max(dt) FILTER ({sql.utc_timestamp()} <= '2026-02-28 23:59:59') AS last_dt
FROM {_ACCOUNTS} LEFT JOIN user_operations USING (id_user)
GROUP BY id_user, id_currency, user_balance
"""


def balance_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Split each account's balance into aging buckets on a FIFO basis."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.compute_balance_aging(ledger.operations, ledger.users, AS_OF)


BALANCE_AGING_SQL = f"""
WITH inflows AS (
    SELECT id_user, DATE '2026-03-31' - {sql.day()} AS age, {_WORTH} AS worth,
           sum(worth) OVER (PARTITION BY id_user ORDER BY dt DESC, id_operation DESC) AS since
    FROM user_operations WHERE {_WORTH} > 0 AND age >= 0),
accounts AS (
    SELECT id_user, id_currency, user_balance - coalesce(sum({_WORTH}), 0) AS user_balance
    FROM users LEFT JOIN (FROM user_operations WHERE {sql.day()} > '2026-03-31') USING (id_user)
    GROUP BY id_user, id_currency, users.user_balance),
remains AS (
    SELECT id_user, id_currency, user_balance, age,
           greatest(least(worth, user_balance - since + worth), 0) AS held
    FROM accounts LEFT JOIN inflows USING (id_user) WHERE user_balance > 0)
SELECT id_user, id_currency, user_balance,
       coalesce(sum(held) FILTER (age < 7), 0) AS held_7d,
       coalesce(sum(held) FILTER (age BETWEEN 7 AND 29), 0) AS held_30d,
       coalesce(sum(held) FILTER (age BETWEEN 30 AND 89), 0) AS held_90d,
       user_balance - coalesce(sum(held) FILTER (age < 90), 0) AS held_longer
FROM remains GROUP BY id_user, id_currency, user_balance
"""


def currency_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Split each account's monthly change in value into net flows and exchange rate effects."""
    return revaluation.compute_monthly_revaluation(
        Ledger.from_folder(spark, folder), QUARTER_START, AS_OF
    )


CURRENCY_REVALUATION_SQL = f"""
WITH month_ends AS (
    SELECT *, last_day(DATE '2025-12-01' + to_months(unnest([0, 1, 2, 3]))) AS month_end
    FROM {_ACCOUNTS}),
closings AS (
    SELECT id_user, CAST(date_trunc('month', month_end) AS DATE) AS month_start,
           {sql.divide_by_rate("balance")} AS closing_value
    FROM (SELECT *, {sql.rate_as_of("month_end", "month_ends")} AS base_rate, user_balance - (
              SELECT coalesce(sum({_WORTH}), 0) FROM user_operations later
              WHERE later.id_user = month_ends.id_user AND {sql.day()} > month_end) AS balance
          FROM month_ends)),
flows AS (
    SELECT id_user, {sql.trunc_month()} AS month_start, count(*) AS n, count(value) AS n_valued,
           sum(value) AS valued
    FROM (SELECT *, {sql.divide_by_rate(_WORTH)} AS value
          FROM (SELECT *, {sql.rate_as_of(sql.day(), "users")} AS base_rate
                FROM user_operations JOIN users USING (id_user)))
    GROUP BY ALL)
SELECT id_user, month_start,
       lag(closing_value) OVER (PARTITION BY id_user ORDER BY month_start) AS opening_value,
       CASE WHEN n IS NULL THEN 0 WHEN n = n_valued THEN valued END AS flow_value,
       closing_value - opening_value - flow_value AS rate_effect, closing_value
FROM closings LEFT JOIN flows USING (id_user, month_start) QUALIFY month_start >= '2026-01-01'
"""


def _account_days_sql(days: str) -> str:
    """Build SQL for credits, debits and closing balance per account and date in list ``days``."""
    return f"""(
    SELECT id_user, id_currency, dt_date,
           coalesce(sum(credits) FILTER (moved_on = dt_date), 0) AS credits,
           coalesce(sum(debits) FILTER (moved_on = dt_date), 0) AS debits,
           user_balance - coalesce(sum(moved) FILTER (moved_on > dt_date), 0) AS closing
    FROM (SELECT *, unnest({days}) AS dt_date FROM {_ACCOUNTS})
    LEFT JOIN (
        SELECT id_user, {sql.day()} AS moved_on, sum({_WORTH}) AS moved,
               sum({_WORTH}) FILTER (direction > 0) AS credits,
               -sum({_WORTH}) FILTER (direction < 0) AS debits
        FROM user_operations GROUP BY ALL) USING (id_user)
    GROUP BY id_user, id_currency, user_balance, dt_date)"""


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min and max end-of-day balance per account and month of the quarter."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.compute_average_daily_balance(
        ledger.operations, ledger.users, QUARTER_START, 3
    )


AVERAGE_DAILY_BALANCE_SQL = f"""
SELECT id_user, CAST(date_trunc('month', dt_date) AS DATE) AS month_start,
       avg(closing) AS mean_balance, min(closing) AS min_balance, max(closing) AS max_balance,
       CAST(count(*) FILTER (closing < 0) AS INT) AS days_overdrawn
FROM {_account_days_sql("[DATE '2026-01-01' + CAST(n AS INT) FOR n IN range(90)]")} GROUP BY ALL
"""


def daily_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily roll-forward of total user balances by currency."""
    ledger = Ledger.from_folder(spark, folder)
    return balances.compute_daily_trial_balance(ledger.operations, ledger.users)


_JOURNAL_DAYS = f"(SELECT list(dt_date) FROM {sql.calendar('user_operations')})"
DAILY_TRIAL_BALANCE_SQL = f"""
SELECT id_currency, dt_date, sum(closing - credits + debits) AS opening,
       sum(credits) AS credits, sum(debits) AS debits, sum(closing) AS closing
FROM {_account_days_sql(_JOURNAL_DAYS)} GROUP BY ALL
"""
