"""User activity queries over the journal and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import activity
from daybook.queries import sql
from daybook.queries.arguments import AS_OF
from daybook.sources.ledger import Ledger


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and monthly active users, and new users."""
    return activity.count_active_users(Ledger.from_folder(spark, folder).operations)


ACTIVE_USERS_SQL = f"""
WITH visits AS (
    SELECT *, min(visit) OVER (PARTITION BY id_user) AS first_visit
    FROM (SELECT DISTINCT id_user, {sql.day()} AS visit FROM user_operations))
SELECT dt_date, count(DISTINCT id_user) FILTER (visit = dt_date) AS users_1d,
       count(DISTINCT id_user) FILTER (visit > dt_date - 7) AS users_7d,
       count(DISTINCT id_user) AS users_30d,
       count(DISTINCT id_user) FILTER (first_visit = dt_date) AS new_users
FROM {sql.calendar("user_operations")} LEFT JOIN visits ON visit BETWEEN dt_date - 29 AND dt_date
GROUP BY dt_date
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a user's first operation."""
    return activity.compute_cohort_retention(
        Ledger.from_folder(spark, folder).operations
    )


COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT *, min(monday) OVER (PARTITION BY id_user) AS cohort_week,
           (monday - cohort_week) // 7 AS week_no, max(monday) OVER () AS last_monday
    FROM (SELECT DISTINCT id_user, CAST(date_trunc('week', {sql.day()}) AS DATE) AS monday
          FROM user_operations)),
grid AS (
    SELECT cohort_week, cohort_size, unnest(range((last_monday - cohort_week) // 7 + 1)) AS week_no
    FROM (SELECT cohort_week, last_monday, count(DISTINCT id_user) AS cohort_size
          FROM visits GROUP BY ALL))
SELECT cohort_week, CAST(week_no AS INT) AS week_no, cohort_size, count(id_user) AS n_active,
       count(id_user) / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_week, week_no) GROUP BY cohort_week, week_no, cohort_size
"""


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with a non-zero balance and no operations in the last 30 days."""
    return activity.find_dormant_accounts(Ledger.from_folder(spark, folder), AS_OF)


DORMANT_ACCOUNTS_SQL = f"""
WITH accounts AS (
    SELECT id_user, user_balance,
           (SELECT max(dt) FROM user_operations o
            WHERE o.id_user = users.id_user AND {sql.day()} <= '2026-03-31') AS last_operation_dt,
           (SELECT max(dt) FROM log_users
            WHERE iduser = id_user AND {sql.day()} <= '2026-03-31') AS last_seen_dt
    FROM users WHERE user_balance <> 0)
SELECT id_user, user_balance, last_operation_dt,
       CAST(DATE '2026-03-31' - {sql.day("last_operation_dt")} AS INT) AS idle_days, last_seen_dt
FROM accounts WHERE last_operation_dt IS NULL OR {sql.day("last_operation_dt")} < '2026-03-02'
"""


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's audit log and count executed and denied entries per session."""
    return activity.sessionize_log(Ledger.from_folder(spark, folder).log)


USER_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, epoch(dt) - lag(epoch(dt)) OVER (PARTITION BY iduser ORDER BY dt) AS pause
    FROM {sql.PARSED_LOG}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY iduser ORDER BY dt) AS session_no
    FROM pauses)
SELECT iduser, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_entries,
       count(*) FILTER (exec_state = 'executed') AS n_executed,
       count(*) FILTER (exec_state = 'denied') AS n_denied
FROM numbered GROUP BY iduser, session_no
"""


def outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts and rates of posting calls by outcome: executed, denied or error type."""
    return activity.compute_outcome_rates(Ledger.from_folder(spark, folder).log)


OUTCOME_RATES_SQL = f"""
SELECT *, n_entries / sum(n_entries) OVER (PARTITION BY dt_date, idaction) AS share
FROM (SELECT {sql.day()} AS dt_date, idaction, coalesce(error, exec_state) AS outcome,
             count(*) AS n_entries, count(DISTINCT iduser) AS n_users
      FROM {sql.PARSED_LOG} WHERE exec_state IS NOT NULL GROUP BY ALL)
"""


def denial_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each denied debit to any successful retry within a day, counting credits in between."""
    ledger = Ledger.from_folder(spark, folder)
    return activity.find_denial_recoveries(ledger.log, ledger.operations)


DENIAL_RECOVERY_SQL = f"""
WITH denials AS (
    SELECT DISTINCT iduser, dt, id_type_oper, amount_oper FROM {sql.PARSED_LOG}
    WHERE exec_state = 'denied' AND id_type_oper IS NOT NULL AND amount_oper IS NOT NULL),
retries AS (
    SELECT d.*, o.id_operation AS retry_operation, o.dt AS retry_dt
    FROM denials d LEFT JOIN user_operations o
      ON o.id_user = d.iduser AND o.id_type_oper = d.id_type_oper AND o.amount_oper = d.amount_oper
     AND o.dt > d.dt AND epoch(o.dt) <= epoch(d.dt) + 86400
    QUALIFY row_number() OVER (
        PARTITION BY d.iduser, d.dt, d.id_type_oper, d.amount_oper
        ORDER BY o.dt, o.id_operation) = 1)
SELECT iduser, dt, id_type_oper, amount_oper, retry_operation,
       (epoch_us(retry_dt) - epoch_us(dt)) // 1000000 AS wait_seconds,
       CASE WHEN retry_dt IS NOT NULL THEN (
           SELECT count(*) FROM user_operations o
           WHERE o.id_user = r.iduser AND direction = 1 AND o.dt > r.dt AND o.dt < retry_dt)
       END AS n_credits
FROM retries r
"""
