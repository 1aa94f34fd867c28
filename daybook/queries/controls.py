"""Queries for reconciliation, data quality checks and audit screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import chains, controls, reconciliation, screening
from daybook.plans.books import BatchPoster
from daybook.queries import sql
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse

_EXECUTED = f"{sql.PARSED_LOG} WHERE exec_state = 'executed'"
_WITH_BALANCES = (
    f"{_EXECUTED} AND balance_before IS NOT NULL AND balance_after IS NOT NULL"
)


def late_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum each day's operations that arrived after the day was consolidated."""
    return controls.count_late_operations(Ledger.from_folder(spark, folder).operations)


LATE_OPERATIONS_SQL = f"""
WITH clocked AS (
    SELECT amount_oper, {sql.day()} AS dt_date,
           max({sql.utc_timestamp()}) OVER (ORDER BY id_operation) AS clock,
           (epoch_us(clock) - epoch_us(dt)) // 1000000 AS lag_seconds,
           clock >= dt_date + INTERVAL 27 HOUR AS is_late
    FROM user_operations)
SELECT dt_date, count(*) AS n_operations, count(*) FILTER (is_late) AS n_late,
       coalesce(sum(amount_oper) FILTER (is_late), 0) AS late_amount,
       max(lag_seconds) AS max_lag_seconds
FROM clocked GROUP BY dt_date
"""


def keyed_log_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per day that would lose their audit entry to a key collision on migration."""
    ledger = Ledger.from_folder(spark, folder)
    return controls.count_log_key_collisions(ledger.operations, ledger.log)


KEYED_LOG_COLLISIONS_SQL = f"""
WITH entries AS (
    SELECT iduser AS id_user, dt, id_type_oper, amount_oper,
           count(*) AS n_logged, count(*) FILTER (place = 1) AS n_kept
    FROM (SELECT *, row_number() OVER (PARTITION BY iduser, idaction, dt ORDER BY params) AS place
          FROM {sql.PARSED_LOG})
    WHERE exec_state = 'executed' GROUP BY ALL),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY id_user, dt, id_type_oper, amount_oper)
                  BETWEEN n_kept + 1 AND n_logged AS is_lost
    FROM user_operations LEFT JOIN entries USING (id_user, dt, id_type_oper, amount_oper))
SELECT {sql.day()} AS dt_date, count(*) AS n_operations, count(*) FILTER (is_lost) AS n_colliding,
       coalesce(sum(amount_oper) FILTER (is_lost), 0) AS colliding_amount
FROM judged GROUP BY ALL
"""


def rebuild_journal_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Restore operations found only in the audit log and return the stored journal."""
    ledger = Ledger.from_folder(spark, folder)
    poster = BatchPoster(Warehouse.scratch(spark))
    poster.open_with(journal=ledger.operations, audit_log=ledger.log)
    return poster.restore_journal()


REBUILD_JOURNAL_FROM_LOG_SQL = f"""
WITH entries AS (
    SELECT DISTINCT dt, iduser, id_type_oper, idaction, amount_oper, balance_before, balance_after
    FROM {_EXECUTED} AND idaction IN (1, 2)
        AND id_type_oper IS NOT NULL AND amount_oper IS NOT NULL),
lost(dt, id_user, id_type_oper, direction, amount_oper) AS (
    SELECT dt, iduser, id_type_oper, CAST(3 - 2 * idaction AS TINYINT), amount_oper FROM entries
    EXCEPT ALL SELECT dt, id_user, id_type_oper, direction, amount_oper FROM user_operations)
SELECT *, false AS restored FROM user_operations
UNION ALL
SELECT (SELECT coalesce(max(id_operation), 0) FROM user_operations)
           + row_number() OVER (ORDER BY dt, id_user, id_type_oper, direction, amount_oper), *, true
FROM lost
"""


def report_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise turnover that the country reports exclude or cannot value, by month and reason."""
    return controls.summarise_report_exclusions(Ledger.from_folder(spark, folder))


REPORT_EXCLUSIONS_SQL = f"""
SELECT {sql.trunc_month()} AS month_start,
       CASE WHEN users.id_user IS NULL THEN 'unknown user'
            WHEN countries.id_country IS NULL THEN 'unknown country'
            WHEN type_opers.id_type_oper IS NULL THEN 'unknown type'
            WHEN currencies.id_currency IS NULL THEN 'unknown currency'
            WHEN base_rate IS NULL OR base_rate = 0 THEN 'no rate'
            WHEN commission IS NULL THEN 'no commission' ELSE 'counted' END AS reason,
       count(*) AS n_operations, count(DISTINCT id_user) AS n_users,
       sum(amount_oper) AS amount_total
FROM user_operations LEFT JOIN users USING (id_user) LEFT JOIN countries USING (id_country)
LEFT JOIN type_opers USING (id_type_oper) LEFT JOIN currencies USING (id_currency) GROUP BY ALL
"""


def ledger_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check twelve key and value constraints that the ledger schema does not enforce."""
    return controls.check_ledger_integrity(Ledger.from_folder(spark, folder))


LEDGER_INTEGRITY_SQL = """
SELECT 'journal_user' AS check_name, count(*) AS n_checked,
       count(*) FILTER (id_user NOT IN (SELECT id_user FROM users)) AS n_failed FROM user_operations
UNION ALL SELECT 'journal_type', count(*),
       count(*) FILTER (id_type_oper NOT IN (SELECT id_type_oper FROM type_opers))
       FROM user_operations
UNION ALL SELECT 'journal_direction', count(*), count(*) FILTER (o.direction <> t.direction)
       FROM user_operations o LEFT JOIN type_opers t USING (id_type_oper)
UNION ALL SELECT 'journal_amount', count(*), count(*) FILTER (amount_oper <= 0) FROM user_operations
UNION ALL SELECT 'user_country', count(*),
       count(*) FILTER (id_country NOT IN (SELECT id_country FROM countries)) FROM users
UNION ALL SELECT 'user_currency', count(*),
       count(*) FILTER (id_currency NOT IN (SELECT id_currency FROM currencies)) FROM users
UNION ALL SELECT 'user_balance', count(*), count(*) - count(*) FILTER (user_balance >= 0) FROM users
UNION ALL SELECT 'type_direction', count(*), count(*) FILTER (direction NOT IN (1, -1))
       FROM type_opers
UNION ALL SELECT 'currency_rate', count(*), count(*) - count(*) FILTER (base_rate > 0)
       FROM currencies
UNION ALL SELECT 'log_user', count(*), count(*) FILTER (iduser NOT IN (SELECT id_user FROM users))
       FROM log_users
UNION ALL SELECT 'log_key', count(*), count(*) - count(DISTINCT (iduser, idaction, dt))
       FROM log_users
UNION ALL SELECT 'summary_key', count(*),
       count(*) - count(DISTINCT (id_country, dt_date, id_type_oper)) FROM operations_aggregates
"""


def journal_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings that differ between the journal and the audit log."""
    ledger = Ledger.from_folder(spark, folder)
    return reconciliation.find_journal_log_differences(ledger.operations, ledger.log)


JOURNAL_LOG_RECONCILIATION_SQL = f"""
WITH journalled AS (
    SELECT id_user, dt, id_type_oper, amount_oper, count(*) AS in_journal
    FROM user_operations GROUP BY ALL),
logged AS (
    SELECT iduser AS id_user, dt, id_type_oper, amount_oper, count(*) AS in_log
    FROM {_EXECUTED} AND id_type_oper IS NOT NULL AND amount_oper IS NOT NULL GROUP BY ALL)
SELECT id_user, dt, id_type_oper, amount_oper,
       coalesce(in_journal, 0) AS n_journal, coalesce(in_log, 0) AS n_log,
       CASE WHEN in_log IS NULL THEN 'not_logged' WHEN in_journal IS NULL THEN 'not_journaled'
            ELSE 'count_differs' END AS status
FROM journalled FULL JOIN logged USING (id_user, dt, id_type_oper, amount_oper)
WHERE in_journal IS DISTINCT FROM in_log
"""


def balance_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find timestamps where no logged opening balance matches the previous closing balance."""
    return chains.find_balance_chain_breaks(Ledger.from_folder(spark, folder).log)


BALANCE_CHAIN_BREAKS_SQL = f"""
WITH seconds AS (
    SELECT iduser, dt, count(*) AS n_entries,
           list(balance_before) AS openings, list(balance_after) AS closings
    FROM {_WITH_BALANCES} GROUP BY ALL)
SELECT iduser, dt, lag(dt) OVER trail AS previous_dt, n_entries
FROM seconds WINDOW trail AS (PARTITION BY iduser ORDER BY dt)
QUALIFY NOT list_has_any(openings, lag(closings) OVER trail)
"""


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each account's balance against its latest balance in the audit log."""
    ledger = Ledger.from_folder(spark, folder)
    return reconciliation.compute_balance_differences(ledger.users, ledger.log)


BALANCE_RECONCILIATION_SQL = f"""
SELECT id_user, dt AS last_dt, CAST(user_balance AS DECIMAL(38,2)) - balance_after AS difference,
       CASE WHEN user_balance IS NULL THEN 'no_balance' WHEN dt IS NULL THEN 'no_history'
            WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS status
FROM users LEFT JOIN (SELECT * FROM {_EXECUTED} AND balance_after IS NOT NULL) ON iduser = id_user
QUALIFY row_number() OVER (
    PARTITION BY id_user ORDER BY dt DESC, abs(difference), difference DESC) = 1
"""


def recover_posting_order(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the order of a user's postings within the same second from their logged balances."""
    return chains.recover_posting_order(Ledger.from_folder(spark, folder).log)


RECOVER_POSTING_ORDER_SQL = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY iduser, dt, balance_before) AS n_opening,
              count(*) OVER (PARTITION BY iduser, dt, balance_after) AS n_closing
    FROM (SELECT DISTINCT iduser, dt, balance_before, balance_after FROM {_WITH_BALANCES})
    QUALIFY count(*) OVER (PARTITION BY iduser, dt) > 1),
followers AS MATERIALIZED (
    SELECT later.* FROM entries later JOIN entries earlier USING (iduser, dt)
    WHERE later.balance_before = earlier.balance_after
      AND later.balance_before <> earlier.balance_before
      AND later.n_opening = 1 AND earlier.n_closing = 1),
steps AS (
    SELECT iduser, dt, balance_before, balance_after, 1 AS step_no, balance_before AS chain_opening
    FROM (SELECT * FROM entries EXCEPT SELECT * FROM followers)
    UNION ALL
    SELECT iduser, dt, followers.balance_before, followers.balance_after, step_no + 1, chain_opening
    FROM steps JOIN followers USING (iduser, dt)
    WHERE followers.balance_before = steps.balance_after)
SELECT iduser, dt, balance_before, balance_after, step_no, chain_opening
FROM entries LEFT JOIN steps USING (iduser, dt, balance_before, balance_after)
"""


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate submissions in the journal."""
    return screening.find_duplicate_postings(
        Ledger.from_folder(spark, folder).operations
    )


DUPLICATE_POSTINGS_SQL = """
SELECT id_operation, lag(id_operation) OVER alike AS previous_operation, id_user, amount_oper,
       (epoch_us(dt) - lag(epoch_us(dt)) OVER alike) // 1000000 AS gap_seconds
FROM user_operations
WINDOW alike AS (PARTITION BY id_user, id_type_oper, amount_oper ORDER BY dt, id_operation)
QUALIFY epoch_us(dt) - lag(epoch_us(dt)) OVER alike <= 60000000
"""


def reversal_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversal in the journal to its original operation, if any."""
    return screening.match_reversals(Ledger.from_folder(spark, folder).operations)


REVERSAL_MATCHES_SQL = """
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, abs(amount_oper) AS size, row_number() OVER alike AS place,
           bool_or(amount_oper > 0) OVER alike AS any_original
    FROM user_operations WHERE amount_oper <> 0
    WINDOW alike AS (
        PARTITION BY id_user, id_type_oper, abs(amount_oper) ORDER BY dt, id_operation)),
walk(id_user, id_type_oper, size, place, open) AS (
    SELECT DISTINCT id_user, id_type_oper, size, CAST(1 AS BIGINT), CAST([] AS BIGINT[])
    FROM queue WHERE amount_oper < 0
    UNION ALL
    SELECT id_user, id_type_oper, size, place + 1,
           CASE WHEN amount_oper > 0 THEN list_prepend(id_operation, open) ELSE open[2:] END
    FROM walk JOIN queue USING (id_user, id_type_oper, size, place))
SELECT r.id_operation, r.id_user, r.amount_oper, o.id_operation AS original_operation,
       (epoch_us(r.dt) - epoch_us(o.dt)) // 1000000 AS delay_seconds,
       o.id_operation IS NULL AND any_original AS already_reversed
FROM queue r JOIN walk USING (id_user, id_type_oper, size, place)
LEFT JOIN user_operations o ON o.id_operation = open[1] WHERE r.amount_oper < 0
"""


def debit_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """For each debit, compute the account's debit count and sum over a trailing 24-hour window."""
    return screening.compute_debit_velocity(
        Ledger.from_folder(spark, folder).operations
    )


DEBIT_VELOCITY_SQL = """
SELECT id_operation, id_user, count(*) OVER span AS n_debits,
       sum(amount_oper) OVER span AS amount_debited
FROM user_operations WHERE direction = -1
WINDOW span AS (PARTITION BY id_user ORDER BY epoch_us(dt) RANGE 86399999999 PRECEDING)
"""


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find operations with amounts far above the account's median."""
    return screening.find_amount_outliers(Ledger.from_folder(spark, folder).operations)


AMOUNT_OUTLIERS_SQL = """
WITH medians AS (
    SELECT id_user, list(amount_oper ORDER BY amount_oper)[(count(*) + 1) // 2] AS median_amount
    FROM user_operations WHERE amount_oper > 0 GROUP BY id_user HAVING count(*) >= 10)
SELECT id_operation, id_user, amount_oper, median_amount,
       amount_oper / median_amount AS times_median
FROM user_operations JOIN medians USING (id_user) WHERE amount_oper > 50 * median_amount
"""


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Select a deterministic sample of operations weighted by amount (monetary unit sampling)."""
    ledger = Ledger.from_folder(spark, folder)
    return screening.select_audit_sample(ledger.operations, ledger.users)


AUDIT_SAMPLE_SQL = """
WITH lined_up AS (
    SELECT id_operation, id_currency, amount_oper,
           sum(amount_oper) OVER (PARTITION BY id_currency ORDER BY id_operation) AS running_amount
    FROM user_operations JOIN users USING (id_user) WHERE amount_oper > 0),
points AS (
    SELECT id_currency, CAST(unnest(range(1, 200, 2)) AS INT) * total * 0.005 AS point
    FROM (SELECT id_currency, sum(amount_oper) AS total FROM lined_up GROUP BY ALL))
SELECT id_operation, id_currency, amount_oper, running_amount, CAST(count(*) AS INT) AS n_hits
FROM lined_up JOIN points USING (id_currency)
WHERE point > running_amount - amount_oper AND point <= running_amount GROUP BY ALL
"""
