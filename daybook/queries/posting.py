"""Queries that post pending requests to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from daybook.functions.days import DAY_COL, day_of
from daybook.operators import controls, posting, reports
from daybook.plans.books import BatchPoster
from daybook.plans.consolidation import IncrementalSummary
from daybook.plans.loading import StoredLedger
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.queries import sql
from daybook.queries.arguments import (
    AS_OF_AFTER_POSTING,
    FIRST_POSTING_RUN,
    QUARTER_START,
)
from daybook.queries.stages import run_stages
from daybook.sources.ledger import Ledger
from daybook.sources.store import AUDIT_LOG, JOURNAL
from daybook.sources.warehouse import Warehouse


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request against operation types and users without updating balances."""
    ledger = Ledger.from_folder(spark, folder)
    return posting.validate_requests(ledger.requests, ledger.users, ledger.types)


VALIDATE_REQUESTS_SQL = """
SELECT request_id, direction,
       CAST(CASE WHEN direction IS NULL THEN 0 WHEN direction = 1 THEN 1
                 WHEN direction = -1 THEN 2 END AS BIGINT) AS action_id,
       user_balance AS opening_balance,
       CASE WHEN id_user IS NULL THEN 'constraint violation'
            WHEN direction IS NULL THEN 'invalid id_type_oper'
            WHEN direction NOT IN (1, -1) THEN 'constraint violation'
            WHEN user_balance IS NULL THEN 'invalid id_user'
            WHEN amount_oper IS NULL THEN 'constraint violation' END AS error
FROM requests LEFT JOIN type_opers USING (id_type_oper) LEFT JOIN users USING (id_user)
"""


def post_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Post all requests, write balances, journal and audit log, and return each outcome."""
    return (
        _post_all_requests(spark, folder, JOURNAL, AUDIT_LOG)
        .outcomes()
        .select(*posting.DECISION)
    )


POST_OPERATIONS_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES}
SELECT request_id, exec_state, error, balance_before, balance_after FROM outcomes
"""


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Post all requests and return the stored account balances."""
    return _post_all_requests(spark, folder).balances()


CLOSING_BALANCES_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES},
latest AS (
    SELECT id_user, arg_max(balance_after, (dt, request_id)) AS balance
    FROM outcomes WHERE exec_state = 'executed' GROUP BY id_user)
SELECT id_user, coalesce(balance, user_balance) AS user_balance, id_currency, id_country
FROM users LEFT JOIN latest USING (id_user)
"""


def journal_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Post all requests and return the resulting journal entries."""
    return _post_all_requests(spark, folder, JOURNAL).journal().drop(DAY_COL)


JOURNAL_ENTRIES_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES}
SELECT request_id AS id_operation, dt, id_user, id_type_oper, direction, amount_oper
FROM outcomes WHERE exec_state = 'executed'
"""


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Post all requests and return the resulting audit entries with their JSON payloads."""
    return _post_all_requests(spark, folder, AUDIT_LOG).audit_log().drop(DAY_COL)


AUDIT_LOG_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES}
SELECT dt, id_user AS iduser,
       CAST(CASE direction WHEN 1 THEN 1 WHEN -1 THEN 2 ELSE 0 END AS BIGINT) AS idaction,
       concat('{{"exec_state":"', exec_state, '"', ',"error":"' || error || '"',
              ',"amount_oper":', coalesce(CAST(amount_oper AS VARCHAR), 'null'),
              ',"id_type_oper":', coalesce(CAST(id_type_oper AS VARCHAR), 'null'),
              CASE WHEN error IS NULL THEN
                   ',"balance_before":' || balance_before || ',"balance_after":' || balance_after
              END, '}}') AS params
FROM outcomes WHERE error IS DISTINCT FROM 'constraint violation'
"""


def post_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Post one batch per day over two incremental runs and return daily control totals."""
    ledger = Ledger.from_folder(spark, folder)
    poster = _create_poster(ledger)
    poster.post_days(ledger.requests, until=FIRST_POSTING_RUN)
    poster.post_days(ledger.requests)
    return posting.control_totals(poster.outcomes())


POST_DAILY_BATCHES_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES}
SELECT {sql.day()} AS dt_date,
       count(*) FILTER (exec_state = 'executed') AS n_executed,
       count(*) FILTER (exec_state = 'denied') AS n_denied,
       count(*) FILTER (exec_state = 'error') AS n_failed,
       coalesce(sum(amount_oper) FILTER (error IS NULL AND direction = 1), 0) AS credited,
       coalesce(sum(amount_oper) FILTER (error IS NULL AND direction = -1), 0) AS debited,
       count(DISTINCT id_user) FILTER (error IS NULL) AS n_users
FROM outcomes GROUP BY ALL
"""


def post_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Post to the existing journal, update the summary and build the totals report from it."""
    ledger = Ledger.from_folder(spark, folder)
    poster = _create_poster(ledger, JOURNAL)
    poster.open_with(journal=ledger.operations)
    poster.post(ledger.requests)
    summary = IncrementalSummary(poster.warehouse)
    summary.follow(poster)
    return reports.build_totals_report(summary.table.read(), ledger)


POST_AND_REPORT_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES},
journal AS (
    SELECT id_user, id_type_oper, amount_oper FROM user_operations
    UNION ALL
    SELECT id_user, id_type_oper, amount_oper FROM outcomes WHERE exec_state = 'executed'),
nets AS (
    SELECT id_country, id_type_oper, commission, count(*) AS n,
           {sql.divide_by_rate("sum(amount_oper)")} AS net
    FROM journal JOIN users USING (id_user) JOIN countries USING (id_country)
    JOIN currencies USING (id_currency) JOIN type_opers USING (id_type_oper)
    GROUP BY id_country, id_type_oper, commission, id_currency, base_rate)
SELECT id_country, id_type_oper, CAST(sum(n) AS BIGINT) AS n_operations, {sql.FIGURE_TOTALS}
FROM nets GROUP BY id_country, id_type_oper
"""


def post_and_rotate_log(spark: SparkSession, folder: str) -> DataFrame:
    """Post to the existing audit log, rotate it and count old, new and retained rows per day."""
    ledger = Ledger.from_folder(spark, folder)
    poster = _create_poster(ledger, AUDIT_LOG)
    poster.open_with(audit_log=ledger.log)
    poster.post(ledger.requests)
    PartitionedAuditLog(poster.warehouse).rotate(AS_OF_AFTER_POSTING)
    logs = {
        "n_old": ledger.log,
        "n_new": posting.build_audit_entries(poster.outcomes()),
        "n_kept": poster.audit_log(),
    }
    old, new, retained = (
        df.select(day_of(), lit(name).alias("log")) for name, df in logs.items()
    )
    counts = [count_if(col("log") == name).alias(name) for name in logs]
    return old.union(new).union(retained).groupBy(DAY_COL).agg(*counts)


POST_AND_ROTATE_LOG_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES},
entries AS (
    SELECT {sql.day()} AS dt_date, true AS is_old FROM log_users
    UNION ALL
    SELECT {sql.day()}, false FROM outcomes WHERE error IS DISTINCT FROM 'constraint violation')
SELECT dt_date, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new,
       count(*) FILTER (dt_date >= DATE '2026-04-23') AS n_kept
FROM entries GROUP BY dt_date
"""


def run_shared_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stored ledger's control totals after each of load, post, consolidate and rotate."""

    def compute_control_totals(warehouse: Warehouse) -> DataFrame:
        stored_ledger = StoredLedger(warehouse)
        return controls.compute_ledger_totals(
            stored_ledger.ledger(), stored_ledger.current_summary()
        )

    def consolidate(warehouse: Warehouse) -> None:
        stored_ledger = StoredLedger(warehouse)
        ledger = stored_ledger.ledger()
        stored_ledger.summary().consolidate_closed_days(
            ledger.operations, ledger.users, AS_OF_AFTER_POSTING, QUARTER_START
        )

    return run_stages(
        spark,
        compute_control_totals,
        load=lambda warehouse: StoredLedger(warehouse).load_folder(folder),
        post=lambda warehouse: BatchPoster(warehouse).post(
            Ledger.from_folder(spark, folder).requests
        ),
        consolidate=consolidate,
        rotate=lambda warehouse: PartitionedAuditLog(warehouse).rotate(
            AS_OF_AFTER_POSTING
        ),
    )


RUN_SHARED_LEDGER_SQL = f"""
WITH RECURSIVE {sql.OUTCOMES},
stages(stage, step) AS (VALUES ('load', 0), ('post', 1), ('consolidate', 2), ('rotate', 3)),
posted AS (FROM outcomes WHERE exec_state = 'executed'),
journal AS (
    SELECT step, dt, id_user, id_type_oper, amount_oper FROM stages, user_operations
    UNION ALL SELECT step, dt, id_user, id_type_oper, amount_oper
    FROM stages, posted WHERE step >= 1),
logged AS (
    SELECT step, dt FROM stages, {sql.PARSED_LOG} WHERE exec_state = 'executed'
    UNION ALL SELECT step, dt FROM stages, posted WHERE step >= 1),
money AS (
    SELECT step, user_balance AS amount FROM stages, users
    UNION ALL SELECT step, amount_oper * direction FROM stages, posted WHERE step >= 1),
summary AS (
    SELECT step, amount_aggregate AS amount FROM stages, operations_aggregates
    WHERE step < 2 OR dt_date NOT BETWEEN '2026-01-01' AND '2026-04-29'
    UNION ALL SELECT step, amount_oper FROM journal JOIN users USING (id_user)
    WHERE step >= 2 AND {sql.day()} BETWEEN '2026-01-01' AND '2026-04-29'),
nets AS (
    SELECT step, {sql.divide_by_rate("sum(amount_oper)")} AS net
    FROM journal JOIN users USING (id_user) JOIN countries USING (id_country)
    JOIN currencies USING (id_currency) JOIN type_opers USING (id_type_oper)
    GROUP BY step, id_country, id_type_oper, id_currency, base_rate)
SELECT stage,
       (SELECT count(*) FROM journal WHERE step = s.step) AS n_operations,
       (SELECT count(*) FROM logged
        WHERE step = s.step AND (step < 3 OR {sql.day()} >= '2026-04-23')) AS n_logged,
       (SELECT coalesce(sum(amount), 0) FROM money WHERE step = s.step) AS balance_total,
       (SELECT coalesce(sum(amount), 0) FROM summary WHERE step = s.step) AS summary_total,
       (SELECT coalesce(sum(net), 0) FROM nets WHERE step = s.step) AS report_net
FROM stages s
"""


def retry_denied_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Retry denied debits against the remaining balances until no more can be executed."""
    ledger = Ledger.from_folder(spark, folder)
    return posting.retry_denied(ledger.requests, ledger.users, ledger.types)


def required_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top-up each account needs so that none of its pending debits is denied."""
    ledger = Ledger.from_folder(spark, folder)
    return posting.compute_required_funding(ledger.requests, ledger.users, ledger.types)


REQUIRED_FUNDING_SQL = """
WITH applied AS (
    SELECT *, -user_balance - sum(amount_oper * direction)
              OVER (PARTITION BY id_user ORDER BY dt, request_id) AS shortfall
    FROM requests JOIN type_opers USING (id_type_oper) JOIN users USING (id_user)
    WHERE amount_oper IS NOT NULL AND direction IN (1, -1))
SELECT id_user, max(shortfall) AS top_up,
       first(request_id ORDER BY shortfall DESC, dt, request_id) AS peak_request,
       first(request_id ORDER BY dt, request_id) AS first_short_request
FROM applied WHERE direction = -1 AND shortfall > 0 GROUP BY id_user
"""


def arrival_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests whose outcome differs between event-time and arrival-order posting."""
    ledger = Ledger.from_folder(spark, folder)
    return posting.find_arrival_order_changes(
        ledger.requests, ledger.users, ledger.types
    )


ARRIVAL_ORDER_CHANGES_SQL = f"""
SELECT request_id, by_time.id_user, by_time.amount_oper,
       by_time.exec_state AS state_by_time, by_arrival.exec_state AS state_by_arrival
FROM (WITH RECURSIVE {sql.OUTCOMES} SELECT * FROM outcomes) AS by_time
JOIN (WITH RECURSIVE {sql.outcomes("request_id")} SELECT * FROM outcomes) AS by_arrival
USING (request_id) WHERE state_by_time <> state_by_arrival
"""


def _create_poster(ledger: Ledger, *records: str) -> BatchPoster:
    return BatchPoster(
        Warehouse.scratch(ledger.spark), ledger.users, ledger.types, records
    )


def _post_all_requests(spark: SparkSession, folder: str, *records: str) -> BatchPoster:
    ledger = Ledger.from_folder(spark, folder)
    poster = _create_poster(ledger, *records)
    poster.post(ledger.requests)
    return poster
