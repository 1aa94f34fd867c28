"""Queries for loading the ledger and maintaining its daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from daybook.functions.days import filter_time_range
from daybook.operators import summaries
from daybook.plans.consolidation import DailySummary, IncrementalSummary, repair_summary
from daybook.plans.loading import StoredLedger
from daybook.queries import sql
from daybook.queries.arguments import (
    AS_OF,
    FIRST_MERGE_BEFORE,
    QUARTER_START,
    SAMPLE_DAY,
)
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and store the seven ledger tables, then return the stored copy's control totals."""
    stored_ledger = StoredLedger(Warehouse.scratch(spark))
    stored_ledger.load_folder(folder)
    return stored_ledger.control_totals()


LOAD_LEDGER_SQL = f"""
WITH all_rows(table_name, dt_date, amount) AS (
    SELECT 'operations_aggregates', dt_date, amount_aggregate FROM operations_aggregates
    UNION ALL SELECT 'user_operations', {sql.day()}, amount_oper FROM user_operations
    UNION ALL SELECT 'log_users', {sql.day()}, NULL FROM log_users
    UNION ALL SELECT 'users', NULL, user_balance FROM users
    UNION ALL SELECT 'currencies', NULL, NULL FROM currencies
    UNION ALL SELECT 'countries', NULL, NULL FROM countries
    UNION ALL SELECT 'type_opers', NULL, NULL FROM type_opers)
SELECT table_name, coalesce(strftime(dt_date, 'p%Y%m%d'), 'all') AS partition_name,
       count(*) AS n_rows, sum(amount) AS amount_total
FROM all_rows GROUP BY ALL
"""


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate turnover for the full journal by country, day, operation type and currency."""
    ledger = Ledger.from_folder(spark, folder)
    return summaries.build_daily_summary(ledger.operations, ledger.users)


DAILY_SUMMARY_SQL = f"""
SELECT id_country, {sql.day()} AS dt_date, id_type_oper, id_currency,
       sum(amount_oper) AS amount_aggregate
FROM user_operations JOIN users USING (id_user) GROUP BY ALL
"""


def _recomputed_summary_sql(first: str, last: str) -> str:
    return f"""
SELECT id_country, dt_date, id_type_oper, amount_aggregate
FROM operations_aggregates WHERE dt_date NOT BETWEEN '{first}' AND '{last}'
UNION ALL
SELECT id_country, {sql.day()}, id_type_oper, sum(amount_oper)
FROM user_operations JOIN users USING (id_user)
WHERE {sql.day()} BETWEEN '{first}' AND '{last}' GROUP BY ALL
"""


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute one day of the stored summary and return the updated table."""
    ledger = Ledger.from_folder(spark, folder)
    summary = _create_writable_summary(ledger)
    summary.consolidate_day(ledger.operations, ledger.users, SAMPLE_DAY)
    return summary.table.read()


UPSERT_SUMMARY_SQL = _recomputed_summary_sql("2026-03-16", "2026-03-16")


def consolidate_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored summary after a nightly run backfills the quarter's closed days."""
    ledger = Ledger.from_folder(spark, folder)
    summary = _create_writable_summary(ledger)
    summary.consolidate_closed_days(
        ledger.operations, ledger.users, AS_OF, since=QUARTER_START
    )
    return summary.table.read()


CONSOLIDATE_CLOSED_DAYS_SQL = _recomputed_summary_sql("2026-01-01", "2026-03-30")


def merge_new_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new journal rows into a stored summary and return each group with its merge result."""
    ledger = Ledger.from_folder(spark, folder)
    operations_df = ledger.operations
    first_new_id = (
        filter_time_range(operations_df, FIRST_MERGE_BEFORE, None)
        .agg(F.min("id_operation"))
        .first()[0]
    )
    summary = IncrementalSummary(Warehouse.scratch(spark))
    if first_new_id is not None:
        summary.merge_new(
            operations_df.filter(col("id_operation") < first_new_id), ledger.users
        )
    summary.merge_new(operations_df, ledger.users)
    merge_result = (
        when(col("first_operation") >= first_new_id, "inserted")
        .when(col("last_operation") >= first_new_id, "updated")
        .otherwise("unchanged")
    )
    return summary.table.read().select(
        *summaries.CURRENCY_SUMMARY_GROUP,
        "amount_aggregate",
        merge_result.alias("merge_result"),
    )


MERGE_NEW_OPERATIONS_SQL = f"""
WITH marked AS (
    SELECT *, id_operation >= (
        SELECT min(id_operation) FROM user_operations
        WHERE {sql.utc_timestamp()} >= '2026-03-20 14:00:00') AS is_new
    FROM user_operations)
SELECT id_country, {sql.day()} AS dt_date, id_type_oper, id_currency,
       sum(amount_oper) AS amount_aggregate,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM marked JOIN users USING (id_user) GROUP BY ALL
"""


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source summary to the journal; flag missing, stale, duplicate, obsolete rows."""
    ledger = Ledger.from_folder(spark, folder)
    return summaries.compute_summary_drift(
        ledger.summary, ledger.operations, ledger.users
    )


SUMMARY_DRIFT_SQL = f"""
WITH kept AS (
    SELECT dt_date, id_country, id_type_oper, count(*) AS n, sum(amount_aggregate) AS stored_amount
    FROM operations_aggregates WHERE dt_date IN {sql.calendar("user_operations")} GROUP BY ALL),
fresh AS (
    SELECT {sql.day()} AS dt_date, id_country, id_type_oper, sum(amount_oper) AS journal_amount
    FROM user_operations JOIN users USING (id_user) GROUP BY ALL)
SELECT dt_date, id_country, id_type_oper, coalesce(n, 0) AS n_stored, stored_amount, journal_amount,
       CASE WHEN n IS NULL THEN 'missing' WHEN journal_amount IS NULL THEN 'obsolete'
            WHEN n > 1 THEN 'repeated' WHEN stored_amount <> journal_amount THEN 'stale'
            ELSE 'current' END AS status
FROM kept FULL JOIN fresh USING (dt_date, id_country, id_type_oper)
"""


def summary_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store the source summary to remove double counting caused by reruns."""
    return repair_summary(
        Warehouse.scratch(spark), Ledger.from_folder(spark, folder).summary
    )


SUMMARY_REPAIR_SQL = """
SELECT id_country, dt_date, id_type_oper, amount_aggregate, id_aggr_oper,
       count(*) OVER same_group - 1 AS n_dropped,
       sum(amount_aggregate) OVER same_group - amount_aggregate AS amount_dropped
FROM operations_aggregates
WINDOW same_group AS (PARTITION BY id_country, dt_date, id_type_oper)
QUALIFY id_aggr_oper = max(id_aggr_oper) OVER same_group
"""


def _create_writable_summary(ledger: Ledger) -> DailySummary:
    summary = DailySummary(Warehouse.scratch(ledger.spark))
    summary.open_with(ledger.summary)
    return summary
