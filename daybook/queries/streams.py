"""Streaming queries that replay the stored tables in chunks, with a restart in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.posting import DECISION
from daybook.plans.books import BatchPoster
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.queries import audit_log, posting, sql
from daybook.sources import schemas
from daybook.sources.ledger import Ledger
from daybook.sources.replay import Feed, replay
from daybook.sources.warehouse import Warehouse
from daybook.streaming.alerts import DenialAlerts, UnloggedOperations
from daybook.streaming.posting import ingest_log, post_continuously
from daybook.streaming.totals import ContinuousConsolidation, LiveMonthlyReport


def post_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Post requests as they arrive and return the outcome of each."""
    ledger = Ledger.from_folder(spark, folder)
    poster = BatchPoster(
        Warehouse.scratch(spark), ledger.users, ledger.types, records=()
    )
    replay(
        partial(post_continuously, books=poster),
        Feed(schemas.REQUESTS, ledger.requests, "dt"),
    )
    return poster.outcomes().select(*DECISION)


POST_STREAM_SQL = posting.POST_OPERATIONS_SQL


def consolidate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily summary of closed days from a stream, including late-arriving rows."""
    ledger = Ledger.from_folder(spark, folder)
    job = ContinuousConsolidation(Warehouse.scratch(spark), ledger.users)
    replay(job.writer, Feed(schemas.OPERATIONS, ledger.operations, "id_operation"))
    return job.summary()


CONSOLIDATE_STREAM_SQL = f"""
WITH counted AS (SELECT *, {sql.day()} AS dt_date FROM user_operations JOIN users USING (id_user))
SELECT id_country, dt_date, id_type_oper, id_currency, sum(amount_oper) AS amount_aggregate
FROM counted WHERE dt_date + INTERVAL 27 HOUR <= (SELECT max({sql.utc_timestamp()}) FROM counted)
GROUP BY ALL
"""


def period_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update the month-to-date turnover and commission report as operations arrive."""
    ledger = Ledger.from_folder(spark, folder)
    job = LiveMonthlyReport(Warehouse.scratch(spark), ledger)
    replay(job.writer, Feed(schemas.OPERATIONS, ledger.operations, "id_operation"))
    return job.report()


PERIOD_REPORT_STREAM_SQL = f"""
WITH nets AS (
    SELECT {sql.trunc_month()} AS month_start, id_country, id_type_oper, commission, count(*) AS n,
           {sql.divide_by_rate("sum(amount_oper)")} AS net
    FROM user_operations JOIN users USING (id_user) JOIN countries USING (id_country)
    JOIN currencies USING (id_currency) JOIN type_opers USING (id_type_oper)
    GROUP BY month_start, id_country, id_type_oper, commission, id_currency, base_rate)
SELECT month_start, id_country, id_type_oper, CAST(sum(n) AS BIGINT) AS n_operations,
       {sql.FIGURE_TOTALS}
FROM nets GROUP BY month_start, id_country, id_type_oper
"""


def log_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the audit log from a stream, deduplicating by key."""
    ledger = Ledger.from_folder(spark, folder)
    log = PartitionedAuditLog(Warehouse.scratch(spark))
    replay(partial(ingest_log, log=log), Feed(schemas.USER_LOG, ledger.log, "dt"))
    return log.read()


LOG_INGEST_STREAM_SQL = audit_log.MIGRATE_LOG_SQL


def unlogged_operations_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find operations with no audit entry by matching the journal and audit log streams."""
    ledger = Ledger.from_folder(spark, folder)
    job = UnloggedOperations(Warehouse.scratch(spark))
    operations_feed = Feed(schemas.OPERATIONS, ledger.operations, "dt")
    replay(job.writer, operations_feed, Feed(schemas.USER_LOG, ledger.log, "dt"))
    job.finish()
    return job.alerts()


UNLOGGED_OPERATIONS_STREAM_SQL = f"""
SELECT id_operation, dt, id_user, id_type_oper, amount_oper
FROM user_operations ANTI JOIN (
    SELECT iduser AS id_user, * FROM {sql.PARSED_LOG} WHERE exec_state = 'executed'
) USING (id_user, dt, id_type_oper, amount_oper)
"""


def denial_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for users with at least three denials in a ten-minute sliding window."""
    ledger = Ledger.from_folder(spark, folder)
    job = DenialAlerts(Warehouse.scratch(spark))
    replay(job.writer, Feed(schemas.USER_LOG, ledger.log, "dt"))
    return job.alerts()


DENIAL_ALERT_STREAM_SQL = f"""
WITH windows AS (
    SELECT iduser, amount_oper,
           time_bucket(INTERVAL 5 MINUTE, {sql.utc_timestamp()})
               - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM {sql.PARSED_LOG} WHERE exec_state = 'denied')
SELECT iduser, window_start, count(*) AS n_denials, sum(amount_oper) AS amount_denied
FROM windows GROUP BY ALL HAVING count(*) >= 3
"""
