"""Queries for audit log partitioning, migration, retention and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from daybook.functions.days import DAY_COL, filter_before, calendar
from daybook.operators import audit_log
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.queries import sql
from daybook.queries.arguments import AS_OF, FIRST_COPY_BEFORE, ROTATED_AT, SAMPLE_DAY
from daybook.queries.stages import run_stages
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse

_NAME = "strftime(dt_date, 'p%Y%m%d') AS partition_name"
_UPPER_BOUND = "CAST(dt_date + 1 AS TIMESTAMP) AS upper_bound"


def partition_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """List the daily partitions required by the audit log, with their names and upper bounds."""
    return audit_log.build_partition_calendar(_read_log(spark, folder))


PARTITION_CALENDAR_SQL = (
    f"SELECT dt_date, {_NAME}, {_UPPER_BOUND} FROM {sql.calendar('log_users')}"
)


def dedup_log(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the log by user, action and timestamp, with row and distinct payload counts."""
    return audit_log.deduplicate_with_counts(_read_log(spark, folder))


DEDUP_LOG_SQL = """
SELECT dt, iduser, idaction, min(params) AS params,
       count(*) AS n_rows, count(DISTINCT params) AS n_payloads
FROM log_users GROUP BY ALL
"""


def migrate_log(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the audit log to a keyed table partitioned by day and return the published rows."""
    log = PartitionedAuditLog(Warehouse.scratch(spark))
    log.migrate(_read_log(spark, folder))
    return log.published()


MIGRATE_LOG_SQL = f"""
SELECT dt, iduser, idaction, min(params) AS params, {sql.day()} AS dt_date
FROM log_users GROUP BY ALL
"""


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per daily partition of the deduplicated audit log, including empty partitions."""
    return audit_log.compute_partition_stats(_read_log(spark, folder))


PARTITION_STATS_SQL = f"""
SELECT {_NAME}, count(dt) AS table_rows, {_UPPER_BOUND}
FROM {sql.calendar("log_users")} LEFT JOIN ({MIGRATE_LOG_SQL}) USING (dt_date) GROUP BY dt_date
"""


def stored_log_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per stored log partition after each stage: migration, rotation and catch-up."""
    source_df = _read_log(spark, folder)
    return run_stages(
        spark,
        lambda warehouse: PartitionedAuditLog(warehouse).partitions(),
        migrate=lambda warehouse: PartitionedAuditLog(warehouse).migrate(
            filter_before(source_df, ROTATED_AT)
        ),
        rotate=lambda warehouse: PartitionedAuditLog(warehouse).rotate(AS_OF),
        catch_up=lambda warehouse: PartitionedAuditLog(warehouse).migrate(source_df),
    )


STORED_LOG_PARTITIONS_SQL = f"""
WITH log_keys AS (SELECT DISTINCT dt, iduser, idaction, {sql.day()} AS dt_date FROM log_users),
early AS (FROM log_keys WHERE {sql.utc_timestamp()} < '2026-03-31 02:00:00'),
rotated AS (FROM {sql.calendar("early")} UNION SELECT DATE '2026-03-31' + unnest([0, 1, 2])),
listed AS (
    SELECT 'migrate' AS stage, * FROM {sql.calendar("early")} LEFT JOIN early USING (dt_date)
    UNION ALL SELECT 'rotate', * FROM rotated LEFT JOIN early USING (dt_date)
    UNION ALL SELECT 'catch_up', *
    FROM (FROM rotated UNION FROM {sql.calendar("log_keys")}) LEFT JOIN log_keys USING (dt_date))
SELECT stage, {_NAME}, count(dt) AS table_rows, {_UPPER_BOUND}
FROM listed WHERE stage = 'migrate' OR dt_date >= '2026-03-24' GROUP BY stage, dt_date
"""


def read_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Read one daily partition of the deduplicated audit log by name."""
    log = PartitionedAuditLog(Warehouse.scratch(spark))
    log.add_missing_keys(_read_log(spark, folder))
    return log.read_partition(f"p{SAMPLE_DAY:%Y%m%d}")


READ_PARTITION_SQL = f"""
SELECT dt, iduser, idaction, params FROM ({MIGRATE_LOG_SQL}) WHERE dt_date = '2026-03-16'
"""


def cut_over(spark: SparkSession, folder: str) -> DataFrame:
    """Run a cutover to a stale copy, which fails validation and is backfilled, then published."""
    source_df = _read_log(spark, folder)
    log = PartitionedAuditLog(Warehouse.scratch(spark))
    log.add_missing_keys(filter_before(source_df, FIRST_COPY_BEFORE))
    initial_validation_df = log.cut_over(source_df)
    published_counts_df = (
        log.published().groupBy(DAY_COL).agg(count("*").alias("published_rows"))
    )
    return initial_validation_df.join(published_counts_df, DAY_COL)


CUT_OVER_SQL = f"""
WITH log_keys AS (
    SELECT dt, iduser, idaction, count(*) AS n, {sql.utc_timestamp()} < '2026-03-30 12:00:00' AS copied
    FROM log_users GROUP BY ALL)
SELECT {sql.day()} AS dt_date, CAST(sum(n) AS BIGINT) AS source_rows,
       count(*) FILTER (copied) AS target_rows, count(*) FILTER (NOT copied) AS missing_keys,
       EXISTS (FROM log_keys WHERE NOT copied) AS refused, count(*) AS published_rows
FROM log_keys GROUP BY dt_date
"""


def rotation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the daily audit log partitions that a nightly rotation would drop, keep or create."""
    return audit_log.plan_rotation(calendar(_read_log(spark, folder)), AS_OF)


ROTATION_PLAN_SQL = f"""
SELECT {_NAME}, dt_date,
       CASE WHEN is_there IS NULL THEN 'create' WHEN dt_date < '2026-03-24' THEN 'drop'
            ELSE 'keep' END AS action
FROM (SELECT dt_date, true AS is_there FROM {sql.calendar("log_users")})
FULL JOIN (SELECT DATE '2026-03-31' + unnest([0, 1, 2]) AS dt_date) USING (dt_date)
"""


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log after a nightly rotation drops its expired daily partitions."""
    log = PartitionedAuditLog(Warehouse.scratch(spark))
    log.append(_read_log(spark, folder), "history")
    log.rotate(AS_OF)
    return log.read()


APPLY_RETENTION_SQL = f"""
SELECT dt, iduser, idaction, params, {sql.day()} AS dt_date
FROM log_users WHERE dt_date >= '2026-03-24'
"""


def parse_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the audit log's JSON payloads into typed columns."""
    return audit_log.parse_log(_read_log(spark, folder))


PARSE_AUDIT_LOG_SQL = f"""
SELECT dt, iduser, idaction,
       CASE WHEN params IS NULL THEN 'none' WHEN exec_state IS NULL THEN 'other'
            ELSE 'posting' END AS payload_kind,
       exec_state, error, id_type_oper, amount_oper, balance_before, balance_after
FROM {sql.PARSED_LOG}
"""


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger.from_folder(spark, folder).log
