"""Deduplication, daily partitioning and payload parsing for the audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from daybook.functions.days import (
    DAY_COL,
    DaySpan,
    calendar,
    day_of,
    start_of_next_day,
    partition_name,
)
from daybook.functions.payloads import FIELD_TYPES, with_payload_fields
from daybook.operators.slices import Slices

LOG_KEY = ("dt", "iduser", "idaction")

# Besides today, rotation retains RETENTION_DAYS past days and plans DAYS_AHEAD future partitions.
RETENTION_DAYS = 7
DAYS_AHEAD = 2

# Approximate number of rows per hash bucket when deduplicating and writing a day's new rows.
PART_ROWS = 2_000_000


def first_kept_day(as_of: date, retention_days: int = RETENTION_DAYS) -> date:
    """Return the oldest day retained by a rotation on ``as_of``."""
    if retention_days < 0:
        raise ValueError("keep_days must not be negative")
    return as_of - timedelta(days=retention_days)


def deduplicate_by_key(log: DataFrame) -> DataFrame:
    """Deduplicate by user, action and timestamp, keeping the minimum payload for determinism."""
    return log.groupBy(*LOG_KEY).agg(F.min("params").alias("params"))


def get_new_log_entries(
    log: DataFrame, stored: DataFrame, spans: Sequence[DaySpan]
) -> DataFrame:
    """Return deduplicated entries whose keys are not in ``stored``, partitioned for writing by day.

    Deduplication matches ``deduplicate_by_key``, and ``spans`` must describe ``log``. A single
    shuffle by day and key hash bucket handles deduplication, comparison and file layout. Rows are
    deduplicated before that shuffle only if there is a hot key.
    """
    if _has_hot_key(log, [span.n_rows for span in spans]):
        log = deduplicate_by_key(log)
    combined = log.select(*LOG_KEY, "params", lit(False).alias("is_stored")).union(
        stored.select(*LOG_KEY, lit(None), lit(True))
    )
    bucket_counts_sql = ", ".join(
        f"DATE '{span.day}', {1 + span.n_rows // PART_ROWS}" for span in spans
    )
    bucket = pmod(xxhash64(*LOG_KEY), expr(f"map({bucket_counts_sql})[{DAY_COL}]"))
    sort_keys = [DAY_COL, "part", "iduser", "dt", "idaction"]
    return (
        combined.withColumn(DAY_COL, day_of())
        .withColumn("part", bucket)
        .repartition(DAY_COL, "part")
        .groupBy(sort_keys)
        .agg(F.min("params").alias("params"), bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .sortWithinPartitions(sort_keys)
    )


def deduplicate_with_counts(log: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, adding row and distinct payload counts per key."""
    if not _has_hot_key(log):
        log = log.repartition(*LOG_KEY)
    payload_counts = log.groupBy(*LOG_KEY, "params").count()
    return payload_counts.groupBy(*LOG_KEY).agg(
        F.min("params").alias("params"),
        F.sum("count").alias("n_rows"),
        count("params").alias("n_payloads"),
    )


def build_partition_calendar(log: DataFrame) -> DataFrame:
    """List the daily partitions covering the log, with their names and exclusive upper bounds."""
    return calendar(log).select(
        DAY_COL, partition_name(), start_of_next_day().alias("upper_bound")
    )


def compute_partition_stats(log: DataFrame) -> DataFrame:
    """Return the exact distinct key count of each daily partition, including empty days."""
    return count_rows_per_partition(
        calendar(log), log.select(*LOG_KEY).distinct().select(day_of())
    )


def count_rows_per_partition(days: DataFrame, df: DataFrame) -> DataFrame:
    """Return the partition name, row count in ``df`` and upper bound for each day in ``days``."""
    return days.join(df.groupBy(DAY_COL).count(), DAY_COL, "left").select(
        partition_name(),
        coalesce("count", lit(0)).alias("table_rows"),
        start_of_next_day().alias("upper_bound"),
    )


def plan_rotation(
    existing_days: DataFrame, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Determine which daily partitions a rotation on ``as_of`` would drop, keep or create."""
    upcoming_days = existing_days.sparkSession.range(
        DAYS_AHEAD + 1, numPartitions=1
    ).select(
        date_add(lit(as_of), col("id").cast("int")).alias(DAY_COL),
        lit(False).alias("exists"),
    )
    action = (
        when(~bool_or("exists"), "create")
        .when(col(DAY_COL) < first_kept_day(as_of, retention_days), "drop")
        .otherwise("keep")
    )
    return (
        existing_days.select(DAY_COL, lit(True).alias("exists"))
        .union(upcoming_days)
        .groupBy(DAY_COL)
        .agg(action.alias("action"))
        .select(partition_name(), DAY_COL, "action")
    )


def compare_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """For each day in ``source``, count the rows on both sides and keys missing from ``target``."""
    combined = source.select(*LOG_KEY, lit(True).alias("in_source")).union(
        target.select(*LOG_KEY, lit(False))
    )
    per_key = combined.groupBy(*LOG_KEY).agg(
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(NOT in_source) AS target_rows"),
    )
    per_day = per_key.groupBy(day_of()).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        expr("count_if(target_rows = 0) AS missing_keys"),
    )
    return per_day.filter("source_rows > 0")


def parse_log(log: DataFrame) -> DataFrame:
    """Parse each log row's payload into typed columns and classify the payload kind."""
    payload_kind = (
        when(isnull("params"), "none")
        .when(isnotnull("exec_state"), "posting")
        .otherwise("other")
    )
    return with_payload_fields(log, *FIELD_TYPES).select(
        *LOG_KEY, payload_kind.alias("payload_kind"), *FIELD_TYPES
    )


def _has_hot_key(log: DataFrame, rows_per_day: Sequence[int] | None = None) -> bool:
    """Check for key skew. Keys never span days, so the largest day bounds any key's row count."""
    return Slices.sample(log, LOG_KEY, sizes=rows_per_day).cuts is not None
