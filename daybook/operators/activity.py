"""User activity metrics: active users, retention, sessions and posting call outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    trunc,
    unix_micros,
    when,
)

from daybook.functions.days import (
    DAY_COL,
    ONE_MICROSECOND,
    calendar,
    day_of,
    filter_date_range,
    seconds_between,
)
from daybook.functions.money import CREDIT
from daybook.functions.payloads import (
    DENIED,
    EXECUTED,
    parse_complete_entries,
    with_payload_fields,
)
from daybook.operators.joins import prefilter_by_keys
from daybook.operators.ranges import sum_ranges_by_key
from daybook.operators.slices import running_min, running
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize

ACTIVITY_SPANS = (1, 7, 30)


def count_active_users(operations: DataFrame) -> DataFrame:
    """Return exact daily counts of new users and of users active in the last 1, 7 and 30 days.

    Each active day covers a user only until their next active day. This avoids double counting,
    so counts can be pre-aggregated before they are exploded over the following days.
    """
    max_span = max(ACTIVITY_SPANS)
    per_user = operations.groupBy("id_user").agg(
        sort_array(collect_set(to_date("dt"))).alias("days")
    )
    days_covered_sql = f"least(datediff(get(days, i + 1), day), {max_span}) AS n_days"
    visits = per_user.selectExpr(
        f"inline(transform(days, (day, i) -> struct(day AS visit, {days_covered_sql}, i = 0 AS is_first)))"
    )
    daily_counts = (
        visits.groupBy("visit", "n_days", "is_first")
        .count()
        .selectExpr("*", "explode(sequence(0, n_days - 1)) AS age")
        .withColumn(DAY_COL, date_add("visit", col("age")))
    )

    def count_users_where(condition: str) -> Column:
        return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    return (
        calendar(operations)
        .join(daily_counts, DAY_COL, "left")
        .groupBy(DAY_COL)
        .agg(
            *(
                count_users_where(f"age < {span}").alias(f"users_{span}d")
                for span in ACTIVITY_SPANS
            ),
            count_users_where("age = 0 AND is_first").alias("new_users"),
        )
    )


def compute_cohort_retention(operations: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first operation."""
    week = trunc(to_date("dt"), "week")
    active_counts = (
        operations.groupBy("id_user")
        .agg(collect_set(week).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy("cohort_week", expr("int(datediff(week, cohort_week) / 7) AS week_no"))
        .count()
    )
    return (
        active_counts.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week_no", "count"))).alias("by_week")
        )
        .withColumn("last_week", operations.agg(F.max(week)).scalar())
        .selectExpr(
            "*",
            "explode(sequence(0, int(datediff(last_week, cohort_week) / 7))) week_no",
        )
        .selectExpr(
            "cohort_week",
            "week_no",
            "by_week[0] AS cohort_size",
            "coalesce(try_element_at(by_week, week_no), 0) AS n_active",
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def sessionize_log(log: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Split each user's log entries into sessions separated by more than ``gap`` of inactivity.

    Entries in one time bucket of width ``gap`` always share a session. They are pre-aggregated per
    bucket, so the window processes at most one row per bucket regardless of the user's volume.
    """
    time_bucket = expr(
        f"unix_micros(dt) - pmod(unix_micros(dt), {gap // ONE_MICROSECOND})"
    )
    state = col("exec_state")
    bucket_totals = (
        with_payload_fields(log, "exec_state")
        .groupBy("iduser", time_bucket.alias("slot"))
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            count("*").alias("n_entries"),
            count_if(state == EXECUTED).alias("n_executed"),
            count_if(state == DENIED).alias("n_denied"),
        )
    )
    user_window = Window.partitionBy("iduser").orderBy("slot")
    is_new_session = col("start_dt") > lag("end_dt").over(user_window) + lit(gap)
    return (
        bucket_totals.withColumn("paused", is_new_session)
        .withColumn("session_no", count_if("paused").over(user_window))
        .groupBy("iduser", "session_no")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            *(
                F.sum(name).alias(name)
                for name in ("n_entries", "n_executed", "n_denied")
            ),
        )
        .drop("session_no")
    )


def compute_outcome_rates(log: DataFrame) -> DataFrame:
    """Compute the entry count, user count and share of each posting outcome per day and action."""
    counts = (
        with_payload_fields(log, "exec_state", "error")
        .filter(isnotnull("exec_state"))
        .groupBy(day_of(), "idaction", coalesce("error", "exec_state").alias("outcome"))
        .agg(count("*").alias("n_entries"), count_distinct("iduser").alias("n_users"))
    )
    total_entries = F.sum("n_entries").over(Window.partitionBy(DAY_COL, "idaction"))
    return counts.withColumn("share", col("n_entries") / total_entries)


def find_denial_recoveries(
    log: DataFrame, operations: DataFrame, max_wait: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find each denied debit's first successful retry within ``max_wait``, if any.

    A retry is an operation with the same user, type and amount. Credits between the denial and
    the retry are also counted.
    """
    debit_keys = ["id_user", "id_type_oper", "amount_oper"]
    denials = parse_complete_entries(
        log, DENIED, "id_type_oper", "amount_oper"
    ).distinct()
    denials = materialize(denials.withColumnRenamed("iduser", "id_user"), "denials")
    retry_candidates = prefilter_by_keys(operations, denials, debit_keys).select(
        *debit_keys, "dt", struct("dt", "id_operation").alias("operation")
    )
    # Sort in reverse chronological order, with denials before operations at the same timestamp.
    sort_keys = {
        "back": -unix_micros("dt"),
        "went_through": isnotnull("operation"),
        "tie": coalesce("operation.id_operation", lit(0)),
    }
    timeline = retry_candidates.unionByName(
        denials, allowMissingColumns=True
    ).withColumns(sort_keys)
    with_next = running(
        timeline, debit_keys, list(sort_keys), next=running_min("operation")
    )
    retry = when(col("next.dt") <= col("dt") + lit(max_wait), col("next"))
    retries = materialize(
        with_next.filter("NOT went_through").select(
            *debit_keys, "dt", retry.alias("retry")
        ),
        "retries",
    )

    wait_ranges = retries.filter("retry IS NOT NULL").withColumns(
        {"lo": unix_micros("dt") + 1, "hi": unix_micros("retry.dt")}
    )
    credit_counts = sum_ranges_by_key(
        prefilter_by_keys(
            operations.filter(col("direction") == CREDIT), wait_ranges, ["id_user"]
        ),
        wait_ranges,
        keys=["id_user"],
        range_id=["id_type_oper", "amount_oper", "dt", "retry"],
        n_credits=lit(1),
    )
    return credit_counts.unionByName(
        retries.filter("retry IS NULL"), allowMissingColumns=True
    ).select(
        col("id_user").alias("iduser"),
        "dt",
        "id_type_oper",
        "amount_oper",
        col("retry.id_operation").alias("retry_operation"),
        seconds_between("dt", "retry.dt").alias("wait_seconds"),
        "n_credits",
    )


def find_dormant_accounts(
    ledger: Ledger, as_of: date, min_idle_days: int = 30
) -> DataFrame:
    """Find accounts with a non-zero balance and no operations for ``min_idle_days`` to ``as_of``."""
    last_operations = (
        filter_date_range(ledger.operations, None, as_of)
        .groupBy("id_user")
        .agg(F.max("dt").alias("last_operation_dt"))
    )
    last_seen = (
        filter_date_range(ledger.log, None, as_of)
        .groupBy(col("iduser").alias("id_user"))
        .agg(F.max("dt").alias("last_seen_dt"))
    )
    return (
        ledger.users.filter("user_balance != 0")
        .join(last_operations, "id_user", "left")
        .withColumn("idle_days", datediff(lit(as_of), to_date("last_operation_dt")))
        .filter(isnull("idle_days") | (col("idle_days") >= min_idle_days))
        .join(last_seen, "id_user", "left")
        .select(
            "id_user", "user_balance", "last_operation_dt", "idle_days", "last_seen_dt"
        )
    )
