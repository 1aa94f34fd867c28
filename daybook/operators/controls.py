"""Data quality controls for rules that the schema and the reports do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    least,
    lit,
    to_date,
    when,
)

from daybook.functions.days import (
    CLOSING_DELAY,
    MONTH_COL,
    day_of,
    month_of,
    start_of_next_day,
    seconds_between,
)
from daybook.functions.money import TOTAL, VALUE_TYPE, total, sum_or_zero
from daybook.functions.payloads import EXECUTED, parse_entries_in_state
from daybook.operators.audit_log import LOG_KEY, deduplicate_by_key
from daybook.operators.joins import is_broadcastable
from daybook.operators.reconciliation import POSTING_KEY, logged_postings
from daybook.operators.reports import CONVERSION_GROUP, TOTAL_LABEL, build_period_report
from daybook.operators.slices import running_max, running
from daybook.operators.summaries import SUMMARY_GROUP, aggregate_by_group
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize


def count_late_operations(operations: DataFrame) -> DataFrame:
    """Count, per day, the operations that arrived after the day had been consolidated.

    The journal has no ingestion timestamp, so the running maximum of ``dt`` is used as a proxy.
    """
    with_clock = running(
        operations, keys=[], order=["id_operation"], clock=running_max("dt")
    )
    is_late = col("clock") >= start_of_next_day(to_date("dt")) + lit(CLOSING_DELAY)
    return with_clock.groupBy(day_of()).agg(
        count("*").alias("n_operations"),
        count_if(is_late).alias("n_late"),
        sum_or_zero(when(is_late, col("amount_oper"))).alias("late_amount"),
        F.max(seconds_between("dt", "clock")).alias("max_lag_seconds"),
    )


def count_log_key_collisions(operations: DataFrame, log: DataFrame) -> DataFrame:
    """Count, per day, the postings whose audit entry would be lost by deduplicating the log by key.

    The key allows one entry per user, action and second, and denied or failed calls can collide on
    it too. Identical postings each need their own entry.
    """

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select(*POSTING_KEY, lit(source).alias("source"))

    def count_matches_in(source: str) -> Column:
        return least(*(count_if(col("source") == name) for name in ("journal", source)))

    per_posting = (
        tag_source(operations, "journal")
        .union(tag_source(logged_postings(log), "log"))
        .union(tag_source(logged_postings(deduplicate_by_key(log)), "keyed log"))
        .groupBy(POSTING_KEY)
        .agg(
            count_matches_in("journal").alias("n"),
            (count_matches_in("log") - count_matches_in("keyed log")).alias("n_lost"),
        )
    )
    return (
        per_posting.filter("n > 0")
        .groupBy(day_of())
        .agg(
            F.sum("n").alias("n_operations"),
            F.sum("n_lost").alias("n_colliding"),
            total(expr("n_lost * amount_oper")).alias("colliding_amount"),
        )
    )


def compute_ledger_totals(ledger: Ledger, summary: DataFrame) -> DataFrame:
    """Return one row of control totals showing a job's effect on a ledger and its ``summary``."""
    n_users, n_distinct_ids, balance_total = ledger.users.agg(
        count("*"), count_distinct("id_user"), sum_or_zero("user_balance")
    ).first()
    totals = aggregate_by_group(
        ledger.operations, ledger.users, CONVERSION_GROUP, "left", n_users
    )
    if n_distinct_ids == n_users and is_broadcastable(ledger.users, n_users):
        measures = totals.select(*CONVERSION_GROUP, "amount_aggregate", "n_operations")
        totals = materialize(measures, "totals")
        n_operations = totals.agg(coalesce(F.sum("n_operations"), lit(0)))
    else:
        # Count separately: in the report's aggregation, a duplicate account would double-count its
        # operations, and without a broadcast join every account would add a count to the shuffle.
        n_operations = ledger.operations.agg(count("*"))
    report = build_period_report(ledger, None, None, totals).filter(
        col("oper_name") != TOTAL_LABEL
    )
    net_amount = coalesce(F.sum("amount_no_comiss_rub"), lit(0)).cast(VALUE_TYPE)
    metrics = {
        "n_operations": n_operations.scalar(),
        "n_logged": parse_entries_in_state(ledger.log, EXECUTED)
        .agg(count("*"))
        .scalar(),
        "balance_total": lit(balance_total).cast(TOTAL),
        "summary_total": summary.agg(sum_or_zero("amount_aggregate")).scalar(),
        "report_net": report.agg(net_amount).scalar(),
    }
    one_row = ledger.spark.range(1, numPartitions=1)
    return one_row.select(*(metric.alias(name) for name, metric in metrics.items()))


def summarise_report_exclusions(ledger: Ledger) -> DataFrame:
    """Aggregate the journal by month and the reason, if any, reports drop or cannot value a row."""
    per_account = ledger.operations.groupBy("id_user", month_of(), "id_type_oper").agg(
        count("*").alias("n_operations"), F.sum("amount_oper").alias("amount")
    )
    enriched = (
        per_account.join(_with_match_flag(ledger.users, "has_user"), "id_user", "left")
        .join(_with_match_flag(ledger.countries, "has_country"), "id_country", "left")
        .join(_with_match_flag(ledger.types, "has_type"), "id_type_oper", "left")
        .join(
            _with_match_flag(ledger.currencies, "has_currency"), "id_currency", "left"
        )
    )
    reason = (
        when(isnull("has_user"), "unknown user")
        .when(isnull("has_country"), "unknown country")
        .when(isnull("has_type"), "unknown type")
        .when(isnull("has_currency"), "unknown currency")
        .when(expr("coalesce(base_rate, 0) = 0"), "no rate")
        .when(isnull("commission"), "no commission")
        .otherwise("counted")
    )
    return enriched.groupBy(MONTH_COL, reason.alias("reason")).agg(
        F.sum("n_operations").alias("n_operations"),
        count_distinct("id_user").alias("n_users"),
        total("amount").alias("amount_total"),
    )


def check_ledger_integrity(ledger: Ledger) -> DataFrame:
    """Count the rows failing each check for orphaned ids, implausible values and duplicate keys."""
    known_users = _with_match_flag(ledger.users.select("id_user"), "has_user")
    type_directions = ledger.types.selectExpr(
        "id_type_oper", "direction AS type_direction"
    )
    journal = (
        ledger.operations.groupBy(
            "id_user",
            "id_type_oper",
            "direction",
            expr("amount_oper > 0 AS is_positive"),
        )
        .count()
        .join(known_users, "id_user", "left")
        .join(type_directions, "id_type_oper", "left")
    )
    users = ledger.users.join(
        _with_match_flag(ledger.countries, "has_country"), "id_country", "left"
    ).join(_with_match_flag(ledger.currencies, "has_currency"), "id_currency", "left")
    log = (
        ledger.log.groupBy(*LOG_KEY)
        .count()
        .groupBy(col("iduser").alias("id_user"))
        .agg(F.sum("count").alias("count"), count("*").alias("n_keys"))
        .join(known_users, "id_user", "left")
    )
    check_results = [
        _count_check_failures(
            journal,
            "count",
            journal_user="IF(has_user IS NULL, count, 0)",
            journal_type="IF(type_direction IS NULL, count, 0)",
            journal_direction="IF(type_direction != direction, count, 0)",
            journal_amount="IF(is_positive, 0, count)",
        ),
        _count_check_failures(
            users,
            "1",
            user_country="has_country IS NULL",
            user_currency="has_currency IS NULL",
            user_balance="user_balance IS NULL OR user_balance < 0",
        ),
        _count_check_failures(
            ledger.types, "1", type_direction="direction NOT IN (1, -1)"
        ),
        _count_check_failures(
            ledger.currencies, "1", currency_rate="base_rate IS NULL OR base_rate <= 0"
        ),
        _count_check_failures(
            log,
            "count",
            log_user="IF(has_user IS NULL, count, 0)",
            log_key="count - n_keys",
        ),
        _count_check_failures(
            ledger.summary.groupBy(*SUMMARY_GROUP).count(),
            "count",
            summary_key="count - 1",
        ),
    ]
    return reduce(DataFrame.union, check_results)


def _count_check_failures(
    df: DataFrame, row_count_expr: str, **checks: str
) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per check.

    Each check is a SQL expression: either a failure condition or a number of failing rows.
    """

    def build_sum_sql(expression: str) -> str:
        return f"coalesce(sum(CAST({expression} AS BIGINT)), 0)"

    map_entries = ", ".join(
        f"'{name}', {build_sum_sql(check)}" for name, check in checks.items()
    )
    sums = df.selectExpr(
        f"{build_sum_sql(row_count_expr)} AS n_checked", f"map({map_entries}) AS failed"
    )
    per_check = sums.selectExpr(
        "n_checked", "explode(failed) AS (check_name, n_failed)"
    )
    return per_check.select("check_name", "n_checked", "n_failed")


def _with_match_flag(dimension: DataFrame, flag_col: str) -> DataFrame:
    """Add a flag column that is null after an outer join only for unmatched rows."""
    return dimension.withColumn(flag_col, lit(True))
