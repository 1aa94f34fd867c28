"""Reconciliation of the journal, the account balances and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from daybook.functions.money import CREDIT, DEBIT, TOTAL
from daybook.functions.payloads import (
    EXECUTED,
    parse_complete_entries,
    parse_entries_in_state,
)
from daybook.operators.joins import Lookup
from daybook.operators.posting import CREDIT_ACTION, DEBIT_ACTION
from daybook.operators.slices import running, running_sum
from daybook.sources.scratch import materialize

# The columns that match a journal row to the audit entry of the same posting.
POSTING_KEY = ["id_user", "dt", "id_type_oper", "amount_oper"]


def logged_postings(log: DataFrame, keep_others: bool = False) -> DataFrame:
    """Extract the executed postings from the audit log, using the journal's column names.

    With ``keep_others``, the remaining log rows are also kept, with a null type and amount.
    """
    fields = ("id_type_oper", "amount_oper")
    entries = parse_complete_entries(log, EXECUTED, *fields, keep_others=keep_others)
    return entries.withColumnRenamed("iduser", "id_user")


def find_journal_log_differences(operations: DataFrame, log: DataFrame) -> DataFrame:
    """Find the postings whose row counts differ between the journal and the audit log."""
    combined = operations.select(*POSTING_KEY, lit(True).alias("in_journal")).union(
        logged_postings(log).select(*POSTING_KEY, lit(False))
    )
    status = (
        when(col("n_log") == 0, "not_logged")
        .when(col("n_journal") == 0, "not_journaled")
        .otherwise("count_differs")
    )
    return (
        combined.groupBy(POSTING_KEY)
        .agg(
            expr("count_if(in_journal) AS n_journal"),
            expr("count_if(NOT in_journal) AS n_log"),
        )
        .filter("n_journal != n_log")
        .withColumn("status", status)
    )


def recover_missing_operations(
    operations: DataFrame, log: DataFrame, last_id: int
) -> DataFrame:
    """Rebuild missing journal rows from executed audit entries, with ids after ``last_id``.

    Identical log rows are deduplicated. Ids are assigned in the sort order of the rows' values, so
    they are deterministic across runs.
    """
    value_cols = ["dt", "id_user", "id_type_oper", "direction", "amount_oper"]
    action = col("idaction")
    direction = when(action == CREDIT_ACTION, CREDIT).when(
        action == DEBIT_ACTION, DEBIT
    )
    direction = direction.cast("tinyint").alias("direction")
    with_direction = log.select(
        "dt", col("iduser").alias("id_user"), direction, "params"
    )
    fields = ("id_type_oper", "amount_oper", "balance_before", "balance_after")
    entries = (
        parse_entries_in_state(with_direction, EXECUTED, *fields)
        .dropna(subset=value_cols)
        .distinct()
    )
    combined = entries.select(*value_cols, lit(1).alias("n")).union(
        operations.select(*value_cols, lit(-1))
    )
    missing = materialize(
        combined.groupBy(value_cols).agg(F.sum("n").alias("n")).filter("n > 0"), "lost"
    )
    running_counts = running(
        missing, keys=[], order=value_cols, so_far=running_sum("n")
    )
    ids = sequence(last_id + expr("so_far - n + 1"), last_id + col("so_far"))
    return running_counts.select(explode(ids).alias("id_operation"), *value_cols)


def compute_balance_differences(users: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each account's balance with its latest balance in the audit log.

    If several entries share the latest second, the smallest absolute difference is used, preferring
    the positive one on a tie.
    """
    balances = users.select(col("id_user").alias("iduser"), "user_balance")
    entries = parse_complete_entries(log, EXECUTED, "balance_after")
    joined = Lookup(balances, ["iduser"], log).join(entries)
    difference = expr("user_balance - balance_after")
    sort_key = struct("dt", -F.abs(difference), difference)
    latest = joined.groupBy(col("iduser").alias("id_user")).agg(
        F.max("dt").alias("last_dt"),
        max_by(difference, sort_key).cast(TOTAL).alias("difference"),
    )
    status = (
        when(isnull("user_balance"), "no_balance")
        .when(isnull("last_dt"), "no_history")
        .when(col("difference") == 0, "agrees")
        .otherwise("differs")
    )
    accounts = users.join(latest, "id_user", "left")
    return accounts.select("id_user", "last_dt", "difference", status.alias("status"))
