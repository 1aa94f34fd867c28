"""Detect anomalous daily account activity and rank it for fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    sqrt,
)

from daybook.functions.days import DAY_COL, day_of
from daybook.functions.money import divided_by_rate, sum_or_zero
from daybook.functions.payloads import DENIED, parse_entries_in_state
from daybook.operators.slices import running, running_sum
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize

NIGHT_ENDS_AT_HOUR = 6

# Monitored signals, each with a variance-stabilizing transform.
SIGNALS = {
    "amount": "ln(nullif(largest_amount, 0) / double(nullif(abs(base_rate), 0)))",
    "frequency": "sqrt(n_operations)",
    "night": "sqrt(n_at_night)",
    "denials": "sqrt(n_denials)",
}

# Weight of the prior, in days, when shrinking an account's variance toward the average account's.
PRIOR_DAYS = 5
# Standard deviation floor, equal to that of a square-root-transformed Poisson count. Without it,
# a single event would make a low-activity account look anomalous.
MIN_SPREAD = 0.5


def detect_anomalous_account_days(ledger: Ledger, min_score: float = 4.0) -> DataFrame:
    """Return account days that score at least ``min_score``, ranked by descending score.

    Each signal is converted to a positive z-score against the account's leave-one-out baseline,
    so an outlier day cannot mask itself. ``score`` is the L2 norm of these z-scores, and
    ``reason`` names the signal with the largest one.
    """
    account_days = materialize(_aggregate_account_days(ledger), "account-days")
    priors = _compute_signal_priors(account_days)
    z_scores = {
        f"{name}_deviation": _positive_z_score(name, *priors[name]) for name in SIGNALS
    }

    score = sqrt(sum(col(name) ** 2 for name in z_scores))
    top_signal = greatest(
        *(
            expr(f"struct({name}_deviation AS size, '{name}' AS reason)")
            for name in SIGNALS
        )
    )
    anomalies = (
        account_days.withColumns(z_scores)
        .withColumns({"score": F.round(score, 6), "reason": top_signal["reason"]})
        .filter(col("score") >= min_score)
        .drop(*SIGNALS)
    )
    ranked = running(
        materialize(anomalies, "unusual-days").withColumn("descending", -col("score")),
        keys=[],
        order=["descending", "id_user", DAY_COL],
        rank_no=running_sum(lit(1)),
    )
    metric_cols = ["n_operations", "n_at_night", "n_denials", "turnover", *z_scores]
    return ranked.select("rank_no", "id_user", DAY_COL, "score", "reason", *metric_cols)


def _aggregate_account_days(ledger: Ledger) -> DataFrame:
    """Compute counts, base-currency turnover and signals per existing account and active day."""
    denials = parse_entries_in_state(ledger.log, DENIED).withColumnRenamed(
        "iduser", "id_user"
    )
    events = ledger.operations.select(
        "id_user", "dt", F.abs("amount_oper").alias("size")
    )
    is_night_operation = isnotnull("size") & (hour("dt") < NIGHT_ENDS_AT_HOUR)
    return (
        events.unionByName(denials, allowMissingColumns=True)
        .groupBy("id_user", day_of())
        .agg(
            count("size").alias("n_operations"),
            count_if(is_night_operation).alias("n_at_night"),
            count_if(isnull("size")).alias("n_denials"),
            sum_or_zero("size").alias("moved"),
            F.max("size").alias("largest_amount"),
        )
        .join(ledger.users, "id_user")
        .join(ledger.currencies, "id_currency", "left")
        .select(
            "id_user",
            DAY_COL,
            "n_operations",
            "n_at_night",
            "n_denials",
            divided_by_rate("moved").alias("turnover"),
            *(expr(signal).alias(name) for name, signal in SIGNALS.items()),
        )
    )


def _compute_signal_priors(account_days: DataFrame) -> Row:
    """Average each signal's per-account mean and daily variance across accounts."""
    account_stats = account_days.groupBy("id_user").agg(
        *(
            expr(f"struct(avg({s}) AS mean, variance({s}) AS variance) AS {s}")
            for s in SIGNALS
        )
    )
    avg_exprs = [f"struct(avg({s}.mean), avg({s}.variance)) AS {s}" for s in SIGNALS]
    return account_stats.selectExpr(*avg_exprs).first()


def _positive_z_score(
    signal: str, prior_mean: float | None, prior_variance: float | None
) -> Column:
    """Return a signal's z-score against the account's other days, or 0 if negative or null."""
    centered = col(signal) - (prior_mean or 0.0)
    account_window = Window.partitionBy("id_user")
    n_other_days = count(centered).over(account_window) - 1
    other_days_sum = F.sum(centered).over(account_window) - centered
    other_days_sum_sq = F.sum(centered**2).over(account_window) - centered**2

    # Baselines vary widely between accounts, so the prior mean is weighted as only one day.
    mean = other_days_sum / (greatest(n_other_days, lit(0)) + 1)
    sum_sq_deviations = greatest(other_days_sum_sq - mean * other_days_sum, lit(0.0))
    variance = (sum_sq_deviations + PRIOR_DAYS * (prior_variance or 0.0)) / (
        n_other_days + PRIOR_DAYS
    )
    stddev = greatest(sqrt(variance), lit(MIN_SPREAD))
    return F.round(greatest((centered - mean) / stddev, lit(0.0)), 6)
