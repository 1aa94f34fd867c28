"""Propensity models for a user's near-term risk of a denied debit or of dormancy.

Both models train on a snapshot taken one horizon before the cutoff. Features use only the data
known at that point, and the label is the outcome between the snapshot and the cutoff. The same
features are then computed at the cutoff and scored. Rows on or after the cutoff only supply the
``label`` returned with the score, and current balances are never read.

If the history is no longer than the horizon, it is split in half instead, so the scores cover a
shorter horizon. A single day of history provides no training signal, and every score is 0.5. Both
cases emit a warning.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from daybook.functions.days import DAY_COL, day_of, filter_date_range
from daybook.functions.payloads import DENIED, with_payload_fields
from daybook.operators.posting import DEBIT_ACTION
from daybook.sources.scratch import materialize

HORIZON_DAYS = 14


@dataclass(frozen=True)
class PredictionTask:
    """A model's label, extra output columns and features, as SQL aggregates over a user's days.

    ``age`` is the number of days before the prediction date. It is null on and after that date,
    and ``ahead`` is true for the days within the prediction horizon.
    """

    label: str
    shown: Mapping[str, str]
    features: Mapping[str, str]


def _decayed_count_sql(count_expr: str, half_life_days: int) -> str:
    """Return SQL for an exponentially decayed count with the given half-life."""
    return f"sum({count_expr} * pow(0.5, age / {half_life_days}))"


_LAST_BALANCE = "max_by(last_balance, IF(last_balance IS NULL, NULL, -age))"
_MEAN_LOG_DEBIT = "avg(IF(age > 0, log_debit, NULL))"

DENIAL = PredictionTask(
    label="bool_or(ahead AND n_denials > 0)",
    shown={"past_denials": "sum(IF(age > 0, n_denials, 0))"},
    features={
        "denials": f"ln(0.25 + {_decayed_count_sql('n_denials', 28)})",
        "fresh_denials": f"ln(0.25 + {_decayed_count_sql('n_denials', 7)})",
        "debits": f"ln(0.25 + {_decayed_count_sql('n_debits', 28)})",
        "entries": f"ln(0.25 + {_decayed_count_sql('n_entries', 28)})",
        "fresh_entries": f"ln(0.25 + {_decayed_count_sql('n_entries', 7)})",
        "silence": "ln(min(age))",
        "cover": f"coalesce(tanh((log1p(greatest({_LAST_BALANCE}, 0)) - {_MEAN_LOG_DEBIT}) / 4), 0)",
    },
)

DORMANCY = PredictionTask(
    label="NOT bool_or(ahead)",
    shown={"idle_days": "min(age)"},
    features={
        "silence": "ln(min(age))",
        "operations": f"ln(0.25 + {_decayed_count_sql('n_operations', 28)})",
        "active_days": f"ln(0.25 + {_decayed_count_sql('1', 28)})",
        "fresh_active_days": f"ln(0.25 + {_decayed_count_sql('1', 7)})",
        "visits_missed": "log1p((min(age) - 1) * count(age) / (max(age) - min(age) + 7))",
    },
)


def denial_risk(
    log: DataFrame, users: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the probability of a denial within the horizon for users with prior log entries."""
    is_debit = col("idaction") == DEBIT_ACTION
    logged_balance = when(isnotnull("balance_after"), struct("dt", "balance_after"))
    daily_activity = (
        with_payload_fields(
            _filter_through_horizon(log, cutoff),
            "exec_state",
            "amount_oper",
            "balance_after",
        )
        .groupBy(col("iduser").alias("id_user"), day_of())
        .agg(
            count("*").alias("n_entries"),
            count_if(is_debit).alias("n_debits"),
            count_if(col("exec_state") == DENIED).alias("n_denials"),
            log1p(F.max(when(is_debit, F.abs("amount_oper")))).alias("log_debit"),
            F.max(logged_balance)["balance_after"].alias("last_balance"),
        )
    )
    return train_and_score(DENIAL, daily_activity, users, cutoff, model_path)


def dormancy_risk(
    operations: DataFrame, users: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the probability of no operations within the horizon for previously active users."""
    daily_activity = (
        _filter_through_horizon(operations, cutoff)
        .groupBy("id_user", day_of())
        .agg(count("*").alias("n_operations"))
    )
    return train_and_score(DORMANCY, daily_activity, users, cutoff, model_path)


def train_and_score(
    task: PredictionTask,
    daily_activity: DataFrame,
    users: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Fit a logistic regression, save it to the new directory ``model_path``, and score users."""

    def build_snapshots(offset_days: int) -> tuple[DataFrame, DataFrame]:
        snapshots = _build_feature_snapshots(
            task, daily_activity, cutoff, offset_days
        ).join(users, "id_user", "left_semi")
        snapshots = materialize(snapshots, "features")
        return snapshots.filter("stepped_back > 0"), snapshots.filter(
            "stepped_back = 0"
        )

    training_df, scoring_df = build_snapshots(HORIZON_DAYS)
    history_days = scoring_df.agg(F.max("history_days")).first()[0]
    if history_days is None:
        return scoring_df.select(
            "id_user", *task.shown, "label", lit(0.0).alias("score")
        )
    if history_days <= HORIZON_DAYS:
        warnings.warn(
            f"Only {history_days} days of history to learn from.", stacklevel=2
        )
        if history_days > 1:
            training_df, _ = build_snapshots(history_days // 2)
        else:
            training_df = scoring_df.withColumn("label", explode(lit([False, True])))
    stages = [
        VectorAssembler(inputCols=list(task.features), outputCol="features"),
        LogisticRegression(regParam=0.002, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(
        training_df.withColumn("label", col("label").cast("double"))
    )
    model.save(model_path)
    scored = model.transform(scoring_df).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return scored.select("id_user", *task.shown, "label", "score")


def _build_feature_snapshots(
    task: PredictionTask, daily_activity: DataFrame, cutoff: date, offset_days: int
) -> DataFrame:
    """Compute each user's features and label at the cutoff and ``offset_days`` days before it."""
    horizon = when(col("stepped_back") > 0, offset_days).otherwise(HORIZON_DAYS)
    aggregates = {"label": task.label, **task.shown, **task.features}
    return (
        daily_activity.withColumn("stepped_back", explode(lit([0, offset_days])))
        .withColumn("lead", datediff(lit(cutoff), DAY_COL) - col("stepped_back"))
        .withColumn("age", expr("IF(lead > 0, lead, NULL)"))
        .withColumn("ahead", col("lead").between(1 - horizon, 0))
        .groupBy("id_user", "stepped_back")
        .agg(
            F.max("age").alias("history_days"),
            *(expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
        )
        .filter("history_days > 0")
    )


def _filter_through_horizon(df: DataFrame, cutoff: date) -> DataFrame:
    return filter_date_range(df, None, cutoff + timedelta(days=HORIZON_DAYS - 1))
