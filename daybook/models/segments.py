"""Behavioural segmentation: cluster users by transaction frequency, size and direction."""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, log1p

from daybook.functions.money import DEBIT
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize

FEATURE_COLUMNS = ["log_count", "log_size", "debit_share"]


def build_user_features(ledger: Ledger) -> DataFrame:
    """Compute features for each user who has operations and a currency with a positive rate."""
    per_user = ledger.operations.groupBy("id_user").agg(
        log(count("*")).alias("log_count"),
        (F.sum(F.abs("amount_oper")).cast("double") / count("*")).alias("mean_amount"),
        avg((col("direction") == DEBIT).cast("int")).alias("debit_share"),
    )
    return (
        per_user.join(ledger.users, "id_user")
        .join(ledger.currencies.filter("base_rate > 0"), "id_currency")
        .withColumn("log_size", log1p(col("mean_amount") / col("base_rate")))
        .select("id_user", *FEATURE_COLUMNS)
    )


def fit_segment_model(
    features: DataFrame, n_segments: int = 4, seed: int = 1
) -> PipelineModel:
    """Fit k-means to the features scaled to unit variance. Constant features are ignored."""
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=n_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def segment_users(ledger: Ledger, model_path: str, n_segments: int = 4) -> DataFrame:
    """Fit the scaler and k-means, save them to the new directory ``model_path``, and segment users.

    If all users have identical features, warn and assign them to segment 0 without fitting or
    saving a model.
    """
    features = materialize(build_user_features(ledger), "traits")
    if not any(
        features.selectExpr(
            *(f"min({name}) < max({name})" for name in FEATURE_COLUMNS)
        ).first()
    ):
        warnings.warn("No two users differ, so no segments were saved.", stacklevel=2)
        return features.withColumn("segment", lit(0))
    model = fit_segment_model(features, n_segments)
    model.save(model_path)
    return model.transform(features).select("id_user", *FEATURE_COLUMNS, "segment")
