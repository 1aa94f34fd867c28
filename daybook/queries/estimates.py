"""Estimates from sketches and ML models. Their tests check accuracy, not exact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.models import anomalies, forecast, propensity, segments
from daybook.operators import sketches
from daybook.plans.consolidation import store_user_sketches
from daybook.queries.arguments import MODEL_CUTOFF
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import create_scratch_dir
from daybook.sources.warehouse import Warehouse


def approx_period_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active users per country and report period from stored daily sketches."""
    ledger = Ledger.from_folder(spark, folder)
    daily_sketches_df = store_user_sketches(
        Warehouse.scratch(spark), ledger.operations, ledger.users
    )
    return sketches.estimate_period_users(daily_sketches_df, ledger.report_periods)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of operation amounts by currency and type."""
    ledger = Ledger.from_folder(spark, folder)
    return sketches.estimate_amount_percentiles(ledger.operations, ledger.users)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: users with a large share of the audit log entries for each action."""
    return sketches.find_heavy_hitters(Ledger.from_folder(spark, folder).log)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four behavioural segments."""
    return segments.segment_users(Ledger.from_folder(spark, folder), _model_path(spark))


def denial_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's probability of having a debit denied in the next two weeks."""
    ledger = Ledger.from_folder(spark, folder)
    return propensity.denial_risk(
        ledger.log, ledger.users, MODEL_CUTOFF, _model_path(spark)
    )


def dormancy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's probability of having no operations in the next two weeks."""
    ledger = Ledger.from_folder(spark, folder)
    model_path = _model_path(spark)
    return propensity.dormancy_risk(
        ledger.operations, ledger.users, MODEL_CUTOFF, model_path
    )


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a two-week forecast of daily operation counts per country, alongside actuals."""
    ledger = Ledger.from_folder(spark, folder)
    return forecast.forecast_volume(ledger.operations, ledger.users, MODEL_CUTOFF)


def unusual_account_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when an account deviates from its own baseline, ranked for fraud review."""
    return anomalies.detect_anomalous_account_days(Ledger.from_folder(spark, folder))


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'model')}/model"
