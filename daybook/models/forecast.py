"""Forecast daily operation counts per country.

Most countries have too little volume to separate seasonality from noise. Calendar effects are
therefore fitted once on the global total, which is allocated to countries by their recent share.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofweek,
    exp,
    explode,
    expr,
    lit,
    log,
    percentile_approx,
    sequence,
    when,
)

from daybook.functions.days import DAY_COL, filter_date_range
from daybook.operators.summaries import aggregate_by_group
from daybook.sources.scratch import materialize

SHARE_HALF_LIFE_DAYS = 28

# A day is an outlier if its volume is above or below its weekday's median by at least this factor.
OUTLIER_DAY_FACTOR = 2.5


def forecast_volume(
    operations: DataFrame, users: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast, actual and baseline counts per country and day, starting at ``cutoff``.

    The baseline is seasonal naive: the count on the same weekday in the last week before the
    cutoff. Only days before the cutoff are used for training.
    """
    last_day = cutoff + timedelta(days=horizon_days - 1)
    totals = aggregate_by_group(
        filter_date_range(operations, None, last_day), users, ["id_country", DAY_COL]
    )
    counts = materialize(
        totals.select("id_country", DAY_COL, col("n_operations").alias("n")), "volumes"
    )
    history = counts.filter(col(DAY_COL) < cutoff)
    is_inlier = ~col(DAY_COL).isin(_find_outlier_days(history))
    training_counts = history.filter(is_inlier)

    day_offset = datediff(DAY_COL, lit(cutoff))
    weight = when(is_inlier, F.pow(0.5, -day_offset / SHARE_HALF_LIFE_DAYS)).otherwise(
        0
    )
    weighted_volume = F.sum(col("n") * weight)
    forecast_grid = (
        history.groupBy("id_country")
        .agg(weighted_volume.alias("recent"))
        .withColumn(
            "share", col("recent") / training_counts.agg(weighted_volume).scalar()
        )
        .withColumn(DAY_COL, explode(sequence(lit(cutoff), lit(last_day))))
        .withColumn("same_weekday", date_add(lit(cutoff), day_offset % 7 - 7))
    )
    actual = counts.toDF("id_country", DAY_COL, "n_actual")
    baseline = counts.toDF("id_country", "same_weekday", "n_baseline")
    return (
        _with_expected_total(forecast_grid, training_counts, cutoff)
        .join(actual, ["id_country", DAY_COL], "left")
        .join(baseline, ["id_country", "same_weekday"], "left")
        .fillna(0, ["n_actual", "n_baseline"])
        .withColumn("forecast", col("share") * col("expected_total"))
        .select("id_country", DAY_COL, "n_actual", "n_baseline", "forecast")
    )


def _find_outlier_days(counts: DataFrame) -> list[date]:
    """Find outlier days, such as outages and bulk loads, that the model would learn as recurring."""
    weekday_median = percentile_approx("label", 0.5).over(
        Window.partitionBy(dayofweek(DAY_COL))
    )
    deviations = _log_totals(counts).withColumn(
        "surprise", F.abs(col("label") - weekday_median)
    )
    outliers = deviations.filter(col("surprise") >= math.log(OUTLIER_DAY_FACTOR))
    return [row[DAY_COL] for row in outliers.collect()]


def _log_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(DAY_COL).agg(log(F.sum("n")).alias("label"))


def _with_expected_total(
    wanted: DataFrame, training_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Regress log daily totals on calendar features and add the predicted total to ``wanted``.

    The lasso penalty retains only strong day-of-month effects, such as paydays.
    """
    if training_counts.isEmpty():
        return wanted.withColumn("expected_total", lit(0.0))
    features = _calendar_features(cutoff)
    lasso = LinearRegression(
        regParam=0.005, elasticNetParam=1.0, solver="normal", tol=1e-10
    )
    model = lasso.fit(_log_totals(training_counts).withColumn("features", features))
    predictions = model.transform(wanted.withColumn("features", features))
    return predictions.withColumn("expected_total", exp("prediction"))


def _calendar_features(cutoff: date) -> Column:
    """Build one-hot weekday and day-of-month features, plus a trend held flat after the cutoff."""
    return array_to_vector(expr(f"""concat(
                transform(sequence(1, 7), day -> double(dayofweek({DAY_COL}) = day)),
                transform(sequence(1, 31), day -> double(dayofmonth({DAY_COL}) = day)),
                array(double(least(datediff({DAY_COL}, DATE '{cutoff}'), 0)))
            )"""))
