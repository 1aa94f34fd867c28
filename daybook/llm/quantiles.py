"""A mergeable quantile sketch with a relative error bound, stored as rows (DDSketch, Masson 2019).

A sketch counts values in buckets whose bounds grow geometrically, so it has at most a few thousand
rows. Sketches are merged by summing bucket counts. The result does not depend on partitioning or
merge order, so a task retry cannot change a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.005

# Values at or below this threshold, including negative values, are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key, as rows of ``keys``, ``bucket`` and ``n``, ignoring null values."""
    bucket = ceil(
        log(greatest(value / MIN_INDEXABLE_VALUE, lit(1.0))) / math.log(_BUCKET_RATIO)
    )
    by_bucket = df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket"))
    return by_bucket.agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value count ``n`` and a quantile column per named probability in (0, 1]."""
    key_window = Window.partitionBy(*keys)
    cumulative_counts = sketches.withColumns(
        {
            "so_far": F.sum("n").over(key_window.orderBy("bucket")),
            "total": F.sum("n").over(key_window),
        }
    )
    bucket_center = F.pow(lit(_BUCKET_RATIO), "bucket") * (
        2 * MIN_INDEXABLE_VALUE / (1 + _BUCKET_RATIO)
    )
    estimate = when(col("bucket") > 0, bucket_center).otherwise(0.0)
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(when(col("so_far") >= probability * col("total"), estimate)).alias(
                name
            )
            for name, probability in probabilities.items()
        ),
    )
