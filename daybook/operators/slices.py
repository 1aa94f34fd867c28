"""Skew-aware windows and joins that split hot keys across tasks.

A window partitioned by account puts the whole history of the largest account in one task, and
adaptive execution cannot split it. ``Slices`` detects such hot keys in a bounded sample and
range-partitions each by sort order into slices of about equal size. Windows and joins then run per
slice. State carried over from earlier slices comes from a table with one row per slice.

Other keys are not split, so the rows are still shuffled only once, and without a hot key the plan
is a plain window. Sampling affects only the slice boundaries, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from daybook.functions.search import with_binary_search
from daybook.session import get_shuffle_partitions
from daybook.sources.scratch import materialize

# 0 for an unsplit key; the slices of a hot key are numbered from 1.
SLICE = "slice_no"

# Overrides the number of rows per slice, which otherwise depends on the input and the cluster.
SLICE_ROWS_SETTING = "spark.daybook.sliceRows"

# Limits the size of the sample, slice boundaries and carry-over values, regardless of input size.
MAX_SLICES = 32_768
PICKS_PER_SLICE = 32

SLICES_PER_PARTITION = 4
MAX_SLICE_ROWS = 4_000_000

# Smaller keys do not benefit from splitting. A global window always does, as it runs in one task.
MIN_KEY_SLICE_ROWS = 50_000
MIN_GLOBAL_SLICE_ROWS = 1_000

# Processing this many rows in a single task is faster than detecting hot keys.
HARMLESS_ROWS = 250_000


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate whose frame runs from a key's first row to the row offset ``until``."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    until: int


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the sum up to and including the current row."""
    return RunningAggregate(F.sum, _null_safe_add, value, Window.currentRow)


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum up to and including the current row."""
    return RunningAggregate(F.max, greatest, value, Window.currentRow)


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum up to and including the current row."""
    return RunningAggregate(F.min, least, value, Window.currentRow)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum of preceding rows: the latest value, if it starts with the sort columns."""
    return RunningAggregate(F.max, greatest, value, -1)


def sum_over_key(value: Column | str) -> RunningAggregate:
    """Return the sum over all rows of the key."""
    return RunningAggregate(F.sum, coalesce, value, Window.unboundedFollowing)


def max_over_key(value: Column | str) -> RunningAggregate:
    """Return the maximum over all rows of the key."""
    return RunningAggregate(F.max, coalesce, value, Window.unboundedFollowing)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for a DataFrame's hot keys. Without keys, all rows form a single hot key."""

    keys: Sequence[str]
    order: Sequence[str]
    n_rows: int
    slice_rows: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    leading_values: frozenset = frozenset()

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        sizes: Sequence[int] | None = None,
    ) -> Slices:
        """Choose slice boundaries for ``df``, or any derived DataFrame that keeps these columns.

        This eagerly counts and samples ``df``, so it should be cheap to scan. ``order`` columns
        must not be null; rows that tie on them share a slice. ``join`` needs no order: without one,
        rows are salted by input partition, which distributes even exact duplicates.

        Pass ``sizes`` if row counts are already known for groups that each contain whole keys.
        This skips the count, and also the sample if no group is larger than a slice.
        """
        spark = df.sparkSession
        sizes = [df.count()] if sizes is None else sizes
        n_rows = sum(sizes)
        slice_rows = _get_rows_per_slice(spark, n_rows, keys)
        unsliced = cls(keys, order, n_rows, slice_rows)
        if max(sizes, default=0) <= slice_rows:
            return unsliced

        step = min(PICKS_PER_SLICE, slice_rows)
        sort_key = struct(*order) if order else lit(0)
        sample_df = df.select(*keys, sort_key.alias("pick")).sample(
            step / slice_rows, seed=0
        )
        sorted_samples = sort_array(collect_list("pick"))
        boundaries_expr = F.filter(
            sorted_samples, lambda _, index: (index > 0) & (index % step == 0)
        )
        boundaries = (
            sample_df.groupBy(*keys)
            .agg(boundaries_expr.alias("cuts"))
            .filter("size(cuts) > 0")
            .toArrow()
        )
        if boundaries.num_rows == 0:
            return unsliced
        return replace(
            unsliced,
            cuts=spark.createDataFrame(boundaries),
            most_cuts=max(len(key_boundaries) for key_boundaries in boundaries["cuts"]),
            leading_values=frozenset(boundaries[keys[0]].to_pylist() if keys else ()),
        )

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice in a DataFrame returned by ``assign``."""
        return [*self.keys] if self.cuts is None else [*self.keys, SLICE]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``slice_no`` by binary search over the slice boundaries of each row's key."""
        if SLICE in df.columns:
            return df
        if self.cuts is None:
            return df.withColumn(SLICE, lit(0))
        if not self.order:
            salt_expr = (
                "IF(cuts IS NULL, 0, 1 + spark_partition_id() % (size(cuts) + 1))"
            )
            return self._with_cuts(df).select(*df.columns, expr(salt_expr).alias(SLICE))
        search_df = self._with_cuts(df).withColumn("position", struct(*self.order))
        indexed_df = with_binary_search(
            search_df, "cuts", "position", self.most_cuts, "passed"
        )
        return indexed_df.select(
            *df.columns, expr(f"IF(cuts IS NULL, 0, passed + 1) AS {SLICE}")
        )

    def only_busy(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of hot keys. Filtering on literal key values enables file skipping."""
        if self.keys:
            leading_key = col(self.keys[0])
            df = df.filter(
                leading_key.isin(*self.leading_values) | leading_key.isNull()
            )
        return self.assign(df).filter(col(SLICE) > 0)

    def spread(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row for every slice of its key."""
        if self.cuts is None:
            return lookup_df
        slice_numbers = expr("IF(cuts IS NULL, array(0), sequence(1, size(cuts) + 1))")
        return self._with_cuts(lookup_df).select(
            *lookup_df.columns, explode(slice_numbers).alias(SLICE)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the keys, salted by slice. ``running`` can reuse the join's partitioning."""
        return self.assign(df).join(self.spread(lookup_df), self.partition, how)

    def running(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add the measures as columns, with the same result as a window partitioned by the keys."""
        df = self.assign(df)
        slice_window = Window.partitionBy(*self.partition).orderBy(*self.order)
        windowed_df = df.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, measure.until)
                )
                for name, measure in measures.items()
            }
        )
        if self.cuts is None:
            return windowed_df
        joined_df = _null_safe_left_join(
            windowed_df, self._carried(df, measures), self.partition
        )
        merged_cols = {
            name: measure.merge(col(f"carried.{name}"), col(name))
            for name, measure in measures.items()
        }
        return joined_df.withColumns(merged_cols).drop("carried")

    def _carried(
        self, df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate each measure over a hot key's earlier slices, or all of them, for each slice."""
        slice_aggregates = (
            self.only_busy(df)
            .groupBy(*self.partition)
            .agg(
                *(
                    measure.aggregate(measure.value).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        fields = []
        for name, measure in measures.items():
            frame_end = (
                measure.until if measure.until == Window.unboundedFollowing else -1
            )
            frame = key_window.rowsBetween(Window.unboundedPreceding, frame_end)
            fields.append(measure.aggregate(name).over(frame).alias(name))
        return slice_aggregates.select(
            *self.partition, struct(*fields).alias("carried")
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.withColumn("cuts", self.cuts.scalar())
        return _null_safe_left_join(df, self.cuts, self.keys)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    derived_from: int | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running measures per key, splitting hot keys into slices.

    Detecting hot keys and computing carry-over values scans ``df`` more than once. If ``df`` is
    expensive to compute, pass its source row count as ``derived_from``: when that is large enough
    to contain a hot key, ``df`` is materialized first.
    """
    if derived_from is not None:
        slice_rows = _get_rows_per_slice(df.sparkSession, derived_from, keys)
        if derived_from <= slice_rows:
            unsliced = Slices(keys, order, derived_from, slice_rows)
            return unsliced.running(df, **measures).drop(SLICE)
        df = materialize(df, "ordered")
    return Slices.sample(df, keys, order).running(df, **measures).drop(SLICE)


def _get_rows_per_slice(spark: SparkSession, n_rows: int, keys: Sequence[str]) -> int:
    configured_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
    if configured_rows:
        target_rows = int(configured_rows)
    elif keys and n_rows <= HARMLESS_ROWS:
        target_rows = HARMLESS_ROWS
    else:
        n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        min_rows = MIN_KEY_SLICE_ROWS if keys else MIN_GLOBAL_SLICE_ROWS
        target_rows = min(max(n_rows // n_slices, min_rows), MAX_SLICE_ROWS)
    return max(target_rows, math.ceil(n_rows / MAX_SLICES))


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, broadcasting a table that ``MAX_SLICES`` keeps small."""
    key_aliases = {column: f"sliced_{column}" for column in join_keys}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in key_aliases.items()
    )
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, expr(join_condition), "left").drop(
        *key_aliases.values()
    )
