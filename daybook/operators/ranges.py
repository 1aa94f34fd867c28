"""Aggregation over many overlapping time ranges without a row-level range join.

Ranges are half-open intervals ``[lo, hi)``, given by the columns ``lo`` and ``hi`` in microseconds
since the epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_trunc,
    explode,
    expr,
    get,
    lit,
    sort_array,
    unix_micros,
    xxhash64,
)

from daybook.functions.days import filter_time_range
from daybook.functions.search import with_binary_search
from daybook.operators.joins import get_broadcast_limit, prefilter_by_keys
from daybook.operators.slices import running, running_sum

SPAN = "span"

# Each span has 16 child spans. Epoch microseconds up to the year 9999 fit in 58 bits.
_LEVEL_BITS = 4
_TIME_BITS = 58

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def inclusive_range(start: str, end: str) -> dict[str, Column]:
    """Build ``lo`` and ``hi`` from start and end timestamp columns that are both inclusive."""
    return {"lo": unix_micros(start), "hi": unix_micros(end) + 1}


def sum_ranges_by_key(
    operations: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    range_id: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Sum ``values`` over the operations in each range that match the range's ``keys``.

    Each total is the difference of a running sum at the range's endpoints, so the cost is one sort
    of operations and endpoints, regardless of overlap. A range is identified by ``keys`` and
    ``range_id`` together. Both DataFrames are read more than once, so they should be cheap to scan.
    """
    entries = operations.select(
        *keys,
        unix_micros("dt").alias("at"),
        lit(True).alias("is_entry"),
        col("id_operation").alias("tie"),
        *(value.alias(name) for name, value in values.items()),
    )
    endpoints = ranges.filter("lo <= hi").select(
        *keys,
        *range_id,
        expr("stack(2, lo, -1, hi, 1) AS (at, sign)"),
        lit(False).alias("is_entry"),
        xxhash64(*range_id).alias("tie"),
    )
    running_sums = running(
        entries.unionByName(endpoints, allowMissingColumns=True),
        keys,
        ["at", "is_entry", "tie"],
        **{f"{name}_so_far": running_sum(name) for name in values},
    )
    differences = [
        expr(f"coalesce(sum(sign * {name}_so_far), 0) AS {name}") for name in values
    ]
    return (
        running_sums.filter("NOT is_entry").groupBy(*keys, *range_id).agg(*differences)
    )


def with_time_cells(operations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``cell``, the start of the operation's time bucket.

    Cells are split at midnights and range bounds, so each lies entirely inside or outside any range
    and operations can be pre-aggregated by cell before the join to ranges. Operations before or
    after all ranges are not read.
    """
    n_ranges, lo, hi = (
        ranges.filter("lo < hi").selectExpr("count(*)", "min(lo)", "max(hi)").first()
    )
    if not n_ranges:
        return operations.filter(lit(False)).withColumn("cell", unix_micros("dt"))

    bounds = (
        ranges.filter("lo < hi")
        .selectExpr("explode(array(lo, hi)) AS bound")
        .groupBy(expr("date_trunc('day', timestamp_micros(bound)) AS midnight"))
        .agg(sort_array(collect_set("bound")).alias("bounds"))
    )
    if n_ranges <= get_broadcast_limit(ranges):
        bounds = broadcast(bounds)
    with_bounds = (
        filter_time_range(
            operations, _micros_to_datetime(lo), _micros_to_datetime(hi - 1)
        )
        .withColumns({"midnight": date_trunc("day", "dt"), "at": unix_micros("dt")})
        .join(bounds, "midnight", "left")
    )
    with_position = with_binary_search(
        with_bounds, "bounds", "at", 2 * n_ranges, "passed"
    )
    cell = coalesce(get("bounds", col("passed") - 1), unix_micros("midnight"))
    return with_position.select(*operations.columns, cell.alias("cell"))


def join_range_totals(
    cell_totals: DataFrame, ranges: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each range to partial aggregates that cover every ``cell`` in it exactly once.

    Time is divided into nested spans, as in a segment tree, and ``merge`` aggregates its input by
    ``SPAN``. A range is decomposed into the largest spans it contains, so it joins to at most 30
    spans per level, regardless of how many cells it covers.
    """
    range_spans = _split_into_spans(ranges)
    cell_spans = cell_totals.withColumn("shift", _explode_span_shifts()).select(
        *cell_totals.columns, _span_id("shiftright(cell, shift)")
    )
    return merge(prefilter_by_keys(cell_spans, range_spans, [SPAN])).join(
        range_spans.hint("merge"), SPAN
    )


def _split_into_spans(ranges: DataFrame) -> DataFrame:
    """Explode each range into the spans it contains whose parent span it does not contain."""

    def is_contained(span_index: str, shift: str) -> Column:
        return expr(
            f"{span_index} > ((lo - 1) >> {shift}) AND {span_index} < (hi >> {shift})"
        )

    index_before = "((lo - 1) >> shift)"
    index_after = "(hi >> shift)"
    max_per_side = 2**_LEVEL_BITS - 1
    candidate_indices = array_union(
        expr(f"sequence({index_before} + 1, {index_before} + {max_per_side})"),
        expr(f"sequence({index_after} - {max_per_side}, {index_after} - 1)"),
    )
    is_parent_contained = is_contained(
        f"(number >> {_LEVEL_BITS})", f"(shift + {_LEVEL_BITS})"
    )
    return (
        ranges.filter("lo < hi")
        .withColumn("shift", _explode_span_shifts())
        .withColumn("number", explode(candidate_indices))
        .filter(is_contained("number", "shift") & ~is_parent_contained)
        .select(*ranges.columns, _span_id("number"))
    )


def _explode_span_shifts() -> Column:
    """Generate one row per span level, where a span is ``2 ** shift`` microseconds long."""
    return explode(lit(list(range(0, _TIME_BITS, _LEVEL_BITS))))


def _span_id(span_index: str) -> Column:
    """Return the span's id: twice its midpoint, which is unique across all levels."""
    return expr(f"shiftleft(2 * {span_index} + 1, shift)").alias(SPAN)


def _micros_to_datetime(microseconds: int) -> datetime:
    return _EPOCH + timedelta(microseconds=microseconds)
