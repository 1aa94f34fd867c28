"""Interleave sources to match target weights using Pfair scheduling. Uses built-in functions only.

Each source is shuffled and split into blocks with the same number of documents. Block ``j``
(zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After
any number of slots ``t``, a source's block count therefore differs from ``w * t`` by less than one
(Baruah et al., 1996).

The stream is split into segments that are scheduled in parallel. A source's quota in a segment is
derived from its cumulative target at both boundaries, so rounding error does not accumulate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.frames import let
from daybook.session import get_shuffle_partitions
from daybook.sources.scratch import materialize

BLOCK_DOCS = 8

# Without target weights, a source's weight is its document count raised to this power.
SMOOTHING = 0.7

# Slots per segment: the larger of ``SEGMENT_SLOTS`` and ``SLOTS_PER_SOURCE`` times the source count.
SEGMENT_SLOTS = 2_000
SLOTS_PER_SOURCE = 10

# Weights are scaled to integers whose sum has this many digits, so that the sum multiplied by a
# block number still fits in a Spark decimal.
WEIGHT_DIGITS = 25

# These limits bound the size of a segment and of every broadcast table.
MAX_SOURCES = 10_000
MAX_STRIPES = 200_000

STRIPES_PER_PARTITION = 16
SECTION_STRIPES = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_docs: int = BLOCK_DOCS,
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` with their ``position`` in a stream interleaved by weight.

    The stream has ``n_slots`` blocks. By default it runs until every document has appeared, and an
    exhausted source restarts with a higher ``epoch``. The other added columns are ``slot``, the
    source's ``block`` with its ``release`` and ``deadline``, and the source's ``weight``. Added
    columns replace input columns of the same name.

    Weights need not sum to one, and sources without a positive weight are excluded. A null
    ``source`` is treated as a separate source. Text does not affect the order. Duplicate rows count
    separately, and rows with the same ``doc_id``, including null, are consecutive within their
    source. Empty input returns no rows.
    """
    if block_docs < 1:
        raise ValueError("block_docs must be at least 1.")
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct(col("source").cast("string").alias("name")).alias("origin"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    source_counts = keyed_docs.groupBy("origin").agg(count("*").alias("n_docs"))
    weighted_sources = materialize(_with_weights(source_counts, weights), "weights")
    if (n_sources := weighted_sources.count()) > MAX_SOURCES:
        raise ValueError(
            f"Group the {n_sources} sources: a mix takes {MAX_SOURCES} at most."
        )
    source_rows = weighted_sources.orderBy("origin").collect()
    shares = _to_integer_weights([source.wanted for source in source_rows])
    total_shares = sum(shares)
    indexed_sources = [
        source.asDict(recursive=True)
        | {"index": index, "weight": shares[index] / total_shares}
        for index, source in enumerate(source_rows)
    ]
    schema = "index int, origin struct<name: string>, n_docs long, weight double"
    sources = broadcast(_create_dataframe(docs.sparkSession, indexed_sources, schema))

    max_slots = n_slots
    if n_slots is None:
        block_counts = (_ceil_div(source.n_docs, block_docs) for source in source_rows)
        max_slots = max(
            (
                _ceil_div(n * total_shares, share)
                for n, share in zip(block_counts, shares)
            ),
            default=0,
        )
    schedule = materialize(
        _build_schedule(docs.sparkSession, shares, max_slots), "turns"
    ).join(sources, "index")
    if n_slots is None:
        first_epoch = schedule.where(col("block") * block_docs < col("n_docs"))
        n_slots = first_epoch.agg(F.max("slot") + 1).first()[0] or 0

    offsets = expr(f"sequence(block * {block_docs}, (block + 1) * {block_docs} - 1)")
    positions = (
        schedule.where(col("slot") < n_slots)
        .withColumn("offset", explode(offsets))
        .withColumns(
            {"epoch": expr("offset DIV n_docs"), "rank": expr("offset % n_docs")}
        )
    )
    ranked_docs = _rank_within_source(
        keyed_docs.join(broadcast(weighted_sources), "origin"),
        sum(source.n_docs for source in source_rows),
    )
    added_columns = {
        "position": expr(f"slot * {block_docs} + offset % {block_docs}")
    } | {
        name: col(name)
        for name in ("slot", "block", "release", "deadline", "epoch", "weight")
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() not in added_columns
    }
    # Force a sort-merge join: the exploded positions are far larger than the materialized schedule
    # and must not be broadcast.
    scheduled_docs = ranked_docs.drop("n_docs").join(
        positions.hint("merge"), ["origin", "rank"]
    )
    return scheduled_docs.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Add each source's target weight as ``wanted`` and keep only positive weights."""
    target_weight = F.pow("n_docs", SMOOTHING)
    if weights is not None:
        source_name = col("origin.name")
        weight_cases = (
            when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        target_weight = coalesce(*weight_cases, lit(0.0))
    return sources.withColumn("wanted", target_weight).where(col("wanted") > 0)


def _to_integer_weights(weights: list[float]) -> list[int]:
    """Scale weights to proportional integer shares so that releases and deadlines are exact."""
    decimal_weights = [Decimal(repr(weight)) for weight in weights]
    exponent = WEIGHT_DIGITS - 1 - sum(decimal_weights, Decimal(0)).adjusted()
    return [max(round(weight.scaleb(exponent)), 1) for weight in decimal_weights]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _allocate_blocks(
    end: int, start: int, start_counts: list[int], shares: list[int]
) -> list[int]:
    """Return each source's block count before slot ``end``, given its count before ``start``.

    Each source gets the integer part of its target, and the remaining slots go to the earliest
    deadlines. Among blocks released at or after any slot, the number selected is capped at the sum
    of their targets' fractional parts, rounded up. This leaves room for every block that is due in
    this segment and the next.
    """
    total_shares = sum(shares)
    counts = [
        max(n, end * share // total_shares) for n, share in zip(start_counts, shares)
    ]
    releases = [
        (n * total_shares // share, index)
        for index, (n, share) in enumerate(zip(counts, shares))
    ]
    candidate_heap, remainder_sum = [], 0
    for release, index in sorted(releases, reverse=True):
        if release < end:
            remainder_sum += end * shares[index] % total_shares
            deadline = _ceil_div((counts[index] + 1) * total_shares, shares[index])
            heapq.heappush(candidate_heap, (-deadline, -index))
            if release > start and len(candidate_heap) > _ceil_div(
                remainder_sum, total_shares
            ):
                heapq.heappop(candidate_heap)
    for _, negated_index in heapq.nlargest(end - sum(counts), candidate_heap):
        counts[-negated_index] += 1
    return counts


def _plan_segments(
    shares: list[int], segment_length: int, n_slots: int
) -> Iterator[dict]:
    """Yield each segment's ``start`` slot and per-source block counts ``before`` and ``after``."""
    start_counts = [0] * len(shares)
    for start in range(0, n_slots if shares else 0, segment_length):
        end_counts = _allocate_blocks(
            start + segment_length, start, start_counts, shares
        )
        yield {"start": start, "before": start_counts, "after": end_counts}
        start_counts = end_counts


def _build_schedule(spark: SparkSession, shares: list[int], n_slots: int) -> DataFrame:
    """Assign a source's ``block`` to every ``slot``, earliest deadline first in each segment."""
    segment_length = max(SEGMENT_SLOTS, SLOTS_PER_SOURCE * len(shares))
    total_shares = sum(shares)
    quotas = list(_plan_segments(shares, segment_length, n_slots))
    segments = _create_dataframe(
        spark, quotas, "start long, before array<long>, after array<long>"
    )
    queues = expr(f"""transform(shares, (share, index) -> transform(
            array_repeat(before[index], int(after[index] - before[index])),
            (first, n) -> named_struct(
                'deadline', ((first + n + 1) * {total_shares}BD + share - 1) DIV share,
                'index', index,
                'block', first + n,
                'release', (first + n) * {total_shares}BD DIV share)))""")

    def schedule_segment(queues: Column) -> Column:
        def assign_slot(state: Column, slot: Column) -> Column:
            def append_block(next_block: Column) -> Column:
                served_counts = transform(
                    state["served"],
                    lambda n, i: n + (i == next_block["index"]).cast("int"),
                )
                block_order = concat(state["order"], array(next_block))
                return struct(served_counts.alias("served"), block_order.alias("order"))

            queue_heads = zip_with(
                queues, state["served"], lambda queue, n: get(queue, n)
            )
            return let(
                array_min(F.filter(queue_heads, lambda head: head["release"] <= slot)),
                append_block,
            )

        block_schema = "struct<deadline: long, index: int, block: long, release: long>"
        initial_state = struct(array_repeat(lit(0), len(shares)), array())
        initial_state = initial_state.cast(
            f"struct<served: array<int>, order: array<{block_schema}>>"
        )
        slots = sequence("start", col("start") + (segment_length - 1))
        return aggregate(slots, initial_state, assign_slot)["order"]

    return (
        segments.repartition(max(min(len(quotas), get_shuffle_partitions(spark)), 1))
        .withColumn("shares", from_json(lit(str(shares)), "array<decimal(38, 0)>"))
        .select("start", posexplode(let(queues, schedule_segment)))
        .select(expr("start + pos AS slot"), "col.*")
    )


def _create_dataframe(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame through Arrow, which avoids Python workers on the executors."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _rank_within_source(df: DataFrame, n_docs: int) -> DataFrame:
    """Add a zero-based ``rank`` within each source, ordered by the ``draw`` hash.

    Each source's hash space is split into equal ranges (stripes), with more for larger sources.
    Each stripe is sorted independently and offset by the row count of the preceding stripes.
    """
    n_stripes = min(
        STRIPES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_STRIPES
    )
    n_source_stripes = ceil(col("n_docs") * (n_stripes / max(n_docs, 1)))
    striped_df = df.withColumn(
        "stripe", floor((col("draw") / 2.0**64 + 0.5) * n_source_stripes)
    )
    stripe_offsets = materialize(
        _compute_stripe_offsets(striped_df.groupBy("origin", "stripe").count()),
        "stripes",
    )
    row_number = F.row_number().over(
        Window.partitionBy("origin", "stripe").orderBy("draw")
    )
    numbered_df = striped_df.withColumn("place", row_number).join(
        broadcast(stripe_offsets), ["origin", "stripe"]
    )
    return numbered_df.withColumn("rank", col("start") + col("place") - 1)


def _compute_stripe_offsets(stripes: DataFrame) -> DataFrame:
    """Compute each stripe's starting row offset within its source.

    A two-level prefix sum spreads the work for a large source across partitions.
    """

    def exclusive_prefix_sum(order_column: str, *partition_keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_keys).orderBy(order_column)
        ) - col("count")

    stripes = stripes.withColumn("section", floor(col("stripe") / SECTION_STRIPES))
    sections = stripes.groupBy("origin", "section").agg(F.sum("count").alias("count"))
    sections = sections.select(
        "origin", "section", exclusive_prefix_sum("section", "origin").alias("earlier")
    )
    start_offset = col("earlier") + exclusive_prefix_sum("stripe", "origin", "section")
    joined_df = stripes.join(sections, ["origin", "section"])
    return joined_df.select("origin", "stripe", start_offset.alias("start"))
