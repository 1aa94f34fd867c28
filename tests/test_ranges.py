"""Tests that range joins count each cell exactly once, using a bounded number of partial aggregates."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from daybook.operators.ranges import SPAN, join_range_totals
from tests.support import collect_sorted_rows


def test_range_totals_match_naive_sum_with_bounded_fanout(spark):
    rng = random.Random(0)
    sparse_cells = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 58) for _ in range(4)
    ]
    amounts = {
        cell: rng.randrange(1, 10**9) for cell in [*range(-5_000, 5_000), *sparse_cells]
    }
    bounds = [
        *sparse_cells,
        *(cell + 1 for cell in sparse_cells),
        0,
        15,
        16,
        17,
        256,
        4_096,
        -16,
        -256,
    ]
    ranges = {tuple(rng.choices(bounds, k=2)) for _ in range(400)} | {
        (0, 16),
        (1, 31),
        (7, 7),
    }

    joined = join_range_totals(
        spark.createDataFrame(amounts.items(), "cell long, amount long"),
        spark.createDataFrame(ranges, "lo long, hi long"),
        lambda spans: spans.groupBy(SPAN).agg(F.sum("amount").alias("amount")),
    )
    actual = collect_sorted_rows(
        joined.groupBy("lo", "hi").agg(F.sum("amount"), count("*"))
    )
    assert [row[:3] for row in actual] == [
        (lo, hi, total)
        for lo, hi in sorted(ranges)
        if (total := sum(amount for cell, amount in amounts.items() if lo <= cell < hi))
    ]
    assert max(row[3] for row in actual) < 200
