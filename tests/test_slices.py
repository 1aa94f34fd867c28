"""Tests that slicing distributes skewed keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.operators import slices
from daybook.operators.slices import SLICE, SLICE_ROWS_SETTING, Slices
from tests.support import plan, collect_sorted_rows, settings


def create_skewed_df(spark, n_rows: int):
    """Create a DataFrame where a third of the rows have key 1, a sixth a null key, and the rest rare keys."""
    return spark.range(n_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN 2 + id div 8 END AS key",
        "pmod(hash(id), 5) AS second",
        "id",
        "IF(id % 97 < 40, NULL, pmod(hash(id, 1), 100) - 50) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "second"], []], ids=str)
def test_running_aggregates_match_native_window_functions(spark, as_if_large, keys):
    df = create_skewed_df(spark, 600)
    actual = slices.running(
        df,
        keys,
        ["second", "id"],
        a=slices.running_sum("value"),
        b=slices.running_max("value"),
        c=slices.running_min("value"),
        d=slices.preceding_max("value"),
        e=slices.sum_over_key("value"),
        f=slices.max_over_key("value"),
    )
    partition_window = Window.partitionBy(keys)
    ordered_window = partition_window.orderBy("second", "id")
    expected = df.select(
        "*",
        F.sum("value").over(ordered_window).alias("a"),
        F.max("value").over(ordered_window).alias("b"),
        F.min("value").over(ordered_window).alias("c"),
        F.max("value")
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("d"),
        F.sum("value").over(partition_window).alias("e"),
        F.max("value").over(partition_window).alias("f"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_slice_size_is_bounded_under_key_skew(spark):
    df = create_skewed_df(spark, 1_600_000)
    partitioner = Slices.sample(df, ["key"], ["second", "id"])
    sizes = partitioner.assign(df).groupBy(partitioner.partition).count()
    assert sizes.agg(F.max("count")).first()[0] < 1_600_000 / 16
    assert collect_sorted_rows(
        sizes.filter(col(SLICE) > 0).select("key").distinct()
    ) == [(1,), (None,)]


def test_split_point_count_is_bounded_regardless_of_slice_size(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 50)
    with settings(spark, {SLICE_ROWS_SETTING: "1"}):
        assert Slices.sample(spark.range(100_000), [], ["id"]).most_cuts < 60


def test_salted_join_matches_unsalted_join(spark, as_if_large):
    df = create_skewed_df(spark, 600)
    names = spark.range(50).selectExpr("id AS key", "string(id) AS name")
    expected = collect_sorted_rows(df.join(names, "key", "left"))
    for order_by in ([], ["id"]):
        salted = Slices.sample(df, ["key"], order_by).join(df, names, "left")
        assert collect_sorted_rows(salted.drop(SLICE)) == expected


def test_duplicate_rows_are_evenly_distributed_for_joins(spark):
    duplicates = spark.range(0, 800_000, numPartitions=8).selectExpr(
        "least(id, 0) AS key"
    )
    sizes = Slices.sample(duplicates, ["key"]).assign(duplicates).groupBy(SLICE).count()
    assert [size for _, size in collect_sorted_rows(sizes)] == [100_000] * 8


def test_unskewed_input_uses_single_window_plan(spark):
    df = spark.range(300_000).selectExpr("id div 10 AS key", "id")
    query_plan = plan(slices.running(df, ["key"], ["id"], n=slices.running_sum(lit(1))))
    assert "Join" not in query_plan
    assert query_plan.count("+- Exchange") == 1
