"""Tests that every prefix of a source mix stays within one block of the target weights."""

import random
from collections import Counter

import pytest

from daybook.llm import mixing
from daybook.llm.mixing import mix_sources
from tests.llm.corpora import (
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string"


def create_corpus_df(spark, sizes: dict):
    return create_documents_df(
        spark, enumerate(Counter(sizes).elements()), DOCUMENTS_SCHEMA
    )


def test_skewed_weights_stay_within_one_block_of_target(spark):
    weights = {"heavy": 0.61, None: 0.03} | {f"light{n}": 0.03 for n in range(12)}
    docs = create_corpus_df(spark, dict.fromkeys([*weights, "unwanted"], 40))
    rows = (
        mix_sources(docs, weights, block_docs=1, n_slots=12_000)
        .orderBy("position")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(12_000))
    block_counts = Counter()
    for row in rows:
        assert (
            row.release <= row.slot < row.deadline
            and row.block == block_counts[row.source]
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[name] - weight * (row.slot + 1)) < 1
            for name, weight in weights.items()
        )


def test_uneven_and_tiny_weights_do_not_drift_in_long_stream(spark):
    weights = {"hot": 2**0.5, "rare": 3e-5, "rarer": 1e-6} | {
        f"s{n}": 1 / n for n in range(7, 14)
    }
    total = sum(weights.values())
    mixed_df = mix_sources(
        create_corpus_df(spark, dict.fromkeys(weights, 3)), weights, 1, n_slots=60_000
    )
    rows = mixed_df.orderBy("position").collect()
    assert [row.slot for row in rows] == list(range(60_000))
    block_counts = Counter()
    for n_slots, row in enumerate(rows, 1):
        assert (
            row.release <= row.slot < row.deadline
            and row.block == block_counts[row.source]
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[name] - weight / total * n_slots) < 1
            for name, weight in weights.items()
        )


@pytest.mark.parametrize("length", [1, 3, 10, 47])
def test_segment_quotas_can_be_met_within_deadlines(length):
    rng = random.Random(length)
    for _ in range(150):
        weights = [
            rng.randint(1, 10 ** rng.randint(0, 3)) for _ in range(rng.randint(1, 12))
        ]
        total, block_counts = sum(weights), [0] * len(weights)
        for segment in mixing._plan_segments(weights, length, 300):
            for end in range(segment["start"] + 1, segment["start"] + length + 1):
                _, next_source = min(
                    ((n + 1) / weights[index], index)
                    for index, n in enumerate(block_counts)
                    if n < segment["after"][index] and n * total < end * weights[index]
                )
                block_counts[next_source] += 1
                assert all(
                    abs(n * total - end * weight) < total
                    for n, weight in zip(block_counts, weights)
                )
            assert block_counts == segment["after"]


def test_each_source_is_exhausted_before_documents_repeat(spark):
    sizes = {"large": 700, "middle": 90, "small": 5}
    mixed_df = mix_sources(create_corpus_df(spark, sizes))
    assert not uses_python_udf(mixed_df)
    rows = mixed_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert len({row.doc_id for row in rows}) == sum(sizes.values())
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.epoch for row in source_rows] == [
            n // size for n in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        expected_weight = size**mixing.SMOOTHING / sum(
            n**mixing.SMOOTHING for n in sizes.values()
        )
        assert source_rows[0].weight == pytest.approx(expected_weight, abs=2e-4)


def test_order_depends_on_seed_not_partitioning(spark):
    docs = create_corpus_df(spark, {"a": 60, "b": 30})
    baseline = collect_sorted_rows(mix_sources(docs))
    assert (
        collect_sorted_rows(mix_sources(docs.repartition(5)))
        == baseline
        != collect_sorted_rows(mix_sources(docs, seed=1))
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "b", ""),
        (2, "b", "long " * 100_000),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, f"{DOCUMENTS_SCHEMA}, text string")
    )
    mixed_df = mix_sources(docs.selectExpr("*", "'old' AS Slot"), block_docs=1)
    assert collect_sorted_rows(mixed_df.select(docs.columns)) == collect_sorted_rows(
        docs
    )
    assert collect_sorted_rows(mixed_df.select("slot", "source")) == list(
        enumerate("abab")
    )


def test_mix_is_empty_when_no_existing_source_has_positive_weight(spark):
    assert (
        collect_sorted_rows(
            mix_sources(create_corpus_df(spark, {"a": 3}), {"a": 0, "absent": 1})
        )
        == []
    )
