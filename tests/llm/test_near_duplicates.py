"""Tests that near-duplicate groups match brute-force results using far fewer comparisons."""

import random
from itertools import combinations

import pytest

from daybook.llm import near_duplicates
from daybook.llm.components import MAX_EDGES_PER_TASK_CONF, connected_components
from daybook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from daybook.sources.scratch import ScratchDir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    lowercase_ascii,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def build_shingle_sets(texts: list) -> list[set]:
    return [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (split_on_whitespace(lowercase_ascii(text)) for text in texts)
    ]


def find_similar_pairs(shingles: list[set], min_percent: int = 75) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]


def find_near_duplicates_brute_force(texts: list, min_percent: int = 75) -> list[tuple]:
    shingles = build_shingle_sets(texts)
    components = find_connected_components(
        range(len(shingles)), find_similar_pairs(shingles, min_percent)
    )
    return [(n, len(shingles[n]), components[n]) for n in range(len(shingles))]


def generate_near_duplicate_texts(seed: int) -> list:
    """Generate clusters of variants near the similarity threshold, omitting their originals.

    Also includes transitive chains, pairs exactly at the threshold and shared passages.
    """
    generator = TextGenerator(seed)
    passage = generator.text(60)
    chain_words = generator.words(400)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One  TWO", "one two three", "two one"]
    for length in (12, 40, 90, 200):
        original = generator.text(length)
        texts += [
            generator.edited(original, generator.randint(1, 1 + length // 25))
            for _ in range(45)
        ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 8)]
    texts += [
        f"{passage} {generator.text(generator.randrange(1, 30))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[300 : 304 + size]) for size in (40, 30, 22)]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "min_percent"), [(1, 75), (2, 90)])
def test_groups_match_brute_force(spark, seed, min_percent):
    texts = generate_near_duplicate_texts(seed)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)).coalesce(2), 5, min_percent
    )
    assert collect_sorted_rows(groups_df) == find_near_duplicates_brute_force(
        texts, min_percent
    )


def test_groups_match_without_broadcast_and_with_multiple_buckets_per_task(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("daybook.llm.shingles.MAX_PARTITIONS", 3)
    texts = generate_near_duplicate_texts(3)[:120]
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    ) == find_near_duplicates_brute_force(texts)


def test_similar_pairs_has_all_edges_between_distinct_sets_and_one_per_duplicate(spark):
    texts = generate_near_duplicate_texts(4)
    shingles = build_shingle_sets(texts)
    canonical_ids = list(map(shingles.index, shingles))
    assert collect_sorted_rows(
        similar_pairs(create_documents_df(spark, enumerate(texts)))
    ) == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in find_similar_pairs(shingles)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]


@pytest.mark.parametrize("n_edits", [3, 5])
def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch, n_edits):
    pair_counts = []
    verify = near_duplicates._verdicts

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verdicts", spy_verify)
    generator = TextGenerator()
    original = generator.text(150)
    cluster = [original, *(generator.edited(original, n_edits) for _ in range(1000))]
    groups_df = near_duplicate_groups(create_documents_df(spark, enumerate(cluster)))
    assert collect_sorted_rows(groups_df) == find_near_duplicates_brute_force(cluster)
    assert sum(pair_counts) < 5 * len(cluster)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    generator = TextGenerator()
    long_text = generator.text(100_000)
    rows = [
        (7, long_text),
        (3, generator.edited(long_text, 500)),
        *[(5, "b")] * 2,
        (5, "a"),
        (6, "a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "a"), (8, None), (9, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        3,
        5,
        6,
        8,
        9,
        None,
    ]


def test_small_graph_is_reduced_before_single_task_merge(spark, monkeypatch):
    edges = [
        *((n, n + 1) for n in range(3_000)),
        *((9_999, n) for n in range(4_000, 7_000)),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    map_in_arrow = type(edges_df).mapInArrow
    partition_sizes = []

    def spy_map_in_arrow(df, *args):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    with ScratchDir(spark, "test") as scratch:
        components = dict(
            connected_components(scratch.keep(edges_df), scratch).collect()
        )
    assert components == {
        node: 0 if node < 4_000 else 4_000 for edge in edges for node in edge
    }
    assert max(partition_sizes) < 0.75 * len(edges)


@pytest.mark.parametrize("task_links", [20, 10_000])
def test_components_are_independent_of_max_edges_per_task(spark, task_links):
    rng = random.Random(0)
    edges = [
        *((n, n + 1) for n in range(150)),
        *((999, n) for n in range(200, 300)),
        *((rng.randrange(-150, -75), rng.randrange(-75, 0)) for _ in range(90)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {MAX_EDGES_PER_TASK_CONF: str(task_links)}), ScratchDir(
        spark, "test"
    ) as scratch:
        components_df = connected_components(
            scratch.keep(spark.createDataFrame(edges, "a long, b long")), scratch
        )
        assert collect_sorted_rows(components_df) == sorted(expected.items())
