"""Tests for the count filter's one-sided error bounds and the language model built on it."""

import math
from collections import Counter

import numpy as np
import pytest

from daybook.llm.count_filter import LEVEL_COUNTS, CountFilter, build_shard
from daybook.llm.language_model import (
    BROADCAST_BYTES_CONF,
    HALF_WEIGHT_COUNT,
    INTERPOLATION_WEIGHT,
    LanguageModel,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    lowercase_ascii,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


def tokens(text: str | None) -> list:
    return [*split_on_whitespace(lowercase_ascii(text)), None]


def generate_markov_text(generator: TextGenerator, length: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    word_ids = [generator.randrange(200)]
    for _ in range(length):
        word_ids.append((7 * word_ids[-1] + generator.randrange(3)) % 200)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def training() -> list:
    generator = TextGenerator()
    return [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(generator, 60) for _ in range(300)),
        generate_markov_text(generator, 100_000),
    ]


def test_count_filter_has_low_error_and_never_underestimates_levels():
    rng = np.random.default_rng(0)
    stored_keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2.0, len(stored_keys))
    shard = build_shard(stored_keys, counts)
    count_filter = CountFilter(shard, np.array([0, len(shard)]))
    ratios = LEVEL_COUNTS[count_filter.levels(stored_keys)] / counts
    assert ratios.min() > 0.8 and np.mean(ratios > 1.25) < 0.02
    assert np.mean(count_filter.levels(absent_keys) > 0) < 0.02
    assert shard.nbytes < 4 * len(stored_keys)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_count_reference(spark, training, order):
    counts = Counter()
    for text in training:
        padded = [None, *tokens(text)]
        counts.update((token,) for token in padded[1:])
        for n in range(2, order + 1):
            counts.update(zip(*(padded[offset:] for offset in range(n))))
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def unigram_probability(token: str | None) -> float:
        return (counts[token,] + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )

    def ngram_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return unigram_probability(ngram[0])
        weight = INTERPOLATION_WEIGHT / (counts[ngram[:-1]] + HALF_WEIGHT_COUNT)
        return weight * counts[ngram] + (
            1 - weight * counts[ngram[:-1]]
        ) * ngram_probability(ngram[1:])

    generator = TextGenerator(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(generator, 300) for _ in range(5)),
        generator.text(300),
    ]
    model = LanguageModel.train(create_documents_df(spark, enumerate(training)), order)
    assert model.totals.n_tokens == sum(unigram_counts)
    for text, row in zip(
        texts,
        collect_sorted_rows(model.score(create_documents_df(spark, enumerate(texts)))),
        strict=True,
    ):
        padded = (None, *tokens(text))
        ngrams = [
            padded[max(end - order, 0) : end] for end in range(2, len(padded) + 1)
        ]
        assert row[1:3] == (
            len(ngrams),
            sum((token,) in counts for token in tokens(text)),
        )
        assert row[3] == pytest.approx(
            sum(math.log10(unigram_probability(token)) for token in tokens(text))
        )
        assert row[4] == pytest.approx(
            sum(math.log10(ngram_probability(ngram)) for ngram in ngrams), rel=0.08
        )


def test_held_out_text_scores_higher_than_shuffled_text_with_and_without_broadcast(
    spark, training
):
    generator = TextGenerator(9)
    held_out_text = generate_markov_text(generator, 200)
    shuffled_text = " ".join(generator.sample(held_out_text.split(), 201))
    rows = [
        (0, held_out_text),
        (1, shuffled_text),
        (2, None),
        (2, None),
        (None, "w1 unknown"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    model = LanguageModel.train(create_documents_df(spark, enumerate(training)))
    scores = collect_sorted_rows(model.score(docs_df))
    assert len(scores) == len(rows)
    assert scores[0][4] > scores[0][3] == pytest.approx(scores[1][3])
    assert scores[1][4] < scores[1][3]
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        assert_same_rows(collect_sorted_rows(model.score(docs_df)), scores)


def test_chunked_scoring_matches_broadcast_scoring(spark, training, monkeypatch):
    docs_df = create_documents_df(
        spark, [*enumerate(training), (0, None), (None, training[-2])]
    )
    model = LanguageModel.train(docs_df.filter("doc_id < 200"), order=3)
    broadcast_scores = collect_sorted_rows(model.score(docs_df))
    monkeypatch.setattr("daybook.llm.language_model.CHUNK_BYTES", 40_000)
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        assert_same_rows(collect_sorted_rows(model.score(docs_df)), broadcast_scores)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_model_trained_on_empty_input_has_no_known_tokens(spark, limit):
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        scores_df = LanguageModel.train(create_documents_df(spark, [])).score(
            create_documents_df(spark, [(1, "a b")])
        )
        assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0.0, 0.0)]
