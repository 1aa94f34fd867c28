"""Tests for quality counts, quantile sketches and adaptive thresholds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from daybook.llm import quantiles
from daybook.llm.quality import drop_low_quality, judge_quality, compute_quality_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    uses_python_udf,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def counted(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_counts_match_reference_without_python_udf(spark):
    generator = TextGenerator()
    passage = generator.text(15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b \nA b\n<#> & 5% of $|*",
        f"{passage} {generator.text(70)} {passage}",
        f"{passage} {generator.text(69)}\n{passage}",
        f"{passage} {generator.text(200_000)} {passage}",
        *(" ".join(generator.choices("xy", k=n)) for n in (7, 8, 9, 19, 20, 40, 90)),
    ]
    counts_df = compute_quality_counts(
        create_documents_df(
            spark,
            [(n, text, "en", "a") for n, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        )
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert [row[1:] for row in collect_sorted_rows(counts_df.select(columns))] == list(
        map(counted, texts)
    )
    assert not uses_python_udf(counts_df)


def test_merged_sketches_match_full_sketches_and_meet_error_bound(spark):
    values_df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id % 7 AS part", "id * id / 1000 AS value"
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(values_df, ["key", "part"], col("value")), ["key"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantiles.build_sketches(values_df, ["key"], col("value"))
    )
    for key, n, *estimates in collect_sorted_rows(
        quantiles.estimate_quantiles(merged_df, ["key"], least=1e-9, low=0.1, top=1.0)
    ):
        sorted_values = [number**2 / 1000 for number in range(key, 3000, 2)]
        exact = [
            sorted_values[math.ceil(quantile * n) - 1] for quantile in (1e-9, 0.1, 1.0)
        ]
        assert estimates == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_quality_thresholds_adapt_to_each_group(spark):
    generator = TextGenerator()
    long_word_generator = TextGenerator(lengths=range(11, 16))

    def generate_code_text() -> str:
        return " | ".join(generator.words(40))

    baseline_rows = [
        *((generator.text(80), "en", "web") for _ in range(120)),
        *((long_word_generator.text(80), "de", "web") for _ in range(25)),
        *((generate_code_text(), "en", "code") for _ in range(25)),
    ]
    cases = {
        (generate_code_text(), "en", "web"): ["symbols"],
        (long_word_generator.text(80), "en", "web"): ["word_length"],
        (generator.text(80), "de", "web"): ["word_length"],
        (generator.text(80).upper(), "en", "web"): ["capitals"],
        (
            " ".join(f"{word} {word} {word}" for word in generator.words(30)),
            "en",
            "web",
        ): ["echoes"],
        (long_word_generator.text(80), "de", "small source"): [],
        (long_word_generator.text(80), "small language", "web"): ["word_length"],
        (generator.text(80), None, None): [],
    }
    docs = create_documents_df(
        spark,
        [(n, *row) for n, row in enumerate([*baseline_rows, *cases])],
        DOCUMENTS_SCHEMA,
    )
    results = collect_sorted_rows(
        judge_quality(docs, min_group_docs=20).select("doc_id", "reasons", "kept")
    )
    assert [row[1] for row in results] == [
        *([] for _ in baseline_rows),
        *cases.values(),
    ]
    assert all(is_kept == (not reasons) for _, reasons, is_kept in results)


@pytest.mark.parametrize("large", [False, True])
def test_filter_preserves_valid_rows_sharing_id_with_invalid_rows(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    text = TextGenerator().text(60)
    valid_rows = [(1, text, "en", None)] * 2 + [
        (None, text, None, "a"),
        (2, text, "en", "a"),
    ]
    invalid_rows = [(2, None, "en", "a"), (None, "too short", None, "a")]
    docs = with_conflicting_columns(
        create_documents_df(spark, valid_rows + invalid_rows, DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(drop_low_quality(docs)) == collect_sorted_rows(
        docs.filter(col("text") == text)
    )
