"""Tests for language identification: held-out accuracy, low-margin rejection and edge cases."""

import string

import pytest

from daybook.llm import queries
from daybook.llm.language_id import EXCERPT_CHARS, LanguageIdentifier
from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def writers() -> dict[str, TextGenerator]:
    """Return text generators for three synthetic languages; two differ only in vocabulary."""
    latin = string.ascii_lowercase
    return {
        "aa": TextGenerator(1, latin),
        "bb": TextGenerator(2, latin),
        "cc": TextGenerator(3, "абвгдеж"),
    }


@pytest.fixture(scope="module")
def identifier(spark, writers) -> LanguageIdentifier:
    rows = [
        (lang, generator.text(300))
        for lang, generator in writers.items()
        for _ in range(30)
    ]
    edge_case_rows = [
        (None, "no label"),
        ("aa", None),
        ("digits", "123"),
        *[rows[0]] * 50,
    ]
    return LanguageIdentifier.train(
        with_conflicting_columns(
            create_documents_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    predictions_df = queries.language_id(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    [(accuracy, rejection_rate)] = collect_sorted_rows(
        predictions_df.filter("held_out").selectExpr(
            "avg(int(lang = lang_pred)) AS a", "avg(int(rejected)) AS r"
        )
    )
    assert accuracy > 0.97 and rejection_rate < 0.05


def test_predicts_from_full_text_and_rejects_low_margins(spark, identifier, writers):
    cases = [
        (writers["aa"].text(30).upper(), "aa"),
        (writers["cc"].text(30), "cc"),
        (f"{writers['aa'].text(3_000)} {writers['bb'].text(100_000)}", "bb"),
        (TextGenerator(4, "αβγδεζη").text(200), "und"),
    ]
    predictions = collect_sorted_rows(
        identifier.predict(
            create_documents_df(spark, enumerate(text for text, _ in cases))
        )
    )
    assert [row[3] for row in predictions] == [language for _, language in cases]
    assert all(
        top_language in writers and 0 <= margin <= 1
        for _, top_language, margin, _ in predictions
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = create_documents_df(
        spark, [(1, None), (1, None), (2, ""), (None, "12 ½ ... \U0001f600")]
    )
    predictions = collect_sorted_rows(
        identifier.predict(with_conflicting_columns(docs_df))
    )
    assert predictions == [(doc_id, "und", 0.0, "und") for doc_id in (1, 1, 2, None)]


def test_breaks_ties_by_language_frequency_and_limits_dictionary_size(spark):
    text = TextGenerator().text(5_000)
    labelled_df = create_documents_df(
        spark, [("rare", text), ("usual", text), ("usual", text)], LABELLED_SCHEMA
    )
    identifier = LanguageIdentifier.train(labelled_df, sample_excerpts=10)
    assert len(identifier.dictionaries["rare"]) <= 10 * (EXCERPT_CHARS + 1)
    assert collect_sorted_rows(
        identifier.predict(create_documents_df(spark, [(1, text)]))
    ) == [(1, "usual", 0.0, "und")]


@pytest.mark.parametrize(("labels", "expected"), [([], "und"), (["only"], "only")])
def test_handles_zero_or_one_training_language(spark, labels, expected):
    text = TextGenerator().text(100)
    identifier = LanguageIdentifier.train(
        create_documents_df(spark, [(lang, text) for lang in labels], LABELLED_SCHEMA)
    )
    assert (
        collect_sorted_rows(
            identifier.predict(create_documents_df(spark, [(1, text)]))
        )[0][3]
        == expected
    )
