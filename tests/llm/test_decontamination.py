"""Tests that winnowing detects every shared 10-word sequence and ignores shorter partial matches."""

import pytest

from daybook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    plain_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_contamination_brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), 10)
        item_ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for pos in range(len(words) - ngram_size + 1):
            if tuple(words[pos : pos + ngram_size]) in item_ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def assert_matches_reference(spark, texts: list, items: list[tuple], **options) -> None:
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        **options,
    )
    assert [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in sorted(result_df.collect())
    ] == [find_contamination_brute_force(text, items) for text in texts]


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_matches_reference_for_varying_excerpt_lengths(spark, gram_words):
    generator = TextGenerator()
    items = [
        (item_id, generator.text(length))
        for item_id, length in enumerate((40, 40, 11, 10, 9, 3, 1), 8)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, generator.text(12)),
        (100, items[0][1]),
        items[1],
    ]
    texts = [*EDGE_CASE_TEXTS, f"{generator.text(20_000)} {items[0][1]} {items[1][1]}"]
    for _ in range(120):
        words = plain_words(generator.choice(items)[1])
        start = generator.randrange(1 + len(words) // 3)
        excerpt = ", ".join(words[start : start + generator.randint(8, 13)]).upper()
        texts.append(
            f"{generator.text(generator.randrange(4))} {excerpt} {generator.text(generator.randrange(4))}"
        )
    assert_matches_reference(spark, texts, items, gram_words=gram_words)


def test_matches_reference_for_repetitive_text_with_tied_hashes(spark, as_if_large):
    generator = TextGenerator()
    items = [
        (item_id, " ".join(generator.choices("ab", k=25))) for item_id in range(4)
    ] + [(9, "a " * 30)]
    texts = [
        "a " * 9,
        "a " * 500,
        *(" ".join(generator.choices("ab", k=60)) for _ in range(30)),
    ]
    assert_matches_reference(spark, texts, items)


@pytest.mark.parametrize("large", [False, True])
def test_preserves_clean_rows_sharing_an_id_with_contaminated_rows(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    item_text = TextGenerator().text(10)
    rows = [
        (1, item_text),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
        (None, item_text),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    items_df = create_documents_df(spark, [(1, item_text)], ITEMS_SCHEMA)
    clean_df = docs_df.filter(~docs_df["text"].eqNullSafe(item_text))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items_df)
    ) == collect_sorted_rows(clean_df)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items_df.limit(0))
    ) == collect_sorted_rows(docs_df)
