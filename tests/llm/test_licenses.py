"""Tests that the filtered containment join matches a brute-force block-to-template comparison."""

import pytest

from daybook.llm.license_notices import PHRASES, TEMPLATES
from daybook.llm.licenses import BLOCK_STRIDE, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    plain_words,
    with_conflicting_columns,
)


def find_matches_brute_force(text: str | None, min_percent: int) -> list[tuple]:
    words = plain_words(text)
    bigrams = list(zip(words, words[1:]))
    matches = []
    for label, template in TEMPLATES:
        template_bigrams = set(zip(plain_words(template), plain_words(template)[1:]))
        for start in range(0, len(bigrams), BLOCK_STRIDE):
            overlap = len(
                template_bigrams.intersection(bigrams[start : start + 2 * BLOCK_STRIDE])
            )
            if 100 * overlap >= min_percent * len(template_bigrams):
                matches.append((start, label, overlap / len(template_bigrams)))
    return sorted(matches)


def all_phrases(text: str | None) -> list[tuple]:
    words = plain_words(text)
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("min_percent", [50, 85, 100])
def test_matches_brute_force_reference(spark, min_percent):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        *("ends with cc", "by itself", "CC_BY, cc by; All\nRights  RESERVED", "cc byé"),
        f"{generator.text(50_000)} {TEMPLATES[0][1]}",
        *(
            f"{generator.text(generator.randrange(200))} {generator.edited(notice, n_edits)} {generator.text(30)}"
            for _, notice in TEMPLATES
            for n_edits in (0, 1)
        ),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    results = sorted(scan_licenses(docs_df, min_percent=min_percent).collect())
    assert [row.n_words for row in results] == [
        len(plain_words(text)) for text in texts
    ]
    assert [row.phrases for row in results] == list(map(all_phrases, texts))
    assert [row.notices for row in results] == [
        find_matches_brute_force(text, min_percent) for text in texts
    ]


def test_detects_line_wrapped_notice_in_every_matching_row(spark):
    header = "# Licensed under the\n# Apache License,\n# Version 2.0"
    docs_df = create_documents_df(
        spark, [(1, header), (1, header), (1, "an apache helicopter"), (None, header)]
    )
    labels = [
        [notice.label for notice in row.notices]
        for row in scan_licenses(docs_df).collect()
    ]
    assert sorted(labels) == [[], *[["apache-2.0"]] * 3]


def test_detects_long_templates_without_false_positives_for_short_templates(spark):
    generator = TextGenerator()
    long_templates = [
        (f"{n_words} words", generator.text(n_words)) for n_words in (66, 100, 3_000)
    ] + [("echo", "word " * 100)]
    texts = [
        f"{generator.text(1_000 + 37 * i)} {text} end"
        for i, (_, text) in enumerate(long_templates)
    ]
    texts.append(f"red green {generator.text(200)} green blue")
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)),
        [*long_templates, ("short", "red green blue")],
    )
    notices_per_doc = [row.notices for row in sorted(result_df.collect())]
    full_match_labels = [
        {notice.label for notice in notices if notice.containment == 1}
        for notices in notices_per_doc
    ]
    assert full_match_labels == [*({label} for label, _ in long_templates), set()]


def test_standard_gnu_headers_match_only_their_own_license(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU {0} Public License as published by the Free Software Foundation; either"
        " version {1} of the License, or (at your option) any later version."
    )
    warranty = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        " See the GNU {0} Public License for more details. You should have received a copy of the"
        " GNU {0} Public License along with this program."
    )
    expected_labels = {
        ("General", 2): {"gpl-2.0"},
        ("General", 3): {"gpl-3.0"},
        ("Affero General", 3): {"agpl"},
        ("Lesser General", 3): {"lgpl"},
    }
    texts = [
        text.format(*variant)
        for text in (header, header + warranty)
        for variant in expected_labels
    ]
    results = sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [{notice.label for notice in row.notices} for row in results] == [
        *expected_labels.values()
    ] * 2


@pytest.mark.parametrize("template", ["word", ""])
def test_rejects_templates_shorter_than_two_words(spark, template):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(create_documents_df(spark, []), [("label", template)])
