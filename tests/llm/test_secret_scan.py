"""Tests for fixed secret patterns and guess cost estimation. All credentials here are fake."""

import re
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import guess_cost, queries
from daybook.llm.guess_cost import estimate_guess_cost
from daybook.llm.secret_scan import SECRET_KINDS, get_common_words, find_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)

RANKS = {"password": 1, "horse": 500, "word": 40}
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Horse1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("horsehorsehorse", ["repeat"]),
        ("qwertgfdsa", ["keyboard"]),
        ("k7#Vq2zzzzzzzz", ["brute_force", "repeat"]),
    ],
)
def test_detects_each_pattern_type(value, parts):
    assert estimate_guess_cost(value, RANKS)[1] == parts


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("pass word 19 99 01 qwe r aa É #".split()), max_size=8))
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)
    matches = list(guess_cost.find_patterns(value, RANKS))

    @cache
    def get_suffix_costs(start: int) -> set[float]:
        if start == len(value):
            return {0}
        steps = [
            (end, cost + guess_cost.PATTERN_COST)
            for match_start, end, _, cost in matches
            if match_start == start
        ]
        steps.append((start + 1, guess_cost.BRUTE_FORCE_COST))
        return {
            cost + suffix_cost
            for end, cost in steps
            for suffix_cost in get_suffix_costs(end)
        }

    assert estimate_guess_cost(value, RANKS)[0] == pytest.approx(
        min(get_suffix_costs(0))
    )


def test_fixed_patterns_match_reference_regexes(spark):
    generator = TextGenerator()
    fragments = [
        *(
            "token",
            "PassWd",
            "API_KEY",
            "apikey",
            "ſecret",
            "=",
            ": ",
            "'",
            '"',
            " ",
            "\U0001f600",
        ),
        *("AKIA", "ABCDEF", "0123456789abcdef", "x", "secret=", "\n"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(generator.choices(fragments, k=40)) for _ in range(400)),
    ]
    texts.append(f"{generator.text(100_000)} token={''.join(generator.words(20_000))}")
    results = sorted(
        find_secrets(create_documents_df(spark, enumerate(texts))).collect()
    )
    for text, row in zip(texts, results, strict=True):
        expected = [
            (kind, *match.span(group))
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        assert [span[:3] for span in row.spans if span.kind in PATTERNS] == expected
    assert {span.kind for row in results for span in row.spans} == set(SECRET_KINDS)


def test_report_lists_full_matches_in_order(spark, tmp_path):
    access_key = "AKIA" + "Z" * 12
    hex_digits = "0123456789abcdef" * 2
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=1234567", (0, 0, 0), "", ""),
        ("\U0001f600 'Api_Key' : 'abcd1234'", (1, 0, 0), "assign:3:23", ""),
        (f'token = "{hex_digits}"', (1, 0, 1), "assign:0:41,hex:9:41", ""),
        (
            f"{hex_digits}apikey={access_key}",
            (1, 1, 1),
            "hex:0:33,assign:32:55,access:39:55",
            "",
        ),
        (
            "secret=abcd1234 pwd=k7#Vq2!xLm9",
            (1, 0, 0),
            "assign:0:15",
            ",password:20:31",
        ),
    ]
    docs = create_documents_df(spark, enumerate(case[0] for case in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.secret_scan(spark, str(tmp_path)).collect()) == [
        (
            doc_id,
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]


def test_flags_only_hard_to_guess_values_in_credential_context(spark):
    cases = {
        "é the password is k7#Vq2!xLm9.": ["k7#Vq2!xLm9"],
        'DB_PWD = "r8 Tz&4 wQp1";': ["r8 Tz&4 wQp1"],
        "postgres://app:Zx81mQ7pLw3@db.example/x": ["Zx81mQ7pLw3"],
        "Authorization: Bearer h5GkP0vYt2Nw": ["h5GkP0vYt2Nw"],
        "the password is geheimzuhalten, and geheimzuhalten it stays": [],
        "pwd: changeme123 pwd=xxxxxxxxxxxxxxxx pwd=qwertyuiop pwd=${VAULT_ZQ7_KX9}": [],
        "The compass: north-northwesterly. Its secret is unremarkable.": [],
        "k7#Vq2!xLm9 stands where no credential would": [],
    }
    results = sorted(
        find_secrets(create_documents_df(spark, enumerate(cases))).collect()
    )
    secrets = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(cases, results)
    ]
    assert secrets == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_word_frequency_ties(spark):
    rows = [(1, "Pear apple token=abcd1234")] * 2 + [(None, "été, été; été once ab ab")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert get_common_words(docs, 3) == ["été", "apple", "pear"]
    assert sorted(len(row.spans) for row in find_secrets(docs).collect()) == [0, 1, 1]
