"""Tests that vectorized tokenization matches the reference regular expressions."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.parcels import pack, unpack
from daybook.llm.words import BY_PUNCTUATION, BY_SPACE, Words, split_batches
from tests.llm.corpora import lowercase_ascii, plain_words, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbZ9 \t\n\r\x0b\x00\x1c_-.éÉ \U0001f600"), max_size=6
)


@pytest.mark.parametrize(
    ("folding", "split"),
    [
        (BY_SPACE, lambda text: split_on_whitespace(lowercase_ascii(text))),
        (BY_PUNCTUATION, plain_words),
    ],
    ids=["by space", "by punctuation"],
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_ngrams_match_reference(folding, split, texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], folding)
    expected = [split(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.hashes.tolist() == [
        xxhash.xxh3_64_intdigest(token.encode())
        for tokens in expected
        for token in tokens
    ]
    ngrams = [
        tuple(tokens[start : start + 3])
        for tokens in expected
        for start in range(len(tokens))
    ]
    hashes = words.grams(3).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_split_batches_keeps_rows_intact():
    texts = ["abc", None, "x" * 35, "", "defgh", "ijklm"]
    chunks = list(split_batches([pa.record_batch({"text": texts})], 10))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_pack_routes_every_record_to_its_bucket():
    values = np.arange(1000) ** 3
    packed = pa.table(pack(values % 300, values=values))
    for row_index, bucket in enumerate(packed["lane"].to_pylist()):
        unpacked = unpack(packed.slice(row_index, 1), "values")
        assert unpacked.tolist() == values[values % 300 == bucket].tolist()
    assert len(unpack(packed, "values")) == len(values)
