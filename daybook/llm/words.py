"""Vectorized tokenization of Arrow batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.frames import WHITE_SPACE

# Bytes of text per chunk. The derived arrays use about 30 times as much memory.
CHUNK_BYTES = 4 << 20

_SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


# Split on whitespace only, or on every non-alphanumeric ASCII character.
BY_SPACE = _build_translation_table(WHITE_SPACE)
BY_PUNCTUATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts. Text ``i`` starts at offset ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize texts using ``BY_SPACE`` or ``BY_PUNCTUATION``. Null texts produce no words."""
        words, bounds = split_words(texts, translation_table)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return cls(hashes[encoded.indices.to_numpy()], bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        result = self.hashes.copy()
        for step in range(1, n):
            extended_hashes = mix64(result[:-step]) + self.hashes[step:]
            np.copyto(
                result[:-step], extended_hashes, where=self.remaining[:-step] > step
            )
        return result


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of normalized words and the boundary offsets of each text within it."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    data = np.frombuffer(b" ".join(raw).translate(translation_table), np.uint8)
    in_word = data != _SPACE
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(bounds_of(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    bounds = np.searchsorted(starts, bounds_of([len(text) + 1 for text in raw]))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), bounds


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``n_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = find_run_bounds(np.cumsum(sizes, dtype=np.int64) // n_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def bounds_of(sizes: Iterable[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_in_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys`` and return the match indices into ``wanted`` and ``keys``."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key_indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    match_indices = np.flatnonzero(keys[key_indices] == wanted)
    return match_indices, key_indices[match_indices]


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
