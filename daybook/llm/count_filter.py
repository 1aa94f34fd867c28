"""A log-frequency Bloom filter: approximate counts in a few bits each (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until the first miss. The error is one-sided: a
level is never underestimated, and is overestimated by ``d`` with probability about ``0.01 ** d``.

The filter is sharded by key range, so that each shard can be built by a separate task.
All bits of an entry are in the same 64-bit word, which makes a probe a single memory access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daybook.llm.words import mix64

BITS_PER_ENTRY = 12
NUM_HASHES = 5

# Level ``n`` starts at ``_LEVEL_STARTS[n - 1]``: 1, 2, 3, 4, 6, 8, 12, 16, 23 and so on.
_LEVEL_STARTS = np.array(sorted({round(2 ** (step / 2)) for step in range(120)}))

# The estimated count for each level: the midpoint of its range.
LEVEL_COUNTS = np.concatenate([[0.0], (_LEVEL_STARTS[:-1] + _LEVEL_STARTS[1:] - 1) / 2])


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard index of each unsigned 64-bit key, using ascending range partitioning."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard from distinct keys and their counts, as 64-bit words sized to fit them."""
    levels = np.searchsorted(_LEVEL_STARTS, counts, side="right")
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_compute_bit_masks(keys, level, np.uint64(len(words))))
    return words


@dataclass(frozen=True)
class CountFilter:
    """A filter of concatenated shards, where shard ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key. Absent keys return 0, barring false positives."""
        shards = assign_shards(keys, len(self.bounds) - 1)
        starts = self.bounds[shards]
        sizes = np.diff(self.bounds).astype(np.uint64)[shards]
        levels = np.zeros(len(keys), np.uint8)
        present = np.arange(len(keys))
        for level in range(1, len(LEVEL_COUNTS)):
            word_indices, masks = _compute_bit_masks(
                keys[present], level, sizes[present]
            )
            present = present[
                self.words[starts[present] + word_indices] & masks == masks
            ]
            if not len(present):
                break
            levels[present] = level
        return levels


def _compute_bit_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask for the given level."""
    hashes = mix64(mix64(keys + np.uint64(level)))
    word_indices = (hashes % n_words).view(np.int64)
    hashes = mix64(hashes)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(NUM_HASHES):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return word_indices, masks
