"""Detect overlap between training documents and benchmark items using winnowing.

Both sides keep the minimum k-gram hash of every sliding window (Schleimer et al., 2003). The
k-grams of one window cover exactly the minimum match length, so every sufficiently long shared
span yields the same fingerprint on both sides. The sides are joined on fingerprint, and each hit is
extended word by word in both directions to check that it reaches the minimum length.

A fixed-size bitmap filters out fingerprints that cannot match any item, so the corpus is read once
and only candidate hits are joined. The benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    zip_with,
)

from daybook.llm.frames import let, row_key, select_texts, exclude_keys
from daybook.llm.words import (
    BY_PUNCTUATION,
    Words,
    bounds_of,
    split_batches,
    to_list_array,
    find_run_bounds,
)
from daybook.operators.joins import salted_join
from daybook.sources.scratch import materialize

MATCH_WORDS = 10
NGRAM_WORDS = 6

BITMAP_BITS = 1 << 27

_SEEDS_SCHEMA = (
    "seeds array<struct<"
    "fingerprint: long, start: long, needed: long, before: array<long>, after: array<long>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """The minimum match length (``needed``) and the k-gram size (``gram``), both in words."""

    needed: int
    gram: int


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    match_words: int = MATCH_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for each row of ``docs``.

    ``spans`` are the disjoint word ranges (``start``, exclusive ``end``) covered by a match of
    ``match_words`` consecutive words of an item, or of an entire shorter item. ``item_ids`` lists
    the matching items as sorted strings. Matching ignores ASCII case and ASCII punctuation.

    A null text has no words on either side. Each row of ``docs`` is searched independently, even if
    its id is null or duplicated. Duplicate item ids are listed once; an item with a null id yields
    spans but is not listed. Empty ``items`` yields no spans, and empty ``docs`` yields no rows.
    Texts are never truncated, and other columns are ignored.
    """
    if not 0 < gram_words <= match_words:
        raise ValueError("gram_words must be from 1 to match_words.")
    return _find_matches(
        select_texts(docs), items, MatchConfig(match_words, gram_words)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows sharing an id are checked independently."""
    key = row_key("text")
    matches = _find_matches(
        select_texts(docs).withColumn("doc_id", key),
        items,
        MatchConfig(MATCH_WORDS, NGRAM_WORDS),
    )
    return exclude_keys(docs, key, matches.filter(size("spans") > 0).select("doc_id"))


def _find_matches(texts: DataFrame, items: DataFrame, full: MatchConfig) -> DataFrame:
    """Implement ``find_contamination`` for a ``doc_id`` of any type."""
    items = items.select(col("item_id").cast("string"), col("text").cast("string"))
    winnowed = items.mapInArrow(
        partial(_extract_item_seeds, full=full), f"item_id string, {_SEEDS_SCHEMA}"
    )
    item_seeds = materialize(
        winnowed.select("item_id", inline("seeds")).drop("start").distinct(), "items"
    )
    match_lengths = item_seeds.agg(collect_set("needed")).first()[0]
    extract_seeds = partial(
        _extract_doc_seeds,
        scales=[full, *(MatchConfig(n, n) for n in match_lengths if n < full.needed)],
        bitmap=texts.sparkSession.sparkContext.broadcast(_build_bitmap(item_seeds)),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    doc_seeds = texts.mapInArrow(
        extract_seeds, f"doc_id {id_type}, n_words long, {_SEEDS_SCHEMA}"
    )
    doc_seeds = materialize(
        doc_seeds.withColumn("row", monotonically_increasing_id()), "seeds"
    )
    matches = (
        _extend_seeds(doc_seeds.select("row", inline("seeds")), item_seeds)
        .groupBy("row")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
    )
    return doc_seeds.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        _merge_spans(coalesce("spans", array())).alias("spans"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def _extend_seeds(doc_seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join seeds on fingerprint and keep the hits that extend to the minimum match length."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            side, f"item_{side}", lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(is_equal, False), False) - 1

    item_seeds = wanted.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    hits = salted_join(doc_seeds, item_seeds, ["fingerprint", "needed"])
    start = col("start") - count_matching_words("before")
    end = col("start") + count_matching_words("after")
    spans = hits.withColumn("span", struct(start.alias("start"), end.alias("end")))
    return spans.filter("span.end - span.start >= needed")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. After sorting, an end before the next start is a gap."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def _build_bitmap(wanted: DataFrame) -> np.ndarray:
    """Build a bitmap of the item fingerprints. Collects at most ``BITMAP_BITS / 64`` rows."""
    bits = wanted.select(pmod("fingerprint", BITMAP_BITS).cast("int").alias("bit"))
    bit_mask = expr("bit_or(shiftleft(1L, bit % 64))")
    indices, masks = bits.groupBy(expr("bit DIV 64")).agg(bit_mask).toArrow().columns
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], full: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = Words.split(chunk["text"], BY_PUNCTUATION)
        # An item shorter than one window gets a single fingerprint covering all of its words.
        short_starts = np.flatnonzero(
            (words.positions == 0) & (words.remaining < full.needed)
        )
        short_hashes = words.grams(full.needed)[short_starts].view(np.int64)
        selected = np.hstack(
            [
                _winnow(words, full),
                np.stack([short_starts, short_hashes, words.remaining[short_starts]]),
            ]
        )
        yield pa.record_batch(
            {"item_id": chunk["item_id"], "seeds": _build_seeds(words, selected, full)}
        )


def _extract_doc_seeds(
    batches: Iterable[pa.RecordBatch], scales: list[MatchConfig], bitmap: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = Words.split(chunk["text"], BY_PUNCTUATION)
        candidates = []
        for config in scales:
            selected = _winnow(words, config)
            bits = selected[1] % BITMAP_BITS
            candidates.append(
                selected[:, (bitmap.value[bits >> 6] >> (bits & 63)) & 1 == 1]
            )
        seeds = _build_seeds(words, np.hstack(candidates), scales[0])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": words.counts, "seeds": seeds}
        )


def _winnow(words: Words, config: MatchConfig) -> np.ndarray:
    """Return each window's rightmost minimum k-gram as rows of index, hash and match length."""
    grams = words.grams(config.gram).view(np.int64)
    min_hashes = grams.copy()
    offsets = np.zeros(len(grams), np.int32)
    for step in range(1, config.needed - config.gram + 1):
        offsets[:-step] = np.where(
            grams[step:] <= min_hashes[:-step], step, offsets[:-step]
        )
        np.minimum(min_hashes[:-step], grams[step:], out=min_hashes[:-step])
    window_starts = np.flatnonzero(words.remaining >= config.needed)
    indices = window_starts + offsets[window_starts]
    indices = indices[find_run_bounds(indices)[:-1]]
    return np.stack([indices, grams[indices], np.full(len(indices), config.needed)])


def _build_seeds(words: Words, selected: np.ndarray, full: MatchConfig) -> pa.ListArray:
    """Return each text's fingerprints with their context words within a window, nearest first."""
    indices, fingerprints, match_lengths = selected[:, np.argsort(selected[0])]

    def gather_context(
        first_indices: np.ndarray, direction: int, lengths: np.ndarray
    ) -> pa.ListArray:
        bounds = bounds_of(lengths)
        offsets = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
        hashes = words.hashes[np.repeat(first_indices, lengths) + direction * offsets]
        return pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)))

    starts = words.positions[indices]
    fields = {
        "fingerprint": pa.array(fingerprints),
        "start": pa.array(starts),
        "needed": pa.array(match_lengths),
        "before": gather_context(
            indices - 1, -1, np.minimum(starts, full.needed - full.gram)
        ),
        "after": gather_context(
            indices, 1, np.minimum(words.remaining[indices], match_lengths)
        ),
    }
    seeds = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(seeds, words.owners[indices], len(words.counts))
