"""Build word shingle sets, sort them in a global order and split them into fragments.

Shingles are ordered by ascending corpus frequency. A shingle's 63-bit key stores its rounded log
frequency in the high bits and its hash in the rest, so keys sort in that order and each fragment is
a key range. Shingles unique to one document sort first and are never stored.

Counting shuffles each shingle once, in packed arrays grouped by logical partition (``lane``). Hot
shingles, which occur in many documents, are identified up front and partitioned by document ID to
avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc

from daybook.llm.parcels import hash_partition, pack, packed_schema, unpack
from daybook.llm.words import (
    BY_SPACE,
    Words,
    split_batches,
    find_in_sorted,
    to_list_array,
    find_run_bounds,
)
from daybook.session import get_shuffle_partitions

HASH_BITS = 57

# Each frequency band is split into this many fragments by the leading bits of the hash.
FRAGMENTS_PER_BAND = 2

# Field names for the 64-bit words of a set's parity sketch.
PARITY_WORDS = tuple(f"parity{i}" for i in range(4))

# Target number of shingles that a task processes at a time.
SHINGLES_PER_PARTITION = 1_000_000

# Cap on shuffle partitions. Above it, each task processes several logical partitions sequentially.
MAX_PARTITIONS = 100_000

# A shingle is hot if it occurs in at least this many distinct documents of one chunk. Only the top
# MAX_HOT_SHINGLES get skew handling; the rest are counted like any other shingle.
HOT_SHINGLE_THRESHOLD = 16
MAX_HOT_SHINGLES = 1_000_000

_SKETCH_FIELDS = ", ".join(f"{name}: long" for name in ("n_own", *PARITY_WORDS))
_SEGMENTS_SCHEMA = f"doc_id long, size long, fragment long, ahead long, keys array<long>, sketch struct<{_SKETCH_FIELDS}>"


def compute_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's set ``size`` and ``signature``. Some rows list hot shingles in ``crowded``."""
    schema = "doc_id long, size long, signature binary, crowded array<struct<hash: long, n: long>>"
    return texts.mapInArrow(partial(_profile_batches, width=width), schema)


def segments(
    texts: DataFrame,
    sizes: DataFrame,
    hot_shingles: DataFrame,
    width: int,
    min_percent: int,
) -> DataFrame:
    """Return each document's shared shingles as sorted ``keys``, one row per ``fragment``.

    ``ahead`` counts the document's shingles that precede the fragment. Documents that share less
    than ``min_percent`` of their shingles are pruned, as they cannot meet the similarity threshold.
    """
    spark = texts.sparkSession
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    n_lanes = max(
        total_shingles // SHINGLES_PER_PARTITION, get_shuffle_partitions(spark)
    )
    hot_keys_broadcast = spark.sparkContext.broadcast(_collect_hot_keys(hot_shingles))
    postings_schema = packed_schema("keys", "docs")

    def group_by_partition(packed: DataFrame) -> GroupedData:
        with_partition_id = packed.withColumn("lane", col("lane").cast("int"))
        return with_partition_id.repartitionById(
            min(n_lanes, MAX_PARTITIONS), "lane"
        ).groupBy("lane")

    postings = texts.mapInArrow(
        partial(
            _build_postings, width=width, n_lanes=n_lanes, known=hot_keys_broadcast
        ),
        postings_schema,
    )
    shared = group_by_partition(postings).applyInArrow(
        lambda packed: _find_shared_shingles(packed, n_lanes), postings_schema
    )
    packed_sizes = sizes.mapInArrow(
        partial(_pack_sizes, n_lanes=n_lanes), packed_schema("docs", "sizes")
    )
    return (
        group_by_partition(shared)
        .cogroup(group_by_partition(packed_sizes))
        .applyInArrow(
            lambda packed, doc_sizes: _build_segments(packed, doc_sizes, min_percent),
            _SEGMENTS_SCHEMA,
        )
    )


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, given their sketches.

    A sketch counts the shingles unique to its document, and each shared shingle flips one parity
    bit. A bit can differ between sketches only if one set has a shingle that the other lacks.
    """
    hamming_distances = (
        bit_count(left[word].bitwiseXOR(right[word])) for word in PARITY_WORDS
    )
    return sum(hamming_distances, left["n_own"] + right["n_own"])


def _build_shingle_sets(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` words is one shingle."""
    words = Words.split(chunk["text"], BY_SPACE)
    hashes = (words.grams(width) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    shingle_sets = []
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        sorted_hashes = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        shingle_sets.append(sorted_hashes[find_run_bounds(sorted_hashes)[:-1]])
    return shingle_sets


def _keys(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return np.log2(frequencies).astype(np.int64) << HASH_BITS | hashes


def _profile_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingle_sets = _build_shingle_sets(chunk, width)
        signatures = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        distinct_sets = list(dict(zip(signatures, shingle_sets)).values())
        hashes, counts = np.unique(np.concatenate(distinct_sets), return_counts=True)
        fields = [
            pa.array(values[counts >= HOT_SHINGLE_THRESHOLD])
            for values in (hashes, counts)
        ]
        hot_shingles = pa.StructArray.from_arrays(fields, ["hash", "n"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "signature": signatures,
                "crowded": to_list_array(
                    hot_shingles,
                    np.zeros(len(hot_shingles), np.int64),
                    len(shingle_sets),
                ),
            }
        )


def _collect_hot_keys(hot_shingles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes of the top ``MAX_HOT_SHINGLES`` hot shingles, and their keys."""
    totals = hot_shingles.groupBy("hash").agg(F.sum("n").alias("n"))
    top_shingles = (
        totals.orderBy(desc("n"), "hash")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("hash")
    )
    hashes = top_shingles["hash"].to_numpy()
    return hashes, _keys(hashes, top_shingles["n"].to_numpy())


def _build_postings(
    batches: Iterable[pa.RecordBatch], width: int, n_lanes: int, known: Broadcast
) -> Iterator[pa.RecordBatch]:
    hot_hashes, hot_keys = known.value
    for chunk in split_batches(batches):
        shingle_sets = _build_shingle_sets(chunk, width)
        keys = np.concatenate(shingle_sets)
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        partition_ids = keys % n_lanes
        hot_indices, lookup_indices = find_in_sorted(hot_hashes, keys)
        keys[hot_indices] = hot_keys[lookup_indices]
        partition_ids[hot_indices] = hash_partition(doc_ids[hot_indices], n_lanes)
        yield pack(partition_ids, keys=keys, docs=doc_ids)


def _pack_sizes(
    batches: Iterable[pa.RecordBatch], n_lanes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield pack(
            hash_partition(doc_ids, n_lanes),
            docs=doc_ids,
            sizes=batch["size"].to_numpy(),
        )


def _find_shared_shingles(postings: pa.Table, n_lanes: int) -> pa.Table:
    """Count a logical partition's shingles and return the shared keys, partitioned by document."""
    keys = unpack(postings, "keys")
    doc_ids = unpack(postings, "docs")
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    run_lengths = np.diff(find_run_bounds(keys))
    frequencies = np.repeat(run_lengths, run_lengths)
    is_hot = keys >> HASH_BITS > 0
    is_shared = is_hot | (frequencies > 1)
    keys = keys[is_shared]
    doc_ids = doc_ids[is_shared]
    keys = np.where(is_hot[is_shared], keys, _keys(keys, frequencies[is_shared]))
    return pa.table(pack(hash_partition(doc_ids, n_lanes), keys=keys, docs=doc_ids))


def _build_segments(
    postings: pa.Table, doc_sizes: pa.Table, min_percent: int
) -> pa.Table:
    keys, doc_ids = unpack(postings, "keys"), unpack(postings, "docs")
    order = np.lexsort((keys, doc_ids))
    keys, doc_ids = keys[order], doc_ids[order]
    lookup_ids = unpack(doc_sizes, "docs")
    id_order = np.argsort(lookup_ids)
    sizes = unpack(doc_sizes, "sizes")[
        id_order[np.searchsorted(lookup_ids, doc_ids, sorter=id_order)]
    ]

    bounds = find_run_bounds(doc_ids)
    n_shared = np.diff(bounds)
    n_preceding = sizes - (np.repeat(bounds[1:], n_shared) - np.arange(len(doc_ids)))
    is_candidate = 100 * np.repeat(n_shared, n_shared) >= min_percent * sizes
    keys, doc_ids, sizes, n_preceding = (
        values[is_candidate] for values in (keys, doc_ids, sizes, n_preceding)
    )

    fragments = keys // ((1 << HASH_BITS) // FRAGMENTS_PER_BAND)
    bounds = find_run_bounds(doc_ids, fragments)
    metadata = {
        "doc_id": doc_ids,
        "size": sizes,
        "fragment": fragments,
        "ahead": n_preceding,
    }
    columns = {name: values[bounds[:-1]] for name, values in metadata.items()}
    columns["keys"] = pa.ListArray.from_arrays(bounds, pa.array(keys))
    doc_starts = find_run_bounds(doc_ids)[:-1]
    doc_indices = np.searchsorted(doc_starts, bounds[:-1], side="right") - 1
    return pa.table(
        columns
        | {
            "sketch": _build_sketches(keys, doc_starts, n_preceding[doc_starts]).take(
                doc_indices
            )
        }
    )


def _build_sketches(
    keys: np.ndarray, doc_starts: np.ndarray, n_unshared: np.ndarray
) -> pa.StructArray:
    word_indices, bit_offsets = np.divmod(keys % (64 * len(PARITY_WORDS)), 64)
    parities = (
        np.bitwise_xor.reduceat(
            np.where(word_indices == i, 1 << bit_offsets, 0), doc_starts
        )
        for i in range(len(PARITY_WORDS))
    )
    return pa.StructArray.from_arrays([n_unshared, *parities], ["n_own", *PARITY_WORDS])
