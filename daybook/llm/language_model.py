"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, first per chunk and then in the task that builds its
filter shard (``count_filter``). Nothing is pruned. The filter is broadcast, and a token's
probability is interpolated from the relative frequencies looked up for each n-gram order. Exact
word counts are broadcast with the filter to provide a unigram baseline score.

If the model is too large to broadcast, lookup requests are shuffled to its shards instead. Both
strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from daybook.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    build_shard,
    assign_shards,
)
from daybook.llm.frames import arrow_batch_limit, shuffle_cleanup, select_texts
from daybook.llm.parcels import pack, packed_schema, unpack
from daybook.llm.words import (
    BY_SPACE,
    CHUNK_BYTES,
    Words,
    bounds_of,
    split_batches,
    find_in_sorted,
    find_run_bounds,
)
from daybook.sources.scratch import materialize

NGRAM_ORDER = 2

# The weight of an n-gram order relative to lower orders approaches ``INTERPOLATION_WEIGHT`` as the
# context count grows, and is half that value at ``HALF_WEIGHT_COUNT``.
INTERPOLATION_WEIGHT = 0.6
HALF_WEIGHT_COUNT = 100.0

# Additive smoothing, applied to every word and to one extra entry for out-of-vocabulary words.
PSEUDO_COUNT = 0.5

# Bytes of training text per filter shard.
SHARD_TEXT_BYTES = 2 << 20
MIN_SHARDS = 64

# Maximum model size to broadcast. Each executor core holds its own copy.
BROADCAST_BYTES_CONF = "spark.daybook.modelBytes"
BROADCAST_BYTES = 192 << 20

# Keep batches small: a worker holding the model has less memory for texts and their arrays.
SCORING_BATCH_BYTES = 1 << 20

# Lookup requests and responses are about three times the size of their texts. Splitting sharded
# scoring into this many passes keeps its disk usage close to that of training.
WAVES = 3

# Sentinel hash placed before the first word of a text and, as a scored token, after the last.
_BOUNDARY_TOKEN = np.uint64(0x5555555555555555)

_SHARDS_SCHEMA = "lane long, filter binary, words binary, counts binary, n_tokens long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

# Maps sorted, distinct keys to their filter levels and, for unigrams, their exact counts.
CountLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelStats:
    """Model metadata needed for scoring in addition to the n-gram counts."""

    order: int
    n_shards: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``shards`` is a materialized table with one row per shard."""

    shards: DataFrame
    totals: ModelStats
    n_bytes: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = NGRAM_ORDER) -> LanguageModel:
        """Train a model by counting all n-grams of up to ``order`` tokens.

        Tokens are whitespace-separated words, with A-Z lowercased, plus one end token per text.
        Null text is treated as empty, and duplicate rows are each counted. Empty input produces a
        model with an empty vocabulary.
        """
        if order < 1:
            raise ValueError("order must be at least 1.")
        texts = docs.select(col("text").cast("string"))
        n_shards = max(_count_text_bytes(texts) // SHARD_TEXT_BYTES, MIN_SHARDS)
        count_ngrams = partial(_count_ngrams, order=order, n_shards=n_shards)
        partial_counts = texts.mapInArrow(count_ngrams, packed_schema("keys", "counts"))
        with shuffle_cleanup(docs.sparkSession):
            shards = materialize(
                partial_counts.groupBy("lane").applyInArrow(
                    _build_model_shard, _SHARDS_SCHEMA
                ),
                "language-model",
            )
        sum_exprs = (F.sum("n_tokens"), F.sum(length("words")), F.sum(length("filter")))
        n_tokens, word_bytes, filter_bytes = (
            total or 0 for total in shards.agg(*sum_exprs).first()
        )
        totals = ModelStats(order, n_shards, n_tokens, word_bytes // 8)
        count_bytes = totals.n_distinct * np.min_scalar_type(n_tokens).itemsize
        return cls(shards, totals, filter_bytes + word_bytes + count_bytes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per input row.

        ``score`` comes from the n-gram model and ``unigram_score`` from the exact word counts. Null
        or empty text contains only the end token. Rows are scored independently, even if their ids
        are null or duplicated. Empty input returns no rows. Texts are never truncated, and other
        columns are ignored.
        """
        spark = docs.sparkSession
        if self.n_bytes > int(
            spark.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTES))
        ):
            return self._score_at_shards(select_texts(docs))
        model = spark.sparkContext.broadcast(self._assembled())
        scores = select_texts(docs).mapInArrow(
            partial(_score_batches, model, self.totals), _SCORES_SCHEMA
        )
        try:
            with arrow_batch_limit(spark, SCORING_BATCH_BYTES):
                return materialize(scores, "scores")
        finally:
            model.destroy()

    def _assembled(self) -> tuple[np.ndarray, ...]:
        """Collect the filter's bit array and shard offsets, and the sorted words and their counts."""
        # A shard with no n-grams has no row and takes up one zeroed 64-bit word in the filter.
        sizes = np.tile([1, 0], (self.totals.n_shards, 1))
        lengths = self.shards.select("lane", length("filter"), length("words"))
        for shard_id, *n_bytes in lengths.collect():
            sizes[shard_id] = np.array(n_bytes) // 8
        filter_bounds, word_bounds = map(bounds_of, sizes.T)
        filter_words = np.zeros(filter_bounds[-1], np.uint64)
        words = np.zeros(word_bounds[-1], np.uint64)
        counts = np.zeros(word_bounds[-1], np.min_scalar_type(self.totals.n_tokens))
        for shard in self.shards.toLocalIterator():
            filter_slice, word_slice = (
                slice(*bounds[shard.lane :][:2])
                for bounds in (filter_bounds, word_bounds)
            )
            filter_words[filter_slice] = np.frombuffer(shard.filter, np.uint64)
            words[word_slice] = np.frombuffer(shard.words, np.uint64)
            counts[word_slice] = np.frombuffer(shard.counts, np.int64)
        return filter_words, filter_bounds, words, counts

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        """Hash-partition texts into blocks and score in passes, freeing shuffle files after each."""
        n_blocks = 1 + _count_text_bytes(texts) // CHUNK_BYTES
        n_passes = min(WAVES, n_blocks)
        blocks = texts.withColumn("lane", pmod(xxhash64("doc_id", "text"), n_blocks))
        pass_dfs = (
            blocks.filter(col("lane") % n_passes == pass_id)
            for pass_id in range(n_passes)
        )
        with shuffle_cleanup(texts.sparkSession):
            scores = [
                materialize(self._score_blocks(pass_df), "scores")
                for pass_df in pass_dfs
            ]
        return reduce(DataFrame.union, scores)

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        """Look up each block's keys in the model shards and score the block from the responses."""
        totals = self.totals
        by_block = blocks.groupBy("lane")
        requests = by_block.applyInArrow(
            lambda block: _build_lookup_requests(block, totals),
            packed_schema("keys", "blocks"),
        )
        requests_with_shards = requests.groupBy("lane").cogroup(
            self.shards.groupBy("lane")
        )
        responses = requests_with_shards.applyInArrow(
            _serve_lookup_requests, f"{packed_schema('levels', 'exact')}, shard long"
        )
        blocks_with_responses = by_block.cogroup(responses.groupBy("lane"))
        return blocks_with_responses.applyInArrow(
            lambda block, block_responses: _score_block(block, block_responses, totals),
            _SCORES_SCHEMA,
        )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def _tokenise(texts: pa.Array) -> Words:
    """Split each text into word hashes and add a boundary token at both ends."""
    words = Words.split(texts, BY_SPACE)
    bounds = bounds_of(words.counts + 2)
    hashes = np.full(bounds[-1], _BOUNDARY_TOKEN)
    hashes[np.arange(len(words.hashes)) + 2 * words.owners + 1] = words.hashes
    return Words(hashes, bounds)


def _keys(tokens: Words, order: int) -> np.ndarray:
    """Return the key of the n-gram starting at each token, with order ``n`` in row ``n - 1``.

    Only unigram keys are odd.
    """
    higher_order_keys = (tokens.grams(n) & ~np.uint64(1) for n in range(2, order + 1))
    return np.stack([tokens.hashes | np.uint64(1), *higher_order_keys])


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        tokens = _tokenise(chunk["text"])
        is_valid_ngram = tokens.remaining > np.arange(order)[:, None]
        is_valid_ngram[0] = tokens.positions > 0
        keys, counts = np.unique(
            _keys(tokens, order)[is_valid_ngram], return_counts=True
        )
        yield pack(assign_shards(keys, n_shards), keys=keys, counts=counts)


def _build_model_shard(parcels: pa.Table) -> pa.Table:
    keys = unpack(parcels, "keys", np.uint64)
    sort_indices = np.argsort(keys)
    run_starts = find_run_bounds(keys[sort_indices])[:-1]
    keys = keys[sort_indices[run_starts]]
    counts = np.add.reduceat(unpack(parcels, "counts")[sort_indices], run_starts)
    is_unigram = keys & np.uint64(1) == 1
    return pa.table(
        {
            "lane": parcels["lane"][:1],
            "filter": [build_shard(keys, counts).tobytes()],
            "words": [keys[is_unigram].tobytes()],
            "counts": [counts[is_unigram].tobytes()],
            "n_tokens": [int(counts[is_unigram].sum())],
        }
    )


def _lookup_counts(
    model: tuple[np.ndarray, ...], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    filter_words, filter_bounds, words, word_counts = model
    exact_counts = np.zeros(len(keys), np.int64)
    unigram_indices = np.flatnonzero(keys & np.uint64(1))
    matched_indices, vocab_indices = find_in_sorted(words, keys[unigram_indices])
    exact_counts[unigram_indices[matched_indices]] = word_counts[vocab_indices]
    return CountFilter(filter_words, filter_bounds).levels(keys), exact_counts


def _compute_scores(
    rows: pa.RecordBatch | pa.Table, lookup: CountLookup, totals: ModelStats
) -> dict[str, np.ndarray]:
    tokens = _tokenise(rows["text"])
    unique_keys, inverse = np.unique(_keys(tokens, totals.order), return_inverse=True)
    inverse = inverse.reshape(totals.order, -1)
    levels, exact_counts = lookup(unique_keys)
    approx_counts = LEVEL_COUNTS[levels]
    exact_counts = exact_counts[inverse[0]]

    def compute_unigram_probability(counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDO_COUNT) / (
            totals.n_tokens + PSEUDO_COUNT * (totals.n_distinct + 1)
        )

    counts = approx_counts[inverse[0]]
    probability = compute_unigram_probability(counts)
    for context_len in range(1, totals.order):
        context_counts = counts[:-1]
        # An n-gram cannot be more frequent than its prefix or suffix. Capping its count at theirs
        # removes most Bloom filter false positives.
        raw_counts = approx_counts[inverse[context_len, :-context_len]]
        counts = np.minimum(raw_counts, np.minimum(context_counts, counts[1:]))
        weight = (
            INTERPOLATION_WEIGHT
            * (tokens.positions[context_len:] >= context_len)
            / (context_counts + HALF_WEIGHT_COUNT)
        )
        probability[context_len:] = (
            weight * counts + (1 - weight * context_counts) * probability[context_len:]
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * (tokens.positions > 0), tokens.bounds[:-1])

    return {
        "doc_id": rows["doc_id"],
        "n_tokens": tokens.counts - 1,
        "n_known": sum_per_text(np.sign(exact_counts)),
        "unigram_score": sum_per_text(
            np.log10(compute_unigram_probability(exact_counts))
        ),
        "score": sum_per_text(np.log10(probability)),
    }


def _score_batches(
    model: Broadcast, totals: ModelStats, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            _compute_scores(batch, partial(_lookup_counts, model.value), totals)
        )


def _build_lookup_requests(block: pa.Table, totals: ModelStats) -> pa.Table:
    keys = np.sort(_keys(_tokenise(block["text"]), totals.order), axis=None)
    keys = keys[find_run_bounds(keys)[:-1]]
    block_ids = np.full(len(keys), block["lane"][0].as_py())
    return pa.table(
        pack(assign_shards(keys, totals.n_shards), keys=keys, blocks=block_ids)
    )


def _serve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return one packed response per requesting block, in key order so the keys can be omitted."""
    filter_words = (
        unpack(shard, "filter", np.uint64) if shard.num_rows else np.zeros(1, np.uint64)
    )
    words = unpack(shard, "words", np.uint64)
    word_counts = unpack(shard, "counts")
    model = filter_words, bounds_of([len(filter_words)]), words, word_counts
    levels, exact_counts = _lookup_counts(model, unpack(questions, "keys", np.uint64))
    responses = pa.table(
        pack(unpack(questions, "blocks"), levels=levels, exact=exact_counts)
    )
    return responses.append_column(
        "shard", pa.repeat(questions["lane"][0], responses.num_rows)
    )


def _score_block(block: pa.Table, responses: pa.Table, totals: ModelStats) -> pa.Table:
    responses = responses.sort_by("shard")
    lookup_result = unpack(responses, "levels", np.uint8), unpack(responses, "exact")
    return pa.table(_compute_scores(block, lambda _: lookup_result, totals))
