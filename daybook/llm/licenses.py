"""Licence notice detection using an exact set-containment join of text blocks and templates.

Tokens are word bigrams. Each text is split into blocks with 50% overlap, so any span of up to half
a block is fully contained in one block, regardless of line wrapping. A block matches a template if
it contains a minimum percentage of the template's tokens. Longer templates use longer blocks.

Tokens are ordered by their block frequency across the corpus, rarest first. Prefix, length and
positional filtering (Xiao et al., 2008) then leave few candidate pairs to verify, with no false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from daybook.llm.frames import select_texts
from daybook.llm.license_notices import HEADERS, PHRASES, TEMPLATES
from daybook.llm.words import (
    BY_PUNCTUATION,
    Words,
    split_batches,
    find_in_sorted,
    to_list_array,
    find_run_bounds,
)
from daybook.sources.scratch import materialize

MIN_PERCENT = 85

# Tokens between block starts. Blocks are two strides long, and the stride is doubled until the
# template fits within it.
BLOCK_STRIDE = 64

# Limits the template data sent to every task and the token counts collected to the driver.
MAX_TEMPLATES = 2_000

_SCAN_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<start: long, label: string>>,"
    " blocks array<struct<stride: long, start: long, tokens: array<long>>>"
)


class _Template(NamedTuple):
    label: str
    stride: int
    tokens: list[int]
    required: list[int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, ...]] = TEMPLATES + HEADERS,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and matched licence ``phrases`` and ``notices`` per input row.

    ``phrases`` lists the ``start`` word offset and ``label`` of every phrase match. ``notices``
    lists every matching block-template pair, with the block's ``start`` word offset, the ``label``
    and the ``containment``. Overlapping blocks and tied templates are all included.

    A template is a label and a text of at least two words. Any further items are required phrases
    from that text, such as a version that distinguishes two licences. A match must contain all of
    their tokens.

    Null text is treated as empty and produces two empty lists. Rows are scanned independently, even
    if their ids are null or duplicated. Empty input returns no rows. Texts are never truncated, and
    other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    vocabulary, tokenised = _tokenise_templates(templates)
    token_masks = {
        template.stride: np.zeros(len(vocabulary), bool) for template in tokenised
    }
    for template in tokenised:
        token_masks[template.stride][template.tokens] = True
    scan = partial(
        _scan_batches, vocabulary=vocabulary, wanted=token_masks, phrases=dict(phrases)
    )
    scanned = select_texts(docs).mapInArrow(scan, _SCAN_SCHEMA)
    scanned = materialize(
        scanned.withColumn("row", monotonically_increasing_id()), "licenses"
    )
    matches = _containment_join(
        scanned.select("row", inline("blocks")), tokenised, min_percent
    )
    notice = struct("start", "label", "containment")
    notices = matches.groupBy("row").agg(
        sort_array(collect_list(notice)).alias("notices")
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _containment_join(
    blocks: DataFrame, templates: list[_Template], min_percent: int
) -> DataFrame:
    """Join each block to the templates for which it contains at least ``min_percent`` of tokens."""
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = {token for template in templates for token in template.tokens}
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    ranks = np.argsort(tokens_by_frequency).tolist()

    # Prefix filter: a block with none of a template's prefix tokens cannot reach the minimum overlap.
    prefix_rows, template_rows = [], []
    for template_id, (label, stride, tokens, required) in enumerate(templates):
        sorted_ranks = sorted(ranks[token] for token in tokens)
        min_overlap = -(-min_percent * len(sorted_ranks) // 100)
        prefix = sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        prefix_rows += [(stride, token, template_id, min_overlap) for token in prefix]
        template_rows.append(
            (template_id, label, sorted_ranks, [ranks[token] for token in required])
        )
    spark = blocks.sparkSession
    prefix_index = spark.createDataFrame(
        prefix_rows, "stride long, token int, number int, needed int"
    )
    templates_df = spark.createDataFrame(
        template_rows,
        "number int, label string, template array<int>, required array<int>",
    )

    def get_rank(token: Column) -> Column:
        return from_json(lit(str(ranks)), "array<int>")[token.cast("int")]

    block_tokens = blocks.withColumn(
        "tokens", sort_array(transform("tokens", get_rank))
    ).select("*", posexplode("tokens").alias("place", "token"))
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("place") >= col("needed")
    candidates = block_tokens.join(broadcast(prefix_index), ["stride", "token"]).filter(
        length_filter & positional_filter
    )
    # Deduplicate pairs by keeping only the row for their rarest shared token.
    shared_tokens = array_intersect("tokens", "template")
    matches = candidates.join(broadcast(templates_df), "number").filter(
        (size(shared_tokens) >= col("needed"))
        & (array_min(shared_tokens) == col("token"))
        & (size(array_except("required", "tokens")) == 0)
    )
    return matches.withColumn("containment", size(shared_tokens) / size("template"))


def _tokenise_templates(
    templates: Sequence[tuple[str, ...]],
) -> tuple[np.ndarray, list[_Template]]:
    """Return a sorted vocabulary of token hashes and the templates encoded as indices into it."""
    texts = [text for _, *parts in templates for text in parts]
    words = Words.split(pa.array(texts, pa.string()), BY_PUNCTUATION)
    if not 0 < len(templates) <= MAX_TEMPLATES or min(words.counts) < 2:
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates of at least 2 words each."
        )
    is_valid_bigram = words.remaining >= 2
    vocabulary, tokens = np.unique(words.grams(2)[is_valid_bigram], return_inverse=True)
    tokens_per_text = iter(
        to_list_array(tokens, words.owners[is_valid_bigram], len(texts)).to_pylist()
    )
    tokenised = []
    for label, _, *phrases in templates:
        tokens = next(tokens_per_text)
        stride = BLOCK_STRIDE
        required = {token for _ in phrases for token in next(tokens_per_text)}
        if not required.issubset(tokens):
            raise ValueError(
                f"The required phrases of {label} templates must be in their text."
            )
        while stride < len(tokens):
            stride *= 2
        tokenised.append(
            _Template(label, stride, sorted(set(tokens)), sorted(required))
        )
    return vocabulary, tokenised


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    vocabulary: np.ndarray,
    wanted: dict[int, np.ndarray],
    phrases: dict[str, str],
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = Words.split(chunk["text"], BY_PUNCTUATION)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "phrases": _find_phrases(words, phrases),
                "blocks": _build_blocks(words, vocabulary, wanted),
            }
        )


def _find_phrases(words: Words, phrases: dict[str, str]) -> pa.ListArray:
    word_indices, labels = [], []
    for phrase, label in phrases.items():
        first_hash, *remaining_hashes = Words.split(
            pa.array([phrase]), BY_PUNCTUATION
        ).hashes
        starts = np.flatnonzero(
            (words.hashes == first_hash) & (words.remaining > len(remaining_hashes))
        )
        for offset, word_hash in enumerate(remaining_hashes, 1):
            starts = starts[words.hashes[starts + offset] == word_hash]
        word_indices += starts.tolist()
        labels += [label] * len(starts)
    sort_indices = np.argsort(word_indices, kind="stable")
    word_indices = np.array(word_indices, np.int64)[sort_indices]
    fields = [
        pa.array(words.positions[word_indices]),
        pa.array(labels, pa.string()).take(sort_indices),
    ]
    matches = pa.StructArray.from_arrays(fields, ["start", "label"])
    return to_list_array(matches, words.owners[word_indices], len(words.counts))


def _build_blocks(
    words: Words, vocabulary: np.ndarray, wanted: dict[int, np.ndarray]
) -> pa.ListArray:
    """Build each text's blocks per stride, keeping only tokens in that stride's ``wanted`` mask."""
    word_indices, tokens = find_in_sorted(vocabulary, words.grams(2))
    block_tokens = []
    for stride, token_mask in wanted.items():
        in_templates = token_mask[tokens]
        aligned_start = words.positions[word_indices[in_templates]] // stride * stride
        for start in (np.maximum(aligned_start - stride, 0), aligned_start):
            strides = np.full_like(start, stride)
            block_tokens.append(
                np.stack(
                    [
                        words.owners[word_indices[in_templates]],
                        strides,
                        start,
                        tokens[in_templates],
                    ]
                )
            )
    text_indices, strides, starts, tokens = np.unique(np.hstack(block_tokens), axis=1)
    bounds = find_run_bounds(text_indices, strides, starts)
    fields = [pa.array(column[bounds[:-1]]) for column in (strides, starts)]
    fields.append(pa.ListArray.from_arrays(bounds, pa.array(tokens)))
    blocks = pa.StructArray.from_arrays(fields, ["stride", "start", "tokens"])
    return to_list_array(blocks, text_indices[bounds[:-1]], len(words.counts))
