"""Detect each host's constant template text by counting across all of its pages.

Each page is parsed independently and reduced to hashes of its slots and their texts. Counts are
then aggregated per slot key (``place``), using the same rules for page deduplication and constant
text that ``wrappers`` applies within a panel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    min_by,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.frames import shuffle_cleanup
from daybook.llm.html_tree import parse
from daybook.llm.words import split_batches
from daybook.llm.wrappers import (
    CONSTANT_SHARE,
    MIN_PAGES_IN_PROSE,
    REVISION_SHARE,
    hash_text,
    iter_slot_keys,
    parse_single_page,
)
from daybook.operators.joins import Lookup
from daybook.sources.scratch import ScratchDir, materialize

_TEXTS_TYPE = pa.list_(pa.struct({"hash": pa.int64(), "chars": pa.int64()}))
_FILLS_TYPE = pa.list_(
    pa.struct({"place": pa.int64(), "min_pages": pa.int32(), "texts": _TEXTS_TYPE})
)
_PAGE_FEATURES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "panel": pa.int64(),
        "page": pa.int64(),
        "opening": pa.int64(),
        "content": _TEXTS_TYPE,
        "fills": _FILLS_TYPE,
    }
)


def detect_panel_templates(pages: DataFrame) -> DataFrame:
    """Return the ``template`` of each ``host`` and ``panel`` as (slot key, text hash) pairs."""
    spark = pages.sparkSession
    extracted = pages.select("host", "panel", "text").mapInArrow(
        _extract_feature_batches, from_arrow_schema(_PAGE_FEATURES_SCHEMA)
    )
    with ScratchDir(spark, "evidence") as scratch, shuffle_cleanup(spark):
        features = scratch.keep(extracted)
        unique_pages = scratch.keep(_deduplicate_pages(features))
        constant_texts = scratch.keep(
            _find_constant_texts(unique_pages.select(inline("fills")), scratch)
        )
        slots = features.select("host", "panel", inline("fills"))
        constant_hash = explode(array_intersect("texts.hash", "constant"))
        matches = (
            Lookup(constant_texts, ["place"], slots)
            .join(slots)
            .withColumn("hash", constant_hash)
        )
        template = collect_set(array("place", "hash")).alias("template")
        return materialize(matches.groupBy("host", "panel").agg(template), "templates")


def _deduplicate_pages(features: DataFrame) -> DataFrame:
    """Return each page's ``fills``, dropping duplicates and revisions of a lower-hash page."""
    total_chars = expr(
        "aggregate(content, 0L, (total, text) -> total + text.chars) AS total"
    )
    texts = features.select("page", "opening", total_chars, inline("content"))
    first_occurrences = texts.groupBy("opening", "hash").agg(
        F.min("page").alias("page"),
        *(min_by(n, "page").alias(n) for n in ("chars", "total")),
    )
    pages = first_occurrences.groupBy("page", "total").agg(F.sum("chars").alias("new"))
    originals = pages.where(col("total") - col("new") < REVISION_SHARE * col("total"))
    distinct_pages = features.select("page", "fills").dropDuplicates(["page"])
    return distinct_pages.join(originals, "page", "left_semi")


def _find_constant_texts(slots: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each slot (``place``) that has template text, with its ``constant`` text hashes."""
    n_chars = expr("aggregate(texts, 0L, (total, text) -> total + text.chars)")
    slot_stats = slots.groupBy("place", "min_pages").agg(
        count("*").alias("n_filled"), F.sum(n_chars).alias("all_chars")
    )
    slot_stats = scratch.keep(slot_stats.where("n_filled >= min_pages"))
    text_counts = (
        slots.select("place", inline("texts")).groupBy("place", "hash", "chars").count()
    )
    repeated_texts = scratch.keep(text_counts.where(col("count") > 1))
    min_count = CONSTANT_SHARE * col("n_filled")
    is_minor = 2 * F.sum(col("chars") * col("count")) < col("all_chars")
    candidates = scratch.keep(
        Lookup(slot_stats, ["place"], repeated_texts)
        .join(repeated_texts)
        .where(col("count") >= min_count)
        .groupBy("place", "n_filled", "all_chars")
        .agg(collect_list("hash").alias("constant"), is_minor.alias("is_minor"))
    )
    n_constant_only = count_if(size(array_except("texts.hash", "constant")) == 0).alias(
        "n_pure"
    )
    constant_only_counts = (
        Lookup(candidates, ["place"], slots)
        .join(slots)
        .groupBy("place")
        .agg(n_constant_only)
    )
    is_embedded_in_prose = col("is_minor") & (col("n_filled") >= MIN_PAGES_IN_PROSE)
    template_slots = candidates.join(constant_only_counts, "place").where(
        (col("n_pure") >= min_count) | is_embedded_in_prose
    )
    return template_slots.select("place", "constant")


def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [_extract_page_features(**row) for row in chunk.to_pylist()],
            _PAGE_FEATURES_SCHEMA,
        )


def _extract_page_features(host: str, panel: int, text: str) -> dict:
    tree, content = parse_single_page(parse(text), 0)
    texts_by_slot = {}
    for slot_key, min_pages, slot in iter_slot_keys(tree, host):
        texts = texts_by_slot.setdefault((slot_key, min_pages), set())
        texts.update(
            (hash_text(block.text), len(block.text)) for block in slot.blocks[0]
        )
    return {
        "host": host,
        "panel": panel,
        "page": hash_text(text, hash_text(host)),
        "opening": hash_text("".join(content[:1]), hash_text(host)),
        "content": [
            (hash_text(block), n * len(block)) for block, n in Counter(content).items()
        ],
        "fills": [(*key, list(texts)) for key, texts in texts_by_slot.items()],
    }
