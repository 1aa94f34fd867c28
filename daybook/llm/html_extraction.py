"""Extract the main text of web pages using wrapper induction over pages from the same host.

Constant texts are first counted across all pages of a host (``host_templates``). The pages are then
hash-partitioned into panels of a few dozen, and each panel uses those texts to induce the wrapper
for its own pages (``wrappers``). Pages are parsed twice and shuffled once. A skewed host, even one
with a third of the crawl, is simply split into many panels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from daybook.llm.host_templates import detect_panel_templates
from daybook.llm.html_tree import parse
from daybook.llm.words import split_batches
from daybook.llm.wrappers import extract_main_blocks
from daybook.operators.joins import Lookup
from daybook.sources.scratch import materialize

PANEL_PAGES = 24

# Flush a panel early at this many HTML characters, or at this multiple of its target page count.
MAX_PANEL_CHARS = 16 << 20
MAX_PANEL_FACTOR = 4

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(pages: DataFrame, panel_pages: int = PANEL_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, content ``blocks`` and their joined ``text`` for each input row.

    Character references are decoded and whitespace within a block is collapsed. A null or empty
    ``html`` yields empty text, and malformed markup is parsed on a best-effort basis. A page with
    no host in its ``url``, or the only page of its host, cannot be aligned with others and is
    extracted from its own structure. Duplicate pages count once in template detection. Ids are
    passed through, even if null or duplicated. Empty input yields no rows. Pages are never
    truncated, and other columns are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    with_host = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        host.alias("host"),
        make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("text"),
    )
    panel_counts = with_host.groupBy("host").agg(
        floor(count("*") / panel_pages).alias("n_panels")
    )
    large_hosts = materialize(panel_counts.filter("n_panels > 1"), "hosts")
    panel = pmod(xxhash64("page_id", "url"), coalesce("n_panels", lit(1)))
    with_panel = (
        Lookup(large_hosts, ["host"], with_host)
        .join(with_host, "left")
        .select(*with_host.columns, panel.alias("panel"))
    )
    # Add each panel's template as an extra row that sorts before the panel's pages.
    partitioned = (
        with_panel.unionByName(
            detect_panel_templates(with_panel.filter("host != ''")),
            allowMissingColumns=True,
        )
        .repartition("host", "panel")
        .sortWithinPartitions("host", "panel", isnull("template"), "page_id", "url")
    )
    extract = partial(_extract_batches, max_pages=MAX_PANEL_FACTOR * panel_pages)
    extracted = partitioned.mapInArrow(
        extract, "page_id long, url string, blocks array<string>"
    )
    return extracted.withColumn("text", array_join("blocks", " "))


def _iter_panels(
    batches: Iterable[pa.RecordBatch], max_pages: int
) -> Iterator[list[dict]]:
    panel = []
    panel_key = None
    n_chars = 0
    templates = {}
    for page in (
        page for chunk in split_batches(batches) for page in chunk.to_pylist()
    ):
        if page["template"] is not None:
            templates = {
                (page["host"], page["panel"]): set(map(tuple, page["template"]))
            }
            continue
        page["template"] = templates.get((page["host"], page["panel"]), set())
        is_same_panel = page["host"] and (page["host"], page["panel"]) == panel_key
        if panel and not (
            is_same_panel and len(panel) < max_pages and n_chars < MAX_PANEL_CHARS
        ):
            yield panel
            panel, n_chars = [], 0
        panel.append(page)
        panel_key = (page["host"], page["panel"])
        n_chars = n_chars + len(page["text"])
    if panel:
        yield panel


def _extract_batches(
    batches: Iterable[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    for panel in _iter_panels(batches, max_pages):
        trees = [parse(page["text"]) for page in panel]
        blocks = extract_main_blocks(trees, panel[0]["host"], panel[0]["template"])
        yield pa.record_batch(
            {
                "page_id": pa.array([page["page_id"] for page in panel], pa.int64()),
                "url": pa.array([page["url"] for page in panel], pa.string()),
                "blocks": pa.array(blocks, pa.list_(pa.string())),
            }
        )
