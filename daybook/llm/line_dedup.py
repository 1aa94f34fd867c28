"""Deduplication of lines shared by many documents, such as banners and footers.

The index (``line_index``) only handles hashes. Texts are read twice: once to hash their lines and
once to rebuild the texts that have lines removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from daybook.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    broadcast_if_small,
    let,
    row_key,
    select_texts,
)
from daybook.llm.line_index import LineIndex
from daybook.operators.joins import Lookup
from daybook.sources.scratch import ScratchDir, materialize

MIN_CHARS = 40
MIN_DOCS = 5
N_BATCHES = 4

_RESULT_COLUMNS = ("row.doc_id", "text", "n_lines", "n_dropped")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_dropped`` per input row.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that appears in at least ``min_docs`` documents is kept only in the one
    with the largest ``doc_id``. The corpus is indexed in ``n_batches`` batches, which does not
    affect the result.

    Null text counts as one empty line, and a text with all lines removed becomes empty. Rows with
    the same id count as one document. Rows with a null id are not counted, but their common lines
    are still removed. Empty input returns no rows. Texts are never truncated, and other columns are
    ignored.
    """
    lines_to_drop = _find_lines_to_drop_within(
        select_texts(docs), min_chars, min_docs, n_batches
    )
    return _remove_lines(select_texts(docs), lines_to_drop).select(*_RESULT_COLUMNS)


def dedup_delivery(
    docs: DataFrame,
    index: LineIndex,
    batch_name: str,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Apply ``dedup_lines`` incrementally to a new batch, given an ``index`` of earlier batches.

    The batch is indexed only once per ``batch_name``. Earlier documents are not reprocessed.
    """
    lines_to_drop = _find_lines_to_drop(
        select_texts(docs), index, [batch_name], min_chars, min_docs
    )
    return _remove_lines(select_texts(docs), lines_to_drop).select(*_RESULT_COLUMNS)


def drop_common_lines(docs: DataFrame) -> DataFrame:
    """Return the rows with ``text`` cleaned as in ``dedup_lines``, updating ``n_chars`` if present.

    Rows left blank by line removal are dropped, since they have nothing to train on. Rows with no
    lines removed are kept unchanged, even if their text is null or empty.
    """
    cleaned = _remove_lines(
        docs,
        _find_lines_to_drop_within(select_texts(docs), MIN_CHARS, MIN_DOCS, N_BATCHES),
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    became_blank = (col("n_dropped") > 0) & (btrim("text", lit(WHITE_SPACE)) == "")
    return cleaned.filter(~became_blank).select(row.alias("row")).select("row.*")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, along with its cleaned text and line counts."""
    rows = docs.select(struct("*").alias("row"), row_key("text").alias("row_key"))
    joined = rows.join(
        broadcast_if_small(lines_to_drop, size("dropped")), "row_key", "left"
    )
    text = coalesce("row.text", lit(""))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    is_unchanged = col("dropped").isNull()
    return joined.select(
        "row",
        when(is_unchanged, text)
        .otherwise(let(split(text, "\n"), rebuild_text))
        .alias("text"),
        size(split(text, "\n")).cast("long").alias("n_lines"),
        when(is_unchanged, 0)
        .otherwise(size("dropped"))
        .cast("long")
        .alias("n_dropped"),
    )


def _find_lines_to_drop_within(
    texts: DataFrame, min_chars: int, min_docs: int, n_batches: int
) -> DataFrame:
    """Run ``_find_lines_to_drop`` with a temporary index built from these texts only."""
    spark = texts.sparkSession
    with ScratchDir(spark, "line-index") as scratch_dir, LineIndex(
        spark, scratch_dir.folder
    ) as index:
        return _find_lines_to_drop(
            texts, index, list(map(str, range(n_batches))), min_chars, min_docs
        )


def _find_lines_to_drop(
    texts: DataFrame,
    index: LineIndex,
    batch_names: list[str],
    min_chars: int,
    min_docs: int,
) -> DataFrame:
    """Index the texts and return each affected ``row_key`` with its ``dropped`` line numbers."""
    hashed_lines = (
        texts.select("text", row_key("text").alias("row_key"))
        .select("row_key", posexplode(split("text", "\n")).alias("number", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_chars)
        .select(
            "row_key",
            "number",
            unhex(md5(ascii_lower(col("line")))).alias("line_hash"),
            pmod(xxhash64("row_key.doc_id"), len(batch_names)).alias("batch"),
        )
    )
    with ScratchDir(texts.sparkSession, "lines") as scratch_dir:
        lines = scratch_dir.keep(hashed_lines, partition_by="batch")
        for batch_id, batch_name in enumerate(batch_names):
            batch = lines.filter(col("batch") == batch_id)
            index.add(batch.select("line_hash", "row_key.doc_id"), batch_name)
        common_lines = Lookup(index.common_lines(min_docs), ["line_hash"], lines).join(
            lines
        )
        duplicate_lines = common_lines.filter(
            ~col("row_key.doc_id").eqNullSafe(col("last_doc"))
        )
        lines_to_drop = duplicate_lines.groupBy("row_key").agg(
            collect_set("number").alias("dropped")
        )
        return materialize(lines_to_drop, "drops")
