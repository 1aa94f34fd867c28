"""Compression-based language identification.

Each language gets a zstandard dictionary of raw text in that language. A text compresses best with
the dictionary of its own language. Texts are compressed in chunks, so that back-references within
a long text cannot mask the difference between dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import select_texts
from daybook.llm.words import split_batches
from daybook.sources.scratch import materialize

UNDETERMINED = "und"

# A dictionary holds at most ``SAMPLE_EXCERPTS`` excerpts from about ``SAMPLE_DOCS`` documents.
SAMPLE_DOCS = 2_000
SAMPLE_EXCERPTS = 512
EXCERPT_CHARS = 200

# Limits the total size of the dictionaries, which are broadcast.
MAX_LANGUAGES = 500

PIECE_BYTES = 2_048

# Lower levels skip too many matches to classify short texts.
COMPRESSION_LEVEL = 6

# The best language is rejected unless it saves this fraction of the runner-up's compressed size.
MIN_MARGIN = 0.02

_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier holding one raw-content dictionary per language, most frequent first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_docs: int = SAMPLE_DOCS,
        sample_excerpts: int = SAMPLE_EXCERPTS,
    ) -> LanguageIdentifier:
        """Build a dictionary for each ``lang`` from distinct excerpts of ``text``, sampled by hash.

        Rows with a null language or no letters are ignored, and duplicates count once.
        """
        labelled = docs.select(
            col("lang").cast("string"), col("text").cast("string")
        ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        sample_key = xxhash64("text") / 2.0**64
        # Offset the cutoff by each language's minimum key so that its sample is never empty.
        cutoff = (F.min(sample_key) + sample_docs / count("*")).alias("cutoff")
        languages = labelled.groupBy("lang").agg(cutoff, count("*").alias("n_docs"))
        languages = materialize(languages, "languages")
        if languages.count() > MAX_LANGUAGES:
            raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
        sample = labelled.join(broadcast(languages), "lang").filter(
            sample_key <= col("cutoff")
        )
        text_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0)
        excerpts = sample.select(
            "lang", "n_docs", explode(text_chunks).alias("excerpt")
        ).distinct()
        row_number = F.row_number().over(
            Window.partitionBy("lang").orderBy(xxhash64("excerpt"))
        )
        selected = excerpts.withColumn("place", row_number).filter(
            col("place") <= sample_excerpts
        )
        sorted_excerpts = sort_array(collect_list(struct("place", "excerpt")))[
            "excerpt"
        ]
        contents = selected.groupBy(-col("n_docs"), "lang").agg(
            array_join(sorted_excerpts, " ")
        )
        return cls(
            {
                lang: _normalise_text(content)
                for _, lang, content in sorted(contents.collect())
            }
        )

    def predict(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Return ``doc_id``, ``best``, ``margin`` and ``language`` for each input row.

        ``best`` is the language that compresses the whole text most, with ties going to the more
        frequent one. ``margin``, from 0 to 1, is the fraction of bytes saved relative to the
        runner-up or, if there is none, to using no dictionary. ``language`` is ``best``, or ``und``
        if the margin is below ``min_margin``.

        The result is ``und`` with margin 0 if the text is null or has no letters, or if the model
        is empty. Ids are passed through, even if null or duplicated. Empty input yields no rows.
        Texts are never truncated, and other columns are ignored. Invalid UTF-8 bytes are replaced
        with U+FFFD.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
        predictions = texts.mapInArrow(
            partial(_predict_batches, dictionaries),
            "doc_id long, best string, margin double",
        )
        language = when(col("margin") >= min_margin, col("best")).otherwise(
            UNDETERMINED
        )
        return predictions.withColumn("language", language)


def _normalise_text(text: str) -> bytes:
    """Lowercase and encode the text, collapsing each run of ASCII non-letters to one space."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=PIECE_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str | None, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0
    data = _normalise_text(text)
    chunks = [
        data[start : start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    sizes = {
        lang: compressed_size(compressor) for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    baseline_size = (
        sizes[others[0]] if others else compressed_size(_build_compressor(b""))
    )
    return best, max(1 - sizes[best] / baseline_size, 0.0)


def _predict_batches(
    dictionaries: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.value.items()
    }
    for chunk in split_batches(batches):
        best, margins = zip(
            *(
                _predict_language(text, compressors)
                for text in chunk["text"].to_pylist()
            )
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "best": best, "margin": margins}
        )
