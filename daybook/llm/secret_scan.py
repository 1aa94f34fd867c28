"""Detect credentials in text by pattern matching and password strength estimation.

Matches of three fixed patterns are always reported. Any other value in a credential context is
scored by ``guess_cost``: placeholders and ordinary words score low and are ignored, while
hard-to-guess values are reported. The attack dictionary is built from the corpus, so detection
works in any language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.frames import select_texts
from daybook.llm.guess_cost import (
    COMMON_WORDS,
    MAX_WORD_CHARS,
    MIN_PATTERN_CHARS,
    estimate_guess_cost,
)
from daybook.llm.words import BY_PUNCTUATION, split_batches, split_words
from daybook.sources.scratch import briefly_staged

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "password")

# Minimum guess cost (log10 of guesses) to report a value in a credential context as a password.
MIN_COST = 8.0

# Size of the broadcast word list.
N_WORDS = 30_000

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 8
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_PASSWORD = "pass(?:word|wd|phrase|code)"
_CREDENTIAL_NAMES = rf"{_PASSWORD}|(?:\b|_)pass|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_VALUE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']++))"""
_CREDENTIAL_CONTEXT = re.compile(
    rf"""(?:{_CREDENTIAL_NAMES})(?:_key)?["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}"""
    rf"""|(?:{_PASSWORD} is:?|--password|authorization: bearer) ++{_VALUE}"""
    r"""|://[^\s:/@]*+:([^\s/@]++)@""",
    re.IGNORECASE | re.ASCII,
)

# Variables, template fields and function calls reference a secret without containing it.
_VARIABLE_REFERENCE = re.compile(r"\$\{|\$[A-Z_]+$|\{\{|%\(|<.*>$|[A-Za-z_.]+[(\[]")

# Matches a superset of the texts matched by the detection patterns above.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL_NAMES}|bearer)|://[^/@]*@|AKIA|[0-9a-f]{{32}}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cost": pa.float64(),
        "parts": pa.list_(pa.string()),
        "match_start": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def find_secrets(
    docs: DataFrame, words: Sequence[str] | None = None, min_cost: float = MIN_COST
) -> DataFrame:
    """Return ``doc_id`` and its secret ``spans``, sorted by start and kind, for each input row.

    Each span has a ``kind`` and the ``start`` and exclusive ``end`` offsets of the secret, in code
    points. Assignments and passwords also include their guess ``cost`` and its breakdown in
    ``parts``. The ``min_cost`` threshold is inclusive. ``words`` is a word list ordered from most
    to least likely, and defaults to ``get_common_words(docs)``.

    ``match_start`` is the offset of an assignment's key name. For other kinds it equals ``start``.

    Null or empty texts have no spans. Null and duplicate IDs pass through unchanged, and empty
    input returns no rows. Texts are never truncated, and other columns are ignored. Invalid UTF-8
    bytes are decoded as U+FFFD.
    """
    vocabulary = dict.fromkeys(
        [*COMMON_WORDS, *(get_common_words(docs) if words is None else words)]
    )
    ranks = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(vocabulary, 1)}
    )
    return select_texts(docs).mapInArrow(
        partial(_scan_batches, ranks, min_cost), from_arrow_schema(_FINDINGS_SCHEMA)
    )


def get_common_words(docs: DataFrame, n_words: int = N_WORDS) -> list[str]:
    """Return the most frequent alphabetic words seen more than once, breaking ties by word."""
    counts = select_texts(docs).mapInArrow(_count_words, "word string, n long")
    is_alphabetic = col("word").rlike(
        rf"\A\p{{L}}{{{MIN_PATTERN_CHARS},{MAX_WORD_CHARS}}}\z"
    )
    totals = (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where((col("n") > 1) & is_alphabetic)
    )
    with briefly_staged(totals.withColumn("band", floor(log2("n"))), "words") as banded:
        # Apply a frequency cutoff so that each partition does not send a full top-N list to merge.
        band_sizes = dict(banded.groupBy("band").count().collect())
        cutoffs = [
            low
            for low in band_sizes
            if sum(band_sizes[b] for b in band_sizes if b >= low) >= n_words
        ]
        frequent = banded.where(col("band") >= max(cutoffs, default=0))
        return [row.word for row in frequent.orderBy(desc("n"), "word").take(n_words)]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = (
            split_words(chunk["text"], BY_PUNCTUATION)[0]
            for chunk in split_batches([batch])
        )
        counts = pa.Table.from_struct_array(
            pa.chunked_array(list(map(pc.value_counts, words)))
        )
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        # Use a view because a cast to string would reject invalid UTF-8.
        distinct_words = (
            totals["values"].combine_chunks().cast(pa.binary()).view(pa.string())
        )
        columns = {"word": distinct_words, "n": totals["counts_sum"]}
        yield from pa.table(columns).to_batches()


def _scan_batches(
    ranks: Broadcast, min_cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidate_mask = pc.match_substring_regex(
            batch["text"], _PREFILTER_PATTERN
        ).to_pylist()
        spans = [
            (
                _find_secret_spans(
                    text.as_py().decode(errors="replace"), ranks.value, min_cost
                )
                if is_candidate
                else []
            )
            for text, is_candidate in zip(
                batch["text"].cast(pa.large_binary()), candidate_mask
            )
        ]
        yield pa.record_batch([batch["doc_id"], spans], schema=_FINDINGS_SCHEMA)


def _find_secret_spans(
    text: str, ranks: Mapping[str, int], min_cost: float
) -> list[tuple]:
    spans = [
        ("assign", *match.span(1), *estimate_guess_cost(match[1], ranks), match.start())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_CHARS
    ]
    for kind, pattern in _SECRET_PATTERNS.items():
        spans += [
            (kind, *match.span(), None, None, match.start())
            for match in pattern.finditer(text)
        ]
    reported = {span[1:3] for span in spans}
    for start, end in _find_credential_spans(text):
        if (start, end) not in reported:
            cost, parts = estimate_guess_cost(text[start:end], ranks)
            if cost >= min_cost:
                spans.append(("password", start, end, cost, parts, start))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        is_delimited = end < match.end()
        value = text[start:end] if is_delimited else text[start:end].rstrip(".,;:)]}")
        if not _VARIABLE_REFERENCE.match(value):
            yield start, start + len(value)
