"""Queries that run each corpus operator with default parameters, given ``(spark, folder)``.

Each query reports on every row of its table and returns digests in place of texts and spans. Where
result columns can be expressed in plain DuckDB SQL, a constant next to the query provides a
reference implementation that is not designed to scale. The tests compare the two.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from daybook.llm.decontamination import find_contamination
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.language_id import UNDETERMINED, LanguageIdentifier
from daybook.llm.language_model import LanguageModel
from daybook.llm.licenses import scan_licenses
from daybook.llm.line_dedup import dedup_lines
from daybook.llm.mixing import mix_sources
from daybook.llm.near_duplicates import near_duplicate_groups
from daybook.llm.quality import judge_quality
from daybook.llm.secret_scan import SECRET_KINDS, find_secrets


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet corpus table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _lower_sql(text_sql: str) -> str:
    return (
        f"translate({text_sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


_TEXT_SQL = "coalesce(text, '')"
_SPACED_SQL = r"'[^\x20\x09-\x0D]+'"
_SPACED_WORDS_SQL = f"regexp_extract_all({_lower_sql(_TEXT_SQL)}, {_SPACED_SQL})"
_PLAIN_SQL = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_PLAIN_WORDS_SQL = f"regexp_extract_all({_lower_sql(_TEXT_SQL)}, {_PLAIN_SQL})"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its group's thresholds."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = judge_quality(read_table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        _concat_distinct(col("reasons")).alias("reasons"),
    )


QUALITY_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text, regexp_extract_all({_TEXT_SQL}, {_SPACED_SQL}) AS words,
        [line FOR line IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, {_SPACED_SQL})]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(8) AS t(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of common lines dropped per document and a digest of the remaining text."""
    deduplicated_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace(
        {_lower_sql("line")}, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g') AS k
    FROM lines
), judged AS (
    SELECT *, length(k) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY k)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and highest matched-template containment ``score``."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        _concat_distinct(col("phrases.label")).alias("base_labels"),
        _concat_distinct(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id in its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, 1 + greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS_SQL} AS words FROM documents)
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held AS a JOIN held AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document match benchmark passages, and which items match."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit"
        ),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


DECONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS run
    FROM (SELECT item_id, {_PLAIN_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(5, 1)
    model = LanguageModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return a read order for all documents that upsamples small sources."""
    return mix_sources(
        read_table(spark, folder, "documents").select("doc_id", "source")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus.

    ``score`` is the margin over the second most likely language, and ``rejected`` is true when
    that margin is too small.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(4, 2)
    return (
        LanguageIdentifier.train(docs.filter(~is_held_out))
        .predict(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            col("best").alias("lang_pred"),
            col("margin").alias("score"),
            (col("language") == UNDETERMINED).alias("rejected"),
        )
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-format ones.

    An assignment's span covers the full match, from its name to the end of its value.
    """

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        return struct(
            span["match_start"].alias("start"),
            array_position(lit(list(SECRET_KINDS)), span["kind"]).alias("kind_no"),
            concat_ws(":", span["kind"], span["match_start"], span["end"]).alias(
                "place"
            ),
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["place"], ",")

    fixed_format_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_format_kinds
        ),
        sha2(serialize_spans(filter_spans_by_kind(*fixed_format_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )
