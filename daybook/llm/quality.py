"""Quality rules with adaptive thresholds per language and source. Uses built-in functions only.

Long words are normal in German and symbols are normal in source code, so no single threshold suits
a whole corpus. Each signal gets a quantile sketch per language and source, and a document is
rejected when it lies far outside its group's quartiles. Texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm import quantiles
from daybook.llm.frames import let, row_key, exclude_keys
from daybook.operators.joins import Lookup
from daybook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Base rules that apply to every group.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Thresholds lie this many interquartile ranges beyond the quartiles: Tukey's outer fences.
IQR_MULTIPLIER = 3.0

# Groups below this size fall back to language-level thresholds, and languages below it fall back to
# corpus-level thresholds.
MIN_GROUP_DOCS = 100


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two counts.

    ``min_range`` is a floor on the IQR that keeps thresholds apart in low-variance groups.
    """

    numerator: str
    denominator: str
    min_range: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.05),
    "capitals": Signal("n_capital_words", "n_words", 0.1),
    "duplicate_lines": Signal("dup_line_chars", "word_chars", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
    "echoes": Signal("n_echo_words", "n_words", 0.1),
}


def judge_quality(
    docs: DataFrame, fence: float = IQR_MULTIPLIER, min_group_docs: int = MIN_GROUP_DOCS
) -> DataFrame:
    """Return the ``compute_quality_counts`` columns, ``reasons`` and ``kept`` for each input row.

    ``reasons`` lists the signals outside the thresholds for the row's ``lang`` and ``source``. A
    row is kept if that list is empty and it passes the base rules. Null text is treated as empty
    and fails the base rules. A null language or source forms its own group. Duplicate rows are all
    counted and get the same result, and thresholds are inclusive. Empty input returns no rows.
    Texts are never truncated, and other columns are ignored.
    """
    counts_df = materialize(compute_quality_counts(docs), "quality")
    thresholds = materialize(
        compute_thresholds(build_signal_sketches(counts_df), fence, min_group_docs),
        "thresholds",
    )
    group_key = to_json(struct("lang", "source")).alias("group")
    keyed_df = counts_df.select("*", group_key)
    joined_df = Lookup(
        thresholds.select(group_key, "limits"), ["group"], keyed_df
    ).join(keyed_df, "left")

    def flag_outlier(name: str) -> Column:
        bounds = col("limits")[name]
        return when(~SIGNALS[name].value.between(bounds["low"], bounds["high"]), name)

    reasons = array_compact(array(*map(flag_outlier, SIGNALS)))
    passes_rules = ~col("base_failed") & (size("reasons") == 0)
    return joined_df.select(*counts_df.columns, reasons.alias("reasons")).withColumn(
        "kept", passes_rules
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop rows rejected by ``judge_quality``. Rows that share an id are evaluated separately."""
    content_key = row_key("text", "lang", "source")
    rejected_df = judge_quality(docs.withColumn("doc_id", content_key)).filter(
        ~col("kept")
    )
    return exclude_keys(docs, content_key, rejected_df.select("doc_id"))


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the signals and flag rows that fail the base rules."""
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized_df = docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": _total_length(col("words")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(_window_hashes(col("words")), _count_words_in_repeats),
        "n_echo_words": let(col("words"), _count_consecutive_repeats),
        "n_capital_words": regexp_count("text", lit(r"\p{Lu}{2,}")),
        "dup_line_chars": _total_length(col("lines"))
        - _total_length(array_distinct("lines")),
    }
    counts_df = tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(counts_df: DataFrame) -> DataFrame:
    """Build a sketch per language, source and signal. Sketches can be unioned across batches."""
    signal_values = counts_df.select(
        "lang",
        "source",
        *(signal.value.alias(name) for name, signal in SIGNALS.items()),
    ).unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
    return materialize(
        quantiles.build_sketches(
            signal_values, ["lang", "source", "signal"], col("value")
        ),
        "sketches",
    )


def compute_thresholds(
    sketches: DataFrame, fence: float, min_group_docs: int
) -> DataFrame:
    """Compute ``limits`` per language and source: a map from signal to ``low`` and ``high``."""

    def estimate_quartiles(
        output_column: str, keys: list[str], min_count: int
    ) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, first=0.25, third=0.75
        )
        return estimates.select(
            *keys,
            when(col("n") >= min_count, struct("first", "third")).alias(output_column),
        )

    # Wrap the language in a struct to make the join key null-safe.
    sketches = sketches.withColumn("language", struct("lang"))
    quartiles_df = (
        estimate_quartiles("of_group", ["language", "source", "signal"], min_group_docs)
        .join(
            estimate_quartiles("of_language", ["language", "signal"], min_group_docs),
            ["language", "signal"],
        )
        .join(broadcast(estimate_quartiles("of_corpus", ["signal"], 1)), "signal")
        .withColumn("quartiles", coalesce("of_group", "of_language", "of_corpus"))
    )
    q1 = col("quartiles.first")
    q3 = col("quartiles.third")

    def compute_bounds(name: str) -> Column:
        margin = fence * greatest(q3 - q1, lit(SIGNALS[name].min_range))
        lower_bound = q1 - margin if SIGNALS[name].two_sided else lit(0.0)
        bounds = struct(lower_bound.alias("low"), (q3 + margin).alias("high"))
        return when(col("signal") == name, bounds)

    map_entry = struct("signal", coalesce(*map(compute_bounds, SIGNALS)))
    per_group = quartiles_df.groupBy(col("language.lang").alias("lang"), "source")
    return per_group.agg(map_from_entries(collect_list(map_entry)).alias("limits"))


def _total_length(strings: Column) -> Column:
    return length(array_join(strings, ""))


def _count_consecutive_repeats(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Hash each sliding window of ``REPEAT_WINDOW`` words by repeatedly doubling the width."""
    if width == REPEAT_WINDOW:
        return items
    step = min(width, REPEAT_WINDOW - width)

    def widen_windows(windows: Column) -> Column:
        n_windows = greatest(size(windows) - step, lit(0))
        left = F.slice(windows, 1, n_windows)
        right = F.slice(windows, 1 + step, n_windows)
        return zip_with(left, right, lambda x, y: xxhash64(x, y))

    return _window_hashes(let(items, widen_windows), width + step)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window_hash, i: struct(window_hash.alias("hash"), i.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )
