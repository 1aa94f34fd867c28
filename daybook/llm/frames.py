"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    length,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from daybook.operators.joins import get_broadcast_limit
from daybook.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup on job completion, for jobs that materialize their result."""
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def arrow_batch_limit(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit the size of the Arrow batches sent to Python workers."""
    return _temporary_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(n_bytes)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def broadcast_if_small(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is within the session's limit.

    ``row_weight`` is the size of each row as an equivalent number of narrow rows (default 1).
    """
    total = (
        df.count() if row_weight is None else df.agg(F.sum(row_weight)).first()[0] or 0
    )
    return broadcast(df) if total <= get_broadcast_limit(df) else df


def row_key(*columns: str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same id by their ``columns``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(*columns).alias("version")
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded``, using a null-safe anti join."""
    return exclude_keys(docs, docs["doc_id"], excluded.select("doc_id"))


def exclude_keys(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded``, using a null-safe anti join."""
    keys = broadcast_if_small(materialize(excluded.toDF("key").distinct(), "unwanted"))
    return docs.join(keys, key.eqNullSafe(keys["key"]), "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row whose text sorts last. Null-id rows are all kept.

    Duplicates are found by reading only the id column, and only the duplicate rows are shuffled.
    """
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(
        counts.filter(col("count") > 1).select("doc_id"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        docs.join(duplicate_ids, join_condition, "left_semi")
        .select(struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)
