"""Group near duplicates using an exact Jaccard join on vertically partitioned shingle sets.

The global shingle order is split into fragments (see ``shingles``). A pair's overlap is counted per
fragment and then summed, so no row has to hold both full sets (Rong et al., 2017).

Two similar sets share a key in their prefixes, so only documents with a common prefix key are
compared (prefix filtering). To avoid comparing all such pairs, each iteration selects a few pivots
per key and compares them with the key's documents that are not yet connected to them. A key is
resolved once its remaining documents are all connected. A large group of near duplicates therefore
costs about one comparison per member, and the connected components still match the full join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from daybook.llm import shingles
from daybook.llm.components import connected_components, relabel_nodes
from daybook.llm.frames import (
    broadcast_if_small,
    shuffle_cleanup,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from daybook.operators.joins import Lookup, prefilter_by_keys
from daybook.operators.slices import SLICE, Slices
from daybook.sources.scratch import ScratchDir, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# The pivot limit per key starts at one and grows by this factor in each iteration.
PIVOT_GROWTH = 32

_HOLDER = ("doc_id", "size", "reach", "sketch", "component")


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's shingle set contains its distinct n-grams of ``width`` words, with A-Z lowercased;
    a shorter text is a single shingle. Two documents are linked when their Jaccard similarity is
    greater than or equal to ``min_percent``. ``component_id`` is the smallest id in the document's
    connected component.

    A text that is null or has no words has an empty set and is never linked. Rows that share an id
    are deduplicated to one document with the maximum text value. A row with a null id is never
    linked and has a null component. Empty input returns no rows. Texts are never truncated, and
    other columns are ignored. Shingles are compared by 57-bit hashes.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(select_texts(docs)), width, min_percent
    )


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the edges of ``near_duplicate_groups`` as ids ``a`` < ``b`` and their ``similarity``.

    Documents with identical shingle sets are linked only to the smallest id among them, which
    represents them in all other pairs. The output is still quadratic in the size of a group of
    near duplicates.
    """
    with shuffle_cleanup(docs.sparkSession), ScratchDir(
        docs.sparkSession, "pairs"
    ) as scratch:
        members, segments = _build_members_and_segments(
            deduplicate_by_id(select_texts(docs)), width, min_percent, scratch
        )
        postings = scratch.keep(_build_prefix_index(segments, min_percent))
        pairs = scratch.keep(
            _find_candidate_pairs(
                postings, postings.select("key", _pivot_struct()), min_percent
            )
        )
        edges = _verdicts(pairs, segments, min_percent).filter("linked").drop("linked")
        exact_duplicates = members.filter("doc_id != component_id")
        return materialize(
            edges.union(exact_duplicates.select("component_id", "doc_id", lit(1.0))),
            "pairs",
        )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group, plus all rows with a null id."""
    docs = deduplicate_by_id(docs)
    groups = _find_duplicate_groups(select_texts(docs), SHINGLE_WORDS, MIN_PERCENT)
    return exclude_ids(docs, groups.filter(col("doc_id") != col("component_id")))


def _find_duplicate_groups(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    with shuffle_cleanup(texts.sparkSession), ScratchDir(
        texts.sparkSession, "groups"
    ) as scratch:
        members, segments = _build_members_and_segments(
            texts, width, min_percent, scratch
        )
        groups = relabel_nodes(
            members, "component_id", _compute_components(segments, min_percent, scratch)
        )
        return materialize(groups.withColumnRenamed("size", "n_shingles"), "groups")


def _build_members_and_segments(
    texts: DataFrame, width: int, min_percent: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representatives' shingle segments."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive and min_percent from 1 to 100.")
    profiles = scratch.keep(shingles.compute_profiles(texts, width))
    members = scratch.keep(_with_representatives(profiles, scratch))
    is_representative = expr("size > 0 AND (doc_id = component_id) IS TRUE")
    segments = shingles.segments(
        exclude_ids(texts, members.filter(~is_representative)),
        members.filter(is_representative),
        profiles.select(inline("crowded")),
        width,
        min_percent,
    )
    return members, scratch.keep(segments)


def _with_representatives(profiles: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each document to the smallest id among documents with an identical shingle set."""
    is_linkable = expr("size > 0 AND doc_id IS NOT NULL")
    by_signature = profiles.filter(is_linkable).groupBy("signature")
    duplicate_signatures = by_signature.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    joined_df = Lookup(
        scratch.keep(duplicate_signatures), ["signature"], profiles
    ).join(profiles, "left")
    representative_id = coalesce(when(is_linkable, col("first")), "doc_id")
    return joined_df.select("doc_id", "size", representative_id.alias("component_id"))


def _compute_components(
    segments: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    postings = _build_prefix_index(segments, min_percent)
    compared_pairs = None
    components = postings.select(col("doc_id").alias("node"), "component").limit(0)
    for iteration in count():
        unresolved_keys = scratch.keep(_find_unresolved_keys(postings))
        if unresolved_keys.isEmpty():
            return components
        postings = Lookup(unresolved_keys, ["key"], postings).join(postings)
        postings = scratch.keep(
            postings.filter("reach >= least_size AND size <= most_reach")
        )
        pivots = scratch.keep(
            _select_pivots(
                _assign_pivot_buckets(postings, PIVOT_GROWTH**iteration, iteration)
            )
        )
        pairs = _find_candidate_pairs(postings, pivots, min_percent)
        if compared_pairs is not None:
            pairs = pairs.join(compared_pairs, ["a", "b"], "left_anti")
        scored_pairs = scratch.keep(
            _verdicts(scratch.keep(pairs), segments, min_percent)
        )
        compared_pairs = (
            scored_pairs
            if compared_pairs is None
            else compared_pairs.union(scored_pairs)
        )
        components = connected_components(
            compared_pairs.filter("linked").select("a", "b"), scratch
        )
        processed_pivots = broadcast_if_small(pivots.select("key", "pivot.doc_id"))
        remaining_postings = postings.join(
            processed_pivots, ["key", "doc_id"], "left_anti"
        )
        postings = relabel_nodes(
            remaining_postings.select("key", *_HOLDER), "component", components
        )


def _build_prefix_index(segments: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index with one row (posting) per key in each document's prefix.

    A pair's overlap is bounded by the number of keys from its first shared key onward. ``reach``
    is the size of the largest set for which that bound still meets the similarity threshold.
    """
    remaining_prefix_sql = f"size - ({min_percent} * size + 99) DIV 100 + 1 - ahead"
    prefixes = segments.filter(f"{remaining_prefix_sql} > 0").select(
        "*", posexplode(expr(f"slice(keys, 1, int({remaining_prefix_sql}))"))
    )
    max_match_size = expr(
        f"(size - ahead - pos) * {100 + min_percent} DIV {min_percent} - size"
    )
    postings = prefixes.withColumns(
        {"reach": max_match_size, "component": col("doc_id")}
    )
    return postings.select(col("col").alias("key"), *_HOLDER)


def _find_unresolved_keys(postings: DataFrame) -> DataFrame:
    """Find keys that span several components, with the ``largest`` and the posting count outside it.

    Among keys with identical document sets, only the first is needed, because every document has
    its highest ``reach`` there.
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        bit_xor(xxhash64("doc_id")).alias("digest"),
    )
    key_stats = component_stats.groupBy("key").agg(
        max_by("component", "n").alias("largest"),
        F.max("n").alias("n_largest"),
        (F.sum("n") - F.max("n")).alias("n_others"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        struct(F.min("component"), bit_xor("digest")).alias("holders"),
    )
    output_columns = ("key", "largest", "n_others", "least_size", "most_reach")
    return (
        key_stats.filter("n_others > 0 AND least_size <= most_reach")
        .withColumn("largest", when(col("n_largest") > 1, col("largest")))
        .groupBy("holders")
        .agg(*(min_by(name, "key").alias(name) for name in output_columns))
    )


def _assign_pivot_buckets(postings: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Hash the postings outside each key's largest component into buckets, stored as ``seat``.

    If there are fewer such postings than buckets, each gets its own bucket.
    """
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), n_buckets)
    bucket = when(col("n_others") < n_buckets, col("doc_id")).otherwise(hash_bucket)
    return postings.filter(~col("component").eqNullSafe(col("largest"))).withColumn(
        "seat", bucket
    )


def _select_pivots(bucketed_postings: DataFrame) -> DataFrame:
    """Select one pivot per key and bucket: the document with the lowest share of rarer shingles.

    Among near duplicates, this is the one closest to the original, so it matches most of them.
    """
    return (
        bucketed_postings.groupBy("key", "seat")
        .agg(F.max(_pivot_struct()).alias("pivot"))
        .drop("seat")
    )


def _pivot_struct() -> Column:
    return struct((col("reach") / col("size")).alias("centrality"), *_HOLDER).alias(
        "pivot"
    )


def _find_candidate_pairs(
    postings: DataFrame, pivots: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct document-pivot pairs that pass the positional and sketch filters."""
    joined_df = Lookup(pivots, ["key"], postings).join(postings)
    pairs = joined_df.filter(
        "component != pivot.component AND size <= pivot.reach AND pivot.size <= reach"
    )
    min_difference = shingles.min_symmetric_difference(
        col("sketch"), col("pivot.sketch")
    )
    scaled_max_difference = (100 - min_percent) * (col("size") + col("pivot.size"))
    pairs = pairs.filter((100 + min_percent) * min_difference <= scaled_max_difference)
    id_columns = ("doc_id", "pivot.doc_id")
    return pairs.select(
        least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
    ).distinct()


def _verdicts(pairs: DataFrame, segments: DataFrame, min_percent: int) -> DataFrame:
    """Compute each pair's ``similarity`` from per-fragment overlaps; flag matches as ``linked``."""

    def join_segments(df: DataFrame, side: str) -> DataFrame:
        """Join one side's segments, salting the join to handle skew from pivots in many pairs."""
        side_segments = segments.select(
            col("doc_id").alias(side),
            *(
                col(name).alias(f"{name}_{side}")
                for name in ("fragment", "size", "keys")
            ),
        )
        return (
            Slices.sample(pairs, [side])
            .join(df, prefilter_by_keys(side_segments, pairs, [side]))
            .drop(SLICE)
        )

    fragment_pairs = join_segments(join_segments(pairs, "a"), "b").filter(
        "fragment_a = fragment_b"
    )
    intersection_size = F.sum(size(array_intersect("keys_a", "keys_b")))
    union_size = F.max(col("size_a") + col("size_b")) - intersection_size
    return fragment_pairs.groupBy("a", "b").agg(
        (intersection_size / union_size).alias("similarity"),
        (100 * intersection_size >= min_percent * union_size).alias("linked"),
    )
