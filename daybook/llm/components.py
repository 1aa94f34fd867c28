"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from daybook.operators.joins import Lookup
from daybook.sources.scratch import ScratchDir

# Maximum number of edges processed by a single task.
MAX_EDGES_PER_TASK_CONF = "spark.daybook.taskLinks"
MAX_EDGES_PER_TASK = 1_000_000

_COMPONENTS_SCHEMA = "node long, component long"


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node id in it.

    Expects materialized edges with columns ``a`` and ``b``. Local components are computed per
    partition in parallel, regardless of graph size, then merged using only the edges between them.
    """
    n_cores = edges_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        edges_df.count() // max(_get_max_edges_per_task(edges_df), 1) + 1, n_cores, 2
    )
    local_df = edges_df.repartitionByRange(n_partitions, "a", "b").mapInArrow(
        _compute_local_components, _COMPONENTS_SCHEMA
    )
    components_df = scratch.keep(
        local_df.groupBy("node").agg(F.min("component").alias("component"))
    )
    cross_edges_df = scratch.keep(between(edges_df, components_df))
    if cross_edges_df.isEmpty():
        return components_df
    return scratch.keep(
        relabel_nodes(
            components_df, "component", _contract_graph(cross_edges_df, scratch)
        )
    )


def _get_max_edges_per_task(edges_df: DataFrame) -> int:
    return int(
        edges_df.sparkSession.conf.get(MAX_EDGES_PER_TASK_CONF, str(MAX_EDGES_PER_TASK))
    )


def _contract_graph(
    edges_df: DataFrame, scratch: ScratchDir, depth: int = 0
) -> DataFrame:
    """Compute connected components of the remaining edges by recursive graph contraction.

    Until the graph fits in one task, each node merges into the neighbor with the lowest hash. The
    hash is salted per iteration, so paths shrink by a constant factor regardless of node ids.
    """
    if edges_df.count() <= _get_max_edges_per_task(edges_df):
        return scratch.keep(
            edges_df.coalesce(1).mapInArrow(
                _compute_local_components, _COMPONENTS_SCHEMA
            )
        )

    endpoints = array("a", "b")
    neighbors_df = edges_df.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    neighbors_df = neighbors_df.select("node", explode("ends").alias("other"))
    min_hash_neighbor = min_by("other", xxhash64(lit(depth), "other")).alias(
        "component"
    )
    merged_df = scratch.keep(neighbors_df.groupBy("node").agg(min_hash_neighbor))
    contracted_df = _contract_graph(
        scratch.keep(between(edges_df, merged_df)), scratch, depth + 1
    )
    components_df = scratch.keep(relabel_nodes(merged_df, "component", contracted_df))
    labels_df = (
        components_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return scratch.keep(
        relabel_nodes(components_df, "component", scratch.keep(labels_df))
    )


def relabel_nodes(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    joined_df = Lookup(components_df.toDF(column, "label"), [column], df).join(
        df, "left"
    )
    return joined_df.withColumn(column, coalesce("label", column)).select(*df.columns)


def between(edges_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the deduplicated edges between distinct components."""
    relabeled_df = relabel_nodes(
        relabel_nodes(edges_df, "a", components_df), "b", components_df
    ).filter("a != b")
    return relabeled_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
