"""Compute the connected components of a graph by repeated random contraction.

In each step every node merges into the neighbour with the lowest hash, itself included. That shrinks any
graph, even one long chain, by a constant factor on average, so the number of steps is logarithmic.
Contraction stops once the remaining graph fits in a single task.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from barwright.scale.hot_keys import min_block_rows
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# An edge is only two numbers, so one task can process this many blocks of them: half a million edges by default.
_MAX_LOCAL_EDGE_BLOCKS = 25


def compute_component_labels(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        yield pa.record_batch(
            list(compute_component_labels(*endpoints)), ["node", "component"]
        )


def _find_node_merges(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` that has an edge to the `component` it merges into."""

    def rank_key(col_name: str) -> Column:
        return struct(
            xxhash64(col_name, lit(step)).alias("rank"), col(col_name).alias("id")
        )

    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        F.min(least(rank_key("node"), rank_key("other")))["id"].alias("component")
    )


def _relabel_nodes(df: DataFrame, col_name: str, merges: DataFrame) -> DataFrame:
    """Replace each node in column `col_name` with the node it merged into, if any."""
    joined = lookup_join(
        df, merges.toDF(col_name, "_merged"), [col_name], "left", spread=df.columns
    )
    return joined.withColumn(col_name, coalesce("_merged", col_name)).select(
        *df.columns
    )


def connected_components(edges: DataFrame, step: int = 0) -> DataFrame:
    """Label each `node` of the edges (`node`, `other`) with the smallest node in its `component`. Skip self-loops."""
    edges = materialize(
        edges.select("node", "other").filter("node != other").distinct()
    )
    if edges.count() <= _MAX_LOCAL_EDGE_BLOCKS * min_block_rows(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_remaining_edges, edges.toDF("node", "component").schema
            )
        )
    merges = materialize(_find_node_merges(edges, step))
    contracted = _relabel_nodes(_relabel_nodes(edges, "node", merges), "other", merges)
    labels = materialize(
        _relabel_nodes(merges, "component", connected_components(contracted, step + 1))
    )
    return (
        labels
        if step
        else _relabel_nodes(
            labels, "component", labels.groupBy("component").agg(F.min("node"))
        )
    )
