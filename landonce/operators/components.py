"""Computes connected components by recursive graph contraction.

At each level, every task merges the edges in its partition into stars. Most nodes are then leaves,
which inherit their root's component, so only the edges of the remaining nodes pass to the next
level. These first go through a large-star and a small-star step, from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The steps converge in about log n levels regardless of
chain length or partitioning, and they never add edges.

Edges are stored as (node, root) with root < node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import ship_module_to_executors
from landonce.operators.joins import join_lookup
from landonce.settings import MAX_BLOCKS, get_block_rows

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, the smallest node reachable from it.

    `edges` must have two columns of the same orderable type.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    canonical_edges = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    assignments = _link_to_component_roots(materialize(canonical_edges))
    roots = assignments.selectExpr("root AS node", "root").distinct()
    return assignments.union(roots).toDF("node", "component")


def merge_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into `roots`, a union-find array of each node's smallest reachable index."""
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _link_to_component_roots(edges: DataFrame) -> DataFrame:
    """Materialize one edge from each non-root node to the smallest node in its component."""
    n_tasks = (
        min(math.ceil(edges.count() / get_block_rows(edges.sparkSession)), MAX_BLOCKS)
        or 1
    )
    # Range partitioning co-locates a root's edges but still splits heavily skewed roots.
    stars = materialize(
        _merge_within_partitions(edges.repartitionByRange(n_tasks, "root", "node"))
    )
    junctions = materialize(_find_junction_nodes(stars))
    if junctions.isEmpty():
        return stars

    junction_edges = join_lookup(stars, junctions, ["node"], "left_semi")
    resolved = _link_to_component_roots(
        materialize(_small_star(_large_star(materialize(junction_edges))))
    )
    leaves = join_lookup(stars, junctions, ["node"], "left_anti")
    resolved_leaves = join_lookup(leaves, resolved.toDF("root", "least"), ["root"])
    return materialize(
        resolved.union(resolved_leaves.selectExpr("node", "coalesce(least, root)"))
    )


def _find_junction_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that connect two stars: those with a root and at least one other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("max(has_root) AS has_root"), F.expr("count(*) AS degree")
    )
    return degrees.filter("has_root AND degree > 1").select("node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_lookup(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        join_lookup(edges, min_roots, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges >= _MAX_EDGES_IN_MEMORY:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, n_edges = [], 0
        if n_edges:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(merge_partition, edges.schema)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Reduce `edges` to one edge from each non-root node to its smallest locally reachable node."""
    node_ids = (
        pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks]).unique().sort()
    )
    src, dst = (
        pc.index_in(edges[column], node_ids).to_numpy() for column in ("node", "root")
    )
    roots = merge_edges(np.arange(len(node_ids)), src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(non_roots), node_ids.take(roots[non_roots])], ["node", "root"]
    )


ship_module_to_executors(_to_star_edges)
