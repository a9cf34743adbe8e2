"""Graph connected components, used to merge adjacent cells and overlapping ports."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.session import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the (a, b) ``edges`` with the minimum node ID in its component.

    Each task contracts its own partition of the graph. Nodes shared between partitions link the
    local components into a much smaller graph, which is solved recursively. Range partitioning by
    node ID co-locates neighbouring cells, so recursion stays shallow even for very long chains.
    """
    return _label_components(
        edges,
        edges_per_task,
        max(2, edges.sparkSession.sparkContext.defaultParallelism),
    )


def _label_components(
    edges: DataFrame, edges_per_task: int, least_tasks: int
) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(canonical_edges.distinct())
    n_tasks = max(least_tasks, math.ceil(edges.count() / edges_per_task))
    partitioned_edges = edges.repartitionByRange(n_tasks, "a", "b")
    local_components = materialize(
        partitioned_edges.mapInArrow(_contract_edges, "node long, component long")
    )
    if n_tasks == 1:
        return local_components
    labels = local_components.groupBy("node").agg(F.min("component").alias("lowest"))
    cross_edges = local_components.join(labels, "node").filter(
        F.col("component") != F.col("lowest")
    )
    merged = _label_components(
        cross_edges.selectExpr("lowest AS a", "component AS b"),
        edges_per_task,
        least_tasks=1,
    )
    return labels.join(
        merged.withColumnRenamed("node", "lowest"), "lowest", "left"
    ).select("node", F.coalesce("component", "lowest").alias("component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find one partition's connected components using union-find with path compression."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.RecordBatch.from_pydict({"node": nodes, "component": nodes[parent]})
