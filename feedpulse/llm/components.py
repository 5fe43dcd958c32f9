"""Distributed connected components for graphs too large to fit on one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from feedpulse.execution import materialize
from feedpulse.llm.frames import num_partitions_for, salted_join

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, edges_per_task: int = 2**18) -> DataFrame:
    """Map each node to the smallest node in its component, given ``(node, root)`` edges.

    The smallest node itself has no output row. Each iteration contracts every task's edges into
    stars and then applies pointer jumping, so long chains shrink geometrically. Edges are
    partitioned by their larger endpoint to avoid skew on the centre of a huge star.
    """
    endpoints = (
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    )
    edges = materialize(edges.select(*endpoints).distinct())
    while True:
        num_tasks = num_partitions_for(edges.count(), edges_per_task)
        bucketed_edges = edges.withColumn(
            "task", pmod(xxhash64("node"), lit(num_tasks))
        )
        edges = materialize(
            bucketed_edges.groupBy("task").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "beyond")
        edges = salted_join(edges, parents, ["root"], "node", "left")
        edges = materialize(
            edges.select("node", coalesce("beyond", "root").alias("root"))
        )


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair using vectorized union-find.

    ``labels`` maps each item to the smallest item in its set. Returns the updated labels.
    """
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        left_roots = labels[left]
        right_roots = labels[right]
        labels = labels.copy()
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each of the sorted ``nodes`` to its root, excluding self-loops."""
    is_non_root = labels != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]}
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = union_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    return pa.Table.from_batches([star_edges(nodes, labels)])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("edges")
    )
    return degrees.filter((col("is_node") == 1) & (col("edges") > 1)).isEmpty()
