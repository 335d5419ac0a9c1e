"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage, stage_with_metrics

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an edge list (two ``bigint`` columns) with its connected
    ``component``. The label is the id of one of the component's nodes.

    Each iteration splits the edges into bounded partitions, contracts the components within each
    partition, and continues with the edges between the contracted nodes. Roots are chosen by random
    priority, so an iteration removes a constant fraction of the nodes regardless of partitioning
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Edges of
    high-degree nodes are partitioned like any others. If neighbouring nodes have similar ids, the
    first iteration does nearly all the work.
    """
    remaining_edges, metrics = _stage_edges(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while True:
        n_partitions = max(1, math.ceil(metrics["edges"] / edges_per_task))
        if n_partitions == 1:
            break
        mapping = stage(
            _merge_partition_components(
                remaining_edges.repartitionByRange(n_partitions, "a", "b"),
                len(mappings),
            )
        )
        mappings.append(mapping)
        remaining_edges, metrics = _stage_edges(
            _relabel(_relabel(remaining_edges, "a", mapping), "b", mapping)
        )
    labels = stage(
        _merge_partition_components(remaining_edges.coalesce(1), len(mappings))
    )
    while mappings:
        labels = stage(_relabel(mappings.pop(), "component", labels))
    return labels


def _stage_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage_with_metrics(undirected.distinct(), edges=F.count("*"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = skew_safe_join(df, labels.toDF(node_col, "_label"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _merge_partition_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node it is connected to within any one partition."""
    # An odd multiplier permutes the 64-bit integers, so no two nodes share a priority.
    multiplier = random.Random(seed).getrandbits(63) | 1

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        node_ids = np.concatenate(edge_arrays).ravel()
        priority, first_indices, endpoints = np.unique(
            node_ids * multiplier, return_index=True, return_inverse=True
        )
        left = endpoints[0::2]
        right = endpoints[1::2]
        root = np.arange(len(priority))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        nodes = node_ids[first_indices]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    roots = edges.mapInArrow(find_roots, "node bigint, root bigint, priority bigint")
    return roots.groupBy("node").agg(F.min_by("root", "priority").alias("component"))
