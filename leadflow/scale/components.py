"""Connected components for graphs with long chains and very high-degree nodes.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the lowest hash. Each iteration removes
a constant fraction of the nodes in expectation, regardless of graph shape, so it takes O(log n)
iterations, each cheaper than the last. Small components are fully contracted in the first one or
two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rows import explode_rows
from leadflow.scale.skew import rows_per_task, skew_join
from leadflow.storage.scratch import materialize_to_parquet

# An edge is only two numbers, so a task can handle several times more edges than full-width rows.
_EDGES_PER_ROW = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `a`-`b` edge list with its `component`, the lowest connected node.

    Node IDs are bigints. Self-loops are ignored.
    """
    edges_per_task = _EDGES_PER_ROW * rows_per_task(edges.sparkSession)
    remaining_edges = materialize_to_parquet(_normalize_edges(edges))
    merge_maps: list[DataFrame] = []
    while remaining_edges.count() > edges_per_task:
        merge_maps.append(
            materialize_to_parquet(
                _merge_targets(remaining_edges, seed=len(merge_maps))
            )
        )
        remaining_edges = materialize_to_parquet(
            _contract_edges(remaining_edges, merge_maps[-1])
        )

    labels = materialize_to_parquet(_label_in_single_task(remaining_edges))
    for merge_map in reversed(merge_maps):
        labels = materialize_to_parquet(_propagate_labels(merge_map, labels))
    return (
        materialize_to_parquet(_relabel_by_min_node(labels)) if merge_maps else labels
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") < F.col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest hash among itself and its neighbours."""
    endpoints = F.col("a"), F.col("b")
    hashes = [F.xxhash64(F.lit(seed), node) for node in endpoints]
    target = F.when(hashes[0] < hashes[1], endpoints[0]).otherwise(endpoints[1])
    candidates = explode_rows(
        {"node": node, "target": target, "rank": F.least(*hashes)} for node in endpoints
    )
    return (
        edges.select(candidates)
        .groupBy("node")
        .agg(F.min_by("target", "rank").alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, using skew joins to handle high-degree nodes."""
    a_mapped = materialize_to_parquet(
        skew_join(edges, merge_map.toDF("a", "new_a"), ["a"], spread_by=["b"])
    )
    both_mapped = skew_join(
        a_mapped, merge_map.toDF("b", "new_b"), ["b"], spread_by=["a"]
    )
    return _normalize_edges(
        both_mapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )


def _propagate_labels(merge_map: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node its target's label. A target with no edges left is its own component."""
    target_labels = labels.toDF("target", "component")
    joined = skew_join(merge_map, target_labels, ["target"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("component", "target").alias("component"))


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    joined = skew_join(labels, min_nodes, ["component"], spread_by=["node"])
    return joined.select("node", F.col("lowest").alias("component"))


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label a graph that fits in one task, avoiding a long tail of nearly empty iterations."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")
