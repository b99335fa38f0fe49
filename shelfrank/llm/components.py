"""Distributed connected components using graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join, measure_size, materialize_with_size
from shelfrank.runtime import materialize

EDGES_PER_TASK = 1 << 20

_LABEL_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each ``node`` with its smallest reachable id as ``component``. ``edges`` has two non-null id columns.

    Each task contracts its edges in bounded batches. A node assigned to several roots creates bridge edges between
    them, and the much smaller bridge graph is solved recursively. No step collects a node's full adjacency list.
    """
    contract = partial(_contract_edges, edges_per_task)
    roots_df = (
        edges.mapInArrow(contract, _LABEL_SCHEMA)
        .groupBy("node")
        .agg(F.collect_set("component").alias("roots"))
    )
    labels_df = materialize(roots_df.withColumn("component", F.array_min("roots")))
    bridges_df = materialize_with_size(
        labels_df.select(
            F.explode(F.array_remove("roots", F.col("component"))), "component"
        ).distinct()
    )
    num_tasks = -(-measure_size(bridges_df).rows // edges_per_task)
    if num_tasks <= 1:
        merged_df = bridges_df.coalesce(1).mapInArrow(contract, _LABEL_SCHEMA)
    else:
        # Partition edges by their lower endpoint hash, so even a long path shrinks by a constant fraction per level.
        endpoint_hashes = [
            F.xxhash64(name, F.lit(level)) for name in bridges_df.columns
        ]
        repartitioned_df = bridges_df.repartitionByRange(
            num_tasks, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
        )
        merged_df = connected_components(repartitioned_df, edges_per_task, level + 1)
    joined_df = lookup_join(
        labels_df,
        materialize_with_size(merged_df.toDF("component", "merged")),
        "component",
        "left",
        salt="node",
    )
    return materialize_with_size(
        joined_df.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.stack(batch.columns))
        if sum(chunk.shape[1] for chunk in edge_buffer) > limit:
            yield _find_local_components(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _find_local_components(np.hstack(edge_buffer))


def _find_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find: link each root to its smallest neighbour and compress paths until no edge joins two roots."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "component": nodes[parent]})
