"""Cluster linked texts by finding connected components in a graph of integer nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingflow.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_link_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) for materialized ``edges`` (node, other), labelled by minimum node ID.

    Each task first contracts batches of ``edges_per_task`` edges into one star graph per component.
    If the total exceeds that limit, stars that share a node are merged by distributed contraction.
    """

    def contract_partition(batches):
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_buffered += len(batch)
            if num_buffered > edges_per_task:
                yield _contract_to_stars(np.concatenate(buffer, axis=1))
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _contract_to_stars(np.concatenate(buffer, axis=1))

    edges = edges.select("node", "other")
    schema = "node long, other long"
    if edges.count() > edges_per_task:
        return connected_components(edges.mapInArrow(contract_partition, schema))
    return (
        edges.coalesce(1)
        .mapInArrow(contract_partition, schema)
        .toDF("node", "component")
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the minimum node in its component using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "other": nodes[parents]})
