"""Cluster duplicates by finding the connected components of verified duplicate pairs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.operators.components import connected_components
from rostermill.operators.joins import join_group_summary

# Number of edges a task merges at a time, using about 100 MB of memory.
LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in edges ``(a, b)`` with ``component_id``, its component's minimum id.

    Each task first contracts its own edges to star graphs, which saves most iterations of the
    distributed contraction that follows.
    """
    edges = materialize(edges.select("a", "b"))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    components = connected_components(
        edges.coalesce(num_partitions).mapInArrow(_contract_to_stars, "a long, b long")
    )
    min_ids = components.groupBy("root").agg(F.min("node").alias("component_id"))
    return join_group_summary(components, min_ids, ["root"]).select(
        F.col("node").alias("id"), "component_id"
    )


def with_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by ``id``; rows without edges are singleton components."""
    labelled_df = rows.join(find_connected_components(edges), "id", "left")
    labelled_df = labelled_df.withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
    return labelled_df.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in edges ``a[i], b[i]`` and the minimum id in each one's component."""
    ids, inverse_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = inverse_indices.reshape(2, len(a))
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[roots]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(find_component_roots(*endpoints)), names=["a", "b"])

    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= LINKS_PER_TASK:
            yield contract_batches(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield contract_batches(buffer)
