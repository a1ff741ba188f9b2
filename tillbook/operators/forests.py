"""Sparsify a graph within each partition before any shuffle, preserving connectivity."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers before compacting, in addition to one per node already seen.
EDGES_PER_PASS = 2_000_000


def spanning_stars(edges: DataFrame) -> DataFrame:
    """Reduce each partition to a star forest that links nodes to their component's smallest node.

    This acts as a partial aggregate for connectivity: a task emits fewer edges than it has distinct
    nodes, regardless of how many edges it reads. Every returned edge has ``src < dst``.
    """
    return (
        edges.selectExpr("bigint(src)", "bigint(dst)")
        .mapInArrow(_sparsify_edges, "src bigint, dst bigint")
        .select(
            *(F.col(name).cast(edges.schema[name].dataType) for name in ("src", "dst"))
        )
    )


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    pending_count = 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        pending_count += batch.num_rows
        if pending_count >= EDGES_PER_PASS:
            buffer = [_build_star_forest(np.hstack(buffer))]
            pending_count = 0
    yield pa.record_batch(
        list(_build_star_forest(np.hstack(buffer))), names=["src", "dst"]
    )


def _build_star_forest(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes[parent], nodes])
    return star_edges[:, star_edges[0] != star_edges[1]]
