"""Connected components of a graph of any size or depth.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from medtally.operators.joins import disable_broadcast, skew_safe_join
from medtally.sources.staging import Staging

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, staging: Staging | None = None, task_edges: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges as two ``bigint`` columns.

    Roots have no row of their own. In each iteration, every task also merges components locally over about
    ``task_edges`` edges, which bounds memory without affecting the result. Only the result stays in ``staging``.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    ).filter("node > root")
    staging = staging or Staging(edges.sparkSession)
    edges = previous_edges = staging.save(edges.distinct())
    partition_count = max(math.ceil(edges.count() / task_edges), 1)
    while True:
        edges = staging.save(
            edges.coalesce(partition_count)
            .mapInArrow(_link_within_partition, "node bigint, root bigint")
            .distinct()
        )
        staging.discard(previous_edges)
        if _has_converged(edges):
            return edges
        edges, previous_edges = (
            _small_star(_large_star(edges))
            .repartition(partition_count, "node", "root")
            .distinct(),
            edges,
        )


def find_component_roots(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph, given as two rows of endpoints."""
    root = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    joined = skew_safe_join(edges, disable_broadcast(min_neighbours), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = skew_safe_join(edges, disable_broadcast(min_neighbours), ["node"])
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root appears in the ``node`` column."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    degrees = endpoints.groupBy("id").agg(
        F.max("as_node").alias("as_node"), count("*").alias("edges")
    )
    return degrees.filter("as_node = 1 AND edges > 1").isEmpty()


def _link_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable within its partition. This only reduces the iteration count."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    root = find_component_roots(len(ids), endpoints.reshape(2, -1))
    is_non_root = root != np.arange(len(ids))
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[root[is_non_root]]})
