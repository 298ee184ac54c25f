"""Connected components for graphs of any size and diameter.

Edges always point from a ``node`` to a lower ``parent``. Each iteration redirects every edge to its
parent's lowest parent (pointer jumping), which shortens paths geometrically, and then contracts the local
components within each chunk of edges. It converges when every component is a star rooted at its lowest
node. Based on the large-star/small-star algorithm of Kiveris et al. (2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from shopledger.operators.frames import union_by_name
from shopledger.operators.skew import lookup
from shopledger.scratch import IterationCheckpointer

CHUNK_EDGES = 1_000_000


def find_connected_components(
    edges: DataFrame, chunk_size: int = CHUNK_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to the root (lowest node) of its component, returned as ``parent``.

    Each task holds about ``chunk_size`` edges in memory at a time, regardless of partition size.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    forest = checkpointer.materialize(_contract_edges_locally(edges, chunk_size))
    while not _is_star_forest(forest):
        grandparents = forest.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        new_parent = coalesce("grandparent", "parent").alias("parent")
        redirected = lookup(forest, grandparents, "parent").select("node", new_parent)
        # Local contraction leaves each node with one edge per chunk, so this shuffle has no hot keys.
        edges_by_node = redirected.repartition("node").sortWithinPartitions("node")
        forest = checkpointer.materialize(
            _contract_edges_locally(edges_by_node, chunk_size)
        )
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one edge and no children of its own."""
    endpoints = union_by_name(
        [
            forest.select("node", lit(True).alias("is_child")),
            forest.select(col("parent").alias("node")),
        ]
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("unfinished")
    )
    return node_status.where("unfinished").isEmpty()


def _contract_edges_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connectivity.

    The edge of a chunk's last node carries over to the next chunk, so a node's consecutive edges are always merged.
    """

    # Nested so that these functions are pickled by value when sent to the executors.
    def build_star_forest(edge_array: np.ndarray) -> np.ndarray:
        nodes, endpoints = np.unique(edge_array, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(
                    np.stack(
                        [
                            column.to_numpy()
                            for column in batch.slice(start, chunk_size).columns
                        ]
                    )
                )
                num_buffered += buffer[-1].shape[1]
                if num_buffered >= chunk_size:
                    contracted = build_star_forest(np.concatenate(buffer, axis=1))
                    carryover_mask = contracted[0] == buffer[-1][0, -1]
                    yield pa.record_batch(
                        list(contracted[:, ~carryover_mask]), names=["node", "parent"]
                    )
                    buffer = [contracted[:, carryover_mask]]
                    num_buffered = 0
        if buffer:
            yield pa.record_batch(
                list(build_star_forest(np.concatenate(buffer, axis=1))),
                names=["node", "parent"],
            )

    return edges.select("node", "parent").mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )
