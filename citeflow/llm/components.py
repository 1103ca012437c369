"""Connected components over 64-bit node IDs, using iterative union-find within graph partitions.

Each node is assigned to a partition, which receives all edges of its nodes and replaces them with
two-level stars: a node points to the smallest connected node in its own partition, which points to the
smallest overall (Kim, Lee and Park, "UniCon", 2022). Each iteration is one shuffle. Even the root of a
giant component gets only one edge per pair of partitions, so no task receives the entire component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_if,
    explode,
    lit,
    pmod,
)

from citeflow.sources.workspace import materialize_and_measure

_EDGES_PER_PARTITION = 500_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` that has an edge to its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``node`` and ``other``, where ``other`` is the smaller of the two.
    """
    edges_df, metrics = materialize_and_measure(edges_df, edges=count("*"))
    # The partition with a component's root gets up to num_partitions**2 extra edges. The cube root keeps that
    # skew within the average partition size. An odd count makes the assignment depend on all bits of the node ID.
    num_partitions = (
        max(
            round(metrics["edges"] ** (1 / 3)), metrics["edges"] // _EDGES_PER_PARTITION
        )
        | 1
    )

    def rewire_partition(
        key: tuple[pa.Scalar, ...], partition_edges: pa.Table
    ) -> pa.Table:
        old_edges = np.unique(
            np.column_stack([partition_edges["node"], partition_edges["other"]]), axis=0
        )
        nodes, parents, roots = build_star_forest(
            old_edges[:, 0], old_edges[:, 1], num_partitions
        )
        changed = not np.array_equal(old_edges, np.column_stack([nodes, parents]))
        is_local = nodes % num_partitions == key[0].as_py()
        return pa.table(
            {
                "node": nodes,
                "other": parents,
                "root": roots,
                "is_own": is_local,
                "changed": np.full(len(nodes), changed),
            }
        )

    while True:
        partition_ids = array_distinct(
            array(pmod("node", lit(num_partitions)), pmod("other", lit(num_partitions)))
        )
        by_partition = edges_df.select(
            "node", "other", explode(partition_ids).alias("part")
        ).groupBy("part")
        rewired_df = by_partition.applyInArrow(
            rewire_partition,
            "node long, other long, root long, is_own boolean, changed boolean",
        )
        edges_df, metrics = materialize_and_measure(
            rewired_df, changed=count_if("changed")
        )
        if not metrics["changed"]:
            return edges_df.where("is_own").select("node", "root")


def build_star_forest(
    left: np.ndarray, right: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a forest with the same components as the edges, and return its non-root nodes, their parents and roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = _union_find(endpoints[: len(left)], endpoints[len(left) :], len(nodes))
    _, local_roots, group_ids = np.unique(
        root * num_partitions + nodes % num_partitions,
        return_index=True,
        return_inverse=True,
    )
    indices = np.arange(len(nodes))
    parent = np.where(local_roots[group_ids] == indices, root, local_roots[group_ids])
    is_child = root != indices
    return nodes[is_child], nodes[parent[is_child]], nodes[root[is_child]]


def _union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest connected index for each index in ``range(num_nodes)``."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
