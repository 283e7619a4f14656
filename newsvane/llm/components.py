"""Connected components, contracted locally within each task and then merged across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.operators.graph import symmetrize_edges, connected_components
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize_to_parquet


class UnionFind:
    """A task-local union-find that lets each task emit at most one edge per node."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return nodes, self._roots[nodes]


def with_component_leader(
    nodes: DataFrame, edges: DataFrame, member_column: str
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``member_column`` value in each node's connected component.

    ``nodes`` has one row per ``node``; ``edges`` has ``node`` and ``neighbour`` columns.
    """
    components = connected_components(symmetrize_edges(edges))
    linked = materialize_to_parquet(
        nodes.select("node", member_column).join(components, "node"), "linked-nodes"
    )
    leaders = linked.groupBy("component").agg(
        F.min(member_column).alias("leader"), F.max("size").alias("size")
    )
    node_leaders = lookup_join(
        linked.select("node", "component"), leaders, ["component"], size="size"
    )
    joined = nodes.join(node_leaders.select("node", "leader"), "node", "left")
    return joined.withColumn("leader", F.coalesce("leader", member_column))
