"""Iterative algorithms on undirected graphs.

A graph is an edge list DataFrame with ``node``, ``neighbour`` and, where needed, ``weight``, that
contains every edge in both directions. Each algorithm counts the nodes once. Per-node tables are
broadcast if that count is small; otherwise the joins salt the hubs (high-degree nodes).
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.operators.skew import (
    TASK,
    repartition_with_task_id,
    lookup_join,
    estimate_partition_count,
)
from newsvane.session import cached, materialize

EDGES_PER_SHARD = 20_000

_STEPS_BETWEEN_CHECKPOINTS = 10

# Only a fraction of the nodes move per sweep; if all moved at once, neighbours would keep swapping communities.
_MOVING_SHARE = 0.7


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single pass."""
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    passthrough_columns = [
        name for name in edges.columns if name not in ("node", "neighbour")
    ]
    return edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge)),
        *passthrough_columns,
    )


def page_rank(
    edges: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``degree`` and ``rank``.

    Runs ``steps`` iterations from uniform ranks. Edges are collected into adjacency lists once, so
    each iteration joins only about one row per node. A hub's list is sharded across tasks.
    """
    degree_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("strength")]
    shard_count = F.ceil(F.col("degree") / edges_per_shard)
    edges = materialize(edges)
    nodes = materialize(edges.groupBy("node").agg(*degree_aggs))
    node_count = max(nodes.count(), 1)
    adjacency_lists = materialize(
        lookup_join(edges, nodes, ["node"], lookup_rows=node_count, size="degree")
        .groupBy("node", F.pmod(F.hash("neighbour"), shard_count).alias("shard"))
        .agg(F.collect_list(F.struct("neighbour", "weight")).alias("edges"))
    )

    rank_per_weight = (F.col("rank") / F.col("strength")).alias("share")
    rank = (1 - damping) / node_count + damping * F.sum(
        F.col("share") * F.col("weight")
    )
    ranks = nodes.withColumn("rank", F.lit(1 / node_count))
    for step in range(1, steps + 1):
        # Edges are symmetric, so recomputing degree and strength from incoming edges avoids a join.
        ranks = (
            ranks.select(
                "node",
                rank_per_weight,
                F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("shard"),
            )
            .join(adjacency_lists, ["node", "shard"])
            .select(F.inline("edges").alias("node", "weight"), "share")
            .groupBy("node")
            .agg(*degree_aggs, rank.alias("rank"))
        )
        if step % _STEPS_BETWEEN_CHECKPOINTS == 0:
            ranks = materialize(ranks)
    return ranks.select("node", "degree", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    Each iteration contracts every node into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant factor on average regardless of topology, so even a
    long chain takes few iterations (Boegeholz et al., "In-database connected component analysis", 2020).
    """
    merges, node_count = [], None
    edges = materialize(edges)
    while not merges or not edges.isEmpty():
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(merges)), endpoint).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "neighbour")
        ]
        representative = F.min(F.least(*hashed_endpoints)).node.alias("group")
        assignments = materialize(
            edges.groupBy("node").agg(representative, F.count("*").alias("strength"))
        )
        merges.append(assignments.select("node", "group"))
        node_count = node_count or assignments.count()
        cross_group_edges = _relabel_edges(edges, assignments, node_count).where(
            F.col("node") != F.col("neighbour")
        )
        edges = materialize(cross_group_edges.distinct())

    groups = _compose_merges(merges, node_count)
    components = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(
        groups, components, ["group"], lookup_rows=node_count, size="size"
    ).drop("group")


def louvain(
    edges: DataFrame, tolerance: float = 0.002, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Assign each ``node`` to a community (``group``) using the Louvain method. The result is deterministic.

    Nodes move to the neighbouring group with the highest modularity gain; then each group is contracted
    into one node and the process repeats (Blondel et al., "Fast unfolding of communities", 2008). It
    stops when the remaining moves would improve modularity by less than ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    merges = []
    while True:
        with _partition_graph(edges, nodes, edges_per_shard) as graph:
            evaluate = partial(
                _evaluate_grouping, graph, total_strength=total_strength or 1
            )
            initial = best = evaluate(nodes.withColumn("group", F.col("node")))
            move_fraction, sweep = _MOVING_SHARE, 0
            while move_fraction * best.possible_gain > tolerance:
                should_move = (
                    F.pmod(F.xxhash64(F.lit([len(merges), sweep]), "node"), 2**20)
                    < move_fraction * 2**20
                )
                new_group = F.when(should_move, F.col("choice")).otherwise(
                    F.col("group")
                )
                candidate = evaluate(best.nodes.withColumn("group", new_group))
                if candidate.modularity < best.modularity + tolerance:
                    move_fraction /= 2
                best, sweep = (
                    candidate if candidate.modularity > best.modularity else best
                ), sweep + 1
        if best is initial:
            return _compose_merges(
                merges or [best.nodes.select("node", "group")], node_count
            )
        merges.append(best.nodes.select("node", "group"))
        edges = materialize(
            _relabel_edges(edges, best.nodes, graph.node_count)
            .where(F.col("node") != F.col("neighbour"))
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        nodes = best.nodes.groupBy(F.col("group").alias("node")).agg(
            F.sum("strength").alias("strength")
        )


class _PartitionedGraph(NamedTuple):
    """A graph with ``edges`` in fixed partitions and a ``readers`` routing table of the partitions that need each node.

    A node's edges share one partition unless ``is_hub`` is set. A zero-weight self-loop represents
    staying in the current group.
    """

    edges: DataFrame
    readers: DataFrame
    tasks: int
    node_count: int
    has_hubs: bool


@contextmanager
def _partition_graph(
    edges: DataFrame, nodes: DataFrame, edges_per_shard: int
) -> Iterator[_PartitionedGraph]:
    """Partition and cache the edges once, so that each sweep only shuffles the group assignments."""
    partition_count = estimate_partition_count(edges)
    hubs = materialize(
        edges.groupBy("node").count().where(F.col("count") > edges_per_shard)
    )
    hub_count = hubs.count()
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(0).alias("weight")
    )
    shard_count = F.coalesce(F.ceil(F.col("count") / edges_per_shard), F.lit(1))
    with_hub_degrees = lookup_join(
        edges.unionByName(self_loops), hubs, ["node"], "left", hub_count, "count"
    )
    partitioned = repartition_with_task_id(
        with_hub_degrees,
        partition_count,
        "node",
        F.pmod(F.hash("neighbour"), shard_count),
    )
    with cached(
        partitioned.select(
            TASK, "node", "neighbour", "weight", (shard_count > 1).alias("is_hub")
        )
    ) as cached_edges:
        endpoints = cached_edges.select(
            TASK, F.explode(F.array("node", "neighbour")).alias("node")
        ).distinct()
        routing_table = (
            endpoints.repartition(partition_count, "node")
            .groupBy("node")
            .agg(F.collect_list(TASK).alias("readers"))
        )
        with cached(routing_table) as readers:
            yield _PartitionedGraph(
                cached_edges, readers, partition_count, readers.count(), hub_count > 0
            )


class _GroupingEvaluation(NamedTuple):
    """An evaluated grouping: ``nodes`` with their best move (``choice``), and the estimated gain of those moves.

    ``modularity`` excludes edges inside contracted nodes, since no move affects them.
    """

    nodes: DataFrame
    modularity: float
    possible_gain: float


def _evaluate_grouping(
    graph: _PartitionedGraph, state: DataFrame, total_strength: float
) -> _GroupingEvaluation:
    state = state.select("node", "strength", "group")
    volumes = state.groupBy("group").agg(F.sum("strength").alias("volume"))
    messages = (
        lookup_join(
            state, volumes, ["group"], lookup_rows=graph.node_count, size="volume"
        )
        .repartition(graph.tasks, "node")
        .hint("shuffle_hash")
        .join(graph.readers, "node")
        .select("node", "strength", "group", "volume", F.explode("readers").alias(TASK))
    )
    with cached(messages.repartitionById(graph.tasks, TASK)) as local_state:
        node_state = local_state.drop("volume")
        neighbour_state = local_state.select(
            TASK,
            F.col("node").alias("neighbour"),
            F.col("group").alias("option"),
            "volume",
        )
        candidates = graph.edges.join(
            neighbour_state.hint("shuffle_hash"), [TASK, "neighbour"]
        )
        candidates = candidates.join(node_state.hint("shuffle_hash"), [TASK, "node"])
        best_moves = _find_best_moves(
            candidates.where(~F.col("is_hub")), total_strength, TASK
        )
        if graph.has_hubs:
            best_moves = best_moves.unionByName(
                _find_best_moves(candidates.where("is_hub"), total_strength)
            )
        nodes = materialize(best_moves)
    modularity = F.sum(
        F.col("own_worth") / total_strength - (F.col("strength") / total_strength) ** 2
    )
    possible_gain = 2 * F.sum(F.col("best_worth") - F.col("own_worth")) / total_strength
    return _GroupingEvaluation(
        nodes,
        *(
            round(metric or 0, 9)
            for metric in nodes.agg(modularity, possible_gain).first()
        ),
    )


def _find_best_moves(
    candidates: DataFrame, total_strength: float, *partition_keys: str
) -> DataFrame:
    """Select each node's best candidate group as ``choice``, with the scores of that group and its current one."""
    node_keys = (*partition_keys, "node", "strength", "group")
    is_current = F.col("option") == F.col("group")
    strength_ratio = F.col("strength") / total_strength
    score = F.col("weight") - strength_ratio * (
        F.col("volume") - F.when(is_current, F.col("strength")).otherwise(0)
    )
    # An epsilon of about 1e-9 breaks ties independently of row order, favouring the current group.
    tie_breaker = F.when(is_current, 3e-9).otherwise(F.hash("option") * 1e-18) * F.col(
        "strength"
    )
    return (
        candidates.groupBy(*node_keys, "option", "volume")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*node_keys)
        .agg(
            F.max_by("option", score + tie_breaker).alias("choice"),
            F.max(score).alias("best_worth"),
            F.max(F.when(is_current, score)).alias("own_worth"),
        )
        .drop(*partition_keys)
    )


def _relabel_edges(edges: DataFrame, groups: DataFrame, node_count: int) -> DataFrame:
    """Replace both endpoints of each edge with their ``group``, using ``strength`` to detect hubs."""
    for endpoint in ("node", "neighbour"):
        endpoint_groups = groups.select(
            F.col("node").alias(endpoint), "group", "strength"
        )
        joined = lookup_join(
            edges, endpoint_groups, [endpoint], lookup_rows=node_count, size="strength"
        )
        edges = joined.drop(endpoint, "strength").withColumnRenamed("group", endpoint)
    return edges


def _compose_merges(merges: list[DataFrame], node_count: int) -> DataFrame:
    """Map each original ``node`` to its final ``group``. The groups of one merge are the nodes of the next."""
    groups = merges[-1]
    for previous_merge in reversed(merges[:-1]):
        joined = lookup_join(
            previous_merge, groups.toDF("group", "later"), ["group"], "left", node_count
        )
        groups = materialize(
            joined.select("node", F.coalesce("later", "group").alias("group"))
        )
    return groups
