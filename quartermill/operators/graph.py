"""Iterative algorithms for undirected, weighted graphs.

A graph is a table of ``node``, ``neighbour`` and ``weight`` that holds each edge in both directions.
Each iteration is a salted join and an aggregation with a map-side combine, so a high-degree node's edges
are never shuffled to a single task. Pass a materialized graph; results are staged between iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.skew import HotKeys, salted_join
from quartermill.storage import IterativeStager, stage, stage_with_count

# PageRank iterations in the same query plan reuse a single shuffle of the edges.
ITERATIONS_PER_STAGE = 5
# Maximum fraction of nodes that may change community in one iteration.
NODE_MOVE_FRACTION = 2 / 3


def to_undirected(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge. ``edges`` must list each ``node``-``neighbour`` pair in one direction only."""
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.selectExpr(both_directions, "weight")


def node_weights(graph: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` (edge count) and ``node_weight`` (total edge weight)."""
    return graph.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("node_weight")
    )


def page_rank(graph: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each node's ``node_weight`` and weighted PageRank ``score``, starting from uniform scores that sum to 1."""
    # Iterate on numeric IDs instead of node names. Staging keeps the generated IDs stable.
    nodes, node_count = stage_with_count(
        node_weights(graph).withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    hot_nodes = HotKeys.of(graph, "node")
    receivers = nodes.selectExpr("node AS neighbour", "id AS receiver")
    indexed_edges = salted_join(
        salted_join(graph, nodes, "node", hot_nodes), receivers, "neighbour", hot_nodes
    )
    transitions = stage(
        indexed_edges.selectExpr("id", "receiver", "weight / node_weight AS share"),
        "shares",
    )

    uniform_score = 1 / max(node_count, 1)
    hot_ids = HotKeys.of(transitions, "id")
    receiver_id = F.col("receiver").alias("id")
    updated_score = (
        (1 - damping) * uniform_score + damping * F.sum(F.col("score") * F.col("share"))
    ).alias("score")
    scores = nodes.select("id", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            salted_join(transitions, scores, "id", hot_ids)
            .groupBy(receiver_id)
            .agg(updated_score)
        )
        if iteration % ITERATIONS_PER_STAGE == 0:
            scores = stage(scores, "scores")
    return nodes.join(scores, "id").select("node", "node_weight", "score")


def k_core(graph: DataFrame, min_degree: int) -> DataFrame:
    """Return the maximal subgraph in which every node has at least ``min_degree`` edges, pruning until convergence."""
    edge_count = graph.count()
    hot_nodes = HotKeys.of(graph, "node")
    stager = IterativeStager(graph.sparkSession, "core")
    while edge_count:
        core_nodes = (
            node_weights(graph).filter(F.col("degree") >= min_degree).select("node")
        )
        core_edges = salted_join(graph, core_nodes, "node", hot_nodes, "semi")
        core_edges = salted_join(
            core_edges, core_nodes.toDF("neighbour"), "neighbour", hot_nodes, "semi"
        )
        graph, (core_edge_count,) = stager.stage(core_edges, F.count("*"))
        if core_edge_count == edge_count:
            break
        edge_count = core_edge_count
    return graph


def merge_nodes(
    graph: DataFrame, communities: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Contract each ``community`` into a single node. Edges within a community become a self-loop."""
    labels = communities.select("node", "community")
    return (
        salted_join(
            salted_join(graph, labels, "node", hot_nodes),
            labels.toDF("neighbour", "other"),
            "neighbour",
            hot_nodes,
        )
        .groupBy(F.col("community").alias("node"), F.col("other").alias("neighbour"))
        .agg(F.sum("weight").alias("weight"))
    )


def with_best_community(
    graph: DataFrame, assignments: DataFrame, total_weight: int, hot_nodes: HotKeys
) -> DataFrame:
    """Add the ``best`` community by modularity gain to ``assignments`` (``node``, ``node_weight``, ``community``).

    ``best_gain`` and ``own_gain`` are the node's modularity gains in its best and current communities.
    """
    volumes = assignments.groupBy(F.col("community").alias("choice")).agg(
        F.sum("node_weight").alias("volume")
    )
    neighbour_communities = assignments.selectExpr(
        "node AS neighbour", "community AS choice"
    )
    candidate_weights = (
        salted_join(
            graph.filter("node != neighbour"),
            neighbour_communities,
            "neighbour",
            hot_nodes,
        )
        .select("node", "choice", "weight")
        .union(assignments.selectExpr("node", "community", "0L"))
        .groupBy("node", "choice")
        .agg(F.sum("weight").alias("tie"))
    )
    expected_weight = f"node_weight / {total_weight}D * (volume - if(choice = community, node_weight, 0))"
    return (
        salted_join(
            candidate_weights, volumes, "choice", HotKeys.of(assignments, "community")
        )
        .join(assignments, "node")
        .withColumn("gain", F.expr(f"2 * (tie - {expected_weight}) / {total_weight}D"))
        .groupBy("node", "node_weight", "community")
        .agg(
            F.expr("max_by(choice, struct(gain, choice = community, choice)) AS best"),
            F.expr("max(gain) AS best_gain"),
            F.expr("max(gain) FILTER (WHERE choice = community) AS own_gain"),
        )
    )


def detect_louvain_communities(
    graph: DataFrame, total_weight: int, tolerance: float
) -> DataFrame:
    """Assign each node a ``community`` by greedily maximizing modularity gain (Blondel et al. 2008).

    Stops when the total gain of all proposed moves is at most ``tolerance``. Updates are synchronous, so
    neighbours could swap communities indefinitely. To prevent this, only a hash-sampled fraction of the
    nodes may move in each iteration, and that fraction is reduced after an iteration that lowers modularity.
    """
    assignments = node_weights(graph).selectExpr(
        "node", "node_weight", "node AS community"
    )
    hot_nodes = HotKeys.of(graph, "node")
    stager = IterativeStager(graph.sparkSession, "communities")
    move_fraction = NODE_MOVE_FRACTION
    previous_gain = 0.0
    for iteration in count():
        can_move = (
            f"pmod(xxhash64(node, {iteration}), 1000000) < {move_fraction * 1_000_000}"
        )
        reassigned = with_best_community(
            graph, assignments, total_weight, hot_nodes
        ).withColumn("community", F.expr(f"if({can_move}, best, community)"))
        staged, (current_gain, best_gain) = stager.stage(
            reassigned, F.sum("own_gain"), F.sum("best_gain")
        )
        if current_gain is None or best_gain - current_gain <= tolerance:
            return assignments.select("node", "community")
        assignments = staged.select(assignments.columns)
        move_fraction = (
            move_fraction / 2
            if current_gain < previous_gain
            else min(2 * move_fraction, NODE_MOVE_FRACTION)
        )
        previous_gain = current_gain
