"""Connected components and breadth-first search over members linked by shared keys.

The input is a table of ``member`` and ``key``. Members of a key are never expanded into all pairs, so
a key with a million members costs a million rows. Every iteration is staged in shared storage, and
there is no iteration limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.joins import anti_join_aggregate
from quartermill.operators.merging import union_all
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.session import register_pickle_by_value
from quartermill.storage import stage, stage_with_count

# Approximate number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 500_000


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the lowest 0-based node index in its component, given the edges ``a``-``b``."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _find_chunk_leaders(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the node with the lowest priority value in its component."""
    for edges in _iter_chunks(batches, chunk_size):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
        priority_order = np.argsort(priority)
        a, b = np.split(np.argsort(priority_order)[codes], 2)
        nodes = endpoints.dictionary.take(priority_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(min_component_labels(a, b, len(nodes))),
            }
        )


def _assign_leaders(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Assign each node a leader it is connected to. Reseeding the priorities makes long paths contract as fast as stars."""
    register_pickle_by_value()
    return (
        edges.coalesce(math.ceil(edge_count / EDGES_PER_CHUNK))
        .selectExpr(
            "a",
            "b",
            f"xxhash64(a, {seed}) AS a_priority",
            f"xxhash64(b, {seed}) AS b_priority",
        )
        .mapInArrow(
            partial(_find_chunk_leaders, chunk_size=EDGES_PER_CHUNK),
            edges.toDF("node", "leader").schema,
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader"))
    )


def _replace_with_leaders(
    table: DataFrame, columns: Sequence[str], leaders: DataFrame
) -> DataFrame:
    """Replace the nodes in ``columns`` of a materialized table with their leaders, keeping nodes that have none."""
    relabeled = table
    for column in columns:
        relabeled = salted_join(
            relabeled,
            leaders.toDF(column, "_leader"),
            column,
            HotKeys.of(table, column),
            "left",
        )
        relabeled = relabeled.withColumn(column, F.coalesce("_leader", column)).select(
            table.columns
        )
    return relabeled


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to a ``leader`` that uniquely identifies its connected component."""
    edges, edge_count = stage_with_count(edges.filter("a != b").distinct(), "edges")
    if not edge_count:
        return edges.toDF("node", "leader")
    contractions = []
    while edge_count:
        contractions.append(
            stage(_assign_leaders(edges, edge_count, seed=len(contractions)), "leaders")
        )
        contracted = _replace_with_leaders(
            edges, ["a", "b"], contractions[-1]
        ).selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges, edge_count = stage_with_count(
            contracted.filter("a != b").distinct(), "edges"
        )
    return reduce(
        lambda acc, leaders: _replace_with_leaders(leaders, ["leader"], acc),
        reversed(contractions),
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each string ``member`` with its component's ``group_id`` (minimum member), ``group_size`` and ``key_count``.

    The graph is contracted onto leaders until no edges remain. Each contraction removes a constant
    fraction of the nodes in expectation (Bögeholz et al. 2020), so the iteration count is logarithmic
    in the size of the graph, regardless of its diameter.
    """
    hubs = memberships.groupBy("key").agg(F.min("member").alias("hub"))
    star_edges = salted_join(memberships, hubs, "key", HotKeys.of(memberships, "key"))
    leaders = find_component_leaders(star_edges.selectExpr("hub AS a", "member AS b"))
    labeled = stage(
        memberships.selectExpr("member", "0 AS keys")
        .union(hubs.selectExpr("hub", "1"))
        .groupBy("member")
        .agg(F.sum("keys").alias("keys"))
        .join(leaders.toDF("member", "leader"), "member", "left")
        .selectExpr("member", "keys", "coalesce(leader, member) AS leader"),
        "groups",
    )
    components = labeled.groupBy("leader").agg(
        F.min("member").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("keys").alias("key_count"),
    )
    return salted_join(
        labeled, components, "leader", HotKeys.of(labeled, "leader")
    ).drop("leader", "keys")


def breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member`` reachable from ``sources``, with its shortest distance (``hops``) and minimum predecessor (``via``).

    One level is staged per hop. A level's neighbours can only be in the previous, current or next
    level, so only the last two levels are checked for visited members.
    """
    hot_members = HotKeys.of(memberships, "member")
    hot_keys = HotKeys.of(memberships, "key")
    levels = [
        stage(sources.selectExpr("member", "0 AS hops", "string(NULL) AS via"), "level")
    ]
    while True:
        frontier = salted_join(memberships, levels[-1], "member", hot_members, "semi")
        frontier_keys = frontier.groupBy("key").agg(F.min("member").alias("via"))
        candidates = (
            salted_join(memberships, frontier_keys, "key", hot_keys)
            .groupBy("member")
            .agg(F.lit(len(levels)).alias("hops"), F.min("via").alias("via"))
        )
        next_level, member_count = stage_with_count(
            anti_join_aggregate(candidates, union_all(levels[-2:]), ["member"]), "level"
        )
        if not member_count:
            return union_all(levels)
        levels.append(next_level)
