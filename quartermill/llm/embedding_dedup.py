"""Near-duplicate embedding detection: candidates from a random-projection forest, verified by exact cosine similarity.

Identical vectors are indexed once, weighted by their count. Each link is counted in the first leaf that contains
both of its endpoints, so pairs are never shuffled; only counts and spanning edges are. The trees are searched
sequentially, so peak disk usage does not grow with the number of trees.

A dense cluster of near-duplicates would need a quadratic number of comparisons. Such clusters are detected in the
sample. By the triangle inequality, all vectors in a small enough *ball* around a cluster's centre are linked, so
comparisons between them are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    group_indices_by_label,
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_list_array,
)
from quartermill.llm.buckets import tiled, with_component_aggregates
from quartermill.llm.projection_forest import Forest
from quartermill.llm.runtime import (
    Batches,
    Columns,
    sample_by_hash,
    map_batches,
    stage,
    stage_and_count,
    rebatch_by_group,
)
from quartermill.operators.connectivity import min_component_labels
from quartermill.operators.merging import union_all
from quartermill.operators.skew import HotKeys, salted_join

_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
_IS_COMPARABLE = f"coalesce({_IS_FINITE} AND exists(embedding, x -> x != 0), false)"
_ROUNDING = 1e-9
_CENTRE_CANDIDATES = 1_000
_LEAST_SAMPLED_MEMBERS = 10


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for the random-projection forest.

    The forest is fitted on at most ``sample_size`` distinct vectors, then indexes every vector. Tree depth targets
    ``leaf_size`` vectors per leaf before spilling, and each split routes a ``spill`` fraction to both children.
    ``recall`` is the target recall for pairs exactly at the threshold. A leaf with more than ``block_rows`` vectors
    is split into tiles but still compared exhaustively.
    """

    sample_size: int = 10_000
    leaf_size: int = 256
    spill: float = 0.08
    recall: float = 0.998
    block_rows: int = 1_000
    seed: int = 0


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_unit_vectors(vectors: DataFrame, count: int, size: int) -> np.ndarray:
    """Sample vectors and return those with the most common dimension, normalized to unit length."""
    sample = (
        sample_by_hash(vectors, "node", count, size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dim_groups = [
        indices
        for _, indices in group_indices_by_label(sample.value_lengths().to_numpy())
    ]
    return (
        _to_unit_vectors(sample.take(max(dim_groups, key=len)))
        if dim_groups
        else np.ones((1, 1))
    )


def _half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle. Any two vectors within that angle of a centre are linked."""
    return math.sqrt((1 + threshold) / 2) + _ROUNDING


def _find_dense_centres(
    sample: np.ndarray, threshold: float, min_members: float
) -> np.ndarray:
    """Return the centres of the clusters with at least ``min_members`` vectors in the sample."""
    centres, unassigned = [], sample
    for candidate in sample[:_CENTRE_CANDIDATES]:
        is_neighbour = unassigned @ candidate >= threshold
        if is_neighbour.sum() >= min_members:
            centres.append(unassigned[is_neighbour].sum(axis=0))
            unassigned = unassigned[~is_neighbour]
    sums = np.reshape(centres, (-1, sample.shape[1]))
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _assign_leaders(
    batches: Batches, centres: np.ndarray, threshold: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows grouped by embedding dimension, together with their unit vectors.

    The added ``leader`` column is the index of the ball containing the row, or the row's own node if there is none.
    """
    for batch in batches:
        for dim, indices in group_indices_by_label(
            batch["embedding"].value_lengths().to_numpy()
        ):
            rows = batch.take(indices)
            unit_vectors = _to_unit_vectors(rows["embedding"])
            leaders = rows["node"].to_numpy()
            for ball_index, centre in enumerate(
                centres if dim == centres.shape[1] else ()
            ):
                leaders = np.where(
                    unit_vectors @ centre > _half_angle_cosine(threshold),
                    ball_index,
                    leaders,
                )
            yield rows.append_column("leader", pa.array(leaders)), unit_vectors


def _drop_already_compared_pairs(
    a: np.ndarray, b: np.ndarray, tile: pa.RecordBatch, forest: Forest
) -> tuple[np.ndarray, ...]:
    """Drop the pairs that share a leaf earlier than this tile's. Only vectors that appear in a pair are re-routed."""
    linked_rows = np.union1d(a, b)
    leaves, offsets = forest.leaves(
        _to_unit_vectors(tile["embedding"].take(linked_rows))
    )
    is_earlier = leaves < tile["leaf"][0].as_py()
    row_indices = linked_rows[offsets_to_row_indices(offsets)[is_earlier]]
    leaves = leaves[is_earlier]
    if not len(leaves):
        return a, b
    stride = leaves.max() + 1
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(tile)))
    row_leaf_keys = row_indices * stride + leaves
    for rank in range(np.diff(offsets).max()):
        positions = offsets[a] + rank
        probe_keys = b * stride + leaves.take(positions, mode="clip")
        is_new = (positions >= offsets[a + 1]) | (
            row_leaf_keys.take(np.searchsorted(row_leaf_keys, probe_keys), mode="clip")
            != probe_keys
        )
        a, b = a[is_new], b[is_new]
    return a, b


def _compare_tile_vectors(
    batches: Batches, threshold: float, forest: Forest
) -> Iterator[Columns]:
    """For each vector with new links in a tile, yield its node, local component leader and weighted link count."""
    for tile in rebatch_by_group(batches, "tile", 1):
        matrix = _to_scaled_matrix(tile["embedding"])
        sides = tile["side"].to_numpy()
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        norms = np.linalg.norm(matrix, axis=1)
        adjacency = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        leaders = tile["leader"].to_numpy()
        adjacency &= leaders[left, None] != leaders[right]
        a, b = np.nonzero(adjacency if sides.any() else np.triu(adjacency, 1))
        if not len(a):
            continue
        a, b = _drop_already_compared_pairs(left[a], right[b], tile, forest)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        yield nodes[degrees > 0], nodes[min_component_labels(a, b, len(tile))][
            degrees > 0
        ], degrees[degrees > 0]


def _build_cosine_edges(
    vectors: DataFrame, count: int, threshold: float, indexing: IndexConfig
) -> DataFrame:
    """Return spanning edges ``a``-``b`` between linked distinct vectors, each with a partial ``links`` count for ``a``."""
    sample = _sample_unit_vectors(vectors, count, indexing.sample_size)
    depth = math.ceil(math.log2(max(count / indexing.leaf_size, 1)))
    forest = Forest.grow(
        sample, depth, threshold, indexing.recall, indexing.spill, indexing.seed
    )
    samples_per_block = len(sample) * indexing.block_rows / max(count, 1)
    centres = _find_dense_centres(
        sample, threshold, max(samples_per_block, _LEAST_SAMPLED_MEMBERS)
    )
    assign_leaders = partial(_assign_leaders, centres=centres, threshold=threshold)
    schema = f"{vectors.schema.toDDL()}, leader long, leaf long"

    def find_tree_edges(tree_index: int) -> DataFrame:
        partial_forest = Forest(forest.trees[: tree_index + 1], depth)

        def route_to_leaves(batches: Batches) -> Iterator[Columns]:
            for rows, unit_vectors in assign_leaders(batches):
                row_indices, leaves = partial_forest.trees[tree_index].route(
                    unit_vectors
                )
                yield *rows.take(row_indices).columns, leaves + (tree_index << depth)

        members = map_batches(vectors, route_to_leaves, schema).withColumn(
            "bucket", F.xxhash64(F.size("embedding"), "leaf")
        )
        compare = partial(
            _compare_tile_vectors, threshold=threshold, forest=partial_forest
        )
        return stage(
            map_batches(
                tiled(members, indexing.block_rows),
                compare,
                "a long, b long, links long",
            ),
            "links",
        )

    def assign_to_balls(batches: Batches) -> Iterator[Columns]:
        return (
            rows.select(["node", "leader", "copies"]).columns
            for rows, _ in assign_leaders(batches)
        )

    edge_dfs = [find_tree_edges(tree_index) for tree_index in range(len(forest.trees))]
    if len(centres):
        members = map_batches(
            vectors, assign_to_balls, "a long, b long, copies long"
        ).filter("a != b")
        members = stage(members, "ball-members")
        # Safe to broadcast: there are at most _CENTRE_CANDIDATES balls.
        ball_sizes = F.broadcast(
            members.groupBy("b").agg(F.sum("copies").alias("size"))
        )
        edge_dfs.append(
            members.join(ball_sizes, "b").selectExpr("a", "b", "size - copies AS links")
        )
    return union_all(edge_dfs)


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, indexing: IndexConfig = IndexConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it links to), ``component_id`` (the lowest id
    in its component), and ``kept`` (whether the row has that id).

    Two rows are linked if their ``embedding`` cosine similarity is at least ``threshold`` in double precision. Null,
    empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows link to each other. A row with a null id is included, but is kept only
    if its component has no non-null id. Other columns are ignored, and empty input produces no rows.
    """
    is_comparable = F.expr(_IS_COMPARABLE)
    with_nodes = embeddings.select(
        "vec_id",
        "embedding",
        is_comparable.alias("comparable"),
        F.when(is_comparable, F.xxhash64("embedding"))
        .otherwise(F.xxhash64(F.lit("alone"), "vec_id"))
        .alias("node"),
    )
    grouped = with_nodes.filter("comparable").groupBy("node")
    vectors, count = stage_and_count(
        grouped.agg(
            F.count("*").alias("copies"), F.first("embedding").alias("embedding")
        ),
        "vectors",
    )
    edges = _build_cosine_edges(vectors, count, threshold, indexing)
    partial_counts = edges.selectExpr("a AS node", "links").union(
        vectors.selectExpr("node", "copies - 1")
    )
    rows = stage(with_nodes.select("vec_id", "node"), "rows")
    link_counts = partial_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    with_counts = stage(
        salted_join(rows, link_counts, "node", HotKeys.of(rows, "node"), "left"),
        "counted-rows",
    )
    return with_component_aggregates(
        with_counts, edges.select("a", "b"), F.min("vec_id").alias("component_id")
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )
