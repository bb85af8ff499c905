"""A forest of random-projection spill trees for unit vectors, fitted to a sample."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quartermill.llm.arrays import group_indices_by_label, lengths_to_offsets

_NODE_SAMPLE_SIZE = 48
_NUM_PROBES = 4_000
# Offsets each split threshold from the sample vector that defines it, so rounding cannot change that vector's branch.
_SPLIT_EPSILON = 1e-9


@dataclass(frozen=True)
class SpillTree:
    """A tree that projects onto one random direction per level and splits each node at its median.

    Vectors near the median are routed to both children. Nodes too deep for the sample size reuse thresholds
    computed from the deepest ancestor with enough sample vectors.
    """

    directions: np.ndarray  # one row per level
    bounds: list[
        np.ndarray
    ]  # (low, high) per level and node: route right if projection > low, left if <= high

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
    ) -> SpillTree:
        tree = cls(rng.standard_normal((depth, sample.shape[1])), [])
        quantiles = np.array([1 - spill, 1 + spill]) / 2
        rows = np.arange(len(sample))
        nodes = np.zeros(len(sample), np.int64)
        num_nodes = 1
        for level, projections in enumerate(tree.directions @ sample.T):
            tree.bounds.append(np.zeros((num_nodes, 2)))
            for node, indices in group_indices_by_label(nodes):
                sorted_values = np.sort(projections[rows[indices]])
                tree.bounds[level][node] = (
                    sorted_values[(len(sorted_values) * quantiles).astype(int)]
                    + _SPLIT_EPSILON
                )
            if len(sample) >= 2 * num_nodes * _NODE_SAMPLE_SIZE:
                rows, nodes = tree._descend(level, projections, rows, nodes)
                num_nodes *= 2
        return tree

    def _descend(
        self, level: int, projections: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.bounds[level]
        low, high = bounds[nodes * len(bounds) >> level].T
        left = projections[rows] <= high
        right = projections[rows] > low
        return np.concatenate([rows[left], rows[right]]), np.concatenate(
            [2 * nodes[left], 2 * nodes[right] + 1]
        )

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) assignments. Directions are truncated or repeated to match the vectors' dimension."""
        directions = self.directions.take(
            np.arange(vectors.shape[1]), axis=1, mode="wrap"
        )
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for level, projections in enumerate(directions @ vectors.T):
            rows, nodes = self._descend(level, projections, rows, nodes)
        return rows, nodes


def _random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
    return rotated / np.linalg.norm(rotated, axis=1, keepdims=True)


@dataclass(frozen=True)
class Forest:
    """Spill trees of equal depth, with leaf ids that are unique across trees."""

    trees: list[SpillTree]
    depth: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        depth: int,
        cosine: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> Forest:
        """Add trees until a ``recall`` fraction of probe pairs at exactly ``cosine`` (the worst case) share a leaf."""
        rng = np.random.default_rng(seed)
        probes = sample[np.arange(_NUM_PROBES) % len(sample)]
        unmatched = probes, _random_vectors_at_cosine(probes, cosine, rng)
        trees = []
        while not trees or len(unmatched[0]) > (1 - recall) * _NUM_PROBES:
            trees.append(SpillTree.fit(sample, depth, spill, rng))
            row_leaf_keys = [
                rows << depth | leaves
                for rows, leaves in map(trees[-1].route, unmatched)
            ]
            matched_rows = np.intersect1d(*row_leaf_keys, assume_unique=True) >> depth
            unmatched = [
                np.delete(vectors, matched_rows, axis=0) for vectors in unmatched
            ]
        return cls(trees, depth)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's leaf ids in ascending order, and the per-vector offsets."""
        rows, leaves = np.hstack(
            [
                np.stack(tree.route(vectors)) + [[0], [tree_id << self.depth]]
                for tree_id, tree in enumerate(self.trees)
            ]
        )
        return leaves[np.lexsort([leaves, rows])], lengths_to_offsets(
            np.bincount(rows, minlength=len(vectors))
        )
