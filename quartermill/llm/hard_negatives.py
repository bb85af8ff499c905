"""Exact hard-negative mining over quantised embeddings, for contrastive training.

Anchors are hash-partitioned into blocks and all rows into stripes; each (block, stripe) pair forms a *cell*. A task
keeps a cell's anchors in memory, scores its candidates tile by tile, and tracks the top k in bounded heaps. The global
top k is a subset of the per-stripe results, so these are then merged. The search runs twice: once for the positives,
and once for the negatives within the score window derived from each positive.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill import storage
from quartermill.llm.arrays import (
    offsets_to_row_indices,
    ragged_range,
    run_starts,
    flatten_list_array,
)
from quartermill.llm.runtime import Batches, Columns, map_batches, stage
from quartermill.llm.strassen import packed_product
from quartermill.operators.ranking import get_top_n_rows

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters and partition sizes. The partition sizes never affect the result.

    Each component ``x`` is quantised to ``floor(scale * x)``. A negative must score between ``low_percent`` and
    ``high_percent`` of its positive's score. A cell has about ``block_rows`` anchors and at most about ``stripe_rows``
    candidates.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_rows: int = 16_384
    stripe_rows: int = 131_072
    tile_rows: int = 512


class _Tile(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, scale: int) -> _Tile:
        values, offsets = flatten_list_array(batch["embedding"])
        lengths = np.diff(offsets)
        vectors = np.zeros((len(batch), lengths.max()))
        vectors[np.arange(lengths.max()) < lengths[:, None]] = np.floor(
            values.astype(np.float64) * scale
        )
        norms = np.linalg.norm(vectors, axis=1)
        return cls(
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(),
            vectors.astype(np.int64),
            norms,
        )


def _scores(
    anchors: _Tile, candidates: _Tile, same_label: bool
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the pairwise inner products of two tiles (``None`` if no pair is valid) and the mask of valid pairs."""
    mask = ((anchors.labels[:, None] == candidates.labels) == same_label) & (
        anchors.ids[:, None] != candidates.ids
    )
    dim = min(anchors.vectors.shape[1], candidates.vectors.shape[1])
    left = anchors.vectors[:, :dim]
    right = candidates.vectors[:, :dim]
    # Scores are bounded by the product of the norms (Cauchy-Schwarz); the extra 0.1% covers rounding error.
    bound = math.ceil(1.001 * anchors.norms.max() * candidates.norms.max())
    if bound > _HIGHEST / 2:
        for i, j in zip(
            *np.nonzero(
                mask & (np.outer(anchors.norms, candidates.norms) > _HIGHEST / 2)
            )
        ):
            mask[i, j] = (
                _LOWEST <= math.sumprod(left[i].tolist(), right[j].tolist()) <= _HIGHEST
            )
    return packed_product(left, right.T, bound) if mask.any() else None, mask


class _WindowHeaps:
    """Bounded min-heaps that track the top-k candidates for each score window of each anchor in a tile."""

    def __init__(self, anchors: pa.RecordBatch, size: int, scale: int):
        self.anchors = _Tile.of(anchors, scale)
        self._size = size
        (lows, offsets), (self._highs, _) = flatten_list_array(
            anchors["lows"]
        ), flatten_list_array(anchors["highs"])
        # Once a heap is full, its lower bound tightens: a candidate needs a higher score, or a tie with a lower id.
        self._lows = lows.copy()
        self._last_ids = np.full(len(lows), _HIGHEST)
        self._firsts = offsets[:-1]
        self._window_counts = np.diff(offsets)
        self._owners, self._numbers = offsets_to_row_indices(offsets), ragged_range(
            1, self._window_counts
        )
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in lows]

    def _contenders(
        self, ids: np.ndarray, scores: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that could enter a heap, as a 3 x N array of window index, score and id.

        Pairs are pre-filtered on each anchor's overall score range, which eliminates most of them.
        """
        lowest = np.minimum.reduceat(self._lows, self._firsts)
        highest = np.maximum.reduceat(self._highs, self._firsts)
        in_range = np.flatnonzero(
            mask & (scores >= lowest[:, None]) & (scores <= highest[:, None])
        )
        anchor_indices = in_range // len(ids)
        windows = ragged_range(
            self._firsts[anchor_indices], self._window_counts[anchor_indices]
        )
        pair_indices = np.repeat(in_range, self._window_counts[anchor_indices])
        scores = scores.flat[pair_indices]
        ids = ids[pair_indices % len(ids)]
        lows = self._lows[windows]
        meets_threshold = (scores > lows) | (scores == lows) & (
            ids <= self._last_ids[windows]
        )
        return np.stack([windows, scores, ids])[
            :, meets_threshold & (scores <= self._highs[windows])
        ]

    def offer(self, ids: np.ndarray, scores: np.ndarray, mask: np.ndarray) -> None:
        windows, scores, ids = candidates = self._contenders(ids, scores, mask)
        ranked = candidates[:, np.lexsort((ids, ~scores, windows))]
        ranks = np.arange(len(windows)) - np.searchsorted(ranked[0], ranked[0])
        for window, score, vec_id in ranked[:, ranks < self._size].T.tolist():
            heap = self._heaps[window]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._size:
                self._lows[window], self._last_ids[window] = heap[0][0], -heap[0][1]

    def entries(self) -> Columns:
        sizes = [len(heap) for heap in self._heaps]
        entries = [entry for heap in self._heaps for entry in heap]
        window_keys = np.repeat(self.anchors.ids[self._owners], sizes), np.repeat(
            self._numbers, sizes
        )
        return (
            *window_keys,
            [-negated_id for _, negated_id in entries],
            [score for score, _ in entries],
        )


def _iter_tiles(
    batches: Batches, tile_rows: int
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches into ``(cell, is_anchor, rows)`` tiles, each with one cell's anchors or candidates only."""
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_anchor = batch["lows"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise([*run_starts(2 * cells + is_anchor), len(batch)]):
            for offset in range(start, stop, tile_rows):
                yield cells[offset], is_anchor[offset], batch[
                    offset : min(offset + tile_rows, stop)
                ]


def _search_cells(
    batches: Batches, size: int, same_label: bool, mining: MiningConfig
) -> Iterable[Columns]:
    for _, tiles in groupby(
        _iter_tiles(batches, mining.tile_rows), key=lambda tile: tile[0]
    ):
        block_heaps: list[_WindowHeaps] = []
        for _, is_anchor, batch in tiles:
            if is_anchor:
                block_heaps.append(_WindowHeaps(batch, size, mining.scale))
                continue
            candidates = _Tile.of(batch, mining.scale)
            for heaps in block_heaps:
                scores, mask = _scores(heaps.anchors, candidates, same_label)
                if scores is not None:
                    heaps.offer(candidates.ids, scores, mask)
        yield from (heaps.entries() for heaps in block_heaps)


@dataclass(frozen=True)
class _SearchGrid:
    rows: DataFrame
    blocks: int
    stripes: int
    mining: MiningConfig

    def best(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the top ``size`` rows, ranked, for each ``window`` defined by the anchors' ``lows`` and ``highs``."""

        def assign_cells(df: DataFrame, block_expr: str, stripe_expr: str) -> DataFrame:
            assigned = df.selectExpr(
                "*", f"{block_expr} AS block", f"{stripe_expr} AS stripe"
            )
            return assigned.withColumn(
                "cell", F.expr(f"block * {self.stripes} + stripe")
            ).drop("block", "stripe")

        hash_expr = "pmod(xxhash64(vec_id), {})".format
        replicate_expr = "explode(sequence(0L, {} - 1))".format
        cells = assign_cells(
            anchors, hash_expr(self.blocks), replicate_expr(self.stripes)
        ).unionByName(
            assign_cells(
                self.rows, replicate_expr(self.blocks), hash_expr(self.stripes)
            ),
            allowMissingColumns=True,
        )
        num_tasks = min(
            self.blocks * self.stripes,
            64 * cells.sparkSession.sparkContext.defaultParallelism,
        )
        # Sort by label so that most tile pairs in the positive search share no label and skip the multiplication.
        sorted_cells = cells.repartitionById(
            num_tasks, F.pmod("cell", num_tasks).cast("int")
        ).sortWithinPartitions("cell", F.isnull("lows"), "label")
        search = partial(
            _search_cells, size=size, same_label=same_label, mining=self.mining
        )
        cell_results = map_batches(
            sorted_cells, search, "anchor_id long, window int, vec_id long, score long"
        )
        return get_top_n_rows(
            cell_results,
            ["anchor_id", "window"],
            [F.desc("score"), "vec_id"],
            size,
            "rank",
        )


def _select_valid_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    fits_in_long = F.forall(
        "embedding",
        lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float(2**63)),
    )
    row = F.struct("label", "embedding", is_anchor.alias("is_anchor"))
    return (
        embeddings.filter(F.isnotnull("vec_id") & F.isnotnull("label") & fits_in_long)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select(
            "vec_id",
            F.xxhash64("row.label").alias("label"),
            "row.embedding",
            "row.is_anchor",
        )
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from ``vec_id``, ``label`` and ``embedding`` for the anchors selected by ``is_anchor``.

    Candidates are ranked by their integer inner product with the anchor, with ties broken by lowest id. Positives are
    the top rows with the anchor's label, excluding the anchor itself. Each positive's negatives are the top rows with a
    different label within its score window, which is empty if its score is below zero. The output columns are
    ``anchor_id``, ``positive_id``, the negative's ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Other input columns are ignored, and empty input returns no rows.

    A row is dropped if its id, label or vector is null, or if any component is null, non-finite or overflows a long
    after scaling. Pairs whose score overflows a long are skipped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the one with the lowest label and vector.
    """
    valid_df = _select_valid_embeddings(embeddings, is_anchor, mining.scale)
    staged_df, anchor_count = storage.stage_with_count(
        valid_df, "labelled-vectors", where=F.col("is_anchor")
    )
    rows = staged_df.drop("is_anchor")
    anchors = staged_df.filter("is_anchor").drop("is_anchor")
    blocks = max(1, math.ceil(anchor_count / mining.block_rows))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    grid = _SearchGrid(
        rows,
        blocks,
        math.ceil(max(rows.count() / mining.stripe_rows, cores / blocks)),
        mining,
    )

    unbounded_anchors = anchors.withColumns(
        {"lows": F.lit([_LOWEST]), "highs": F.lit([_HIGHEST])}
    )
    top_k = grid.best(unbounded_anchors, mining.positives, same_label=True)
    positives = stage(
        top_k.selectExpr(
            "anchor_id",
            "rank AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        ),
        "positives",
    )
    one_percent = F.col("positive_score").cast("decimal(22,0)") / 100
    low = F.ceil(one_percent * mining.low_percent)
    high = F.floor(one_percent * mining.high_percent)
    score_window = F.struct(
        "window", low.cast("long").alias("low"), high.cast("long").alias("high")
    )
    windows_df = (
        positives.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(score_window)).alias("windows"))
        .selectExpr("vec_id", "windows.low AS lows", "windows.high AS highs")
    )
    negatives = grid.best(
        anchors.join(windows_df, "vec_id"), mining.negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
