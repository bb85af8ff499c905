"""Pairwise comparison within hash buckets, and connected components of the resulting matches.

``members`` has long ``bucket`` and ``node`` columns plus any columns the comparison needs. Bucket size is not capped:
an oversized bucket is split into blocks, and each pair of blocks is compared in its own *tile*. Pairs are only
materialized as a tile's boolean matrix. Each task outputs a spanning forest, which is deterministic across retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import run_starts
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    stage,
    stage_and_count,
    rebatch_by_group,
)
from quartermill.operators.connectivity import (
    find_component_leaders,
    min_component_labels,
)
from quartermill.operators.skew import HotKeys, salted_join

# Small tiles are batched into one comparison matrix of this many rows.
_BUNDLE_ROWS = 128
_BATCH_ROWS = 10_000


def _find_oversized_buckets(
    members: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the buckets that need multiple ``blocks``, and the number of such buckets."""
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return stage_and_count(block_counts.filter("blocks > 1"), "crowded-buckets")


def _block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _dealt(
    members: DataFrame, columns: Sequence[str], block: Column, other_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with each block in the array ``other_blocks``."""
    other_block = F.col("other_block")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    return (
        members.withColumn("other_block", F.explode(other_blocks))
        .select(
            *columns, tile, F.signum(block - other_block).cast("byte").alias("side")
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def _build_unresolved_tiles(
    members: DataFrame, columns: Sequence[str], block_rows: int
) -> DataFrame:
    """Build tiles for all pairs in each bucket, except pairs within its largest group that shares a ``leader``."""
    layouts = (
        members.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("leader", F.struct("count", "leader")).alias("core"),
            F.ceil(F.max("count") / block_rows).alias("core_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / block_rows).alias(
                "outer_blocks"
            ),
        )
    )
    with_layout = salted_join(
        members,
        layouts.filter("outer_blocks > 0"),
        "bucket",
        HotKeys.of(members, "bucket"),
    )
    in_core = F.col("leader") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    block = F.when(in_core, outer_blocks + _block_id("core_blocks")).otherwise(
        _block_id(outer_blocks)
    )
    num_paired_blocks = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    return _dealt(
        with_layout, columns, block, F.sequence(F.lit(0), num_paired_blocks - 1)
    )


def tiled(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign members to tiles, and return them partitioned and sorted by ``tile``.

    Any two members of a bucket with different ``leader`` values share a tile.
    ``side`` is 0 in a tile that compares a block with itself, and 1 or -1 in a tile that compares two blocks.
    """
    oversized, oversized_count = _find_oversized_buckets(members, block_rows)
    tiles = _dealt(
        members.join(oversized, "bucket", "anti"),
        members.columns,
        F.lit(0),
        F.array(F.lit(0)),
    )
    if not oversized_count:
        return tiles
    oversized_members = stage(members.join(oversized, "bucket", "semi"), "crowd")
    return tiles.union(
        _build_unresolved_tiles(oversized_members, members.columns, block_rows)
    )


def _drop_singleton_tiles(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "tile", _BATCH_ROWS):
        sizes = np.diff(run_starts(batch["tile"].to_numpy()), append=len(batch))
        yield batch.filter(np.repeat(sizes > 1, sizes))


def build_similarity_edges(
    members: DataFrame,
    is_similar: Callable[[pa.RecordBatch], np.ndarray],
    block_rows: int,
) -> DataFrame:
    """Return staged edges ``a``-``b`` with the same connected components as all ``is_similar`` pairs within buckets.

    The first pass compares each block only with itself. Block assignment varies between buckets, so this is enough
    to connect a large cluster of near-duplicates, whose internal pairs the second pass can then skip.
    """

    def compute_spanning_edges(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(
            _drop_singleton_tiles(batches), "tile", _BUNDLE_ROWS
        ):
            tiles = batch["tile"].to_numpy()
            nodes = batch["node"].to_numpy()
            adjacency = np.triu(is_similar(batch) & (tiles[:, None] == tiles), 1)
            leaders = nodes[min_component_labels(*np.nonzero(adjacency), len(batch))]
            yield leaders[leaders != nodes], nodes[leaders != nodes]

    def find_edges(tiles: DataFrame) -> DataFrame:
        return stage(
            map_batches(tiles, compute_spanning_edges, "a long, b long").distinct(),
            "links",
        )

    oversized, oversized_count = _find_oversized_buckets(members, block_rows)
    block = _block_id(F.coalesce("blocks", F.lit(1)))
    edges = find_edges(
        _dealt(
            members.join(oversized, "bucket", "left"),
            members.columns,
            block,
            F.array(block),
        )
    )
    if not oversized_count:
        return edges
    with_leaders = members.join(oversized, "bucket", "semi").join(
        find_component_leaders(edges), "node", "left"
    )
    oversized_members = stage(
        with_leaders.withColumn("leader", F.coalesce("leader", "node")), "crowd"
    )
    return edges.union(
        find_edges(
            _build_unresolved_tiles(oversized_members, members.columns, block_rows)
        )
    )


def with_component_aggregates(
    df: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each connected component to the staged ``df``. Any number of rows may share a ``node``."""
    with_leaders = salted_join(
        df, find_component_leaders(edges), "node", HotKeys.of(df, "node"), "left"
    )
    labelled = stage(
        with_leaders.withColumn("leader", F.coalesce("leader", "node")), "components"
    )
    components = labelled.groupBy("leader").agg(*aggregates)
    return salted_join(
        labelled, components, "leader", HotKeys.of(labelled, "leader")
    ).drop("leader")
