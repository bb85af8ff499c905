"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

The whole corpus is treated as a single bin-packing problem, solved on the histogram of piece lengths.
Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.arrays import binary_array, ragged_range
from quartermill.llm.bin_packing import PackingPattern, pack_histogram
from quartermill.llm.documents import text_or_empty, rebatch_by_text_bytes
from quartermill.llm.runtime import Batches, Columns, map_batches, stage
from quartermill.llm.tokens import broadcast_encoder
from quartermill.session import literal_table


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    Only documents longer than ``capacity`` are split, and only the first piece may be shorter than that.
    Null or empty text yields just ``end_id``. Each row is a separate document, regardless of its ``doc_id``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = ragged_range(0, piece_counts)
            starts = np.maximum(
                lengths[rows] - (piece_counts[rows] - piece_indices) * capacity, 0
            )
            bounds = np.append(offsets[rows] + starts, len(ids))
            yield batch["doc_id"].take(rows), piece_indices, starts, np.diff(
                bounds
            ), binary_array(ids, bounds)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", text_or_empty()), encode_and_split, schema)


_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, repeats long, first_offset long"


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple]:
    """Yield a placement row for each pattern entry, with the rank range of the pieces assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for num_bins, entries in patterns:
        offset = 0
        for length, repeats in entries:
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * repeats, sequence_id, repeats, offset
            next_rank[length] += num_bins * repeats
            offset += length * repeats
        sequence_id += num_bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row with a ``length`` from 1 to ``capacity``.

    Existing columns with those names are replaced. Rows with a null or out-of-range length get nulls.
    Pieces of equal length are interchangeable, so they are ranked within their input partitions to avoid
    skew on common lengths. The size of the collected and broadcast data is bounded by ``capacity`` alone.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    with_partition = unassigned.select(
        "length", F.spark_partition_id().alias("slice"), F.struct("*").alias("row")
    )
    staged = stage(with_partition, "pieces")
    counts = (
        staged.filter(F.col("length").between(1, capacity))
        .groupBy("length", "slice")
        .count()
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements = literal_table(
        pieces.sparkSession,
        list(_iter_placements(pack_histogram(histogram))),
        _PLACEMENT_SCHEMA,
    ).alias("place")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("arrival"))
        - 1
    )
    ranked = (
        staged.withColumn(
            "arrival", F.struct("_metadata.file_name", "_metadata.row_index")
        )
        .join(
            counts.select("length", "slice", rank_offset.alias("earlier")),
            ["length", "slice"],
            "left",
        )
        .select("row", (F.col("earlier") + local_rank).alias("rank"))
    )
    join_condition = F.expr(
        "row.length = place.length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(F.broadcast(placements), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * place.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
