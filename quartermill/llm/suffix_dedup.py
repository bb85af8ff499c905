"""Exact substring deduplication using a run-length index sharded by content.

A single index of the corpus would be too large, and sharding by document would require comparing every pair
of shards. Instead, each window of ``min_length`` bytes is partitioned by its *anchor* (minimizer), the lowest
hash of its shorter substrings. Identical windows share an anchor, so all matches are found within a shard.
Consecutive windows with the same anchor form a *segment*, and identical segments are deduplicated into one
weighted *variant*. A segment whose anchor occurs nowhere else cannot match, so it is never indexed.

Variants are keyed and indexed in order of the position key of their first segment, so a window's lowest position
in the index is its first occurrence in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    get_binary_buffers,
    ragged_range,
    run_starts,
    sliding_reduce,
    window_hashes,
)
from quartermill.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    text_or_empty,
    rebatch_by_text_bytes,
)
from quartermill.llm.run_length_index import RunLengthIndex
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    stage,
    stage_and_count,
    rebatch_by_group,
)
from quartermill.llm.spans import cut, merge_spans, remove_spans
from quartermill.operators.skew import HotKeys, salted_join, get_shuffle_partitions

_VARIANT = ["anchor", "digest"]
# Hashing uses eight bytes per input byte and makes many passes, so it is fastest when the data fits in the CPU cache.
_HASHED_BYTES = 48 << 10
# Below this many variants, indexing an anchor is faster than splitting it.
_LEAST_CROWD = 256
_UNIQUE, _REPEATED, _FIRST = range(3)


def _window_anchors(
    data: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the anchors that are selected at more than one position."""
    hashes_per_window = min_length - anchor_length + 1
    hashes = window_hashes(data, anchor_length)
    anchors = sliding_reduce(np.minimum, hashes, hashes_per_window)
    selected = np.sort(
        hashes[
            hashes
            == sliding_reduce(
                np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
            )
        ]
    )
    return anchors, selected[1:][selected[1:] == selected[:-1]]


def _iter_text_parts(
    batches: Batches, min_length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Yield (rows, bytes, offsets, chunk start) for each batch of short texts or overlapping chunk of a long text."""
    for batch in rebatch_by_text_bytes(batches, _HASHED_BYTES):
        data, offsets = get_binary_buffers(batch["text"])
        for chunk_start in range(0, len(data) - min_length + 1, _HASHED_BYTES):
            chunk = data[chunk_start : chunk_start + _HASHED_BYTES + min_length - 1]
            yield batch.drop_columns("text"), chunk, np.minimum(
                offsets, len(chunk)
            ), chunk_start


def _extract_segments(
    batches: Batches, min_length: int, anchor_length: int
) -> Iterator[Columns]:
    """Yield runs of up to ``min_length`` windows that share an anchor. Only ``recurring`` segments can repeat internally."""
    for rows, data, offsets, chunk_start in _iter_text_parts(batches, min_length):
        anchors, recurring = _window_anchors(data, min_length, anchor_length)
        run_offsets = np.union1d(run_starts(anchors), offsets[:-1])
        row_indices = np.searchsorted(offsets, run_offsets, "right") - 1
        run_ends = np.minimum(
            np.append(run_offsets[1:], len(anchors)),
            offsets[row_indices + 1] - min_length + 1,
        )
        segment_counts = np.maximum(-((run_offsets - run_ends) // min_length), 0)
        run_offsets, row_indices, run_ends = (
            np.repeat(values, segment_counts)
            for values in (run_offsets, row_indices, run_ends)
        )
        starts = run_offsets + ragged_range(0, segment_counts) * min_length
        ends = np.minimum(starts + min_length, run_ends) + min_length - 1
        digests = [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield (
            *rows.take(row_indices).columns,
            starts - offsets[row_indices] + chunk_start,
            ends - offsets[row_indices] + chunk_start,
            anchors[starts].view(np.int64),
            np.array(digests, np.uint64).view(np.int64),
            np.isin(anchors[starts], recurring),
        )


def _find_long_matches(
    batches: Batches, min_length: int, shard_variants: int, keep_first: bool
) -> Iterator[Columns]:
    """Index shards of complete anchor groups and yield each variant's repeated spans of at least ``min_length`` bytes."""
    for shard in rebatch_by_group(batches, "anchor", shard_variants):
        data, offsets = get_binary_buffers(shard["text"])
        index = RunLengthIndex.build(data, offsets, shard["copies"].to_numpy())
        labels = np.zeros(len(data), np.int8)
        if keep_first:
            repeated, first_occurrences = index.repeated_windows(min_length)
            labels[repeated], labels[first_occurrences] = _REPEATED, _FIRST
        else:
            labels[index.matching_statistics() >= min_length] = _REPEATED
        boundaries = run_starts(labels)
        matched_runs = np.flatnonzero(labels[boundaries] != _UNIQUE)
        starts = boundaries[matched_runs]
        ends = boundaries[matched_runs + 1] + min_length - 1
        variant_indices = np.searchsorted(offsets, starts, "right") - 1
        variant_keys = (
            shard.select([*_VARIANT, *KEY_COLUMNS]).take(variant_indices).columns
        )
        yield *variant_keys, starts - offsets[variant_indices], ends - offsets[
            variant_indices
        ], labels[starts] == _FIRST


def _position_key() -> list[Column]:
    """Return a key for the byte at ``start`` that sorts by document, then by position."""
    return [
        F.col(KEY_COLUMNS[0]),
        (F.col(KEY_COLUMNS[1]) + F.col("start")).alias(KEY_COLUMNS[1]),
    ]


def _shared_segments(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    extracted_df = map_batches(
        texts,
        partial(_extract_segments, min_length=min_length, anchor_length=anchor_length),
        f"{KEY_SCHEMA}, copies long, start int, end int, anchor long, digest long, recurring boolean",
    )
    segments_df = stage(extracted_df, "segments")
    anchors_df = segments_df.groupBy("anchor").agg(
        F.expr("sum(copies) > 1 OR any(recurring) AS shared")
    )
    shared_df = salted_join(
        segments_df,
        anchors_df.filter("shared"),
        "anchor",
        HotKeys.of(segments_df, "anchor"),
        "semi",
    )
    return stage(shared_df.drop("recurring"), "shared-segments")


def _deduplicate_segments(texts: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and the position key and ``text`` bytes of its first occurrence."""
    first_occurrences_df = (
        segments_df.groupBy(*_VARIANT)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*KEY_COLUMNS, "start", "end")).alias("place"),
        )
        .select(*_VARIANT, "copies", "place.*")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct(*_VARIANT, "copies", "start", "end")).alias(
                "wanted"
            )
        )
    )
    with_text = F.transform(
        "wanted", lambda variant: variant.withField("text", cut(F.col("text"), variant))
    )
    variants_df = (
        texts.drop("copies")
        .dropDuplicates(KEY_COLUMNS)
        .join(first_occurrences_df, KEY_COLUMNS)
        .select(*KEY_COLUMNS, F.inline(with_text))
    )
    return variants_df.select(*_VARIANT, *_position_key(), "copies", "text")


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    anchor_length: int,
    max_variants: int,
    keep_first: bool,
) -> DataFrame:
    """Find repeated spans in binary ``text`` rows, where each row is weighted by its ``copies`` count.

    With ``keep_first``, the first occurrences of windows are returned as separate spans flagged ``is_first``.
    """
    segments_df = _shared_segments(texts, min_length, anchor_length)
    variants_df, variant_count = stage_and_count(
        _deduplicate_segments(texts, segments_df), "variants"
    )
    skew_threshold = min(
        max_variants, max(_LEAST_CROWD, variant_count // get_shuffle_partitions(texts))
    )
    anchor_counts_df = variants_df.groupBy("anchor").count()
    hot_anchors_df, hot_anchor_count = stage_and_count(
        anchor_counts_df.filter(F.col("count") > skew_threshold), "crowded-anchors"
    )
    matches_df = map_batches(
        variants_df.join(hot_anchors_df, "anchor", "anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *KEY_COLUMNS),
        partial(
            _find_long_matches,
            min_length=min_length,
            shard_variants=max_variants // 4,
            keep_first=keep_first,
        ),
        f"anchor long, digest long, {KEY_SCHEMA}, start int, end int, is_first boolean",
    )
    if hot_anchor_count:
        # Longer anchors separate more variants. A window-length anchor has a single variant, so the recursion terminates.
        skewed_df = variants_df.join(hot_anchors_df, "anchor", "semi")
        next_anchor_length = min_length - (min_length - anchor_length) // 4
        spans_df = _find_repeated_spans(
            skewed_df.drop(*_VARIANT),
            min_length,
            next_anchor_length,
            max_variants,
            keep_first,
        )
        # Each split fragments a repeat into more spans. Merge them to limit join fan-out to every copy of the variant.
        runs_df = merge_spans(spans_df, *KEY_COLUMNS, "is_first").join(
            skewed_df.select(*_VARIANT, *KEY_COLUMNS), KEY_COLUMNS
        )
        matches_df = matches_df.unionByName(
            runs_df.select(*_VARIANT, *KEY_COLUMNS, F.inline("runs"), "is_first")
        )
    variant_key = F.xxhash64(*_VARIANT).alias("variant")
    keyed_df = segments_df.select(variant_key, *KEY_COLUMNS, "start")
    match_span = F.struct(
        "start",
        "end",
        F.when(F.col("is_first"), F.xxhash64(*KEY_COLUMNS)).alias("first"),
    ).alias("mark")
    joined_df = salted_join(
        keyed_df,
        matches_df.select(variant_key, match_span),
        "variant",
        HotKeys.of(keyed_df, "variant"),
    )
    bounds = [
        (F.col("start") + F.col("mark")[name]).alias(name) for name in ("start", "end")
    ]
    is_first = (
        F.xxhash64(*_position_key()).eqNullSafe(F.col("mark.first")).alias("is_first")
    )
    return stage(joined_df.select(*KEY_COLUMNS, *bounds, is_first), "repeats")


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    anchor_length: int = 64,
    max_variants: int = 3_000,
    keep_first: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed or, with ``keep_first``, all but the first by ``doc_id`` (nulls last) and position.
    They may overlap or be in the same document, but never span documents. The output schema is that of ``remove_spans``.
    Null and short texts are unchanged, long texts are fully scanned in bounded chunks, and empty input gives empty
    output. Rows with the same id and text count as duplicates of each other; with ``keep_first``, they tie for first
    occurrence. Hot anchors, with more variants than one task's share or ``max_variants``, are split using longer
    anchors, which bounds the size of each index without losing matches.
    """
    if not 1 < anchor_length <= min_length:
        raise ValueError("anchor_length must be from 2 to min_length")
    texts = docs.select(
        *document_key(),
        F.lit(1).cast("long").alias("copies"),
        text_or_empty().cast("binary"),
    )
    repeats_df = _find_repeated_spans(
        texts.filter(F.length("text") >= min_length),
        min_length,
        anchor_length,
        max_variants,
        keep_first,
    )
    return remove_spans(docs, repeats_df.filter("NOT is_first"))
