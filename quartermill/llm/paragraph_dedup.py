"""Remove duplicate and near-duplicate paragraphs using MinHash LSH.

A paragraph is a single line or a run of short lines, such as hard-wrapped text. Distinct paragraphs that collide in
an LSH band are verified by the exact Jaccard similarity of their word shingles, and only the first occurrence in each
connected component is kept. Whole texts with identical words also form a cluster, regardless of length. A short
duplicate line within unique text is treated as boilerplate or coincidence, so it is reported but not removed.

Paragraph matching misses passages that are embedded in a much longer paragraph or span several paragraphs. To catch
these, overlapping *excerpts* are selected at content-defined positions (winnowing) and clustered by exact match.
Matching excerpts are only seeds: each match is extended word by word in both directions to cover the shared run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ragged_range,
    run_starts,
    mix_hash64,
    sliding_reduce,
    window_hashes,
)
from quartermill.llm.buckets import build_similarity_edges, with_component_aggregates
from quartermill.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    text_or_empty,
    rebatch_by_text_bytes,
)
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    stage,
    rebatch_by_group,
)
from quartermill.llm.spans import cut, remove_runs
from quartermill.llm.words import Words
from quartermill.operators.merging import union_all
from quartermill.operators.skew import HotKeys, salted_join

# How a duplicate was detected: LSH for short lines and paragraphs, exact match for whole texts and excerpts.
MATCH_TYPES = ("line", "paragraph", "text", "passage")
# A witness is a run across blank lines. It may join unrelated paragraphs, so it can mark a later paragraph
# as a duplicate but is never marked as one itself.
_LINE, _PARAGRAPH, _TEXT, _PASSAGE, _WITNESS = range(5)

_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "end"]
_SHINGLES_PER_PRODUCT = 4_096
_CONTEXTS_PER_BATCH = 2_000
_REPEATS_PER_BATCH = 100_000
_UNIT_SCHEMA = f"{KEY_SCHEMA}, start int, end int, node long, route byte, bands array<long>, context long, before int, after int"
_EXTENSION_SCHEMA = (
    f"{KEY_SCHEMA}, seed int, cluster_id long, start int, end int, node long"
)
_SUMMARY_SCHEMA = (
    f"{KEY_SCHEMA}, runs array<struct<start: int, end: int>>, cluster_ids array<long>, "
    "n_repeated long, n_repeated_lines long, repeated_bytes array<long>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for duplicate detection.

    Every line with at least one shingle is compared, and consecutive lines under ``wrap_words`` are also compared as
    one paragraph. A line with no shingles is removed only as part of a duplicate run, passage or text. A pair exactly
    at the ``similarity`` threshold collides with probability ``recall``, which rises for more similar pairs. Any run
    of ``passage_words`` words shared by two texts contains a full excerpt from both. Adjacent duplicates totalling
    fewer than ``wrap_words`` words are removed only if they cover the whole text or ``cut_lone_lines`` is set.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32
    wrap_words: int = 20
    passage_words: int = 50
    cut_lone_lines: bool = False
    block_rows: int = 400

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, hashes per band) that meets the target recall within ``max_hashes``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.similarity**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of the given word ranges, and each range's offset into them."""
    counts = stops - starts - width + 1
    return window_hashes(hashes, width)[
        ragged_range(starts, counts)
    ], lengths_to_offsets(counts)


def _band_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH key per shingle set and band. Multiplying by an odd number permutes the shingle hashes."""
    multipliers = (
        mix_hash64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    ).reshape(num_bands, rows_per_band)
    keys = np.zeros((len(offsets) - 1, num_bands), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[:, band] = mix_hash64(
            keys[:, band] + np.minimum.reduceat(shingles * multiplier, offsets[:-1])
        )
    return keys


def _find_paragraphs(
    offsets: np.ndarray, doc_indices: np.ndarray, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's half-open line range and match type, given each line's word offset and document index.

    A run of short lines forms a paragraph up to the next blank line, and a witness across blank lines. A short line
    includes its trailing blank lines so that it is adjacent to the next line.
    """
    word_counts = np.diff(offsets)
    nonblank = np.flatnonzero(word_counts)
    is_short = word_counts[nonblank] < matching.wrap_words
    is_wrapped = is_short[:-1] & is_short[1:] & (np.diff(doc_indices[nonblank]) == 0)
    ranges = [(nonblank, nonblank + 1)]
    for joined in (is_wrapped & (np.diff(nonblank) == 1), is_wrapped):
        ranges.append(
            (
                np.append(nonblank[:1], nonblank[1:][~joined]),
                np.append(nonblank[:-1][~joined], nonblank[-1:]) + 1,
            )
        )
    ranges = np.unique(np.hstack(ranges), axis=1)
    ranges = ranges[
        :, offsets[ranges[1]] - offsets[ranges[0]] >= matching.shingle_words
    ]
    (starts, stops), ranks = ranges, np.searchsorted(nonblank, ranges)
    match_types = np.where(
        offsets[stops] - offsets[starts] < matching.wrap_words, _LINE, _PARAGRAPH
    )
    match_types[ranks[1] - ranks[0] < stops - starts] = _WITNESS
    next_lines = np.minimum(
        np.append(nonblank, len(word_counts))[ranks[1]],
        np.searchsorted(doc_indices, doc_indices[starts], "right"),
    )
    return (
        np.stack([starts, np.where(match_types == _LINE, next_lines, stops)]),
        match_types,
    )


def _excerpt_shape(passage_words: int) -> tuple[int, int]:
    """Return the excerpt width and the maximum margin an enclosing passage can add on either side, in words."""
    width = passage_words // 2 + 1
    return width, passage_words - width


def _select_excerpts(
    hashes: np.ndarray, offsets: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum-hash n-gram in each window of ``passage_words`` words, with n just over half the window."""
    width, margin = _excerpt_shape(passage_words)
    window_size = margin + 1
    passage_starts = ragged_range(
        offsets[:-1], np.maximum(np.diff(offsets) - passage_words + 1, 0)
    )
    if not len(passage_starts):
        return passage_starts, passage_starts
    ngram_hashes = window_hashes(hashes, width)
    min_hashes = np.zeros(len(ngram_hashes) + window_size - 1, np.uint64)
    min_hashes[passage_starts + window_size - 1] = sliding_reduce(
        np.minimum, ngram_hashes, window_size
    )[passage_starts]
    starts = np.flatnonzero(
        ngram_hashes == sliding_reduce(np.maximum, min_hashes, window_size)
    )
    return starts, starts + width


def _contexts(
    words: Words,
    hashes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    passage_words: int,
) -> Columns:
    """Return the hash of each context (an excerpt plus its margins) and the byte lengths of both margins."""
    width, margin = _excerpt_shape(passage_words)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = starts + width
    lows = np.maximum(starts - margin, offsets[doc_indices])
    highs = np.minimum(stops + margin, offsets[doc_indices + 1])
    ranges = zip(lows.tolist(), highs.tolist(), (starts - lows).tolist())
    context_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(hashes[low:high], left_margin)
            for low, high, left_margin in ranges
        ],
        np.uint64,
    )
    bytes_before = words.starts[starts] - words.starts[lows]
    bytes_after = words.ends[highs - 1] - words.ends[stops - 1]
    return context_hashes.view(np.int64), bytes_before, bytes_after


def _extract_match_units(batches: Batches, matching: MatchConfig) -> Iterator[Columns]:
    """Yield paragraphs with band keys, whole texts, and excerpts with contexts. ``node`` is a hash of the words."""
    num_bands, rows_per_band = matching.banding()
    for batch in rebatch_by_text_bytes(batches):
        data, offsets = get_binary_buffers(batch["text"])
        line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
        words = Words.of(binary_array(data, line_offsets).view(pa.string()))
        hashes = words.distinct_hashes()[words.codes]
        paragraphs, match_types = _find_paragraphs(
            words.offsets, np.searchsorted(offsets, line_offsets, "right"), matching
        )
        paragraph_word_ranges = words.offsets[paragraphs]
        keys = _band_keys(
            *_hash_shingles(hashes, *paragraph_word_ranges, matching.shingle_words),
            num_bands,
            rows_per_band,
        )
        doc_word_offsets = np.searchsorted(words.starts, offsets)
        nonblank_docs = np.flatnonzero(np.diff(doc_word_offsets)) + [[0], [1]]
        excerpt_starts, excerpt_stops = _select_excerpts(
            hashes, doc_word_offsets, matching.passage_words
        )
        contexts = _contexts(
            words, hashes, doc_word_offsets, excerpt_starts, matching.passage_words
        )

        starts, ends = np.hstack(
            [
                line_offsets[paragraphs],
                offsets[nonblank_docs],
                (words.starts[excerpt_starts], words.ends[excerpt_stops - 1]),
            ]
        )
        word_ranges = np.hstack(
            [
                paragraph_word_ranges,
                doc_word_offsets[nonblank_docs],
                (excerpt_starts, excerpt_stops),
            ]
        ).T.tolist()
        nodes = np.array(
            [
                xxhash.xxh3_64_intdigest(hashes[start:stop])
                for start, stop in word_ranges
            ],
            np.uint64,
        )
        # Namespace the hashes so that a text or excerpt equal to a whole paragraph is not counted as its duplicate.
        nodes ^= np.repeat(
            np.array([0, 2, 1], np.uint64),
            [paragraphs.shape[1], nonblank_docs.shape[1], len(excerpt_starts)],
        )
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        null_contexts = pa.nulls(len(starts) - len(excerpt_starts), pa.int64())
        yield (
            *batch.select(KEY_COLUMNS).take(doc_indices).columns,
            starts - offsets[doc_indices],
            ends - offsets[doc_indices],
            nodes.view(np.int64),
            np.append(
                match_types,
                np.repeat(
                    [_TEXT, _PASSAGE], [nonblank_docs.shape[1], len(excerpt_starts)]
                ),
            ).astype(np.int8),
            list_array(
                keys.ravel().view(np.int64),
                np.minimum(np.arange(len(starts) + 1) * num_bands, keys.size),
            ),
            *(
                pa.concat_arrays([null_contexts, pa.array(values)])
                for values in contexts
            ),
        )


def _extend_excerpts(
    contexts: pa.RecordBatch, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Extend excerpts word by word on each side, returning each step's row, start, end and hash of the added words."""
    width, margin = _excerpt_shape(passage_words)
    steps = np.stack([-1 - np.arange(margin), width + np.arange(margin)])
    words = Words.of(contexts["text"])
    offsets = get_binary_buffers(contexts["text"])[1][:-1]
    seed_starts = np.searchsorted(words.starts, offsets + contexts["before"].to_numpy())
    positions = seed_starts[:, None, None] + steps
    hashes = words.distinct_hashes()[words.codes.take(positions, mode="clip")]
    cumulative_hashes = np.cumsum(
        mix_hash64(hashes + steps.view(np.uint64)), axis=2
    ).view(np.int64)
    in_bounds = (words.offsets[:-1, None, None] <= positions) & (
        positions < words.offsets[1:, None, None]
    )
    rows = np.nonzero(in_bounds)[0]
    positions = positions[in_bounds]
    seed_starts = seed_starts[rows]
    shift = (contexts["start"].to_numpy() - offsets)[rows]
    starts = words.starts[np.minimum(positions, seed_starts)]
    ends = words.ends[np.maximum(positions, seed_starts + width - 1)]
    return rows, starts + shift, ends + shift, cumulative_hashes[in_bounds]


def _find_shared_extensions(batches: Batches, passage_words: int) -> Iterator[Columns]:
    """Yield the span that each context shares with earlier contexts in its ``tile``, with a null ``node``.

    For excerpts split across tiles, extensions first seen in a tile are emitted with a ``node`` for cross-tile matching.
    """
    for batch in rebatch_by_group(batches, "tile", _CONTEXTS_PER_BATCH):
        rows, starts, ends, hashes = _extend_excerpts(batch, passage_words)
        is_new = np.zeros(len(rows), bool)
        is_new[
            np.unique(hashes ^ batch["tile"].to_numpy()[rows], return_index=True)[1]
        ] = True
        matched = np.flatnonzero(~is_new)
        excerpts = batch.select([*KEY_COLUMNS, "seed", "node"])
        row_starts = run_starts(rows[matched])
        widest_spans = np.minimum.reduceat(
            starts[matched], row_starts
        ), np.maximum.reduceat(ends[matched], row_starts)
        yield *excerpts.take(
            rows[matched[row_starts]]
        ).columns, *widest_spans, pa.nulls(len(row_starts))
        candidates = np.flatnonzero(is_new & (batch["blocks"].to_numpy() > 1)[rows])
        nodes = hashes[candidates] ^ batch["node"].to_numpy()[rows[candidates]]
        yield *excerpts.take(rows[candidates]).columns, starts[candidates], ends[
            candidates
        ], nodes


def _find_similar_pairs(
    paragraphs: pa.RecordBatch, matching: MatchConfig
) -> np.ndarray:
    """Return a mask of the pairs that meet the Jaccard threshold. Incidence matrix products count shared shingles."""
    words = Words.of(paragraphs["text"])
    count = len(paragraphs)
    hashes = mix_hash64(words.codes.astype(np.uint64) + 1)
    shingles, offsets = _hash_shingles(
        hashes, words.offsets[:-1], words.offsets[1:], matching.shingle_words
    )
    entries = np.sort(
        np.unique(shingles, return_inverse=True)[1] * count
        + offsets_to_row_indices(offsets)
    )
    columns, rows = np.divmod(entries[run_starts(entries)], count)
    set_sizes = np.bincount(rows, minlength=count)
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
    intersections = np.zeros((count, count))
    for block_start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(
                columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros((count, columns[block][-1] - block_start + 1), np.float32)
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += incidence @ incidence.T
    return (
        intersections / (set_sizes[:, None] + set_sizes - intersections)
        >= matching.similarity
    )


def _with_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's ``text`` from ``start`` to ``end``, grouping by document key to join each document only once."""
    doc_spans = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct(*spans.drop(*KEY_COLUMNS).columns)).alias("wanted")
    )
    with_text = F.transform(
        "wanted",
        lambda span: span.withField("text", cut(F.col("data"), span).cast("string")),
    )
    sources = texts.select(
        *KEY_COLUMNS, F.col("text").cast("binary").alias("data")
    ).dropDuplicates(KEY_COLUMNS)
    return sources.join(stage(doc_spans, "wanted"), KEY_COLUMNS).select(
        *KEY_COLUMNS, F.inline(with_text)
    )


def _find_lsh_candidates(texts: DataFrame, units: DataFrame) -> DataFrame:
    """Return the ``node``, shared ``buckets`` and ``text`` of each distinct paragraph with an LSH collision."""
    first_occurrence = F.min(F.struct(*_SPAN_COLUMNS, "bands")).alias("first")
    distinct = (
        units.filter("size(bands) > 0")
        .groupBy("node")
        .agg(first_occurrence)
        .select("node", "first.*")
    )
    node_buckets = distinct.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    candidates = (
        node_buckets.join(shared_buckets, "bucket", "semi")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(distinct, "node")
        .select(*_SPAN_COLUMNS, "node", "buckets")
    )
    return stage(
        _with_span_text(texts, candidates).drop(*_SPAN_COLUMNS), "colliding-paragraphs"
    )


def _find_shared_runs(
    texts: DataFrame, occurrences: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Extend duplicate excerpts in each direction for as long as they match any earlier occurrence.

    A run that extends beyond an excerpt's context contains other excerpts, whose extensions cover the rest. Identical
    contexts match by hash, so words are compared only for excerpts with multiple distinct contexts, using the first
    occurrence of each.
    """
    contexts = occurrences.filter("context IS NOT NULL").selectExpr(
        *KEY_COLUMNS,
        "start - before AS start",
        "end + after AS end",
        "before",
        "node",
        "context",
    )
    first_occurrence = F.min(F.struct(*_SPAN_COLUMNS, "before")).alias("first")
    distinct = stage(
        contexts.groupBy("node", "context")
        .agg(first_occurrence)
        .select("node", "first.*"),
        "contexts",
    )
    context_counts = distinct.groupBy("node").count().filter("count > 1")
    block_counts = context_counts.select(
        "node", F.ceil(F.col("count") / matching.block_rows).alias("blocks")
    )
    tile_key = F.xxhash64("node", F.pmod(F.xxhash64(*_SPAN_COLUMNS), "blocks"))
    tiles = (
        _with_span_text(
            texts,
            salted_join(distinct, block_counts, "node", HotKeys.of(distinct, "node")),
        )
        .withColumns({"tile": tile_key, "seed": F.col("start") + F.col("before")})
        .repartition("tile")
        .sortWithinPartitions("tile", *KEY_COLUMNS, "seed")
    )
    runs = stage(
        map_batches(
            tiles,
            partial(_find_shared_extensions, passage_words=matching.passage_words),
            _EXTENSION_SCHEMA,
        ),
        "runs",
    )
    candidates = runs.filter("node IS NOT NULL")
    earliest = candidates.groupBy("node").agg(
        F.min(F.struct(*_SPAN_COLUMNS)).alias("first"), F.count("*").alias("count")
    )
    cross_tile_matches = (
        salted_join(
            candidates,
            earliest.filter("count > 1"),
            "node",
            HotKeys.of(candidates, "node"),
        )
        .filter(F.struct(*_SPAN_COLUMNS) != F.col("first"))
        .groupBy(*KEY_COLUMNS, "seed", "cluster_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    exact_matches = contexts.join(
        distinct, [*_SPAN_COLUMNS, "before"], "anti"
    ).withColumnRenamed("node", "cluster_id")
    return union_all(
        [
            df.select(*_SPAN_COLUMNS, "cluster_id")
            for df in (exact_matches, runs.filter("node IS NULL"), cross_tile_matches)
        ]
    )


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return every occurrence of duplicated text.

    The columns are the document key, ``start``, ``end``, ``cluster_id``, ``route`` (match type code) and ``is_first``.
    A run of lines may match one of its own lines, so a duplicate must start after another occurrence has ended.
    """
    texts = docs.select(*document_key(), text_or_empty())
    units = stage(
        map_batches(
            texts, partial(_extract_match_units, matching=matching), _UNIT_SCHEMA
        ),
        "passages",
    )
    candidates = _find_lsh_candidates(texts, units).select(
        "node", "text", F.explode("buckets").alias("bucket")
    )
    edges = build_similarity_edges(
        candidates, partial(_find_similar_pairs, matching=matching), matching.block_rows
    )
    exact_duplicates = units.groupBy("node").count().filter("count > 1").select("node")
    repeated_nodes = stage(
        exact_duplicates.union(edges.select(F.explode(F.array("a", "b")))).distinct(),
        "repeated-nodes",
    )
    occurrences = salted_join(
        units.drop("bands"), repeated_nodes, "node", HotKeys.of(units, "node"), "semi"
    )
    occurrences = stage(occurrences, "occurrences")
    runs = _find_shared_runs(texts, occurrences, matching).selectExpr(
        "*", f"{_PASSAGE}Y", "false"
    )
    start, end = (
        F.struct(*KEY_COLUMNS, F.col(name).alias("at")) for name in ("start", "end")
    )
    clustered = with_component_aggregates(
        occurrences.select(*_SPAN_COLUMNS, "node", "route"),
        edges,
        F.min("node").alias("cluster_id"),
        F.min(end).alias("first_end"),
        F.max(F.when(F.col("route") != _WITNESS, start)).alias("last_start"),
    ).filter("first_end <= last_start")
    repeats = clustered.select(
        *_SPAN_COLUMNS,
        "cluster_id",
        "route",
        (start < F.col("first_end")).alias("is_first"),
    )
    return repeats.filter(f"is_first OR route != {_WITNESS}").union(runs)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def _summarize_repeats(repeats: pa.RecordBatch) -> Columns:
    """Aggregate duplicate spans into one row per document. Positions store the document index in their upper 32 bits."""
    doc_starts = run_starts(repeats["key_hash"].to_numpy())
    doc_indices = offsets_to_row_indices(np.append(doc_starts, len(repeats)))
    sum_by_doc = partial(np.bincount, minlength=len(doc_starts))
    starts, ends = (
        doc_indices << 32 | repeats[name].to_numpy() for name in ("start", "end")
    )
    cluster_ids = repeats["cluster_id"].to_numpy()
    match_types = repeats["route"].to_numpy()
    is_duplicate = ~repeats["is_first"].to_numpy(zero_copy_only=False)
    order = np.lexsort([cluster_ids, doc_indices])

    def deduplicate_clusters(rows: np.ndarray) -> np.ndarray:
        return rows[
            np.union1d(run_starts(cluster_ids[rows]), run_starts(doc_indices[rows]))
        ]

    def count_duplicate_clusters(mask: np.ndarray) -> np.ndarray:
        return sum_by_doc(
            doc_indices[deduplicate_clusters(order[(is_duplicate & mask)[order]])]
        )

    def count_duplicate_bytes(mask: np.ndarray) -> np.ndarray:
        merged_starts, merged_ends = _merge_intervals(
            starts[is_duplicate & mask], ends[is_duplicate & mask]
        )
        return sum_by_doc(merged_starts >> 32, merged_ends - merged_starts).astype(
            np.int64
        )

    (merged_starts, merged_ends), cluster_rows = _merge_intervals(
        starts[is_duplicate], ends[is_duplicate]
    ), deduplicate_clusters(order)
    runs = pa.StructArray.from_arrays(
        [merged_starts.astype(np.int32), merged_ends.astype(np.int32)], ["start", "end"]
    )
    bytes_by_type = np.column_stack(
        [count_duplicate_bytes(match_types == code) for code in range(len(MATCH_TYPES))]
    )
    return (
        *repeats.select(KEY_COLUMNS).take(doc_starts).columns,
        list_array(runs, lengths_to_offsets(sum_by_doc(merged_starts >> 32))),
        list_array(
            cluster_ids[cluster_rows],
            lengths_to_offsets(sum_by_doc(doc_indices[cluster_rows])),
        ),
        count_duplicate_clusters(match_types != _LINE),
        count_duplicate_clusters(match_types == _LINE),
        bytes_by_type.tolist(),
    )


def _summarize_batches(batches: Batches) -> Iterator[Columns]:
    return map(
        _summarize_repeats, rebatch_by_group(batches, "key_hash", _REPEATS_PER_BATCH)
    )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate passages, keeping each cluster's first occurrence by ``doc_id`` (nulls last) and position.

    Returns the columns of ``remove_spans``, plus:

    - ``cluster_ids``: every cluster the document belongs to, including those where it has the first occurrence.
    - ``n_repeated_lines``: the number of clusters in which it has a duplicate short line.
    - ``n_repeated``: the same count for all other match types.
    - ``repeated_bytes``: the duplicate bytes found by each of the ``MATCH_TYPES``, which may overlap.

    Words are compared with A-Z lower-cased. Null or blank text is unchanged, long text is compared in full, and empty
    input gives empty output. Rows with the same id and text are indistinguishable and get the same result. Other
    columns pass through unless an output column has the same name.
    """
    repeats = (
        find_repeated_passages(docs, matching)
        .repartition("key_hash")
        .sortWithinPartitions("key_hash")
    )
    summaries = stage(
        map_batches(repeats, _summarize_batches, _SUMMARY_SCHEMA), "repeats"
    )
    deduplicated = remove_runs(
        docs, summaries, min_words=0 if matching.cut_lone_lines else matching.wrap_words
    )
    bytes_by_type = F.map_from_arrays(
        F.lit(list(MATCH_TYPES)),
        F.coalesce("repeated_bytes", F.lit([0] * len(MATCH_TYPES))),
    )
    counts = {name: F.zeroifnull(name) for name in ("n_repeated", "n_repeated_lines")}
    return deduplicated.withColumns(
        {
            "cluster_ids": F.coalesce("cluster_ids", F.array()),
            "repeated_bytes": bytes_by_type,
            **counts,
        }
    )
