from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartermill.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from quartermill.llm.packing import assemble_sequences, split_into_pieces, pack
from quartermill.llm.queries import packed_pieces
from quartermill.llm.tokens import resolve_tokenizer_path
from quartermill.session import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def histogram(sizes):
    return np.bincount(np.array(sizes, np.int64), minlength=CAPACITY + 1)


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(size_counts)).elements())
        for num_bins, size_counts in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [(*rooms, CAPACITY - sizes[0])]
    placements += [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement))) for placement in placements
    )


def assert_gapless(rows, capacity):
    for _, pieces in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in rows),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )


@settings(deadline=None, max_examples=400)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram(sizes))
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_bin_patterns(fixed_patterns), remaining_sizes)) == sorted(
        sizes
    ) and all(
        sum(bin_items) <= CAPACITY for bin_items in expand_bin_patterns(fixed_patterns)
    )
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        tuple(remaining_sizes[::-1])
    ) == fewest_bins(tuple(sorted(sizes)[::-1]))


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= CAPACITY), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(histogram(sizes))))
    ) == sorted(loads)


def test_dominance_reduction_uses_fewer_bins_than_best_fit_at_scale():
    counts = histogram([14, 14, 8, 8, 8, 8]) * 10**12
    assert sum(num_bins for num_bins, _ in pack_histogram(counts)) == 2 * 10**12
    assert sum(num_bins for num_bins, _ in best_fit_decreasing(counts)) > 2.3 * 10**12


def test_pieces_and_sequences_preserve_token_ids(spark, as_if_large):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    capacity = 128
    tokenizer = Tokenizer.from_file(path)
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n)) for n in range(80)]
    rows += [(200 + n, " a" * n) for n in (126, 127, 128, 255)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1

    packed_df = pack(
        split_into_pieces(documents(spark, rows), path, capacity, 0), capacity
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in pieces) == expected
    assert_gapless(pieces, capacity)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    rows = [(length, "a", "b") for length in (None, 0, 11, 10)]
    pieces = literal_table(spark, rows, "length long, rank string, offset string")
    assert bag(pack(pieces, 10)) == Counter(
        [(10, "a", 0, 0), *[(length, "a", None, None) for length in (None, 0, 11)]]
    )


def test_sample_documents_pack_close_to_lower_bound(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    assert_gapless(pieces, 2_048)
    assert (
        len({row.sequence_id for row in pieces})
        < 1.01 * sum(row.length for row in pieces) / 2_048
    )
