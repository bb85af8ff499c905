"""A run-length index (r-index) for computing matching statistics over one shard of byte strings.

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled only at the ends
of each run (Gagie, Navarro and Prezza 2020). Duplicate strings lengthen existing runs without adding new ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quartermill.llm.arrays import lengths_to_offsets, run_starts

_SEPARATOR = 0
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling. Only suffixes that are still tied are sorted again."""
    num_symbols = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(num_symbols, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + num_symbols]
    suffix_array = np.arange(num_symbols, dtype=np.int32)
    rows = np.arange(num_symbols, dtype=np.int32)
    ranks = np.zeros(num_symbols + 1, np.int32)
    tied = suffix_array.copy()
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[rows] = tied = tied[sort_order]
        starts = run_starts(keys[sort_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[tied] = np.repeat(rows[starts] + 1, sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        rows, tied = rows[still_tied], tied[still_tied]
        keys = (
            ranks[tied].astype(np.int64) << 32
            | ranks[np.minimum(tied + prefix_length, num_symbols)]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, remaining: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of the suffixes at positions ``a`` and ``b``.

    Compares eight bytes at a time and stops at the end of either string.
    """
    words = np.ndarray(
        len(symbols), "<u8", np.pad(symbols.astype(np.uint8), (0, 8)), strides=(1,)
    )
    limits = np.minimum(remaining[a], remaining[b])
    lengths = np.zeros(len(a), np.int32)
    active_pairs = np.flatnonzero(limits)
    while len(active_pairs):
        match_lengths = lengths[active_pairs]
        differences = (
            words[a[active_pairs] + match_lengths]
            ^ words[b[active_pairs] + match_lengths]
        )
        match_lengths += np.bitwise_count(~differences & differences - 1) >> 3
        lengths[active_pairs] = match_lengths
        active_pairs = active_pairs[
            (differences == 0) & (match_lengths < limits[active_pairs])
        ]
    return np.minimum(lengths, limits)


@dataclass(frozen=True)
class RunLengthIndex:
    """The BWT runs, in row order. Index size scales with the number of runs rather than the number of bytes."""

    run_rows: np.ndarray  # first row of each run, followed by the total row count
    targets: np.ndarray  # LF mapping of each run's first row
    above: (
        np.ndarray
    )  # LCP of each run's first suffix, after LF mapping, with the previous row
    below: (
        np.ndarray
    )  # LCP of each run's last suffix, after LF mapping, with the next row
    end_rows: np.ndarray  # row of each string's terminator
    offsets: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray
    ) -> RunLengthIndex:
        """Index the strings in ``data`` delimited by ``offsets``, with multiplicities given by ``copy_counts``."""
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _SEPARATOR)
        sizes = np.diff(offsets) + 1
        ends = (np.cumsum(sizes) - 1).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        rows = lengths_to_offsets(np.repeat(copy_counts, sizes)[suffix_array])
        bwt = symbols[suffix_array - 1]
        bounds = np.append(run_starts(bwt), len(suffix_array))
        run_rows = rows[bounds]
        first_samples = suffix_array[bounds[:-1]]
        last_samples = suffix_array[bounds[1:] - 1]
        end_rows = rows[np.argsort(suffix_array[: len(ends)])]
        del suffix_array, rows

        # LF mapping orders the runs by symbol, making each run's last sample adjacent to the next run's first.
        lf_order = np.argsort(bwt[bounds[:-1]], kind="stable")
        remaining = np.repeat(ends, sizes) - np.arange(len(symbols), dtype=np.int32)
        boundary_lcps = _common_prefix_lengths(
            symbols,
            remaining,
            last_samples[lf_order[:-1]] - 1,
            first_samples[lf_order[1:]] - 1,
        )
        targets, (lcp_above, lcp_below) = np.empty(len(lf_order), np.int64), np.zeros(
            (2, len(lf_order)), np.int32
        )
        targets[lf_order] = lengths_to_offsets(np.diff(run_rows)[lf_order])[:-1]
        lcp_above[lf_order[1:]] = lcp_below[lf_order[:-1]] = boundary_lcps
        return cls(run_rows, targets, lcp_above, lcp_below, end_rows, offsets)

    def _streamed(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text positions, their BWT rows, and their LCPs with the rows above and below, one LF step at a time.

        All strings are traversed backwards in parallel. Within a run, adjacent rows stay adjacent and the
        LCP grows by one; at a run boundary it is reset to the value precomputed from the samples.
        """
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths)
        rows = self.end_rows[longest_first]
        ends = self.offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, num_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:num_active]
            runs = np.searchsorted(self.run_rows, rows, "right") - 1
            offsets_in_run = rows - self.run_rows[runs]
            lcp_above = np.where(
                offsets_in_run == 0, self.above[runs], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_rows[runs + 1],
                self.below[runs],
                lcp_below[:num_active] + 1,
            )
            rows = self.targets[runs] + offsets_in_run
            yield ends[:num_active] - step, rows, lcp_above, lcp_below

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        The longest match is always in an adjacent row.
        """
        statistics = np.zeros(self.offsets[-1], np.int32)
        for positions, _, lcp_above, lcp_below in self._streamed():
            statistics[positions] = np.maximum(lcp_above, lcp_below)
        return statistics

    def repeated_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of all repeated substrings of ``length`` bytes, and the first occurrence of each.

        Equal substrings occupy consecutive rows, so a new group starts wherever the LCP with the previous row
        is less than ``length``.
        """
        matches = [np.empty((3, 0), np.int64)]
        for positions, rows, lcp_above, lcp_below in self._streamed():
            matches.append(
                np.stack([positions, rows, lcp_above < length])[
                    :, np.maximum(lcp_above, lcp_below) >= length
                ]
            )
        positions, rows, is_group_start = np.hstack(matches)
        row_order = np.argsort(rows)
        return positions, np.minimum.reduceat(
            positions[row_order], np.flatnonzero(is_group_start[row_order])
        )
