"""Dictionary encoding of the words in a batch of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quartermill.llm.arrays import binary_array, get_binary_buffers, lengths_to_offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, with ASCII letters lowercased."""

    codes: np.ndarray  # index of each word in ``distinct``
    distinct: pa.Array
    offsets: np.ndarray  # index of each text's first word
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = get_binary_buffers(pc.ascii_lower(texts))
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are deterministic across tasks."""
        distinct_words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
