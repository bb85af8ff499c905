"""Text tokenization with a word-level cache, so that each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quartermill.llm.arrays import binary_array, get_binary_buffers
from quartermill.llm.runtime import cache_per_worker
from quartermill.llm.words import is_space

ID = np.dtype("<u4")

# A worker clears its word cache once the hashes and ids exceed this size (about two million words).
WORD_CACHE_BYTES = 48 << 20

_PUNCTUATION = ".,;:!?#$%&*"
_LATIN_CODE_POINTS = range(0x250)

# Covers letters, digits, punctuation, combining marks and contractions around every kind of whitespace.
_PROBE_TEXT = " It's  a\tb.\n\nC1 23 \n 'd e\u0301 \u0301f,\r\ng\u00a0  \u3000  h! \x0b\x0c\u039f\u03a3 of \u00dcber, Then  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts word by word. ``encode_words`` handles cache misses, returning token ids as packed ``ID`` bytes.

    Entries are keyed by sorted 64-bit word hashes and take about 35 bytes each.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._packed, self._offsets = bytearray(), array("q", [0])

    def _rows_of(self, distinct_words: np.ndarray) -> np.ndarray:
        """Return the cache row index of each distinct word, encoding and inserting any cache misses."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = self._rows[positions]
        is_miss = self._hashes[positions] != hashes[order]
        misses = order[is_miss]
        positions = positions[is_miss]
        new_ids = self._encode_words(
            [
                word.decode("utf-8", "replace")
                for word in distinct_words[misses].tolist()
            ]
        )
        rows[misses] = np.arange(len(misses)) + len(self._offsets) - 1
        self._offsets.extend(accumulate(map(len, new_ids), initial=self._offsets.pop()))
        self._packed += b"".join(new_ids)
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        return rows

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, splitting the texts into words at the ``word_starts`` byte positions."""
        if len(self._packed) + self._hashes.nbytes > WORD_CACHE_BYTES:
            self._forget()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        rows = self._rows_of(words.dictionary.to_numpy(zero_copy_only=False))
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._packed)]
        cached_ids = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        ids, id_offsets = get_binary_buffers(cached_ids.take(rows).take(words.indices))
        return (
            ids.view(ID),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID.itemsize,
        )


class TextEncoder:
    """Encodes text using a ``tokenizers`` definition, without adding special tokens, padding or truncating.

    Like common pre-tokenizers, it splits text where ASCII whitespace follows other characters and where
    punctuation follows a letter. Words of only Latin letters are passed directly to the tokenizer's model,
    after a per-character translation that reproduces normalization and pre-tokenization. If these
    optimizations change the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._is_mark = np.isin(
            np.arange(256), [ord(char) for char in set(_PUNCTUATION) - reserved_chars]
        )
        unicode_space_suffixes = [
            chr(code_point).encode()[-2:]
            for code_point in range(0x80, 0x3001)
            if chr(code_point).isspace()
        ]
        self._ends_in_space = np.isin(
            np.arange(1 << 16), np.frombuffer(b"".join(unicode_space_suffixes), ">u2")
        )

        pre_tokenized = {
            letter: self._model_input(f"a{letter}")
            for letter in filter(str.isalpha, map(chr, _LATIN_CODE_POINTS))
        }
        letter_map = {
            letter: parts[0][1:]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }
        self._spelling = str.maketrans(
            letter_map | {" ": self._model_input(" a")[0][:-1]}
        )
        self._is_plain = re.compile(f" ?[a{''.join(letter_map)}]+").fullmatch

        self.cuts_words = not any(
            token.rstrip or re.search(r"\s|\A\w+\Z", token.content)
            for token in added_tokens
        )
        self._memo = WordCache(self._encode_words)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_words &= (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )
        self._memo = WordCache(self._encode_words)

    def _model_input(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_word(word: str) -> list[int]:
            if self.cuts_words and self._is_plain(word):
                return [token.id for token in tokenize(word.translate(self._spelling))]
            return encode(word, add_special_tokens=False).ids

        return [array("I", encode_word(word)).tobytes() for word in words]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero((data[2:] < ord("A")) & self.cuts_words) + 2
        current = data[candidates]
        previous = data[candidates - 1]
        after_space = (
            is_space(previous)
            | self._ends_in_space[data[candidates - 2].astype(np.int64) << 8 | previous]
        )
        after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
        return candidates[
            is_space(current) & ~after_space | self._is_mark[current] & after_letter
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text."""
        data, offsets = get_binary_buffers(texts)
        ids, id_offsets = self._memo.encode(data, offsets, self._cuts(data))
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return a callable that provides the encoder to tasks. The tokenizer file only needs to exist on the driver."""
    return cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
