"""Storage for Kneser-Ney counts, with one file of sorted hash arrays per order and shard.

Order 0 is the vocabulary, which assigns word ids by frequency. Higher orders are sharded by context, except for
*skewed* contexts: those made up entirely of *common* words, whose n-grams might not fit in one shard. These n-grams are
sharded by their own hash instead, and their context profiles are stored in a second set of files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from quartermill.llm.arrays import (
    group_indices_by_label,
    downcast_unsigned,
    ragged_range,
    run_starts,
    mix_hash64,
)
from quartermill.llm.hash_arrays import HashArray, map_arrays, save_arrays
from quartermill.llm.runtime import cache_per_worker
from quartermill.llm.words import Words

START_ID, UNKNOWN_ID = 0, -1
# Words never contain spaces, so the end token is distinct from every real word.
_END_HASH = xxhash.xxh3_64_intdigest(b" end")
# Maximum memory-mapped files per worker, well within OS limits. Mappings only consume address space.
_MAPPED_SHARDS = 30_000
# Maximum bytes each executor downloads from remote storage. For larger models, it caches a few shards at a time.
MAX_FETCHED_BYTES, _READ_SHARDS = 16 << 30, 16
# The first ranks of each vocabulary shard are reserved for common words, so they can be identified by id alone.
_COMMON_RANKS = 16


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token offsets of the texts."""
    words = Words.of(texts)
    hashes = np.append(words.distinct_hashes(), np.uint64(_END_HASH)).view(np.int64)
    return (
        hashes,
        np.insert(words.codes, words.offsets[1:], len(hashes) - 1),
        words.offsets + np.arange(len(texts) + 1),
    )


def ngram_columns(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build one n-gram column per token: the preceding ids, padded at the start of a text, then the token's own id."""
    positions = ragged_range(0, np.diff(offsets))
    return np.stack(
        [
            np.where(positions >= lag, np.roll(ids, lag), START_ID)
            for lag in reversed(range(order))
        ]
    )


def _hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram and context hashes. Unigrams act as their own context, which distributes them across shards."""
    hashes = contexts = np.ones(grams.shape[1], np.uint64)
    for ids in grams:
        contexts = hashes
        hashes = mix_hash64(hashes + ids.view(np.uint64))
    return hashes, contexts if len(grams) > 1 else hashes


def word_route(hashes: np.ndarray) -> np.ndarray:
    """Return the shard keys for a row of word hashes."""
    return hashes[0].view(np.uint64)


def _is_spread(grams: np.ndarray, shards: int) -> np.ndarray:
    return ((grams[:-1] >= START_ID) & (grams[:-1] < (_COMMON_RANKS + 1) * shards)).all(
        axis=0
    )


def ngram_route(grams: np.ndarray, shards: int) -> np.ndarray:
    """Return each n-gram's shard key: its own hash if the context is skewed, otherwise the context hash."""
    return np.where(_is_spread(grams, shards), *_hashes(grams))


def _build_profile_arrays(
    contexts: np.ndarray, profiles: np.ndarray
) -> dict[str, np.ndarray | HashArray]:
    """Dictionary-encode the profiles. Few are distinct, so each context stores only a profile index."""
    _, unique_indices, profile_indices = np.unique(
        _hashes(profiles)[0], return_index=True, return_inverse=True
    )
    distinct_profiles = np.pad(profiles[:, unique_indices].T, ((1, 0), (0, 0)))
    return {
        "contexts": HashArray.build(contexts, profile_indices + 1),
        "profiles": distinct_profiles,
    }


@dataclass(frozen=True)
class CountStore:
    """Sharded n-gram counts, stored as ``PREFIX-order-N/SHARD.arrow`` files."""

    prefix: str
    shards: int

    def folder(self, order: int) -> str:
        return f"{self.prefix}-order-{order}"

    def file(self, order: int, shard: int) -> str:
        return f"{self.folder(order)}/{shard:06d}.arrow"

    def is_mounted(self) -> bool:
        return urlsplit(self.prefix).scheme == "file"

    def write_words(
        self, shard: int, table: np.ndarray, common_count: int
    ) -> tuple[int, np.ndarray]:
        """Write word hashes and counts, ranked from 1 within the shard. Return the bytes written and empty profiles."""
        hashes, counts = table[:, np.argsort(-table[1], kind="stable")]
        ranks = np.arange(1, len(counts) + 1)
        by_rank = np.zeros(len(counts) + _COMMON_RANKS + 1, np.int64)
        ranks[counts < common_count] += _COMMON_RANKS
        by_rank[ranks] = counts
        arrays = {
            "ranks": HashArray.build(hashes.view(np.uint64), ranks, np.uint64),
            "counts": downcast_unsigned(by_rank),
        }
        return save_arrays(self.file(0, shard), arrays), np.empty((5, 0), np.int64)

    def write_ngrams(self, shard: int, table: np.ndarray) -> tuple[int, np.ndarray]:
        """Write sorted n-grams with their counts and context profiles.

        A profile holds a context's total count and the number of words that follow it 1, 2 and 3+ times. Return the
        bytes written and an array with one column per skewed context: its hash and this shard's partial profile.
        """
        grams, counts = table[:-1], table[-1]
        hashes, contexts = _hashes(grams)
        arrays = {"counts": HashArray.build(hashes, counts)}
        partials = np.empty((5, 0), np.int64)
        if len(grams) > 1:
            starts = run_starts(contexts)
            metrics = counts, counts == 1, counts == 2, counts > 2
            profiles = np.stack(
                [np.add.reduceat(metric, starts, dtype=np.int64) for metric in metrics]
            )
            is_skewed = _is_spread(grams[:, starts], self.shards)
            arrays |= _build_profile_arrays(
                contexts[starts[~is_skewed]], profiles[:, ~is_skewed]
            )
            partials = np.vstack(
                [contexts[starts[is_skewed]].view(np.int64), profiles[:, is_skewed]]
            )
        return save_arrays(self.file(len(grams), shard), arrays), partials

    def write_profiles(self, order: int, shard: int, table: np.ndarray) -> int:
        """Write the sums of the partial profiles from :meth:`write_ngrams` and return the bytes written."""
        return save_arrays(
            self.file(order, self.shards + shard),
            _build_profile_arrays(table[0].view(np.uint64), table[1:]),
        )

    def for_every_worker(
        self, spark: SparkSession, order: int, size_bytes: int
    ) -> Callable[[], MappedCounts]:
        """Return a function that gives any task a reader for all counts up to ``order``, which total ``size_bytes``.

        Files on a mounted file system are memory-mapped in place, regardless of size. Remote files are downloaded once
        per executor if they fit within ``MAX_FETCHED_BYTES``; otherwise they are re-read on demand, which is slow.
        """
        if self.is_mounted():
            return cache_per_worker(spark, lambda: MappedCounts(self))
        if size_bytes > MAX_FETCHED_BYTES:
            return cache_per_worker(spark, lambda: MappedCounts(self, _READ_SHARDS))
        for ngram_order in range(order + 1):
            spark.sparkContext.addFile(self.folder(ngram_order), recursive=True)
        name = os.path.basename(self.prefix)
        return cache_per_worker(
            spark, lambda: MappedCounts(CountStore(SparkFiles.get(name), self.shards))
        )


class MappedCounts:
    """Worker-side reader for a :class:`CountStore`. Shards are memory-mapped lazily on first lookup."""

    def __init__(self, store: CountStore, max_cached_shards: int = _MAPPED_SHARDS):
        self._shard = lru_cache(max_cached_shards)(
            lambda order, shard: map_arrays(store.file(order, shard))
        )
        self._shards = store.shards

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of word ids and training counts."""
        result = np.empty((2, len(hashes)), np.int64)
        hashes = hashes.view(np.uint64)
        for shard, indices in group_indices_by_label(hashes % self._shards):
            arrays = self._shard(0, shard)
            ranks = arrays["ranks"].get(hashes[indices])
            result[:, indices] = (
                np.where(ranks, ranks * self._shards + shard, UNKNOWN_ID),
                arrays["counts"][ranks],
            )
        return result

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's id and training count, and the token offsets of the texts."""
        hashes, codes, offsets = token_hashes(texts)
        return *self.words(hashes).take(codes, axis=1), offsets

    def ngrams(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count and context profile. Unseen entries and unigram profiles are zero."""
        hashes, contexts = _hashes(grams)
        counts = np.zeros(len(hashes), np.int64)
        profiles = np.zeros((len(hashes), 4), np.int64)
        is_skewed = _is_spread(grams, self._shards)
        candidates = np.arange(len(hashes))
        if len(grams) > 1:
            for shard, indices in group_indices_by_label(
                (contexts % self._shards).view(np.int64) + is_skewed * self._shards
            ):
                arrays = self._shard(len(grams), shard)
                profile_indices = arrays["contexts"].get(contexts[indices])
                profiles[indices] = (
                    arrays["profiles"].reshape(-1, 4).take(profile_indices, axis=0)
                )
            candidates = np.flatnonzero(profiles[:, 0])
        for shard, indices in group_indices_by_label(
            np.where(is_skewed, hashes, contexts)[candidates] % self._shards
        ):
            counts[candidates[indices]] = self._shard(len(grams), shard)["counts"].get(
                hashes[candidates[indices]]
            )
        return counts, profiles
