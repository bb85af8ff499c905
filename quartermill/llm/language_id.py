"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are interleaved, with one
bit per language in each slot, so a few probes return a bitmask of all languages that contain an n-gram. A text's hits
are counted per language and corrected for expected false positives, and the language with the most is predicted.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    get_binary_buffers,
    group_indices_by_label,
    sliding_reduce,
    window_hashes,
)
from quartermill.llm.documents import (
    apply_text_udf,
    text_or_empty,
    rebatch_by_text_bytes,
    with_struct_fields,
)
from quartermill.llm.hash_arrays import map_arrays, save_arrays
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    cache_per_worker,
    stage,
)
from quartermill.llm.words import Words
from quartermill.storage import absolute_uri

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_LOW_BITS = 0xFFFFFFFF
_CHARACTERS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LanguageFilterConfig:
    """N-gram selection and sizing parameters for the Bloom filters.

    An n-gram is typical of a language if its relative frequency there is at least ``min_share`` and it is at most
    ``contrast`` times as frequent in any other. This keeps foreign quotations and mislabelled documents from saturating
    the filters, regardless of corpus size. Filters capped by ``max_bytes`` keep all n-grams at the cost of a higher
    false positive rate.
    """

    orders: tuple[int, ...] = (1, 3, 4, 5)
    min_share: float = 1e-6
    contrast: float = 3.0
    bits_per_ngram: int = 16
    probes: int = 3
    max_bytes: int = 64 << 20


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = code_points * np.strings.isalpha(code_points.view("U1"))
    uppercase = np.flatnonzero(np.strings.isupper(table.view("U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _iter_ngram_hashes(
    words: pa.Array, table: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hashes and their word indices in bounded batches, each sorted by word index.

    N-grams are taken from runs of letters, with the boundary at each end of a run counted as a character.
    """
    joined_text = (
        np.insert(*get_binary_buffers(words), ord(" "))
        .tobytes()
        .decode(errors="replace")
    )
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    word_indices = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    for offset in range(0, len(code_points), _CHARACTERS_PER_BATCH):
        for order in orders:
            letters = table[
                code_points[offset : offset + _CHARACTERS_PER_BATCH + order - 1]
            ]
            is_letter = letters > 0
            if order > 2:
                starts = np.flatnonzero(
                    sliding_reduce(np.minimum, is_letter[1:-1], order - 2)
                )
            else:
                starts = np.flatnonzero(sliding_reduce(np.maximum, is_letter, order))
            if len(starts):
                yield window_hashes(letters, order)[starts], word_indices[
                    offset + starts
                ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. Language ``n`` uses bit ``n % 8`` of plane ``n // 8``."""

    languages: list[str]
    planes: np.ndarray
    filtering: LanguageFilterConfig

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filters to a single file so that other corpora can be classified without retraining."""
        metadata = {
            "languages": self.languages,
            "shape": self.planes.shape,
            **asdict(self.filtering),
        }
        arrays = {
            "planes": self.planes,
            "facts": np.frombuffer(json.dumps(metadata).encode(), np.uint8),
        }
        save_arrays(absolute_uri(spark, path), arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageFilters:
        """Load filters written by :meth:`save`."""
        arrays = map_arrays(absolute_uri(spark, path))
        metadata = json.loads(arrays["facts"].tobytes())
        languages, shape, orders = map(metadata.pop, ("languages", "shape", "orders"))
        return cls(
            languages,
            arrays["planes"].reshape(shape),
            LanguageFilterConfig(tuple(orders), **metadata),
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bits = [
            np.count_nonzero(self.planes[n // 8] & 1 << n % 8)
            for n in range(len(self.languages))
        ]
        return (np.array(set_bits) / self.planes.shape[1]) ** self.filtering.probes

    def masks(self, hashes: np.ndarray, plane: int) -> np.ndarray:
        """Return each n-gram's membership bitmask for the eight languages in ``plane``."""
        slots = self.planes[plane]
        matches = np.full(len(hashes), 0xFF, np.uint8)
        start = (hashes & _LOW_BITS).view(np.int64)
        stride = (hashes >> 32 | 1).view(np.int64)
        for probe in range(self.filtering.probes):
            matches &= slots[start + probe * stride & len(slots) - 1]
        return matches

    def popcounts(
        self, texts: pa.Array, letter_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its hit count per language. Each distinct word is probed once."""
        words = Words.of(texts)
        non_empty = np.flatnonzero(np.diff(words.offsets))
        ngrams = list(
            _iter_ngram_hashes(words.distinct, letter_table, self.filtering.orders)
        )

        def sum_by_text(bit_batches: Iterator[np.ndarray], width: int) -> np.ndarray:
            per_word = np.zeros((len(words.distinct), width), np.int64)
            sums = np.zeros((len(texts), width), np.int64)
            for (_, word_indices), bits in zip(ngrams, bit_batches):
                starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
                per_word[word_indices[starts]] += np.add.reduceat(
                    bits, starts, dtype=np.int32
                )
            sums[non_empty] = np.add.reduceat(
                per_word.take(words.codes, axis=0), words.offsets[non_empty]
            )
            return sums

        def count_hits(plane: int) -> np.ndarray:
            width = min(8, len(self.languages) - 8 * plane)
            masks = (self.masks(hashes, plane)[:, None] for hashes, _ in ngrams)
            return sum_by_text(
                (
                    np.unpackbits(mask, axis=1, count=width, bitorder="little")
                    for mask in masks
                ),
                width,
            )

        totals = sum_by_text(
            (np.ones((len(word_indices), 1), np.uint8) for _, word_indices in ngrams), 1
        )
        return totals[:, 0], np.hstack(
            [count_hits(plane) for plane in range(len(self.planes))]
        )


def _collect_languages(labelled_df: DataFrame) -> list[str]:
    language_counts = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it does not name languages"
        )
    return languages


def typical_ngrams(
    labelled_df: DataFrame, languages: list[str], filtering: LanguageFilterConfig
) -> DataFrame:
    """Return the ``language`` index and ``ngram`` hash of each typical n-gram, using exact counts over all texts."""
    get_letter_table = cache_per_worker(labelled_df.sparkSession, _build_letter_table)

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        by_language = (
            batch.take(rows)
            for batch in batches
            for _, rows in group_indices_by_label(batch["language"].to_numpy())
        )
        for batch in rebatch_by_text_bytes(by_language):
            words = Words.of(batch["text"])
            if ngrams := list(
                _iter_ngram_hashes(words.distinct, get_letter_table(), filtering.orders)
            ):
                hashes, word_indices = map(np.concatenate, zip(*ngrams))
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.bincount(words.codes)[word_indices]
                )
                yield pa.repeat(
                    batch["language"][0], len(counts)
                ), encoded.dictionary, counts.astype(np.int64)

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed_df = labelled_df.select(language_index.alias("language"), "text")
    partial_counts = map_batches(
        indexed_df, count_ngrams, "language int, ngram long, uses long"
    )
    ngram_counts = stage(
        partial_counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses")),
        "ngram-counts",
    )
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    totals = F.broadcast(
        ngram_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    )
    return (
        ngram_counts.join(totals, "language")
        .withColumn("share", F.col("uses") / F.col("total"))
        .filter(F.col("share") >= filtering.min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(F.col("share") * filtering.contrast >= F.col("highest"))
        .select("language", "ngram")
    )


def train_language_filters(
    docs: DataFrame, filtering: LanguageFilterConfig = LanguageFilterConfig()
) -> LanguageFilters:
    """Train Bloom filters on the full ``text`` of every document with a non-null ``lang``.

    The bits are set on the executors, and only the filters (at most ``max_bytes``) are collected to the driver. Null
    texts contribute no n-grams, duplicate rows are counted each time, and empty input gives filters with no languages.
    """
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    languages = _collect_languages(labelled_df)
    ngrams_df = stage(
        typical_ngrams(labelled_df, languages, filtering), "typical-ngrams"
    )
    max_ngrams = (
        ngrams_df.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    )
    num_planes = -(-len(languages) // 8)
    target_slots = 2 * max_ngrams * filtering.bits_per_ngram - 1
    max_slots = filtering.max_bytes // max(num_planes, 1)
    num_slots = 1 << max(min(target_slots, max_slots), 8).bit_length() - 1

    slot_expr = f"((ngram & {_LOW_BITS}) + probe * (shiftrightunsigned(ngram, 32) | 1)) & {num_slots - 1}"
    packed_slots = (
        ngrams_df.withColumn("probe", F.explode(F.lit(list(range(filtering.probes)))))
        .selectExpr(
            f"language DIV 8 * {num_slots} + ({slot_expr}) AS place",
            "language % 8 AS bit",
        )
        .groupBy(F.expr("place DIV 8").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 8 * 8 + bit))) AS bits"))
        .toArrow()
    )
    planes = np.zeros(num_planes * num_slots // 8, "<i8")
    planes[packed_slots["at"].to_numpy()] = packed_slots["bits"].to_numpy()
    return LanguageFilters(
        languages, planes.view(np.uint8).reshape(num_planes, num_slots), filtering
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the estimated fraction of n-grams typical of it.

    ``runner_up`` is the second-best language, or ``und`` if no other language matches, and ``margin`` is the difference
    between the two scores. A small margin indicates a text that mixes languages or is too short to classify.

    Predictions depend only on the full ``text``, so duplicate rows get identical results. Existing columns with these
    four names are replaced. Ties go to the language with more training documents. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the filters have no languages. Empty input returns no rows.
    """
    if not filters.languages:
        unknown, zero = F.lit(UNDETERMINED), F.lit(0.0)
        return docs.withColumns(
            {"lang_pred": unknown, "score": zero, "runner_up": unknown, "margin": zero}
        )
    spark = docs.sparkSession
    config = filters.filtering
    fp_rates = filters.false_positive_rates()
    get_letter_table = cache_per_worker(spark, _build_letter_table)
    get_filters = cache_per_worker(
        spark,
        partial(LanguageFilters, filtering=config),
        filters.languages,
        filters.planes,
    )

    def predict(texts: pa.Array) -> Columns:
        totals, raw_hits = get_filters().popcounts(texts, get_letter_table())
        # Correct for false positives: a filter matches all its own n-grams, and others at its false positive rate.
        hits = np.rint(
            np.maximum(raw_hits - np.outer(totals, fp_rates), 0)
            / np.maximum(1 - fp_rates, sys.float_info.min)
        )
        labels = pa.array([UNDETERMINED, *get_filters().languages])
        ngram_counts = np.maximum(totals, 1)
        best = hits.argmax(axis=1)
        best_hits = hits.max(axis=1)
        hits[np.arange(len(hits)), best] = 0
        second = hits.argmax(axis=1)
        second_hits = hits.max(axis=1)
        predicted = labels.take((best + 1) * (totals > 0))
        runner_up = labels.take((second + 1) * (second_hits > 0))
        return (
            predicted,
            best_hits / ngram_counts,
            runner_up,
            (best_hits - second_hits) / ngram_counts,
        )

    predictions = apply_text_udf(
        predict, "lang_pred string, score double, runner_up string, margin double"
    )
    return with_struct_fields(docs, predictions)
