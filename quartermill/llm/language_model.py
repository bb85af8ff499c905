"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998).

Texts are tokenised into words, with A-Z lower-cased, followed by one end token. The model stores every n-gram with
its exact count; discounts are applied at scoring time.

Workers memory-map the counts, so scoring needs no shuffle and workers on the same machine share the mapped pages.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.arrays import row_sums
from quartermill.llm.documents import (
    apply_text_udf,
    text_or_empty,
    rebatch_by_text_bytes,
    with_struct_fields,
)
from quartermill.llm.ngram_store import (
    CountStore,
    MappedCounts,
    ngram_columns,
    ngram_route,
    token_hashes,
    word_route,
)
from quartermill.llm.packets import PACKET, ShardedSum
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    stage,
    rebatch_by_group,
)
from quartermill.sinks.files import whole_file
from quartermill.storage import absolute_uri

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BYTES_PER_TOKEN = 6
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


def discounts(histogram: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(histogram):
        return FALLBACK_DISCOUNTS
    scale = histogram[0] / (histogram[0] + 2 * histogram[1])
    estimates = [
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: the location of its counts and their summary statistics."""

    folder_uri: str
    name: str  # unique per training run, so workers never mix files from different runs
    shards: int
    size_bytes: int
    tokens: int
    words: int
    unigram_profile: list[int]
    discounts: list[list[float]]  # one list per order, starting with unigrams

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by ``train_language_model``."""
        folder_uri = absolute_uri(spark, folder)
        file_system, path = fs.FileSystem.from_uri(f"{folder_uri}/model.json")
        with file_system.open_input_stream(path) as file:
            return cls(**json.loads(file.read()) | {"folder_uri": folder_uri})

    @property
    def store(self) -> CountStore:
        return CountStore(f"{self.folder_uri}/{self.name}", self.shards)

    def weights(self, reader: MappedCounts, ngrams: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of each n-gram's discounted probability and its context's backoff weight."""
        order_discounts, (counts, profiles) = self.discounts[
            len(ngrams) - 1
        ], reader.ngrams(ngrams)
        total, *successor_counts = (
            profiles.T if len(ngrams) > 1 else self.unigram_profile
        )
        weights = np.empty((2, len(counts)))
        weights[0] = counts - np.array([0, *order_discounts])[np.minimum(counts, 3)]
        weights[1] = sum(
            discount * count
            for discount, count in zip(order_discounts, successor_counts)
        ) + (total == 0)
        return weights / np.maximum(total, 1)

    def probabilities(self, weights: Iterable[np.ndarray]) -> np.ndarray:
        """Interpolate ``weights`` from the lowest order up. All out-of-vocabulary words count as one extra word."""
        probabilities = 1 / (self.words + 1)
        for discounted, backoff in weights:
            probabilities = discounted + backoff * probabilities
        return probabilities

    def scores(
        self, counts: np.ndarray, offsets: np.ndarray, weights: Iterable[np.ndarray]
    ) -> Columns:
        """Compute the score columns for each text from its tokens' training ``counts`` and ``weights``."""
        base_score = row_sums(
            np.log10((counts + 1) / (self.tokens + self.words + 1)), offsets
        )
        lengths = np.diff(offsets)
        score = row_sums(np.log10(self.probabilities(weights)), offsets)
        return (
            lengths,
            row_sums(counts > 0, offsets).astype(np.int64),
            base_score,
            score,
            10 ** (-score / lengths),
        )


def _ngram_sums(order: int, shards: int) -> ShardedSum:
    return ShardedSum(order + 1, shards, partial(ngram_route, shards=shards))


def _ngram_packets(ngrams: np.ndarray, shards: int) -> Columns:
    return _ngram_sums(len(ngrams), shards).packets(
        np.vstack([ngrams, np.ones_like(ngrams[0])])
    )


def _store_sums(
    input_packets: DataFrame,
    sums: ShardedSum,
    write_shard: Callable[[int, np.ndarray], tuple[int, np.ndarray]],
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Aggregate and write one order's shards. Return the next lower order's packets, partial profiles and statistics.

    Dropping the first word of each distinct n-gram gives the continuation counts for the next lower order. The
    statistics are the bytes written, the total count, and the number of n-grams with counts of 1, 2, 3, 4 and 5+.
    """

    def process_shard(shard: int, table: np.ndarray) -> Iterator[Columns]:
        size_bytes, shard_partials = write_shard(shard, table)
        histogram = np.bincount(np.minimum(table[-1], 5), minlength=6)[1:].tolist()
        yield *[[None]] * 4, [[size_bytes, int(table[-1].sum()), *histogram]], [None]
        routed = np.vstack(
            [
                (shard_partials[0].view(np.uint64) % sums.shards).view(np.int64),
                shard_partials,
            ]
        ).T
        yield *[pa.nulls(len(routed))] * 5, routed.tolist()
        if len(table) > 2:
            lower_order_packets = _ngram_packets(table[1:-1], sums.shards)
            yield *lower_order_packets, *[pa.nulls(len(lower_order_packets[0]))] * 2

    results = stage(
        sums.reduce(
            input_packets,
            process_shard,
            f"{PACKET}, tally array<long>, share array<long>",
        ),
        "ngram-counts",
    )
    stats = sorted(
        results.select(F.posexplode("tally")).groupBy("pos").sum("col").collect()
    )
    packets = results.filter("target IS NOT NULL").drop("tally", "share")
    partials = results.select("share").dropna()
    return packets, partials, [total for _, total in stats]


def _store_profiles(partials: DataFrame, store: CountStore, order: int) -> int:
    """Sum the partial profiles of each skewed context, write the results, and return the bytes written."""

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "shard", 1):
            table = np.stack([column.to_numpy() for column in batch.columns])
            yield [[store.write_profiles(order, int(table[0, 0]), table[1:])]]

    shard_placeholders = partials.sparkSession.range(store.shards).selectExpr(
        "array(id, id, 0, 0, 0, 0)"
    )
    profiles = (
        partials.union(shard_placeholders)
        .groupBy(F.expr("share[0] AS shard"), F.expr("share[1] AS context"))
        .agg(*[F.sum(F.col("share")[i]).alias(f"figure_{i}") for i in range(2, 6)])
    )
    sizes_df = map_batches(
        profiles.repartition("shard").sortWithinPartitions("shard"),
        write_shards,
        "size long",
    )
    return sizes_df.agg(F.sum("size")).first()[0]


def _count_ngrams(
    texts: DataFrame, store: CountStore, order: int, vocabulary_bytes: int
) -> DataFrame:
    get_vocabulary = store.for_every_worker(texts.sparkSession, 0, vocabulary_bytes)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            ids, _, offsets = get_vocabulary().tokens(batch["text"])
            yield _ngram_packets(ngram_columns(ids, offsets, order), store.shards)

    return map_batches(texts, count_partition, PACKET)


def train_language_model(
    docs: DataFrame, folder: str, order: int = 3, shard_bytes: int = 8 << 20
) -> LanguageModel:
    """Count the n-grams of all texts, without truncation, and write the model to ``folder``.

    ``folder`` must be accessible from every executor. There is one shard per ``shard_bytes`` of text. A word is treated
    as common once its count reaches about an eighth of a shard's tokens, so no single context can overload a shard.
    Null or empty texts contribute only the end token, and duplicate rows are counted each time. A model trained on
    empty input assigns probability one to every token.
    """
    texts = docs.select(text_or_empty())
    name = uuid.uuid4().hex
    folder_uri = absolute_uri(docs.sparkSession, folder)
    shards = max(
        1,
        math.ceil(
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    store = CountStore(f"{folder_uri}/{name}", shards)
    word_sums = ShardedSum(2, shards, word_route)

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            hashes, codes, _ = token_hashes(batch["text"])
            yield word_sums.packets(np.stack([hashes, np.bincount(codes)]))

    write_words = partial(
        store.write_words, common_count=shard_bytes // (8 * _BYTES_PER_TOKEN)
    )
    _, _, (size, tokens, *word_histogram) = _store_sums(
        map_batches(texts, count_words, PACKET), word_sums, write_words
    )
    packets = _count_ngrams(texts, store, order, size)
    order_discounts = []
    for ngram_order in range(order, 0, -1):
        sums = _ngram_sums(ngram_order, shards)
        packets, partials, (bytes_written, total, *histogram) = _store_sums(
            packets, sums, store.write_ngrams
        )
        size += bytes_written + (
            _store_profiles(partials, store, ngram_order) if ngram_order > 1 else 0
        )
        order_discounts.insert(0, discounts(histogram[:4]))

    unigram_profile = [total, *histogram[:2], sum(histogram[2:])]
    model = LanguageModel(
        folder_uri,
        name,
        shards,
        size,
        tokens,
        sum(word_histogram),
        unigram_profile,
        order_discounts,
    )
    with whole_file(*fs.FileSystem.from_uri(f"{folder_uri}/model.json")) as file:
        file.write(json.dumps(asdict(model)).encode())
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability under the model, and ``base_score`` the same under an add-one smoothed unigram
    baseline. Each row is scored independently and without truncation, regardless of its id. Null texts are treated as
    empty. Empty input returns no rows.
    """
    orders = range(1, len(model.discounts) + 1)
    get_reader = model.store.for_every_worker(
        docs.sparkSession, len(orders), model.size_bytes
    )

    def score_batch(texts: pa.Array) -> Columns:
        ids, counts, offsets = get_reader().tokens(texts)
        ngrams = ngram_columns(ids, offsets, len(orders))
        return model.scores(
            counts,
            offsets,
            (model.weights(get_reader(), ngrams[-order:]) for order in orders),
        )

    return with_struct_fields(docs, apply_text_udf(score_batch, _SCORES_SCHEMA))
