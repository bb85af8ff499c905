"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh 2016).

Each bit position is assigned a non-zero vector over GF(2) with ``radius + 1`` coordinates, and each non-zero
vector ``v`` defines a mask of the positions that are not orthogonal to it. Any ``radius`` vectors are
orthogonal to some ``v``, so two fingerprints within the radius match under that mask, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import get_binary_buffers
from quartermill.llm.buckets import build_similarity_edges, with_component_aggregates
from quartermill.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    text_or_empty,
)
from quartermill.llm.runtime import Batches, Columns, map_batches, stage

FINGERPRINT_BITS = 64


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed 64-bit masks. For any ``radius`` bits, some mask clears them all."""
    vectors = range(1, 2 ** (radius + 1))
    masks = [
        sum(
            (v & vectors[bit % len(vectors)]).bit_count() % 2 << bit
            for bit in range(FINGERPRINT_BITS)
        )
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, seed: int, block_rows: int
) -> DataFrame:
    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = get_binary_buffers(batch["text"])
            fingerprints = [
                fingerprint(data[start:end].tobytes(), shingle_words, seed)
                for start, end in pairwise(offsets)
            ]
            yield *batch.drop_columns("text").columns, fingerprints

    def within_radius(batch: pa.RecordBatch) -> np.ndarray:
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius

    texts_df = docs.select("doc_id", *document_key(), text_or_empty())
    fingerprints_df = stage(
        map_batches(
            texts_df, compute_fingerprints, f"doc_id long, {KEY_SCHEMA}, node long"
        ),
        "fingerprints",
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in set(covering_masks(radius))
    ]
    buckets_df = (
        fingerprints_df.select("node")
        .distinct()
        .withColumn("bucket", F.explode(F.array(*bucket_keys)))
    )
    return with_component_aggregates(
        fingerprints_df,
        build_similarity_edges(buckets_df, within_radius, block_rows),
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(*KEY_COLUMNS)).alias("first_key"),
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    seed: int = 42,
    block_rows: int = 1_000,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` (the lowest id in its cluster).

    Clusters are connected components of fingerprints within Hamming distance ``radius``. Fingerprints are
    deduplicated before the search. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null or blank texts have fingerprint zero and are clustered like any other. Duplicate rows are preserved.
    Rows with a null id are included, and ``component_id`` is null only if every id in the cluster is null.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    return _assign_components(docs, shingle_words, radius, seed, block_rows).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    seed: int = 42,
    block_rows: int = 1_000,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, with all columns, choosing the lowest id (nulls last)."""
    clustered_df = _assign_components(docs, shingle_words, radius, seed, block_rows)
    first_keys_df = clustered_df.filter(
        F.struct(*KEY_COLUMNS) == F.col("first_key")
    ).select(*KEY_COLUMNS)
    deduplicated_df = docs.select(
        *document_key(), F.struct("*").alias("row")
    ).dropDuplicates(KEY_COLUMNS)
    return deduplicated_df.join(first_keys_df, KEY_COLUMNS, "semi").select("row.*")
