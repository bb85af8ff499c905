from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
import xxhash

from quartermill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    components,
    documents,
    edited,
    lowest,
    generate_text,
    split_words,
)
from tests.support import bag

NEAR_DUPLICATES = [
    (100 + n, edited(generate_text(n % 3, 400), n, 2 * n, word=f"w{n}"))
    for n in range(90)
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    return fingerprints, components(
        len(rows),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("block_rows", [1_000, 2])
def test_clusters_match_all_pairs_reference(spark, as_if_large, block_rows):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    fingerprints, clusters = reference_groups(rows)
    assert any(len({fingerprints[i] for i in cluster}) > 5 for cluster in clusters)
    assert bag(
        cluster_by_simhash(documents(spark, rows), block_rows=block_rows)
    ) == Counter(
        (doc_id, f"{fingerprint:016x}", lowest(rows[i][0] for i in cluster))
        for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    docs_df = documents(spark, rows)
    clusters = set(map(tuple, reference_groups(rows)[1]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, "doc_id") == Counter(
        (lowest(rows[i][0] for i in cluster),) for cluster in clusters
    )
