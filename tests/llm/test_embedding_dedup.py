from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from quartermill.llm import embedding_dedup
from quartermill.llm.documents import read_corpus_table
from quartermill.llm.embedding_dedup import IndexConfig, cluster_embeddings
from quartermill.llm.queries import embedding_duplicates
from quartermill.session import literal_table
from tests.llm.corpus import components
from tests.support import bag


def make_embeddings_df(spark, rows):
    df = literal_table(spark, rows, "vec_id long, embedding array<double>")
    return df.repartition(3).selectExpr("*", "'extra' AS node", "'extra' AS kept")


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def reference_groups(vectors):
    adjacency = build_adjacency_matrix(vectors)
    clusters = components(len(vectors), np.argwhere(adjacency))
    return Counter(
        (vec_id, adjacency[vec_id].sum(), min(cluster), vec_id == min(cluster))
        for vec_id, cluster in enumerate(clusters)
    )


@pytest.mark.parametrize("sample_size", [10_000, 200])
def test_high_recall_and_no_false_positives_near_threshold(spark, sample_size):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1_500, 48))
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.47 * rng.standard_normal(base_vectors.shape)]
    )
    index_config = IndexConfig(leaf_size=32, sample_size=sample_size)
    result = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        indexing=index_config,
    )
    actual_degrees = np.array([row.n_links for row in sorted(result.collect())])
    expected_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert 1_000 < expected_degrees.sum() < 2_500
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.98 * expected_degrees.sum()


@pytest.mark.parametrize("noise", [0.1, 0.25])
def test_tiled_dense_cluster_has_exact_edge_counts(spark, as_if_large, noise):
    rng = np.random.default_rng(1)
    cluster = np.ones(16) + noise * rng.standard_normal((150, 16))
    vectors = np.vstack([rng.standard_normal((100, 16)), cluster, [cluster[0]] * 150])
    index_config = IndexConfig(leaf_size=128, spill=0.6, recall=1, block_rows=20)
    result = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        indexing=index_config,
    )
    assert bag(result) == reference_groups(vectors)


def test_hot_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_tiled = embedding_dedup.tiled
    replication_factors = []

    def spy_on_tiled(members, block_rows):
        tiles = original_tiled(members, block_rows)
        replication_factors.append(tiles.count() / members.count())
        return tiles

    monkeypatch.setattr(embedding_dedup, "tiled", spy_on_tiled)
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            np.ones(32) + 0.05 * rng.standard_normal((5_000, 32)),
            rng.standard_normal((40, 32)),
        ]
    )
    index_config = IndexConfig(leaf_size=10_000, block_rows=50)
    result = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        indexing=index_config,
    )
    assert bag(result, "n_links", "kept") == {
        (4_999, True): 1,
        (4_999, False): 4_999,
        (0, True): 40,
    }
    assert replication_factors[0] < 3


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors)) + [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e-300]),
    ]
    rows += [
        (21, [1.0, 0.0, 0.0]),
        (22, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (23, [1e-320, 0.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 21, 22, None]
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (23, 3, 20, False),
    ]
    assert bag(cluster_embeddings(make_embeddings_df(spark, rows))) == Counter(expected)


def test_sample_embeddings_match_brute_force(spark, medium_dir):
    rows = sorted(read_corpus_table(spark, medium_dir, "embeddings").collect())
    assert bag(embedding_duplicates(spark, medium_dir)) == reference_groups(
        np.array([row.embedding for row in rows])
    )


def test_finds_duplicates_injected_into_sample_embeddings(spark, medium_dir, tmp_path):
    base_vectors = np.array(
        [
            row.embedding
            for row in read_corpus_table(spark, medium_dir, "embeddings").collect()
        ]
    )
    noise = (
        np.random.default_rng(3).standard_normal((2, 150, base_vectors.shape[1]))
        * base_vectors.std()
        / 4
    )
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:150] + noise[0],
            base_vectors[:150] + noise[0] + noise[1],
            base_vectors[:5],
        ]
    )
    make_embeddings_df(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = np.array(sorted(embedding_duplicates(spark, str(tmp_path)).collect()))
    expected_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        expected_degrees.sum() > 600
        and (actual[:, 1] <= expected_degrees).all()
        and actual[:, 1].sum() >= 0.99 * expected_degrees.sum()
    )
    assert actual[:, 2].tolist() == [
        component for _, _, component, _ in sorted(reference_groups(vectors))
    ]
