from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.llm.documents import read_corpus_table
from quartermill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from quartermill.llm.queries import hard_negatives
from quartermill.llm.strassen import packed_product, strassen_product
from quartermill.session import literal_table
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import bag


def reference_triples(rows, anchor_stride):
    """Yield the expected triples by scoring every anchor against every row with arbitrary-precision integers."""
    valid_by_id = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and abs(256 * x) < 2**63 for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, vector)), (label, vector)
            )
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, (label, vector) in valid_by_id.items()
    }
    for anchor_id in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        anchor_label, vector = quantized[anchor_id]
        scored = [
            (sum(a * b for a, b in zip(vector, candidate)), candidate_id, label)
            for candidate_id, (label, candidate) in quantized.items()
        ]
        ranked = sorted(
            (row for row in scored if -(2**63) <= row[0] < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[:10], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@settings(deadline=None, max_examples=60)
@given(
    st.tuples(*[st.integers(0, 21)] * 3),
    st.integers(1, 5),
    st.sampled_from([3, 2**28, 2**63]),
)
def test_strassen_product_matches_numpy_matmul(dims, leaf_size, max_magnitude):
    rng = np.random.default_rng(dims)
    a, b = (
        rng.integers(-max_magnitude, max_magnitude, shape)
        for shape in (dims[:2], dims[1:])
    )
    assert np.array_equal(strassen_product(a, b, leaf_size), a @ b)


@settings(deadline=None, max_examples=120)
@given(
    st.tuples(*[st.integers(0, 21)] * 3),
    st.integers(1, 5),
    st.sampled_from([3, 2**8, 2**13, 2**28]),
)
def test_packed_product_matches_numpy_matmul(dims, leaf_size, max_magnitude):
    rng = np.random.default_rng(dims)
    a, b = (
        rng.integers(-max_magnitude, max_magnitude, shape)
        for shape in (dims[:2], dims[1:])
    )
    assert np.array_equal(
        packed_product(a, b, int(np.abs(a @ b).max(initial=0)), leaf_size), a @ b
    )


@pytest.mark.parametrize(
    "bound", [2**bits - offset for bits in (15, 20, 31) for offset in (1, 0)]
)
def test_boundary_values_do_not_overflow_into_adjacent_lanes(bound):
    a = np.array([[1], [-1], [0]])
    b = np.random.default_rng(0).choice([-bound, -1, 0, bound], (1, 1_001))
    assert np.array_equal(packed_product(a, b, bound), a @ b)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(block_rows=20, stripe_rows=90, tile_rows=19)],
)
def test_edge_case_rows_match_brute_force(spark, as_if_large, mining):
    rng = Random(0)

    def make_vector(length=37):
        return [rng.choice([-0.004, 0.0, 0.004, 0.008]) for _ in range(length)]

    shared_vector = make_vector()
    rows = [
        (
            vec_id,
            rng.choice("aaabc"),
            shared_vector if vec_id % 3 == 0 else make_vector(),
        )
        for vec_id in range(-20, 330)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 37,
        make_vector(5),
        make_vector(300),
        [None, 1.0],
        [math.nan],
        [math.inf],
        [1e300],
    ]
    edge_cases += [[1e9] * 37, [-1e9] * 37, [1e9, -1e9], [2e7], [5e6]]
    rows += [
        (400 + 5 * i + offset, "ab"[offset], values)
        for i, values in enumerate(edge_cases)
        for offset in (0, 1)
    ]
    rows += [
        (None, "a", shared_vector),
        (500, None, shared_vector),
        (505, "alone", shared_vector),
        rows[20],
        (5, "a", make_vector()),
    ]
    df = literal_table(
        spark, rows, "vec_id long, label string, embedding array<double>"
    ).repartition(3)
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMNS, "cell", "lows", "is_anchor", "rank"]
    }
    result = mine_hard_negatives(
        df.withColumns(extra_columns), F.col("vec_id") % 5 == 0, mining
    )
    assert bag(result) == Counter(reference_triples(rows, 5))


def test_sample_embeddings_match_brute_force(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "embeddings")
        .select("vec_id", "label", "embedding")
        .collect()
    )
    result = hard_negatives(spark, medium_dir)
    expected = Counter(reference_triples(rows, 100))
    assert expected and bag(result) == expected
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_breaks_ties_by_lowest_id_regardless_of_label(spark):
    rows = [
        (0, 0, [1.0, 0.0]),
        (1, 0, [1.0, 1.0]),
        *((vec_id, 1 + vec_id % 7, [0.5, 0.25]) for vec_id in range(2, 3_000)),
    ]
    df = literal_table(spark, rows, "vec_id long, label int, embedding array<double>")
    result = mine_hard_negatives(df, F.col("vec_id") == 0, MiningConfig(tile_rows=50))
    assert bag(result) == Counter(
        (0, 1, rank, rank + 1, 65_536, 32_768) for rank in range(1, 11)
    )
