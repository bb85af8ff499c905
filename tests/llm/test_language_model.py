from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quartermill.llm import ngram_store, packets
from quartermill.llm.hash_arrays import HashArray, map_arrays, save_arrays
from quartermill.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    score_texts,
    train_language_model,
)
from quartermill.llm.ngram_store import CountStore, MappedCounts
from quartermill.llm.packets import sum_by_key
from quartermill.llm.queries import perplexity_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)

END, START = " end", " start"
TRAINING_ROWS = EDGE_CASE_ROWS + [(100 + n, generate_text(n, 200)) for n in range(40)]


def reference_tokens(text):
    return [*split_words(ascii_lower(text)), END]


def reference_ngrams(text, order):
    padded = [START] * (order - 1) + reference_tokens(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def reference_model(counts, vocab_size):
    """Recursively build an interpolated modified Kneser-Ney probability function from the highest-order counts."""
    if next(iter(counts)) == ():
        return lambda ngram: 1 / (vocab_size + 1)
    lower_order_prob = reference_model(
        Counter(ngram[1:] for ngram in counts), vocab_size
    )
    n = Counter(counts.values())
    discounts = [0] + [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        context = ngram[:-1]
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (
            (discounted_count + backoff_mass[context] * lower_order_prob(ngram[1:]))
            / totals[context]
            if totals[context]
            else lower_order_prob(ngram[1:])
        )

    return probability


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 100_000), (3, 30_000), (4, 10**6), (3, 10_000)]
)
def test_scores_match_reference_kneser_ney_model(
    spark, tmp_path, monkeypatch, order, shard_bytes
):
    monkeypatch.setattr(packets, "FAN_OUT", 3)
    train_language_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), order, shard_bytes
    )
    model = LanguageModel.load(spark, str(tmp_path))
    token_counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokens(text)
    )
    assert (model.tokens, model.words) == (token_counts.total(), len(token_counts))
    probability = reference_model(
        Counter(
            ngram
            for _, text in TRAINING_ROWS
            for ngram in reference_ngrams(text, order)
        ),
        len(token_counts),
    )

    rows = EDGE_CASE_ROWS + [
        (200 + n, generate_text(500 + n, 150, 20_000)) for n in range(5)
    ]
    scored = score_texts(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        counts = [token_counts[token] for token in reference_tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        smoothed_total = token_counts.total() + len(token_counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in counts)
        )
        assert row.score == pytest.approx(
            sum(
                math.log10(probability(ngram))
                for ngram in reference_ngrams(row.text, order)
            )
        )


def test_probabilities_sum_to_one_in_any_context(spark, tmp_path):
    model = train_language_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), shard_bytes=60_000
    )
    mapped_counts = MappedCounts(model.store)
    vocabulary = np.unique(
        mapped_counts.tokens(
            pa.array(["unseen", *(text or "" for _, text in TRAINING_ROWS)])
        )[0]
    )
    for context in ("er er", "echo echo", "unseen er", "er unseen"):
        ids = mapped_counts.tokens(pa.array([context]))[0]
        ngrams = np.stack(np.broadcast_arrays(ids[0], ids[1], vocabulary))
        weights = [model.weights(mapped_counts, ngrams[-order:]) for order in (1, 2, 3)]
        assert model.probabilities(weights).sum() == pytest.approx(1)


def test_model_on_unmounted_store_is_fetched_by_spark(spark, tmp_path, monkeypatch):
    def train_and_score():
        docs = documents(spark, TRAINING_ROWS)
        return sorted(
            row.score
            for row in score_texts(
                docs, train_language_model(docs, f"{tmp_path}/a b")
            ).collect()
        )

    mounted_scores = train_and_score()
    monkeypatch.setattr(CountStore, "is_mounted", lambda store: False)
    assert train_and_score() == mounted_scores
    monkeypatch.setattr(ngram_store, "MAX_FETCHED_BYTES", 0)
    assert train_and_score() == mounted_scores


def test_hot_context_does_not_skew_shards(spark, tmp_path):
    rows = [
        (n, " ".join(f"hot context w{n}-{word}" for word in range(500)))
        for n in range(20)
    ]
    model = train_language_model(
        documents(spark, rows), str(tmp_path), shard_bytes=25_000
    )
    for order in (2, 3):
        shard_sizes = [
            len(map_arrays(model.store.file(order, shard))["counts"].values)
            for shard in range(model.shards)
        ]
        assert len(shard_sizes) == 8 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert model.discounts == [FALLBACK_DISCOUNTS] * 3
    scored = score_texts(documents(spark, EDGE_CASE_ROWS), model)
    assert {(row.n_known, row.base_score, row.score) for row in scored.collect()} == {
        (0, 0, 0)
    }


def test_model_outperforms_add_one_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    rows = perplexity_scores(spark, medium_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("size", [0, 1, 17, 20_000])
def test_memory_mapped_hash_array_finds_only_stored_keys(tmp_path, size):
    hashes = np.random.default_rng(size).integers(0, 2**64, size + 500, np.uint64)
    save_arrays(
        (tmp_path / "table").as_uri(),
        {"table": HashArray.build(hashes[:size], np.arange(1, size + 1))},
    )
    allocated_before = pa.total_allocated_bytes()
    table = map_arrays(f"{tmp_path}/table")["table"]
    assert pa.total_allocated_bytes() - allocated_before < 4_096
    assert table.get(hashes).tolist() == [*range(1, size + 1), *[0] * 500]


def test_sum_by_key_handles_ids_that_overflow_a_packed_key():
    ngrams = np.random.default_rng(0).choice([1, 2**31, 2**33], (4, 500))
    table = sum_by_key(np.vstack([ngrams, np.ones(500, np.int64)]))
    assert [(tuple(row[:-1]), row[-1]) for row in table.T] == sorted(
        Counter(map(tuple, ngrams.T)).items()
    )
