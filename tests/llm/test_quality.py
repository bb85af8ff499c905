from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermill.llm import quality_rules
from quartermill.llm.boosting import BoostingConfig, fit_trees
from quartermill.llm.documents import read_corpus_table
from quartermill.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_classifier,
)
from quartermill.llm.quality_rules import (
    ThresholdConfig,
    QualityRule,
    drop_rule_violations,
    evaluate_quality_rules,
)
from quartermill.llm.queries import (
    held_out,
    train_quality_model,
    quality_scores,
    quality_verdicts,
)
from quartermill.llm.runtime import stage
from quartermill.session import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import bag

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rule_counts_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a b c"),
        (22, "a b c x a b c d\n \n \nq\nq\nq\r\nq "),
    ]
    rows += [
        (30 + n, generate_text(n, 100, vocabulary=6 + n).replace("er ", "er\n"))
        for n in range(30)
    ]
    assert bag(
        evaluate_quality_rules(documents(spark, rows)), *COUNT_COLUMNS
    ) == Counter(reference_counts(*row) for row in rows)


def test_rule_plans_contain_no_python_udfs(spark, capsys, monkeypatch):
    monkeypatch.setattr(
        quality_rules, "stage", lambda df, purpose: df.explain() or stage(df, purpose)
    )
    evaluate_quality_rules(documents(spark, EDGE_CASE_ROWS)).explain()
    plans = capsys.readouterr().out
    assert not any(node in plans for node in ("Python", "Pandas", "InArrow"))


def test_thresholds_are_per_source_with_language_fallback(spark, as_if_large):
    def generate_hashtag_text(seed):
        return generate_text(seed, 100).replace(" ", " #")

    rows = [(n, generate_text(n, 100), "en", "news") for n in range(300)]
    rows += [(n, generate_hashtag_text(n), "en", "tags") for n in range(300, 360)]
    rows += [
        (400, generate_hashtag_text(1), "en", "news"),
        (401, generate_hashtag_text(2), "en", None),
        (402, generate_hashtag_text(3), "rare", "news"),
    ]
    docs = literal_table(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    rejected = {
        row.doc_id: row.broken_rules
        for row in evaluate_quality_rules(docs).where("NOT kept").collect()
    }
    assert rejected.keys() == {400, 401, 402} and all(
        "symbols" in rules for rules in rejected.values()
    )
    assert bag(drop_rule_violations(docs)) == Counter(
        row for row in rows if row[0] not in rejected
    )


@pytest.mark.parametrize("usual", [12, 120])
def test_rare_and_null_languages_fall_back_to_corpus_thresholds(spark, usual):
    # Synthetic low-quality text: prose with symbols prepended to its words.
    low_quality_text = generate_text(0, 100).replace(" ", " #$")
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(usual)]
    rows += [
        (200, generate_text(200, 100), "rare", "news"),
        (201, generate_text(201, 100), None, None),
    ]
    rows += [
        (300, low_quality_text, "rare", "news"),
        (301, low_quality_text, None, None),
    ]
    docs = literal_table(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    rejected = {
        row.doc_id: row.broken_rules
        for row in evaluate_quality_rules(docs).where("NOT kept").collect()
    }
    assert rejected.keys() == {300, 301} and all(
        "symbols" in rules for rules in rejected.values()
    )
    assert bag(drop_rule_violations(docs)) == Counter(rows[:-2])


def test_rule_filter_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = drop_rule_violations(docs)
    assert filtered_df.columns == docs.columns
    assert bag(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if not reference_counts(*row)[-1]
    )


def test_rules_accept_high_quality_and_reject_low_quality_documents(spark, medium_dir):
    labelled_df = quality_verdicts(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_rule_results_match_exact_quartile_reference(spark):
    rng = np.random.default_rng(0)
    rule = QualityRule("symbols", "try_divide(n_symbols, n_words)", 0, also_low=True)
    groups = [
        ("en", "a", 150, 40),
        ("en", "b", 90, 400),
        ("en", "rare", 20, 150),
        ("xx", None, 20, 500),
    ]
    symbol_counts = {
        (lang, source): rng.gamma(6, mean / 6, size).astype(int)
        for lang, source, size, mean in groups
    }
    rows = [
        (*group, int(count))
        for group, counts in symbol_counts.items()
        for count in counts
    ]
    doc_rows = [
        (n, generate_text(n, 100) + "#" * count, *group)
        for n, (*group, count) in enumerate(rows)
    ]
    docs = literal_table(
        spark, doc_rows, "doc_id long, text string, lang string, source string"
    )
    passed_by_id = dict(
        evaluate_quality_rules(docs, ThresholdConfig([rule], reach=0.5))
        .select("doc_id", "kept")
        .collect()
    )
    for n, (lang, source, count) in enumerate(rows):
        samples = (
            symbol_counts[lang, source],
            [row[2] for row in rows if row[0] == lang],
            [row[2] for row in rows],
        )
        source_weight, lang_weight = (
            min(1, len(sample) / ThresholdConfig.min_group) for sample in samples[:2]
        )
        weights = (
            source_weight,
            (1 - source_weight) * lang_weight,
            (1 - source_weight) * (1 - lang_weight),
        )
        q1, q3 = np.dot(
            weights, [np.quantile(sample, [0.25, 0.75]) for sample in samples]
        )
        margin = q3 - q1 - abs(count - (q1 + q3) / 2)
        assert (
            passed_by_id[n] == (margin >= 0)
            or abs(margin) <= 2 * ThresholdConfig.precision * q3
        )
    assert 0.6 < np.mean(list(passed_by_id.values())) < 0.9


def reference_tree(features, residuals, hessians, row_indices, depth, splits, config):
    """Fit a tree by exhaustive split search, returning a leaf value or (feature, threshold, left, right)."""

    def score_node(indices):
        return sum(residuals[indices]) ** 2 / (
            sum(hessians[indices]) + config.leaf_penalty
        )

    children = {
        split: [
            row_indices[features[row_indices, split[0]] <= split[1]],
            row_indices[features[row_indices, split[0]] > split[1]],
        ]
        for split in splits
    }
    best_split = max(splits, key=lambda split: sum(map(score_node, children[split])))
    if (
        not depth
        or (sum(map(score_node, children[best_split])) - score_node(row_indices)) / 2
        <= config.least_gain
    ):
        return (
            config.learning_rate
            * sum(residuals[row_indices])
            / (sum(hessians[row_indices]) + config.leaf_penalty)
        )
    return *best_split, *(
        reference_tree(features, residuals, hessians, child, depth - 1, splits, config)
        for child in children[best_split]
    )


def predict_with_tree(tree, row):
    return (
        predict_with_tree(tree[3] if row[tree[0]] > tree[1] else tree[2], row)
        if isinstance(tree, tuple)
        else tree
    )


def test_boosted_trees_match_exhaustive_search_reference():
    rng = np.random.default_rng(1)
    config = BoostingConfig(trees=5, depth=3, bins=8)
    features = rng.random((400, 3))
    labels = (
        features[:, 0] + features[:, 1] * features[:, 2] + rng.random(400) / 2 > 1
    ).astype(float)
    splits = [
        (feature, np.quantile(features[:, feature], step / 8))
        for feature in range(3)
        for step in range(1, 8)
    ]
    margins = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))
    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-margins))
        tree = reference_tree(
            features,
            labels - probs,
            probs * (1 - probs),
            np.arange(400),
            3,
            splits,
            config,
        )
        margins += [predict_with_tree(tree, row) for row in features]
    assert fit_trees(features, labels, config).probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    predicted = (
        fit_trees(features[:3_000], labels[:3_000]).probabilities(features[3_000:])
        > 0.5
    )
    assert (predicted == labels[3_000:]).mean() > 0.97


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    rows = (
        quality_scores(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.92
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    flipped_labels = labels.withColumn(
        "quality", F.when(held_out(4), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    assert np.array_equal(
        train_quality_model(docs, labels).leaves,
        train_quality_model(docs.repartition(5), flipped_labels).leaves,
    )


def test_training_respects_max_examples(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir)
    model = train_classifier(
        docs, docs.selectExpr("doc_id", "1 AS quality"), max_examples=9
    )
    assert model.prior == pytest.approx(np.log(10))


def test_edge_case_scores_depend_only_on_text(spark, medium_dir):
    model = train_quality_model(
        read_corpus_table(spark, medium_dir),
        read_corpus_table(spark, medium_dir, "labels"),
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    expected = Counter(
        (row.doc_id, row.text, "extra") for row in scored if row.predicted
    )
    assert bag(drop_low_quality(docs, model), "doc_id", "text", "score") == expected


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = literal_table(
        spark,
        [(4, None), (None, 1), (5, 0), (5, 1), (6, 7), (99, 1)],
        "doc_id long, quality int",
    )
    assert bag(
        score_quality(docs, train_classifier(docs, labels)), "score", "predicted"
    ) == {(0.5, 0): len(EDGE_CASE_ROWS)}
