"""Tests for language identification. All languages are synthetic, except those in the sample data."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermill.llm.documents import read_corpus_table
from quartermill.llm.language_id import (
    LanguageFilterConfig,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from quartermill.llm.queries import predicted_languages
from quartermill.session import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import bag

LETTERS = "abcdefghijklmnoéßжяλ漢字"


def generate_language_text(language, seed, num_words, syllables=12):
    language_rng = Random(language)
    text_rng = Random(seed)
    syllable_pool = [
        "".join(language_rng.choices(LETTERS, k=2)) for _ in range(syllables)
    ]
    suffixes = text_rng.choices(["", "", ",", "-1"], k=num_words)
    return " ".join(
        "".join(text_rng.choices(syllable_pool, k=text_rng.randint(1, 4))) + suffix
        for suffix in suffixes
    )


def make_labelled_df(spark, rows):
    return literal_table(spark, rows, "lang string, text string").repartition(3)


def reference_ngrams(text, orders):
    padded_words = [
        f" {''.join(chars).lower()} "
        for is_letter, chars in groupby(text or "", str.isalpha)
        if is_letter
    ]
    ngrams = (
        word[i : i + order]
        for word in padded_words
        for order in orders
        for i in range(len(word) - order + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def reference_predictions(training_rows, texts, filtering):
    """Yield the expected prediction for each text, using exact sets instead of Bloom filters."""
    doc_counts = Counter(lang for lang, _ in training_rows if lang)
    languages = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    corpora = [
        " ".join(text or "" for label, text in training_rows if label == lang)
        for lang in languages
    ]
    ngram_counts = [reference_ngrams(corpus, filtering.orders) for corpus in corpora]
    frequencies = [
        {ngram: count / total for ngram, count in counts.items()}
        for counts in ngram_counts
        for total in [counts.total()]
    ]
    profiles = [
        {
            ngram
            for ngram, frequency in lang_frequencies.items()
            if frequency >= filtering.min_share
            and frequency * filtering.contrast
            >= max(other.get(ngram, 0) for other in frequencies)
        }
        for lang_frequencies in frequencies
    ]
    for text in texts:
        ngrams = reference_ngrams(text, filtering.orders)
        hits = [
            sum(count for ngram, count in ngrams.items() if ngram in profile)
            for profile in profiles
        ]
        (top_hits, top_lang), (second_hits, second_lang) = sorted(
            zip(hits, languages), key=lambda pair: -pair[0]
        )[:2]
        total = ngrams.total() or 1
        yield top_lang if ngrams else "und", top_hits / total, (
            second_lang if second_hits else "und"
        ), (top_hits - second_hits) / total


def test_large_bloom_filters_match_exact_set_predictions(spark):
    training_rows = [
        (f"l{n % 11}", generate_language_text(n % 11, n, 60)) for n in range(60)
    ]
    training_rows += [
        ("l1", None),
        ("l2", ""),
        (None, generate_language_text(3, 0, 500)),
        *[("l4", generate_language_text(4, 1, 20))] * 2,
        ("mute", "123"),
    ]
    rows = [
        (
            100 + n,
            generate_language_text(n % 12, 100 + n, 1 + n % 7)
            .replace("a", "A")
            .replace("ж", "Ж"),
        )
        for n in range(80)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "12 + 3 = ½ ²"),
        (201, "qqq"),
        (202, generate_language_text(2, 2, 40_000).replace(" ", "")),
    ]
    filtering = LanguageFilterConfig(
        orders=(1, 2, 3, 5), min_share=2e-4, bits_per_ngram=2_000, probes=4
    )
    result = identify_languages(
        documents(spark, rows),
        train_language_filters(make_labelled_df(spark, training_rows), filtering),
    )
    expected = reference_predictions(
        training_rows, [text for _, text in rows], filtering
    )
    assert bag(
        result, "doc_id", "lang_pred", "score", "runner_up", "margin", "words"
    ) == Counter(
        (doc_id, *prediction, "extra")
        for (doc_id, _), prediction in zip(rows, expected)
    )


def test_false_positive_correction_prevents_bias_toward_saturated_filter(spark):
    training_rows = [
        ("rich", generate_language_text(0, n, 300, syllables=200)) for n in range(4)
    ] + [("poor", generate_language_text(1, 0, 12))]
    filters = train_language_filters(
        make_labelled_df(spark, training_rows),
        LanguageFilterConfig(orders=(4, 5), max_bytes=8_192),
    )
    unseen_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    observed_fp_rates = [
        np.mean(filters.masks(unseen_hashes, 0) >> bit & 1) for bit in range(2)
    ]
    assert filters.planes.nbytes == 8_192 and observed_fp_rates[0] > 0.7
    assert observed_fp_rates == pytest.approx(filters.false_positive_rates(), abs=0.01)
    result = identify_languages(
        documents(
            spark, [(n, generate_language_text(1, 10 + n, 2_000)) for n in range(10)]
        ),
        filters,
    ).collect()
    assert all(
        row.lang_pred == "poor" and row.score < observed_fp_rates[0] for row in result
    )


def test_multi_megabyte_text_is_not_truncated(spark):
    filters = train_language_filters(
        make_labelled_df(
            spark,
            [
                ("first", generate_language_text(0, 0, 500)),
                ("last", generate_language_text(1, 0, 500)),
            ],
        )
    )
    text = (
        generate_language_text(0, 1, 2_000) * 150
        + generate_language_text(1, 1, 2_000) * 200
    )
    assert bag(
        identify_languages(documents(spark, [(1, text)]), filters), "lang_pred"
    ) == {("last",): 1}


def test_bilingual_text_reports_both_languages_with_small_margin(spark):
    filters = train_language_filters(
        make_labelled_df(
            spark, [(f"l{n}", generate_language_text(n, 0, 2_000)) for n in range(3)]
        )
    )
    docs = documents(
        spark,
        [
            (1, generate_language_text(2, 1, 400)),
            (
                2,
                f"{generate_language_text(2, 1, 230)} {generate_language_text(1, 1, 170)}",
            ),
        ],
    )
    monolingual, bilingual = (
        identify_languages(docs, filters).orderBy("doc_id").collect()
    )
    assert monolingual.lang_pred == "l2" and {
        bilingual.lang_pred,
        bilingual.runner_up,
    } == {"l1", "l2"}
    assert bilingual.margin < 0.25 and monolingual.margin > 0.5


@pytest.mark.parametrize("languages", [0, 9])
def test_filters_round_trip_through_save_and_load(spark, tmp_path, languages):
    training_rows = [
        (f"língua {n}", generate_language_text(n, n, 80)) for n in range(languages)
    ]
    filtering = LanguageFilterConfig((2, 4), probes=2)
    trained = train_language_filters(make_labelled_df(spark, training_rows), filtering)
    path = f"{tmp_path}/a b/languages.arrow"
    trained.save(spark, path)
    loaded = LanguageFilters.load(spark, path)
    docs = documents(
        spark, [(n, generate_language_text(n, 20 + n, 30)) for n in range(9)]
    )
    assert (loaded.languages, loaded.filtering) == (trained.languages, filtering)
    assert bag(identify_languages(docs, loaded)) == bag(
        identify_languages(docs, trained)
    )


def test_all_texts_are_undetermined_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = identify_languages(docs, train_language_filters(docs))
    assert bag(result, "lang_pred", "score") == {("und", 0.0): len(EDGE_CASE_ROWS)}


def test_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    result = predicted_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir), "doc_id"
    )
    accuracy_expr = F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
    held_out_df = result.filter("held_out")
    row_count, accuracy, min_score, max_score = held_out_df.agg(
        F.count("*"), accuracy_expr, F.min("score"), F.max("score")
    ).first()
    assert row_count > 250 and accuracy > 0.97 and 0 <= min_score <= max_score <= 1
