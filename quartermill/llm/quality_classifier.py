"""Document quality scoring with gradient-boosted trees, using only features computed from the full text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    flatten_list_array,
)
from quartermill.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from quartermill.llm.documents import (
    apply_text_udf,
    text_or_empty,
    rebatch_by_text_bytes,
)
from quartermill.llm.runtime import (
    Batches,
    Columns,
    sample_by_hash,
    map_batches,
    stage_and_count,
)
from quartermill.llm.words import Words

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+",
    "markup": b"|<>{}[]/\\_",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def _diversity_ratios(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct code count and most frequent code's count, as fractions of the row length."""
    keys = np.sort(offsets_to_row_indices(offsets) << 32 | codes)
    starts = run_starts(keys)
    row_indices = keys[starts] >> 32
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(starts, append=len(keys)))
    sizes = np.maximum(np.diff(offsets), 1)
    return np.bincount(row_indices, minlength=len(sizes)) / sizes, max_counts / sizes


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_binary_buffers(texts)
    counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        "bytes": np.diff(offsets),
        "entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            name: frequencies[:, list(members)].sum(axis=1)
            for name, members in BYTE_CLASSES.items()
        },
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    repeats_previous = (
        np.diff(offsets_to_row_indices(words.offsets) << 32 | words.codes, prepend=-1)
        == 0
    )
    word_metrics = {
        "word_length": lengths,
        "short_words": lengths <= 3,
        "long_words": lengths > 20,
        "echoes": repeats_previous,
    }
    distinct_ratio, top_ratio = _diversity_ratios(words.codes, words.offsets)
    return {
        "words": counts,
        "distinct_words": distinct_ratio,
        "top_word": top_ratio,
        **{
            name: row_sums(values, words.offsets) / np.maximum(counts, 1)
            for name, values in word_metrics.items()
        },
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    counts = split_texts.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    distinct_ratio, top_ratio = _diversity_ratios(
        lines.dictionary_encode().indices.to_numpy(), offsets
    )
    sentence_counts = row_sums(
        pc.ends_with(lines, ".").to_numpy(zero_copy_only=False), offsets
    )
    return {
        "lines": counts,
        "distinct_lines": distinct_ratio,
        "top_line": top_ratio,
        "sentence_lines": sentence_counts / counts,
    }


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of byte, word and line statistics per text."""
    return np.column_stack(
        list(
            (
                _byte_features(texts) | _word_features(texts) | _line_features(texts)
            ).values()
        )
    )


def _build_training_examples(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_text_bytes(batches):
        features = extract_document_features(batch["text"])
        yield batch["draw"], batch["label"], list_array(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train boosted trees on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` documents are sampled by id hash; only their ids are broadcast and only
    their features are collected. Null ids, other label values and documents with conflicting labels are
    ignored. Duplicate ids produce a single example. If no examples remain, every score is 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    candidates, num_candidates = stage_and_count(
        valid_labels.withColumn("draw", F.xxhash64("doc_id")), "labels"
    )
    sampled_labels = sample_by_hash(candidates, "draw", num_candidates, max_examples)
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = map_batches(
        labelled_docs,
        _build_training_examples,
        "draw long, label double, features array<double>",
    )
    training_table = (
        examples.groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    values, _ = flatten_list_array(training_table["features"].combine_chunks())
    num_features = extract_document_features(pa.array([""])).shape[1]
    return fit_trees(
        values.reshape(-1, num_features), training_table["label"].to_numpy(), config
    )


def _score_column(model: BoostedTrees) -> Column:
    return apply_text_udf(
        lambda texts: [model.probabilities(extract_document_features(texts))],
        "score double",
    )["score"]


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with those names are replaced. Rows are scored independently, and null text is treated as empty.
    """
    return docs.withColumn("score", _score_column(model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, preserving the input schema."""
    return docs.filter(_score_column(model) >= threshold)
