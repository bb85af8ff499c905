from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import suffix_dedup
from quartermill.llm.arrays import lengths_to_offsets
from quartermill.llm.documents import read_corpus_table
from quartermill.llm.queries import repeated_bytes
from quartermill.llm.run_length_index import RunLengthIndex
from quartermill.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import bag


def reference_dedup(rows, min_length, keep_first=False):
    """Deduplicate substrings by brute force, counting every window of ``min_length`` bytes.

    Yields each row's ID, byte count, removed byte count, removed span count and remaining bytes.
    """
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [
            hash(text[offset : offset + min_length])
            for offset in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    first_occurrences = {}
    for (doc_id, _), doc_hashes in sorted(
        zip(rows, hashes_by_doc), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        for offset, window_hash in enumerate(doc_hashes):
            first_occurrences.setdefault(window_hash, (doc_id, offset))
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        removal_mask = np.zeros(len(text), bool)
        for offset, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1 and not (
                keep_first and first_occurrences[window_hash] == (doc_id, offset)
            ):
                removal_mask[offset : offset + min_length] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        yield doc_id, len(text), int(removal_mask.sum()), span_count, np.frombuffer(
            text, np.uint8
        )[~removal_mask].tobytes()


def run_dedup(spark, rows, **options):
    result_df = remove_repeated_substrings(documents(spark, rows), **options)
    return bag(
        result_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
        )
    )


def build_run_length_index(strings, copies):
    offsets = lengths_to_offsets([len(string) for string in strings])
    return RunLengthIndex.build(
        np.frombuffer(b"".join(strings), np.uint8), offsets, np.array(copies)
    )


STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(bytes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(STRINGS, st.sampled_from([1, 1, 1, 3])), min_size=1, max_size=6)
)
def test_matching_statistics_equal_longest_repeat_lengths(entries):
    substring_counts = Counter()
    for string, copies in entries:
        substring_counts.update(
            [
                string[start:end]
                for end in range(len(string) + 1)
                for start in range(end)
            ]
            * copies
        )
    expected = [
        sum(
            substring_counts[string[start:end]] > 1
            for end in range(start + 1, len(string) + 1)
        )
        for string, _ in entries
        for start in range(len(string))
    ]
    assert (
        build_run_length_index(*zip(*entries)).matching_statistics().tolist()
        == expected
    )


def test_duplicates_do_not_increase_run_count():
    text = generate_text(0, 200).encode()
    assert (
        len(build_run_length_index([text], [10**10]).targets)
        == len(build_run_length_index([text], [1]).targets)
        < len(text)
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_dedup_matches_brute_force_reference(spark, keep_first):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"[{passage[:400]}]"),
        (21, f"({passage[:400]})"),
        (22, f"[{passage[-399:]}]"),
        (23, f"({passage[-399:]})"),
        (
            24,
            f"{generate_text(2, 100)} | {generate_text(3, 50)} | {generate_text(2, 100)}",
        ),
        (25, "y" * 400),
        (26, "z" * 401),
        (27, passage[:200]),
        (28, passage[200:400]),
        (29, generate_text(9, 30_000)[40_000:110_000]),
    ]
    assert run_dedup(spark, rows, keep_first=keep_first) == Counter(
        reference_dedup(rows, 400, keep_first)
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_splitting_skewed_anchors_preserves_matches(spark, as_if_large, keep_first):
    rows = [
        (n, edited(generate_text(4, 40), n % 40, n * 7 % 40, word=f"w{n}"))
        for n in range(120)
    ]
    rows += [(200 + n, generate_text(5, 40)) for n in range(60)]
    result = run_dedup(
        spark,
        rows,
        min_length=60,
        anchor_length=44,
        max_variants=3,
        keep_first=keep_first,
    )
    assert result == Counter(reference_dedup(rows, 60, keep_first))


def test_anchor_splits_do_not_inflate_span_count_for_near_duplicates(
    spark, monkeypatch
):
    # Synthetic near-duplicates of a single text.
    rows = [(n, edited(generate_text(4, 150), n * 3, word=f"w{n}")) for n in range(50)]
    span_dfs = []
    segment_dfs = []
    original_shared_segments = suffix_dedup._shared_segments
    monkeypatch.setattr(
        suffix_dedup,
        "_shared_segments",
        lambda *args: segment_dfs.append(original_shared_segments(*args))
        or segment_dfs[-1],
    )
    original_remove_spans = suffix_dedup.remove_spans
    monkeypatch.setattr(
        suffix_dedup,
        "remove_spans",
        lambda docs_df, spans_df: span_dfs.append(spans_df)
        or original_remove_spans(docs_df, spans_df),
    )
    assert run_dedup(spark, rows, max_variants=20) == Counter(
        reference_dedup(rows, 400)
    )
    assert len(segment_dfs) > 1
    assert span_dfs[0].count() <= segment_dfs[0].count()


def test_dedup_preserves_character_boundaries_nulls_and_extra_columns(spark):
    shared_text = generate_text(6, 150)
    docs_df = documents(
        spark, [(1, f"a{shared_text}é1"), (2, f"b{shared_text}è2"), (3, None)]
    )
    result = bag(
        remove_repeated_substrings(docs_df), "doc_id", "text", "start", "_result"
    )
    assert result == Counter(
        (*row, "extra", "extra") for row in [(1, "a1"), (2, "b2"), (3, None)]
    )


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_length=10)


def test_sample_documents_match_brute_force_reference(spark, small_dir):
    rows = read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    expected = Counter(
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in reference_dedup(rows, 400)
    )
    assert bag(repeated_bytes(spark, small_dir)) == expected
