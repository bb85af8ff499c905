from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from quartermill.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from quartermill.llm.token_files import read_tokens, write_tokens
from quartermill.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301aZ1.é漢Σ",
    "  ",
    "'s",
    "the",
    *",!#İßǅ'",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@cache
def both(name):
    path = resolve_tokenizer_path(name)
    return TextEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both(name)
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert encoder.cuts_words
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array(["one\ntwo"]), 0)
    assert ids[:-1].tolist() == tokenizer.encode("one\ntwo").ids


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 300_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_000, MAX_VOCABULARY])
def test_range_coding_round_trips(count, vocabulary):
    ids = (np.random.default_rng(count).zipf(1.2, count) * 7_919 % vocabulary).astype(
        "<u4"
    )
    assert np.array_equal(
        decode_ids(encode_ids(ids, vocabulary), count, vocabulary), ids
    )


def test_range_coder_adapts_to_each_context_order():
    def bits_per_id(ids):
        return 8 * len(encode_ids(np.array(ids, "<u4"), 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 64, 200_000)) < 6.5
    assert bits_per_id(np.tile(rng.permutation(1_000), 200)) < 1
    assert bits_per_id(np.tile(rng.integers(0, 200, 2_001), 100)) < 1.5


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (1_000 - 7 * n, generate_text(n, 10 * n)) for n in range(60)
    ]
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
        block_ids=5_000,
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        ids = [
            *both("word_bpe_49k.json")[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            1,
        ]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        list(map(tuple, read_tokens(spark, str(tmp_path)).orderBy("start").collect()))
        == expected
    )


def test_token_offsets_are_contiguous_across_files(spark, tmp_path, many_partitions):
    write_tokens(
        documents(spark, [(n, "a") for n in range(99)]),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    assert len(list(tmp_path.glob("tokens-*.bin"))) > 1
    assert sorted(row[:2] for row in read_tokens(spark, str(tmp_path)).collect()) == [
        (n, 2 * n) for n in range(99)
    ]


def test_corrupt_block_raises_checksum_error(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, generate_text(1, 500))]),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    # Flip one bit to simulate corruption.
    path = max(tmp_path.glob("tokens-*.bin"), key=lambda file: file.stat().st_size)
    content = bytearray(path.read_bytes())
    content[-20] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(tmp_path)).collect()
