from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quartermill.llm.piece_lattice import Chunk, PieceLattice
from quartermill.llm.queries import sentence_piece_ids
from quartermill.llm.sentence_pieces import (
    boundary_states,
    decode_pieces,
    encode_pieces,
)
from quartermill.llm.tokens import resolve_tokenizer_path
from quartermill.session import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *" \nab=.é漢🙂\U0010fffd",
    "   ",
    "the",
    "ing",
    "tion",
    "inter",
    "national",
    "aaaa",
    "=====",
]


def bpe_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def unigram_model():
    """Return a serialized synthetic unigram model with no byte fallback and distinct scores for equal-length pieces."""
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    pieces = [
        "▁",
        *(
            "".join(letters)
            for length in (1, 2, 3)
            for letters in product("anerit", repeat=length)
        ),
        "▁er",
    ]
    for piece, noise in zip(pieces, np.random.default_rng(0).permutation(4_096)):
        model.pieces.add(piece=piece, score=-len(piece) - noise / 1_024)
    return model.SerializeToString()


@cache
def bpe_lattice():
    return PieceLattice(Path(bpe_path()).read_bytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=60).map("".join),
    st.integers(16, 40),
)
def test_chunked_scan_matches_bpe_encoding_for_any_chunk_boundary(text, chunk_size):
    lattice = bpe_lattice()
    normalized = lattice.processor.normalize(text)
    chunks = [
        Chunk(normalized, start, min(start + chunk_size, len(normalized)))
        for start in range(0, len(normalized), chunk_size)
    ]
    states = boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    token_ids = np.concatenate(list(map(lattice.backtrace, chunks, states, states[1:])))
    assert (
        token_ids.tolist()
        == lattice.encode([normalized])[0].tolist()
        == lattice.processor.encode(text)
    )


@pytest.mark.parametrize("count", [1, 2, 5, 6])
def test_boundary_states_match_highest_scoring_path(count):
    matrices = np.random.default_rng(count).random((count, 3, 3))
    paths = [(0, *states) for states in product(range(3), repeat=count)]
    best_path = max(
        paths, key=lambda path: matrices[np.arange(count), path[:-1], path[1:]].sum()
    )
    assert boundary_states(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_size", [50, 32_768])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, many_partitions, chunk_size
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 400).replace(" ", "")),
        (21, " " * 333),
    ]
    encoded = encode_pieces(documents(spark, rows), bpe_path(), chunk_size)
    result = encoded.select(
        "doc_id", "ids", decode_pieces(spark, "ids", bpe_path())
    ).collect()
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result
    ) == Counter(
        (doc_id, tuple(bpe_lattice().processor.encode(text or "")), text or "")
        for doc_id, text in rows
    )


def test_unigram_encoding_returns_viterbi_pieces(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(unigram_model())
    processor = SentencePieceProcessor(model_proto=unigram_model())
    texts = [generate_text(n, 30).replace(" ", " " * (n % 3)) for n in range(30)] + [
        " " * 99,
        "",
        "er",
    ]
    encoded = encode_pieces(
        documents(spark, list(enumerate(texts))), str(tmp_path / "unigram.model"), 7
    )
    # Compare sorted IDs because the same pieces in a different order have the same score.
    assert [sorted(row.ids) for row in sorted(encoded.collect())] == list(
        map(sorted, processor.encode(texts))
    )
    assert dict(encoded.select("doc_id", "round_trip").collect()) == {
        doc_id: processor.decode(processor.encode(text)) == text
        for doc_id, text in enumerate(texts)
    }


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 264, 264, 2], [0, 264], [None, -1, 32_000], [200, 264]]
    df = literal_table(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    decoded = [
        text
        for _, text in sorted(
            df.select("n", decode_pieces(spark, "ids", bpe_path())).collect()
        )
    ]
    assert decoded == [None, "", "a a", " ⁇  a", " ⁇ " * 3, "\ufffd a"]


def test_sample_documents_round_trip(spark, small_dir):
    assert {
        row.round_trip for row in sentence_piece_ids(spark, small_dir).collect()
    } == {True}
