"""Viterbi search over a SentencePiece lattice, within one chunk of normalised text.

For a unigram model, a path's score is the sum of its piece scores. For a BPE model, the score is zero if
applying the merges to the concatenation of any two adjacent pieces reproduces those pieces, and negative
infinity otherwise. Exactly one path scores zero, and it is the BPE encoding.

The *state* at a chunk boundary is the piece containing the last character before it. A *break* is a position
between two characters that are never adjacent within a piece. Every path passes through a break, so the
*words* between breaks are encoded once and cached.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from quartermill.llm.arrays import get_binary_buffers
from quartermill.llm.tokens import ID, WordCache

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 500_000

State = tuple[int, str]  # (end position, piece)
Paths = dict[
    int, tuple[float, str]
]  # reachable position -> (best score, piece ending there)


class Chunk(NamedTuple):
    """The range ``text[start:stop]``, with the maximum piece length of context on each side."""

    text: str
    start: int
    stop: int


def _build_byte_break_table(bigrams: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that are guaranteed to have a break between them."""
    is_break = np.ones((256, 256), bool)
    is_break[:, 0x80:0xC0] = False
    for left, right in bigrams:
        is_break[left.encode()[-1], right.encode()[0]] = False
    return is_break.ravel()


class PieceLattice:
    """Encodes normalised text with a unigram or BPE model that has no user-defined or unused pieces."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        piece_types = model_format.ModelProto.SentencePiece
        has_unsupported = any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
        trainer_spec = proto.trainer_spec
        if has_unsupported or trainer_spec.model_type not in (
            trainer_spec.UNIGRAM,
            trainer_spec.BPE,
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.processor = SentencePieceProcessor(model_proto=model)
        self.byte_fallback = trainer_spec.byte_fallback
        self._merges = trainer_spec.model_type == trainer_spec.BPE
        vocab = [
            (piece_id, piece)
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece_types.NORMAL
        ]
        self._ids = {
            piece.piece: np.array(piece_id, ID).tobytes() for piece_id, piece in vocab
        }
        self._scores = {piece.piece: piece.score for _, piece in vocab}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:length] for piece in self._scores for length in range(1, len(piece))
        }
        self.longest_piece = max(map(len, self._scores))
        self._neighbours = {
            left + right for piece in self._scores for left, right in pairwise(piece)
        }
        self._is_break = _build_byte_break_table(self._neighbours)
        self._weights: dict[str, dict[str, float]] = {}
        self._pair_count = 0
        self._memo = WordCache(lambda words: list(map(self._encode_word, words)))

    def _merged(self, text: str) -> list[str]:
        """Apply BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no pair forms a piece."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _weight(self, previous: str, piece: str) -> float:
        """Return the transition weight from ``previous`` to ``piece``. ``previous`` is empty at a break."""
        if self._merges:
            weight = (
                0.0
                if self._merged(previous + piece)
                == ([previous, piece] if previous else [piece])
                else -np.inf
            )
        else:
            weight = self._scores.get(piece, self._unknown_score)
        if self._pair_count < _PAIR_CACHE_SIZE:
            self._weights.setdefault(previous, {})[piece] = weight
            self._pair_count += 1
        return weight

    def _paths(self, text: str, entry: State, stop: int) -> Paths:
        """Run Viterbi from ``entry`` over pieces starting before ``stop``. Any single character counts as a piece."""
        scores = self._scores
        prefixes = self._prefixes
        neg_inf = -np.inf
        text_length = len(text)
        paths = {entry[0]: (0.0, entry[1])}
        for start in range(entry[0], stop):
            if start not in paths:
                continue
            path_score, previous = paths[start]
            weights = self._weights.get(previous) or {}
            piece = text[start]
            end = start + 1
            while True:
                weight = weights.get(piece)
                if weight is None:
                    weight = (
                        self._weight(previous, piece)
                        if piece in scores or end == start + 1
                        else neg_inf
                    )
                if weight > neg_inf and (
                    end not in paths or path_score + weight > paths[end][0]
                ):
                    paths[end] = path_score + weight, piece
                if end == text_length or piece not in prefixes:
                    break
                end += 1
                piece = text[start:end]
        return paths

    def _traced(self, paths: Paths, start: int, end: int) -> bytes:
        packed_ids = []
        while end > start:
            piece = paths[end][1]
            packed_ids.append(self._ids.get(piece) or self._unknown(piece))
            end -= len(piece)
        return b"".join(reversed(packed_ids))

    def _unknown(self, character: str) -> bytes:
        byte_ids = [
            self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]
        return np.array(
            byte_ids if self.byte_fallback else self.processor.unk_id(), ID
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        return self._traced(self._paths(word, (0, ""), len(word)), 0, len(word))

    def encode(self, normalised_texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Each text must start and end at a break."""
        data, offsets = get_binary_buffers(
            pa.array(normalised_texts, pa.large_string())
        )
        is_break = self._is_break.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return self._memo.encode(data, offsets, np.flatnonzero(is_break) + 1)

    def _states(self, text: str, boundary: int) -> list[State]:
        spans = [
            (start, end)
            for start in range(max(boundary - self.longest_piece, 0), boundary)
            for end in range(boundary, min(start + self.longest_piece, len(text)) + 1)
        ]
        states = [
            (end, text[start:end])
            for start, end in spans
            if end == start + 1 or text[start:end] in self._scores
        ]
        return states or [(0, "")]

    def _outer_breaks(self, chunk: Chunk) -> tuple[int, int] | None:
        def find_first_break(positions: Iterable[int]) -> int | None:
            return next(
                (
                    i
                    for i in positions
                    if not i or chunk.text[i - 1 : i + 1] not in self._neighbours
                ),
                None,
            )

        positions = range(chunk.start, chunk.stop)
        first_break = find_first_break(positions)
        return (
            None
            if first_break is None
            else (first_break, find_first_break(reversed(positions)))
        )

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best path score from each entry state to each exit state, up to a shared additive constant."""
        text, start, stop = chunk
        entries = self._states(text, start)
        exits = self._states(text, stop)

        def score_exits(entry: State) -> list[float]:
            paths = self._paths(text, entry, stop)
            return [
                paths[end][0] if end in paths and paths[end][1] == piece else -np.inf
                for end, piece in exits
            ]

        if not (breaks := self._outer_breaks(chunk)):
            return np.array([score_exits(entry) for entry in entries])
        first_break, last_break = breaks
        entry_scores = [
            self._paths(text, entry, first_break).get(first_break, (-np.inf,))[0]
            for entry in entries
        ]
        return np.add.outer(entry_scores, score_exits((last_break, "")))

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the ids of the pieces that start in the chunk, along the best path between the given states."""
        text, start, stop = chunk
        entry, (end, _) = (
            self._states(text, start)[entry_state],
            self._states(text, stop)[exit_state],
        )
        packed_ids = b""
        if breaks := self._outer_breaks(chunk):
            first_break, last_break = breaks
            packed_ids = self._traced(
                self._paths(text, entry, first_break), entry[0], first_break
            )
            packed_ids += self.encode([text[first_break:last_break]])[0].tobytes()
            entry = last_break, ""
        return np.frombuffer(
            packed_ids + self._traced(self._paths(text, entry, stop), entry[0], end), ID
        )
