"""SentencePiece encoding using a max-plus parallel scan, and decoding.

Long documents are split into chunks that are distributed across the cluster. Each chunk yields a transfer
matrix from its entry states to its exit states. The max-plus product is associative, so a tree reduction
determines the state at every chunk boundary, and each chunk is then backtraced independently. Single-chunk
documents have no boundaries to resolve and are encoded without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from quartermill.llm.arrays import (
    bounded_slices,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
)
from quartermill.llm.documents import SLICE_BYTES, text_or_empty, rebatch_by_text_bytes
from quartermill.llm.piece_lattice import Chunk, PieceLattice
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    cache_per_worker,
    stage,
    rebatch_by_group,
)
from quartermill.session import register_pickle_by_value

LatticeFactory = Callable[[], PieceLattice]
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_CHUNK_KEY = ["document", "chunk"]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring, where sums replace products and maxima replace sums."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's states before, between and after the transfer matrices, starting from state 0."""
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(batched(matrices, 2))
    pair_states = boundary_states(
        [max_plus_product(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = pair_states[:1]
    for pair, (before, after) in zip(pairs, pairwise(pair_states)):
        states += (
            [int((pair[0][before] + pair[1][:, after]).argmax()), after]
            if len(pair) == 2
            else [after]
        )
    return states


class PieceDecoder:
    """Decodes lists of SentencePiece token ids to text."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        piece_types = model_format.ModelProto.SentencePiece

        def get_surface(piece: model_format.ModelProto.SentencePiece) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes([int(piece.piece.strip("<>"), 16)])
            special_surfaces = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: proto.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(_SPACE, " ")
            ).encode()

        self._surfaces = pa.array(
            [get_surface(piece) for piece in proto.pieces], pa.large_binary()
        )
        self._unknown = [piece.type for piece in proto.pieces].index(
            piece_types.UNKNOWN
        )
        strips_space = (
            proto.normalizer_spec.add_dummy_prefix
            or proto.normalizer_spec.remove_extra_whitespaces
        )
        self._opens_with_prefix = [
            strips_space and piece.piece.startswith(_SPACE) for piece in proto.pieces
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        texts = []
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        for rows in bounded_slices(offsets, SLICE_BYTES // 4):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            data, id_offsets = get_binary_buffers(self._surfaces.take(ids))
            decoded = []
            for start, end in pairwise(
                id_offsets[offsets[rows.start : rows.stop + 1] - offsets[rows.start]]
            ):
                has_prefix = (
                    start < end
                    and self._opens_with_prefix[
                        ids[np.searchsorted(id_offsets, start, "right") - 1]
                    ]
                )
                decoded.append(
                    data[start + has_prefix : end].tobytes().decode(errors="replace")
                )
            texts.append(pa.array(decoded, pa.string(), mask=id_lists[rows].is_null()))
        return pa.concat_arrays(texts)


def _normalize_texts(lattice: PieceLattice, texts: pa.Array) -> list[str]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        lattice.processor.normalize(text.decode(errors="replace")) for text in raw_texts
    ]


def _encode_short_texts(batches: Batches, lattice: LatticeFactory) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        ids, offsets = lattice().encode(_normalize_texts(lattice(), batch["text"]))
        yield batch.append_column("ids", list_array(ids.view(np.int32), offsets))


def _verify_round_trip(
    batches: Batches, decoder: Callable[[], PieceDecoder]
) -> Iterator[Columns]:
    for batch in batches:
        checksums = [
            zlib.crc32(text.as_buffer()) for text in decoder().decode(batch["ids"])
        ]
        yield batch["doc_id"], batch["ids"], batch["text_crc32"].to_numpy() == checksums


def _split_into_chunks(
    batches: Batches, lattice: LatticeFactory, chunk_size: int
) -> Iterator[Columns]:
    overlap = lattice().longest_piece
    for batch in rebatch_by_text_bytes(batches):
        for row, text in enumerate(_normalize_texts(lattice(), batch["text"])):
            starts = np.arange(0, max(len(text), 1), chunk_size)
            left_overlaps, sizes = np.minimum(starts, overlap), np.minimum(
                len(text) - starts, chunk_size
            )
            texts = [
                text[start - left : start + chunk_size + overlap]
                for start, left in zip(starts, left_overlaps)
            ]
            passthrough_columns = (
                batch.drop_columns("text").take([row] * len(starts)).columns
            )
            yield *passthrough_columns, np.arange(
                len(starts)
            ), texts, left_overlaps, left_overlaps + sizes


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]


def _compute_transfer_matrices(
    batches: Batches, lattice: LatticeFactory
) -> Iterator[Columns]:
    for batch in rebatch_by_text_bytes(batches):
        yield *batch.select(_CHUNK_KEY).columns, [
            lattice().transfer_matrix(chunk).tolist()
            for chunk in _batch_to_chunks(batch)
        ]


def _scan_boundary_states(batches: Batches) -> Iterator[Columns]:
    for document in rebatch_by_group(batches, "document", 1):
        states = boundary_states(
            [np.array(matrix) for matrix in document["matrix"].to_pylist()]
        )
        yield *document.select(_CHUNK_KEY).columns, states[:-1], states[1:]


def _backtrace_chunks(batches: Batches, lattice: LatticeFactory) -> Iterator[Columns]:
    for batch in rebatch_by_text_bytes(batches):
        ids = list(
            map(
                lattice().backtrace,
                _batch_to_chunks(batch),
                batch["entry"].to_pylist(),
                batch["exit"].to_pylist(),
            )
        )
        id_lists = list_array(
            np.concatenate(ids).view(np.int32),
            lengths_to_offsets([len(chunk_ids) for chunk_ids in ids]),
        )
        yield *batch.select([*_CHUNK_KEY, "doc_id", "text_crc32"]).columns, id_lists


def _encode_long_texts(
    texts_df: DataFrame, lattice: LatticeFactory, chunk_size: int
) -> DataFrame:
    # Staging the chunks keeps the generated surrogate keys stable. They distinguish rows with the same doc_id.
    split_df = map_batches(
        texts_df.withColumn("document", F.monotonically_increasing_id()),
        partial(_split_into_chunks, lattice=lattice, chunk_size=chunk_size),
        "doc_id long, text_crc32 long, document long, chunk int, text string, start int, stop int",
    )
    chunks_df = stage(split_df, "chunks").repartition(*_CHUNK_KEY)
    matrices_df = map_batches(
        chunks_df,
        partial(_compute_transfer_matrices, lattice=lattice),
        "document long, chunk int, matrix array<array<double>>",
    )
    sorted_df = matrices_df.repartition("document").sortWithinPartitions(*_CHUNK_KEY)
    states_df = map_batches(
        sorted_df,
        _scan_boundary_states,
        "document long, chunk int, entry int, exit int",
    )
    encoded_df = map_batches(
        chunks_df.join(states_df, _CHUNK_KEY, "left"),
        partial(_backtrace_chunks, lattice=lattice),
        "document long, chunk int, doc_id long, text_crc32 long, ids array<int>",
    )
    concatenated_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
    )
    return (
        encoded_df.groupBy("document", "doc_id", "text_crc32")
        .agg(concatenated_ids.alias("ids"))
        .drop("document")
    )


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_size: int = 32_768
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``round_trip`` (whether the ids decode to the original text).

    Texts longer than ``chunk_size`` bytes are split into chunks of that many characters. The chunk size does
    not affect the ids, except when unigram paths tie. Null or empty texts produce no ids. Each row is
    treated as a separate document, regardless of its ``doc_id``.
    """
    model = Path(model_path).read_bytes()
    driver_lattice = PieceLattice(model)
    if chunk_size < driver_lattice.longest_piece:
        raise ValueError(
            f"chunk_size must be at least {driver_lattice.longest_piece}, the length of the longest piece"
        )
    lattice = cache_per_worker(docs.sparkSession, PieceLattice, model)
    texts_df = docs.select(
        "doc_id", F.crc32(text_or_empty()).alias("text_crc32"), text_or_empty()
    )
    is_long = F.octet_length("text") > chunk_size
    verify = partial(
        _verify_round_trip,
        decoder=cache_per_worker(docs.sparkSession, PieceDecoder, model),
    )
    schema = "doc_id long, ids array<int>, round_trip boolean"
    short_df = map_batches(
        texts_df.filter(~is_long),
        lambda batches: verify(_encode_short_texts(batches, lattice)),
        schema,
    )
    encoded_df = short_df.union(
        map_batches(
            _encode_long_texts(texts_df.filter(is_long), lattice, chunk_size),
            verify,
            schema,
        )
    )
    if driver_lattice.byte_fallback:
        return encoded_df
    unk_id = driver_lattice.processor.unk_id()
    return encoded_df.withColumn(
        "ids",
        F.expr(f"filter(ids, (id, i) -> id != {unk_id} OR NOT get(ids, i - 1) <=> id)"),
    )


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id lists to text. A null list decodes to null.

    Control ids are skipped, null and out-of-range ids become the model's ``unk_surface``, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = cache_per_worker(spark, PieceDecoder, Path(model_path).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder().decode(id_lists)

    register_pickle_by_value()
    return F.arrow_udf(decode, "string")(ids)
