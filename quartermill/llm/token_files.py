"""Binary file format that stores a corpus as compressed token ids, in ascending ``doc_id`` order.

``FOLDER/tokens-NNNNNN.bin`` is a sequence of blocks of complete documents. All integers are little-endian:

    crc32 of the rest | "QTOK" | document count, token count, vocab size, directory bytes, payload bytes, crc32 of the ids
    | directory | payload

The directory is zlib-compressed and holds each document's id, id validity flag and length as 64-bit columns.
The payload is encoded by ``range_coder``. ``FOLDER/index`` is a Parquet table of block locations, written
last; it lets readers parallelize over blocks rather than files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    binary_array,
    bounded_slices,
    get_binary_buffers,
    lengths_to_offsets,
)
from quartermill.llm.documents import text_or_empty, rebatch_by_text_bytes
from quartermill.llm.range_coder import decode_ids, encode_ids
from quartermill.llm.runtime import Batches, Columns, map_batches
from quartermill.llm.tokens import ID, TextEncoder, broadcast_encoder
from quartermill.sinks.files import whole_file
from quartermill.storage import absolute_uri

_MAGIC = b"QTOK"
_CHECKSUM, _HEADER = "<I", "<4s6I"
_INDEX_SCHEMA = (
    "file int, position long, n_bytes long, start_in_file long, n_tokens long"
)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize documents into one block. ``offsets`` gives the document boundaries in ``ids``."""
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        np.diff(offsets),
    ]
    directory = zlib.compress(np.array(columns, "<i8").tobytes())
    vocab_size = int(ids.max()) + 1
    payload = encode_ids(ids, vocab_size)
    header = (
        _MAGIC,
        len(doc_ids),
        len(ids),
        vocab_size,
        len(directory),
        len(payload),
        zlib.crc32(ids),
    )
    body = struct.pack(_HEADER, *header) + directory + payload
    return struct.pack(_CHECKSUM, zlib.crc32(body)) + body


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block into ``(doc_ids, ids, offsets)``, verifying checksums of the stored bytes and decoded ids."""
    body = block[struct.calcsize(_CHECKSUM) :]
    if not block.startswith(struct.pack(_CHECKSUM, zlib.crc32(body)) + _MAGIC):
        raise CorruptBlockError("a block does not match its checksum")
    _, doc_count, token_count, vocab_size, directory_bytes, payload_bytes, checksum = (
        struct.unpack_from(_HEADER, body)
    )
    directory = zlib.decompress(body[-directory_bytes - payload_bytes : -payload_bytes])
    doc_ids, has_id, lengths = np.frombuffer(directory, "<i8").reshape(3, doc_count)
    ids = decode_ids(body[-payload_bytes:], token_count, vocab_size)
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return pa.array(doc_ids, mask=has_id == 0), ids, lengths_to_offsets(lengths)


def _tokenize_into_blocks(
    batches: Batches, encoder: TextEncoder, end_id: int, block_ids: int
) -> Batches:
    """Yield tokenized documents in batches of up to ``block_ids`` tokens. A longer document gets its own batch."""
    remainder = []
    for batch in rebatch_by_text_bytes(batches):
        tokenized = {
            "doc_id": batch["doc_id"],
            "ids": binary_array(*encoder.encode(batch["text"], end_id)),
        }
        buffered = pa.concat_batches([*remainder, pa.record_batch(tokenized)])
        *full_blocks, last_block = (
            buffered[rows]
            for rows in bounded_slices(
                get_binary_buffers(buffered["ids"])[1], block_ids * ID.itemsize
            )
        )
        yield from full_blocks
        remainder = [last_block]
    yield from remainder


def _file_path(root: str, file_number: int) -> str:
    return f"{root}/tokens-{file_number:06d}.bin"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 2_000_000,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to ``folder``, which must not already contain a corpus.

    Null or empty texts are stored as just ``end_id``. Null ``doc_id`` values sort last. Rows with the same
    ``doc_id`` are all written, ordered by text, so a retried task produces an identical file.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    root_uri = absolute_uri(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        index_entries = []
        with whole_file(file_system, _file_path(root, partition_id)) as file:
            for documents in _tokenize_into_blocks(
                batches, encoder(), end_id, block_ids
            ):
                data, offsets = get_binary_buffers(documents["ids"])
                ids = data.view(ID)
                block = encode_block(documents["doc_id"], ids, offsets // ID.itemsize)
                index_entries.append(
                    (partition_id, file.tell(), len(block), token_offset, len(ids))
                )
                file.write(block)
                token_offset += len(ids)
        yield list(np.array(index_entries, np.int64).reshape(-1, 5).T)

    range_keys = [F.asc_nulls_last("doc_id"), F.substring("text", 1, 64)]
    sorted_df = (
        docs.select("doc_id", text_or_empty())
        .repartitionByRange(*range_keys)
        .sortWithinPartitions(range_keys[0], "text")
    )
    map_batches(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    root_uri = absolute_uri(spark, folder)

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(_file_path(root, entry["file"])) as file:
                doc_ids, ids, offsets = decode_block(
                    file.read_at(entry["n_bytes"], entry["position"])
                )
            yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                offsets
            ), binary_array(ids, offsets)

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # The unpartitioned window is cheap because it only sees one row per file.
    file_offset = F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")
    files_df = (
        index_df.groupBy("file")
        .agg(F.sum("n_tokens").alias("in_file"))
        .select("file", file_offset.alias("earlier"))
    )
    blocks_df = index_df.join(files_df, "file").selectExpr(
        "file", "position", "n_bytes", "earlier + start_in_file AS start"
    )
    repartitioned_df = blocks_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        repartitioned_df,
        read_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
