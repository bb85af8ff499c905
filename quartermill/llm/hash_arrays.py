"""Sorted hash arrays, stored in files that workers memory-map."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from quartermill.llm.arrays import list_array, downcast_unsigned, lengths_to_offsets
from quartermill.sinks.files import whole_file

_BUCKET_BITS = 4


def _split_hashes(
    hashes: np.ndarray, num_buckets: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bits = num_buckets.bit_length() - 1
    return (hashes >> 64 - bits).astype(np.int64), (
        hashes << bits >> 64 - 8 * tail_type.itemsize
    ).astype(tail_type)


class HashArray(NamedTuple):
    """A read-only map from 64-bit hashes to positive integers, sorted by hash.

    The leading bits select a bucket of about a dozen entries and are not stored per entry. ``directory`` holds the
    bucket offsets, and ``tails`` holds the next bits of each hash as a fingerprint. With 32-bit fingerprints, the false
    positive rate is about three per billion lookups.
    """

    directory: np.ndarray
    tails: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, values: np.ndarray, tail_type: type = np.uint32
    ) -> HashArray:
        order = np.argsort(hashes)
        num_buckets = 1 << max(1, len(hashes).bit_length() - _BUCKET_BITS)
        buckets, tails = _split_hashes(hashes[order], num_buckets, np.dtype(tail_type))
        return cls(
            downcast_unsigned(
                lengths_to_offsets(np.bincount(buckets, minlength=num_buckets))
            ),
            tails,
            downcast_unsigned(values)[order],
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or zero if missing, using a vectorised binary search within buckets."""
        if not len(self.tails):
            return np.zeros(len(hashes), np.int64)
        buckets, tails = _split_hashes(
            hashes, len(self.directory) - 1, self.tails.dtype
        )
        first = self.directory[buckets].astype(np.int64)
        last = self.directory[buckets + 1].astype(np.int64) - 1
        positions = first
        for power in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probe = np.minimum(positions + (1 << power), last)
            positions = np.where(self.tails[probe] <= tails, probe, positions)
        found = (first <= last) & (self.tails.take(positions, mode="clip") == tails)
        return self.values.take(positions, mode="clip").astype(np.int64) * found


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray | HashArray]) -> int:
    """Write named arrays to a single uncompressed Arrow file and return their size in bytes."""

    def to_arrow(value: np.ndarray | HashArray) -> pa.Array:
        if isinstance(value, HashArray):
            return pa.StructArray.from_arrays(
                [to_arrow(field) for field in value], value._fields
            )
        return list_array(value.ravel(), np.array([0, value.size]))

    batch = pa.record_batch({name: to_arrow(value) for name, value in arrays.items()})
    with whole_file(*fs.FileSystem.from_uri(uri)) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return batch.nbytes


def map_arrays(uri: str) -> dict[str, np.ndarray | HashArray]:
    """Return flat, memory-mapped views of arrays written by ``save_arrays``. Remote files are read into memory."""

    def to_view(col: pa.Array) -> np.ndarray | HashArray:
        return (
            HashArray(*map(to_view, col.flatten()))
            if pa.types.is_struct(col.type)
            else col.values.to_numpy()
        )

    file_system, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if file_system.type_name == "local"
        else file_system.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
    return {name: to_view(batch[name]) for name in batch.column_names}
