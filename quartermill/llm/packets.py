"""Summing counted integer keys by shard, at a few shuffled bytes per key.

A *table* has one column per key, with the counts in its last row. Tasks sum their own tables first, so a
frequent key is one entry per task, and send them on as compressed *packets*. No task sends to more than
``FAN_OUT`` others, which keeps packets large; with more shards than that they are summed again on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quartermill.llm.arrays import group_indices_by_label, downcast_unsigned, run_starts
from quartermill.llm.runtime import Batches, Columns, map_batches

PACKET = "target int, width int, keys int, payload binary"
FAN_OUT = 256
_FOLD_KEYS = 1_500_000


def sum_by_key(table: np.ndarray) -> np.ndarray:
    """Sort a table, and add up the counts of equal keys."""
    keys = table[0]
    for ids in table[1:-1]:
        bits = int(ids.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | ids
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    distinct = table.take(order[starts], axis=1)
    distinct[-1] = np.add.reduceat(table[-1][order], starts)
    return distinct


def _packed(table: np.ndarray) -> tuple[int, int, bytes]:
    """Differences and byte planes make a sorted table compress well."""
    table[0, 1:] = np.diff(table[0])
    narrow = downcast_unsigned(table.view(np.uint64))
    planes = narrow.reshape(-1, 1).view(np.uint8).T
    return (
        narrow.itemsize,
        table.shape[1],
        pa.compress(planes.tobytes(), "zstd", asbytes=True),
    )


def _decode_packet(height: int, width: int, keys: int, payload: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload, width * keys * height, "zstd"), np.uint8
    ).reshape(width, -1)
    table = (
        np.ascontiguousarray(planes.T)
        .view(f"u{width}")
        .reshape(height, keys)
        .astype(np.int64)
    )
    np.cumsum(table[0], out=table[0])
    return table


def _merge_packets(batches: Batches, height: int) -> np.ndarray:
    """The sum of a task's packets, holding little more than their distinct keys at any time."""
    parts = [np.zeros((height, 0), np.int64)]
    waiting = 0
    for packet in (
        packet
        for batch in batches
        for packet in batch.drop_columns("target").drop_null().to_pylist()
    ):
        parts.append(_decode_packet(height, **packet))
        waiting += packet["keys"]
        if waiting > max(_FOLD_KEYS, parts[0].shape[1]):
            parts, waiting = [sum_by_key(np.hstack(parts))], 0
    parts = np.hstack(parts)
    return sum_by_key(parts)


@dataclass(frozen=True)
class ShardedSum:
    """Sums tables of one ``height``. A key's shard is the hash that ``route`` gives it, modulo ``shards``."""

    height: int
    shards: int
    route: Callable[[np.ndarray], np.ndarray]

    def _spans(self) -> list[int]:
        """After each shuffle, a key has reached an aligned group of this many tasks that includes its shard's."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def _dealt(self, table: np.ndarray, span: int) -> Columns:
        sender = TaskContext.get().partitionId()
        dealt = []
        for group, members in group_indices_by_label(
            self.route(table[:-1]) % self.shards // span
        ):
            target = group * span + sender % min(span, self.shards - group * span)
            dealt.append((target, *_packed(table.take(members, axis=1))))
        return list(zip(*dealt)) or [[]] * 4

    def _forward(self, batches: Batches, span: int) -> Iterator[Columns]:
        yield self._dealt(_merge_packets(batches, self.height), span)

    def packets(self, table: np.ndarray) -> Columns:
        """In a task, the rows of ``PACKET`` that carry a table."""
        return self._dealt(sum_by_key(table), self._spans()[0])

    def reduce(
        self,
        sent: DataFrame,
        finish: Callable[[int, np.ndarray], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``finish`` with the number and the sum of every shard, empty ones too, each in a task of its own."""
        for span in self._spans()[1:]:
            sent = map_batches(
                sent.repartitionById(self.shards, "target"),
                partial(self._forward, span=span),
                PACKET,
            )

        def one_shard(batches: Batches) -> Iterable[Columns]:
            return finish(
                TaskContext.get().partitionId(), _merge_packets(batches, self.height)
            )

        every_shard = sent.sparkSession.range(self.shards, numPartitions=1).selectExpr(
            "int(id) AS target"
        )
        complete = sent.unionByName(every_shard, allowMissingColumns=True)
        return map_batches(
            complete.repartitionById(self.shards, "target"), one_shard, schema
        )
