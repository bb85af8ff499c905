"""Split a large table by key membership, prefiltering to avoid shuffling unmatched rows.

Joining to a key set that is too large to broadcast would shuffle and sort the whole table. A bitmap of the key hashes has
a bounded size, so it can always be broadcast, and only rows whose bit is set reach the exact join. More keys mean more
false positives, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.operators.joins import lookup
from quartermill.operators.skew import HotKeys, is_small
from quartermill.storage import stage

BITMAP_WORDS = 1 << 19


def _bit_position(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a key."""
    key_hash = f"xxhash64({', '.join(map(quoted, key))})"
    return F.expr(f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"), F.expr(
        f"shiftleft(1L, int({key_hash} & 63))"
    )


class KeyFilter:
    """Null-safe membership filter for distinct ``keys``, which should be materialized so that their size is known."""

    def __init__(self, keys: DataFrame) -> None:
        word_index, mask = _bit_position(keys.columns)
        bitmap = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._keys, self._are_few = keys, is_small(keys)
        self._bitmap = bitmap if self._are_few else stage(bitmap, "key-bitmap")

    def sift(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and definite non-matches, without shuffling either."""
        if self._are_few:
            keys = F.broadcast(self._keys.toDF(*key))
            return tuple(
                lookup(rows, keys, key, how=how, null_safe=True)
                for how in ("semi", "anti")
            )
        if [rows.schema[name].dataType for name in key] != [
            field.dataType for field in self._keys.schema
        ]:
            # Skip the bitmap because equal values of different types hash differently.
            return rows, rows.limit(0)
        word_index, mask = _bit_position(key)
        joined = rows.join(
            F.broadcast(self._bitmap), word_index == F.col("_word"), "left"
        )
        is_set = F.zeroifnull("_bits").bitwiseAND(mask) != 0
        return tuple(
            joined.filter(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        )

    def split(
        self, rows: DataFrame, key: Sequence[str], partition_expr: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split a materialized table into matched and unmatched rows.

        If the table is clustered by ``partition_expr``, unmatched rows that were shuffled are repartitioned by it.
        """
        candidates, unmatched = self.sift(rows, key)
        if self._are_few:
            return candidates, unmatched
        keys = self._keys.toDF(*key).withColumn("_found", F.lit(True))
        # Use a left join: the optimizer would push a semi or anti join below the bitmap join and shuffle every row.
        joined = lookup(
            candidates, keys, key, null_safe=True, hot=HotKeys.of(rows, key[0])
        )
        false_positives = joined.filter("_found IS NULL").drop("_found")
        if partition_expr is not None:
            false_positives = (
                false_positives.withColumn("_part", partition_expr)
                .hint("rebalance", "_part")
                .drop("_part")
            )
        return joined.filter("_found").drop("_found"), unmatched.unionByName(
            false_positives
        )
