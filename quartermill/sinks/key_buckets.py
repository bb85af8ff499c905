"""Key lookups and updates on a table set that touch only the buckets containing those keys.

All tables in the set have the same number of hash buckets, stored in ``facts["buckets"]``. If ``facts["shuffle_hash"]``
is set, they use Spark's shuffle hash function, so rows that were just joined on their key need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.merging import net_sums
from quartermill.operators.skew import HotKeys, is_small, get_shuffle_partitions
from quartermill.sinks.table_sets import PartitionLayout, Draft, TableSetVersion
from quartermill.storage import stage_with_metrics


def key_bucket_layout(state: TableSetVersion, *key: str) -> PartitionLayout:
    """Return a layout that hash-buckets and sorts rows by ``key``."""
    hash_func = F.hash if state.facts.get("shuffle_hash") else F.xxhash64
    return PartitionLayout(F.pmod(hash_func(*key), state.facts["buckets"]), key)


def aligned_bucket_count(min_buckets: int, partitions: int) -> int:
    """Return the smallest bucket count >= ``min_buckets`` that is a divisor or multiple of shuffle ``partitions``."""
    return next(
        buckets
        for buckets in count(min_buckets)
        if partitions % buckets == 0 or buckets % partitions == 0
    )


def needs_bucket_repartition(state: TableSetVersion, stored_df: DataFrame) -> bool:
    """Return whether rows derived from ``stored_df`` must be repartitioned by bucket after a shuffle by key.

    Aligned buckets make this unnecessary, but small tables are still repartitioned to avoid many small files.
    """
    buckets = state.facts["buckets"]
    is_aligned = state.facts.get("shuffle_hash") and buckets == aligned_bucket_count(
        buckets, get_shuffle_partitions(stored_df)
    )
    return not is_aligned or is_small(stored_df)


def can_stage_without_shuffle(
    state: TableSetVersion, stored_df: DataFrame, key: str
) -> bool:
    """Return whether ``stored_df``, already bucketed by ``key``, can be staged by that key without a shuffle."""
    return not needs_bucket_repartition(state, stored_df) and not HotKeys.of(
        stored_df, key
    )


def stage_with_buckets(
    state: TableSetVersion, df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Stage ``df`` and collect the bucket IDs of its keys in the same pass."""
    staged_df, (buckets,) = stage_with_metrics(
        df, "keyed-rows", F.collect_set(key_bucket_layout(state, *key).part)
    )
    return staged_df, buckets


def replace_buckets(
    draft: Draft, name: str, df: DataFrame, key: Sequence[str], buckets: Sequence[int]
) -> None:
    """Overwrite the given buckets of a table with ``df``. A skewed bucket is written by several tasks."""
    draft.replace_parts(name, df, key_bucket_layout(draft, *key), buckets, gather=True)


def patch_buckets(
    draft: Draft,
    name: str,
    kept: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    buckets: Sequence[int],
) -> None:
    """Overwrite the given buckets with the union of ``kept`` and ``new``, shuffling only the new rows."""
    layout = key_bucket_layout(draft, *key)
    rebalanced_df = (
        new.withColumn("_bucket", layout.part)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    draft.replace_parts(name, kept.unionByName(rebalanced_df), layout, buckets)


class KeyLookup:
    """Looks up the distinct rows of ``keys``, including nulls, in tables bucketed by those keys."""

    def __init__(self, state: TableSetVersion, keys: DataFrame) -> None:
        self._state = state
        self._keys, self._buckets = stage_with_buckets(
            state, keys.distinct(), keys.columns
        )
        self._filter = KeyFilter(self._keys)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def rows(self, name: str, *key: str) -> DataFrame:
        """Return the table's rows that match the lookup keys. Pass ``key`` if its key columns are named differently."""
        return self.split(self._state.read(name, self._buckets), *key)[0]

    def split(self, df: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows read from stored buckets into matched and unmatched. Unmatched rows stay grouped by bucket."""
        key = key or self._keys.columns
        return self._filter.split(df, key, key_bucket_layout(self._state, *key).part)


def adjust_sums(
    draft: Draft,
    name: str,
    key: Sequence[str],
    gained: DataFrame,
    lost: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally update a table of per-key sums and return the changed buckets' rows before and after.

    Adds ``gained`` and subtracts ``lost``. Buckets with no net change are neither read nor written. Keys whose sums
    all become 0 are deleted.
    """
    delta_df, buckets = stage_with_buckets(draft, net_sums(key, gained, lost), key)
    before_df = draft.read(name, buckets)
    if buckets:
        sums_df = net_sums(key, before_df.unionByName(delta_df))
        draft.replace_parts(
            name,
            sums_df,
            key_bucket_layout(draft, *key),
            buckets,
            needs_bucket_repartition(draft, before_df),
        )
    return before_df, draft.read(name, buckets)
