"""Joins for heavily skewed data, such as a single key with a third of the rows.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle
and nothing downstream relies on the partitioning. Most joins here are against an aggregate and do not
qualify. Instead, hot keys are detected by sampling and salted: their rows are distributed across many tasks,
and the other side's few matching rows are replicated to each. Without hot keys, a regular join is used.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from quartermill.functions import quoted

SAMPLE_ROWS = 100_000
SAMPLE_ROWS_PER_PARTITION = 100
# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
SALT_BUCKETS_PER_PARTITION = 8

SALT = "_salt"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, *upper_bound_dfs: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if all ``upper_bound_dfs`` (stored tables with at least as many rows) are small.

    The optimizer estimates a join's size as the product of its inputs, so without the hint it would
    shuffle the other table before discovering that ``df`` is small.
    """
    return F.broadcast(df) if all(map(is_small, upper_bound_dfs)) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Join key values, including null, that would each fill at least half a shuffle partition.

    ``slices`` maps each hot key to a salt bucket count that scales with its share of the rows.
    There are at most twice as many hot keys as partitions.
    """

    slices: Mapping[Hashable, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @classmethod
    def of(cls, df: DataFrame, key: str, weight_col: str | None = None) -> HotKeys:
        """Detect hot keys by sampling one column of a stored table. The result also applies to derived tables.

        ``weight_col`` holds each row's fan-out: the number of rows it will expand into.
        """
        weight_sum = F.sum(weight_col or F.lit(1)).alias("_load")
        row_count, total_weight = (
            (0, 0) if is_small(df) else df.agg(F.count("*"), weight_sum).first()
        )
        if not row_count:
            return cls()
        num_partitions = get_shuffle_partitions(df)
        fraction = min(
            1.0,
            max(SAMPLE_ROWS, SAMPLE_ROWS_PER_PARTITION * num_partitions) / row_count,
        )
        partition_weight = total_weight * fraction / num_partitions
        key_weights = df.sample(fraction, seed=0).groupBy(key).agg(weight_sum)
        hot_keys = key_weights.filter(
            F.col("_load") >= max(2, partition_weight / 2)
        ).collect()
        return cls(
            {
                value: 2
                ** math.ceil(
                    math.log2(SALT_BUCKETS_PER_PARTITION * weight / partition_weight)
                )
                for value, weight in hot_keys
            }
        )

    def without_null(self) -> HotKeys:
        """Return the non-null hot keys, for joins that are not null-safe."""
        return HotKeys(
            {value: count for value, count in self.slices.items() if value is not None}
        )

    def deal(self, df: DataFrame, key: str, salt_col: str = SALT) -> DataFrame:
        """Add the salt column to the skewed side of the join.

        The salt hashes the input partition ID, to spread even identical rows, and the non-key integer columns (or else
        the first string column), to spread rows within a partition. A retried task assigns the same salts.
        """
        integer_cols, string_cols = (
            [
                quoted(column.name)
                for column in df.drop(key).schema
                if isinstance(column.dataType, data_type)
            ]
            for data_type in (IntegralType, StringType)
        )
        row_hash = F.hash(F.spark_partition_id(), *(integer_cols or string_cols[:1]))
        return df.withColumn(salt_col, F.pmod(row_hash, self._slices_of(key)))

    def copy(self, df: DataFrame, key: str, salt_col: str = SALT) -> DataFrame:
        """Add the salt column to the non-skewed side, replicating hot-key rows once per salt bucket."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._slices_of(key) - 1))
        )

    def holds(self, key: str) -> Column:
        """Return a predicate matching rows with a hot key."""
        return self._slices_of(key) > 1

    def _slices_of(self, key: str) -> Column:
        num_buckets = F.when(F.isnull(key), self.slices.get(None, 1))
        buckets_by_key = self.without_null().slices
        for count in sorted(set(buckets_by_key.values())):
            num_buckets = num_buckets.when(
                F.col(key).isin(
                    [
                        value
                        for value in buckets_by_key
                        if buckets_by_key[value] == count
                    ]
                ),
                count,
            )
        return num_buckets.otherwise(1)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the ``hot_keys`` of ``facts``. Supports inner, left, semi and anti joins."""
    if not hot_keys:
        return facts.join(dimension, key, how)
    return (
        hot_keys.deal(facts, key)
        .join(hot_keys.copy(dimension, key), [key, SALT], how)
        .drop(SALT)
    )
