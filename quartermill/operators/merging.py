"""Union, upsert and other operators that merge multiple sources into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import lookup
from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.ranking import get_latest_rows
from quartermill.operators.skew import HotKeys, is_small
from quartermill.storage import stage, stage_by_key


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def overlay_by_priority(
    df: DataFrame, by: Sequence[str], priority_col: str, hot: HotKeys = HotKeys()
) -> DataFrame:
    """For each non-null key, keep only the rows with the highest ``priority_col`` value.

    ``replaced`` indicates whether the key also had lower-priority rows. Only these conflicting keys are joined
    back. They are staged so that Spark knows their size and can avoid shuffling the rows when there are few.
    """
    conflicting_keys = (
        group_by_non_null_key(df, *by)
        .agg(F.min(priority_col).alias("_bottom"), F.max(priority_col).alias("_top"))
        .filter(F.col("_bottom") < F.col("_top"))
        .drop("_bottom")
    )
    if not is_small(conflicting_keys):
        conflicting_keys = stage(conflicting_keys, "contested-keys")
    return (
        lookup(df.dropna(subset=list(by)), conflicting_keys, by, hot=hot)
        .filter(F.col("_top").isNull() | (F.col(priority_col) == F.col("_top")))
        .select(*df.columns, F.col("_top").isNotNull().alias("replaced"))
    )


def upsert(
    target: DataFrame, batch: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into a table with unique keys, keeping the latest row by ``version_cols`` from either side.

    The merge is therefore idempotent and independent of batch order. Target rows whose key is not in the batch
    skip the aggregation, and nearly all of them skip the shuffle, even if the batch is too large to broadcast.
    """
    matched, unmatched = KeyFilter(
        batch.select(key).filter(F.isnotnull(key)).distinct()
    ).split(target, [key])
    latest_rows = get_latest_rows(matched.unionByName(batch), [key], version_cols)
    return unmatched.unionByName(latest_rows).select(*target.columns)


def net_sums(
    key: Sequence[str], added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """For each key, sum every non-key column over ``added`` and subtract its sum over ``removed``.

    Null keys are included and column types are preserved. Keys whose sums are all 0 are dropped.
    """
    measure_types = {
        field.name: field.dataType for field in added.schema if field.name not in key
    }
    deltas = (
        added
        if removed is None
        else added.unionByName(
            removed.withColumns({name: -F.col(name) for name in measure_types})
        )
    )
    sums = deltas.groupBy(*key).agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in measure_types.items()]
    )
    return sums.filter(" OR ".join(f"{quoted(name)} != 0" for name in measure_types))


def diff_row_counts(
    old_df: DataFrame, new_df: DataFrame, bucket_col: str | None = None
) -> DataFrame:
    """Return rows whose occurrence count differs between two snapshots, with the difference (new - old) in ``copies``.

    Snapshots that are hash-bucketed by a ``bucket_col`` with no hot values are compared without a shuffle.
    """
    deltas = new_df.withColumn("copies", F.expr("1L")).unionByName(
        old_df.withColumn("copies", F.expr("-1L"))
    )
    return net_sums(
        old_df.columns,
        (
            stage_by_key(deltas, bucket_col, "editions", gather=False)
            if bucket_col
            else deltas
        ),
    )
