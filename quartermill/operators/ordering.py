"""Skew-tolerant row numbering and lead/lag for groups of any size.

A window sorts each group in a single task, which becomes a bottleneck when one group holds a large
fraction of the table. These operators compute group sizes first, then use a window for regular groups
and a distributed sort for hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName
from quartermill.operators.joins import lookup
from quartermill.operators.skew import is_small
from quartermill.storage import stage

HOT_GROUP_ROWS = 250_000

# Number of low bits that ``monotonically_increasing_id`` uses for a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across the whole table, ordered by ``order_by``.

    Each task numbers one range partition of the sorted table. The partitions are staged so their boundaries
    cannot change on a retry, and only their row counts are collected to compute the offsets.
    """
    sorted_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            F.spark_partition_id().alias("_range"),
            (F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)).alias("_place"),
        ),
        "sorted",
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, partition_offset + F.col("_place")).drop(
        "_range", "_place"
    )


def _apply_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    hot_rows: int,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_hot`` to groups with more than ``hot_rows`` rows and ``transform_regular`` to the rest."""
    hot_keys = (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > hot_rows)
        .drop("_rows")
    )
    if (hot_rows >= HOT_GROUP_ROWS and is_small(df)) or hot_keys.isEmpty():
        return transform_regular(df)
    hot_keys = stage(hot_keys, "hot-keys")
    return transform_regular(
        lookup(df, hot_keys, by, how="anti", null_safe=True)
    ).unionByName(transform_hot(lookup(df, hot_keys, by, how="semi", null_safe=True)))


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``.

    ``df`` is read more than once, so stage it first if it is expensive to compute.
    """
    if not by:
        return with_global_row_number(df, order_by, output_col)

    def apply_window(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("bigint"),
        )

    def apply_distributed_sort(input_df: DataFrame) -> DataFrame:
        globally_numbered = with_global_row_number(
            input_df, [*by, *order_by], output_col
        )
        group_starts = stage(
            globally_numbered.groupBy(*by).agg(F.min(output_col).alias("_first")),
            "group-starts",
        )
        numbered = lookup(
            globally_numbered, group_starts, by, null_safe=True
        ).withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        return numbered.drop("_first")

    return _apply_by_group_size(df, by, hot_rows, apply_window, apply_distributed_sort)


def with_offset_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    offset: int,
    aliases: Mapping[str, str],
    row_number_col: str,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``row_number_col`` and lead/lag columns at the given ``offset`` within each group.

    ``aliases`` maps source columns to output columns, which are null where the offset falls outside
    the group. An offset of -1 is the previous row (lag) and 1 is the next row (lead).
    """

    def apply_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order_by)
        offset_cols = {
            alias: F.lead(source, offset).over(window)
            for source, alias in aliases.items()
        }
        return input_df.withColumns(
            {row_number_col: F.row_number().over(window).cast("bigint"), **offset_cols}
        )

    def apply_self_join(input_df: DataFrame) -> DataFrame:
        numbered = with_group_row_number(
            input_df, by, order_by, row_number_col, hot_rows
        )
        shifted = numbered.select(
            *by,
            (F.col(row_number_col) - offset).alias(row_number_col),
            *[F.col(source).alias(alias) for source, alias in aliases.items()],
        )
        return lookup(numbered, shifted, [*by, row_number_col], null_safe=True)

    return _apply_by_group_size(df, by, hot_rows, apply_window, apply_self_join)
