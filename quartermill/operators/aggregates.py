"""Ordered aggregation of child rows by parent key, and the inverse explode operation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.functions.lists import join_list, restore_null, split_list
from quartermill.operators.skew import HotKeys, salted_join

LIST_PIECE_POSITIONS = 16_384


def group_by_non_null_key(df: DataFrame, *by: str) -> GroupedData:
    """Group by the given columns, excluding rows where any of them is null."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in by)
    ).groupBy(*by)


def first_non_null_values(
    columns: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build aggregate expressions for each column's first non-null value, ordered by ``order_by``.

    Columns are aggregated independently, so their values may come from different rows.
    """
    sort_key = f"({', '.join(map(quoted, order_by))})"
    return [
        F.expr(f"min_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}")
        for name in map(quoted, columns)
    ]


def ordered_concat(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    hot: HotKeys,
    piece_positions: int = LIST_PIECE_POSITIONS,
) -> DataFrame:
    """Concatenate each column's values into one delimited list per key, ordered by ``order_by``.

    Duplicates and nulls are preserved so that a row's lists stay aligned; a list with a single null item
    becomes null. ``order_by[0]`` must be a row position. If there are ``hot`` keys, rows are first sorted
    and concatenated in parallel, in chunks of at most ``piece_positions`` positions. Only the
    concatenated chunks, which make up a key's output, are then shuffled to a single task.
    """

    def concatenate(
        input_df: DataFrame, by: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        collected = group_by_non_null_key(input_df, *by).agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols, *columns))).alias("_items")
        )
        return collected.select(
            *by, *[join_list(f"_items.{name}").alias(name) for name in columns]
        )

    if hot:
        chunked = df.withColumn("_piece", F.floor(F.col(order_by[0]) / piece_positions))
        df = concatenate(chunked, [key, "_piece"], order_by)
        order_by = ["_piece"]
    return concatenate(df, [key], order_by).select(
        key, *[restore_null(name).alias(name) for name in columns]
    )


def collapse_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    first_cols: Sequence[str],
    list_cols: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Aggregate ``first_cols`` with :func:`first_non_null_values` and ``list_cols`` with :func:`ordered_concat`, per key."""
    first_values = group_by_non_null_key(df, key).agg(
        *first_non_null_values(first_cols, order_by)
    )
    return first_values.join(ordered_concat(df, key, order_by, list_cols, hot), key)


def explode_lists(df: DataFrame, list_cols: Sequence[str]) -> DataFrame:
    """Invert :func:`ordered_concat`, returning one row per 1-based ``item_no`` of each row's longest list.

    A null list is treated as a single null item, so no row is dropped. ``aligned`` indicates whether
    the row's lists all had the same length.
    """
    arrays_df = df.withColumns(
        {name: F.coalesce(split_list(name), F.array(F.lit(None))) for name in list_cols}
    )
    lengths = F.array(*[F.size(name) for name in list_cols])
    other_cols = [name for name in df.columns if name not in list_cols]
    return (
        arrays_df.withColumn("aligned", F.array_min(lengths) == F.array_max(lengths))
        .select(
            *other_cols,
            "aligned",
            F.posexplode(F.arrays_zip(*list_cols)).alias("_index", "_item"),
        )
        .select(
            *other_cols,
            (F.col("_index") + 1).alias("item_no"),
            *[restore_null(f"_item.{name}").alias(name) for name in list_cols],
            "aligned",
        )
    )


def attach_group_size(
    df: DataFrame, key: str, output_col: str, hot: HotKeys
) -> DataFrame:
    """Add a column with the row count for each key, or null if the key is null.

    Aggregates and joins back because a window would shuffle all rows of a hot key to a single task.
    """
    group_sizes = group_by_non_null_key(df, key).agg(F.count("*").alias(output_col))
    return salted_join(df, group_sizes, key, hot, "left").select(
        *df.columns, output_col
    )
