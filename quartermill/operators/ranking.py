"""First, latest and top-N row selection. Each task reduces its rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName, quoted
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.ordering import with_group_row_number, with_global_row_number


def get_first_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each non-null key. ``order_col`` must be unique and non-null.

    Columns are aggregated separately so that Spark can prune those the caller does not use.
    """
    value_cols = (quoted(name) for name in df.columns if name != key)
    return group_by_non_null_key(df, key).agg(
        *[
            F.expr(f"min_by({name}, {quoted(order_col)}) AS {name}")
            for name in value_cols
        ]
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each non-null key. Null versions sort lowest."""
    row = F.struct(*[name for name in df.columns if name not in keys])
    return (
        group_by_non_null_key(df, *keys)
        .agg(F.max_by(row, F.struct(*version_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` per group, or overall if ``keys`` is empty, ranked from 1."""
    if not keys:
        ranked_df = with_global_row_number(
            df.orderBy(*order_by).limit(n), order_by, rank_col
        )
    elif n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark pushes the limit down so each map task shuffles only its top rows per group.
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_group_row_number(df, keys, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
