"""Exact column statistics for multiple tables in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.operators.joins import fill_nulls_with_zero
from quartermill.operators.merging import union_all
from quartermill.session import literal_table


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. Timestamps become epoch microseconds, since local times are ambiguous when DST ends."""
    value_exprs = (
        f"unix_micros({quoted(column)})" if dtype == "timestamp" else quoted(column)
        for column, dtype in df.dtypes
    )
    string_casts = ", ".join(f"CAST({expr} AS STRING)" for expr in value_exprs)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"posexplode(array({string_casts})) AS (column_no, value)"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, including for empty tables.

    Every column gets ``row_count``, ``null_count``, ``distinct_count`` and ``top_count`` (frequency of its
    most common value). String columns also get ``blank_count`` (empty or all spaces),
    ``padded_count`` (non-blank with leading or trailing spaces), ``max_length`` and ``total_length``.
    """
    spark = next(iter(tables.values())).sparkSession
    column_metadata = literal_table(
        spark,
        [
            (name, index, column, dtype == "string")
            for name, df in tables.items()
            for index, (column, dtype) in enumerate(df.dtypes)
        ],
        "table_name string, column_no int, column_name string, is_text boolean",
    )
    value = F.col("value")
    frequency = F.col("count")
    trimmed = F.trim("value")
    statistics = (
        union_all([_unpivot_columns(name, df) for name, df in tables.items()])
        .groupBy("table_name", "column_no", "value")
        .count()
        .groupBy("table_name", "column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
            F.sum(F.when(trimmed == "", frequency)).alias("blank_count"),
            F.sum(F.when((trimmed != "") & (trimmed != value), frequency)).alias(
                "padded_count"
            ),
            F.sum(F.length(value) * frequency).alias("total_length"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )
    common_metrics = ["row_count", "null_count", "distinct_count", "top_count"]
    string_metrics = ["blank_count", "padded_count", "total_length"]
    return fill_nulls_with_zero(
        column_metadata.join(statistics, ["table_name", "column_no"], "left"),
        common_metrics + string_metrics,
    ).select(
        "table_name",
        "column_name",
        *common_metrics,
        *[
            F.when(F.col("is_text"), F.col(name)).alias(name)
            for name in [*string_metrics, "max_length"]
        ],
    )
