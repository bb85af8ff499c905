"""Filter tables by reporting period and compute cumulative and in-period measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.money import total
from quartermill.period import Period


def with_period_columns(df: DataFrame, period: Period) -> DataFrame:
    """Add the period's label (``dt_ref``) and generation date (``dt_geracao``) to every row."""
    return df.withColumns(
        {"dt_ref": F.lit(period.label), "dt_geracao": F.lit(period.generated_on)}
    )


def filter_to_period_end(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Keep rows dated on or before the period's last day. Rows with a null date are dropped."""
    return df.filter(period.reaches(date_col))


def filter_within_period(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Keep rows dated within the period, including its start and end dates."""
    return df.filter(period.contains(date_col))


def period_measures(
    date_col: str,
    period: Period,
    count_prefix: str,
    sum_cols: Mapping[str, str] | None = None,
) -> list[Column]:
    """Build row count and monetary sum aggregates for rows already filtered by :func:`filter_to_period_end`.

    Each measure is returned as ``PREFIX_acum`` for all rows and ``PREFIX_trim`` for rows in the period.
    ``sum_cols`` maps output prefixes to amount columns.
    """
    in_period = period.contains(date_col)
    measures = [
        F.count("*").alias(f"{count_prefix}_acum"),
        F.count_if(in_period).alias(f"{count_prefix}_trim"),
    ]
    for prefix, amount_col in (sum_cols or {}).items():
        measures += [
            total(amount_col).alias(f"{prefix}_acum"),
            total(amount_col, in_period).alias(f"{prefix}_trim"),
        ]
    return measures


def count_distinct_for_period(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    date_col: str,
    period: Period,
    prefix: str,
) -> DataFrame:
    """Compute exact distinct counts of non-null ``value_col`` values per group, as ``PREFIX_acum`` and ``PREFIX_trim``.

    Pre-aggregating to one row per group and value distributes hot groups across all tasks, and yields
    both counts without duplicating the input.
    """
    distinct_values = (
        filter_to_period_end(df, date_col, period)
        .filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.max(date_col).alias(date_col))
    )
    return distinct_values.groupBy(*by).agg(*period_measures(date_col, period, prefix))


def running_totals(
    deltas: DataFrame, by: Sequence[str], period_col: str, last_period: Column
) -> DataFrame:
    """Compute running totals, with one row per group and period from the group's first delta to ``last_period``.

    ``period_col`` holds a month or quarter number; every other column not in ``by`` is a measure, with null
    treated as 0. Each measure is returned as the period's sum, and as a cumulative ``MEASURE_acum`` that
    includes that period. Deltas are pre-aggregated by period, so window partition size is bounded by
    the number of periods.
    """
    measures = [name for name in deltas.columns if name not in (*by, period_col)]
    window = Window.partitionBy(*by).orderBy(period_col)
    period_totals = (
        deltas.filter(F.col(period_col) <= last_period)
        .groupBy(*by, period_col)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
        .select(
            "*",
            *[F.sum(name).over(window).alias(f"{name}_acum") for name in measures],
            F.coalesce(F.lead(period_col).over(window) - 1, last_period).alias(
                "_holds_until"
            ),
        )
    )
    has_activity = F.col("_step") == F.col(period_col)
    return period_totals.withColumn(
        "_step", F.explode(F.sequence(period_col, "_holds_until"))
    ).select(
        *by,
        F.col("_step").alias(period_col),
        *[
            F.when(has_activity, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
        *[f"{name}_acum" for name in measures],
    )
