"""Forecast the number of new projects per technology."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import quarter_label, quarter_number
from quartermill.operators.joins import attach_child_count
from quartermill.operators.periods import running_totals
from quartermill.period import PROGRAMME_START
from quartermill.plans import entities
from quartermill.sources.tables import read_table

# Exponential decay: the weight of each quarter relative to the next.
DECAY_FACTOR = 0.93


def contracting_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = PROGRAMME_START,
    train_end: date = date(2023, 9, 30),
    quarters: int = 4,
) -> DataFrame:
    """Forecast new projects per technology for the quarters after ``train_end``, alongside the actual counts.

    Extrapolates a linear trend from the quarterly counts since the technology first appeared, including
    quarters with no projects. The trend is fitted by weighted least squares, with more weight on recent quarters.
    """
    technology_column = "tecnologia_habilitadora"
    last_quarter = quarter_number(F.lit(train_end))
    projects = (
        entities.projects(read_table(spark, data_dir, "portfolio"))
        .filter(F.isnotnull(technology_column))
        .withColumn("step", quarter_number("data_contrato") - last_quarter)
    )
    train_df = projects.filter(
        F.col("data_contrato").between(train_start, train_end)
    ).selectExpr(technology_column, "step", "1 AS signed")

    def weighted_mean(expression: str, alias: str) -> Column:
        return F.expr(f"sum(weight * {expression}) / sum(weight) AS {alias}")

    trends = (
        running_totals(train_df, [technology_column], "step", F.lit(0))
        .withColumn("weight", F.pow(F.lit(DECAY_FACTOR), -F.col("step")))
        .groupBy(technology_column)
        .agg(
            weighted_mean("step", "x"),
            weighted_mean("signed", "y"),
            weighted_mean("step * step", "xx"),
            weighted_mean("step * signed", "xy"),
        )
        .selectExpr(
            technology_column,
            "x",
            "y",
            "zeroifnull(try_divide(xy - x * y, xx - x * x)) AS slope",
        )
    )
    horizon_df = trends.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(quarters)))
    )
    return attach_child_count(
        horizon_df, projects, [technology_column, "step"], "actual_count"
    ).select(
        technology_column,
        quarter_label(last_quarter + F.col("step")).alias("dt_ref"),
        "actual_count",
        F.expr("greatest(y + slope * (step - x), 0D) AS forecast_count"),
    )
