"""Unit indicator time series, computed from running totals of deltas rather than one pass per period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.dates import (
    month_end,
    month_number,
    quarter_label,
    quarter_number,
)
from quartermill.functions.money import TOTAL_TYPE
from quartermill.operators.layout import Layout, conform
from quartermill.operators.merging import union_all
from quartermill.operators.periods import running_totals, filter_to_period_end
from quartermill.period import CURRENT_PERIOD, PROGRAMME_START, Period
from quartermill.plans import entities
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.layouts import UNIT_INDICATORS, UNIT_MEASURES
from quartermill.sinks.datasets import publish_periods
from quartermill.sources.tables import read_inputs, read_table
from quartermill.storage import output_folder

ENDING_SOON_DAYS = 90

UNIT_HISTORY = Layout(
    names={"dt_ref": "dt_ref", "unidade": "ind_01_nome_ict", **UNIT_MEASURES},
    amounts=UNIT_INDICATORS.amounts,
)


def _quarter_labels(since: date, until: date) -> list[str]:
    first, last = (day.year * 4 + (day.month - 1) // 3 for day in (since, until))
    return [
        Period.quarter(index // 4, index % 4 + 1, until).label
        for index in range(first, last + 1)
    ]


def build_unit_history(basis: ReportBasis, since: date) -> DataFrame:
    """Build quarterly unit indicators from ``since`` (or the unit's first contract, if later) to the period end."""
    projects = basis.reusable_projects("valor_total", "valor_fomento").withColumn(
        "quarter", quarter_number("data_contrato")
    )
    contracts = projects.selectExpr(
        "unidade",
        "quarter",
        "1 AS projects",
        "valor_total AS value",
        "valor_fomento AS funding",
    )
    # A company increments the cumulative distinct count only in its first quarter with the unit.
    first_quarter = F.min("quarter").over(Window.partitionBy("unidade", "cnpj"))
    partners = (
        basis.links.rows_with(projects)
        .select("unidade", "cnpj", "quarter")
        .distinct()
        .withColumn("newcomers", (F.col("quarter") == first_quarter).cast("int"))
        .selectExpr("unidade", "quarter", "1 AS companies", "newcomers")
    )
    filings = filter_to_period_end(
        basis.inputs.pedidos_pi, "data_pedido", basis.period
    ).select(
        "unidade",
        quarter_number("data_pedido").alias("quarter"),
        F.lit(1).alias("filings"),
    )
    deltas = union_all([contracts, partners, filings]).filter("unidade IS NOT NULL")
    history = (
        running_totals(
            deltas, ["unidade"], "quarter", quarter_number(F.lit(basis.period.last_day))
        )
        .filter(
            (F.col("projects_acum") > 0)
            & (F.col("quarter") >= quarter_number(F.lit(since)))
        )
        .withColumns(
            {
                "dt_ref": quarter_label("quarter"),
                "companies_acum": F.col("newcomers_acum"),
            }
        )
        .withColumnsRenamed(
            {
                name: f"{name}_trim"
                for name in ("projects", "value", "funding", "companies", "filings")
            }
        )
    )
    return conform(history, UNIT_HISTORY)


def unit_indicators_backfill(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    since: date = PROGRAMME_START,
) -> DataFrame:
    """Backfill the unit indicator history for all past quarters in one run, including quarters with no activity."""
    history = build_unit_history(
        ReportBasis(read_inputs(spark, data_dir), period), since
    )
    folder = f"{output_folder(spark, destination)}/unit_indicator_history"
    return publish_periods(history, folder, _quarter_labels(since, period.last_day))


def active_projects_monthly(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    since: date = PROGRAMME_START,
) -> DataFrame:
    """Compute each unit's active project count, active funding and number of projects ending soon at each month end."""

    def build_delta(month: Column, active_delta: int, ending_delta: int) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(active_delta).alias("projects"),
            (F.col("valor_fomento") * active_delta).alias("funding"),
            F.lit(ending_delta).alias("ending"),
        )

    start_month = month_number("data_contrato")
    ending_soon_month = F.greatest(
        start_month, month_number(F.date_sub("data_termino", ENDING_SOON_DAYS))
    )
    inactive_month = month_number(F.date_add("data_termino", 1))
    deltas = (
        entities.projects(read_table(spark, data_dir, "portfolio"))
        .filter("unidade IS NOT NULL AND data_contrato <= data_termino")
        .select(
            "unidade",
            F.inline(
                F.array(
                    build_delta(start_month, 1, 0),
                    build_delta(ending_soon_month, 0, 1),
                    build_delta(inactive_month, -1, -1),
                )
            ),
        )
    )
    return (
        running_totals(
            deltas, ["unidade"], "month", month_number(F.lit(period.last_day))
        )
        .withColumn("month_end", month_end("month"))
        .filter(
            (F.col("projects_acum") > 0)
            & F.col("month_end").between(since, period.last_day)
        )
        .selectExpr(
            "unidade",
            "month_end",
            "projects_acum AS active_projects",
            f"CAST(funding_acum AS {TOTAL_TYPE}) AS active_funding",
            "ending_acum AS ending_soon",
        )
    )
