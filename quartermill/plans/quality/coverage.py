"""Report coverage, join fan-out and reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import TOTAL_TYPE, total
from quartermill.operators.aggregates import (
    first_non_null_values,
    group_by_non_null_key,
)
from quartermill.operators.joins import attach_child_count, fill_nulls_with_zero
from quartermill.operators.layout import parse_dates
from quartermill.operators.periods import filter_to_period_end
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import weighted_links
from quartermill.sources.tables import read_inputs, read_tables


def report_exclusions(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return the project codes in the portfolio or links that the project report excludes, with the reason."""
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    portfolio_summary = group_by_non_null_key(
        parse_dates(portfolio, "data_contrato"), "codigo_projeto"
    ).agg(
        F.count("*").alias("portfolio_rows"),
        F.min("data_contrato").alias("earliest_contract"),
        *first_non_null_values(["valor_fomento"], ["linha"]),
    )
    link_counts = group_by_non_null_key(links, "codigo_projeto").agg(
        F.count("*").alias("link_rows")
    )
    reason = (
        F.when(F.col("portfolio_rows") == 0, "not_in_portfolio")
        .when(F.col("link_rows") == 0, "no_link")
        .when(F.isnull("earliest_contract"), "no_valid_date")
        .when(~period.reaches("earliest_contract"), "after_cutoff")
    )
    return (
        fill_nulls_with_zero(
            portfolio_summary.join(link_counts, "codigo_projeto", "full"),
            ["portfolio_rows", "link_rows"],
        )
        .select(
            "codigo_projeto",
            reason.alias("reason"),
            "portfolio_rows",
            "link_rows",
            "valor_fomento",
        )
        .filter("reason IS NOT NULL")
    )


def company_report_inflation(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Find tax IDs whose links would fan out in the company report, with their row counts, before a period close.

    A company that appears ``n`` times produces ``n`` squared rows per link, so a few duplicate or null IDs
    can greatly inflate the report. The rows are counted without being materialized.
    """
    basis = ReportBasis(read_inputs(spark, data_dir), period)
    return (
        weighted_links(basis, basis.projects)
        .groupBy("cnpj")
        .agg(F.count("*").alias("link_rows"), F.sum("report_rows").alias("report_rows"))
        .filter("report_rows > link_rows")
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Reconcile the three reports by unit.

    ``value_overcount`` is the amount double-counted when summing the company report, which repeats a
    project's value on every row. ``filing_gap`` arises because the indicators attribute a filing to the
    unit that filed it, while the project report attributes it to its project.
    """
    basis = ReportBasis(read_inputs(spark, data_dir), period)
    projects = basis.reusable_projects("valor_total", "versions", "filings")
    row_counts = (
        weighted_links(basis, projects)
        .groupBy("codigo_projeto")
        .agg(F.sum("report_rows").alias("report_rows"))
    )
    unit_totals = group_by_non_null_key(
        projects.join(row_counts, "codigo_projeto"), "unidade"
    ).agg(
        F.count("*").alias("project_count"),
        F.sum("report_rows").alias("company_rows"),
        total("valor_total").alias("project_value"),
        total(F.col("valor_total") * F.col("report_rows")).alias("company_value"),
        F.sum("filings").alias("project_filings"),
    )
    filings = filter_to_period_end(basis.inputs.pedidos_pi, "data_pedido", period)
    return attach_child_count(
        unit_totals, filings, ["unidade"], "unit_filings"
    ).selectExpr(
        "unidade",
        "project_count",
        "company_rows",
        "project_value",
        "company_value",
        f"CAST(company_value - project_value AS {TOTAL_TYPE}) AS value_overcount",
        "unit_filings",
        "project_filings",
        "unit_filings - project_filings AS filing_gap",
    )
