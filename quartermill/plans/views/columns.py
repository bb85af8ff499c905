"""Views that select columns and filter rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators import layout, periods
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.sources.tables import read_table

# Display headers for the company table's columns.
COMPANY_HEADINGS = {"cnpj": "CNPJ", "empresa": "Razão", "municipio": "Município"}

COMPANY_PLACES_SQL = "SELECT cnpj, municipio, uf FROM informacoes_empresas"


def company_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw municipality and state of each company row."""
    return layout.select_columns(
        read_table(spark, data_dir, "informacoes_empresas"), ["cnpj", "municipio", "uf"]
    )


COMPANIES_RENAMED_SQL = """
SELECT linha, cnpj AS empresa, e.empresa AS nome_empresa, municipio AS nome, uf, porte, cnae_subclasse
FROM informacoes_empresas e
"""


def companies_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename company columns for consumers that expect the tax ID in ``empresa`` and the municipality in ``nome``."""
    column_mapping = {"cnpj": "empresa", "empresa": "nome_empresa", "municipio": "nome"}
    return layout.rename_columns(
        read_table(spark, data_dir, "informacoes_empresas"), column_mapping
    )


FILING_DIARY_SQL = "SELECT data_pedido, unidade, codigo_projeto FROM pedidos_pi"


def filing_diary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings with the date column first and the metadata columns dropped."""
    output_layout = layout.Layout(
        {name: name for name in ("data_pedido", "unidade", "codigo_projeto")}
    )
    return layout.conform(read_table(spark, data_dir, "pedidos_pi"), output_layout)


COMPANIES_WITHOUT_TAX_IDS_SQL = "SELECT * EXCLUDE (cnpj) FROM informacoes_empresas"


def companies_without_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company table without its tax ID column."""
    return layout.drop_columns(
        read_table(spark, data_dir, "informacoes_empresas"), "cnpj"
    )


COMPANIES_WITH_ASCII_HEADINGS_SQL = """
SELECT cnpj AS CNPJ, empresa AS Razo, municipio AS Municpio FROM informacoes_empresas
"""


def companies_with_ascii_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company list with its display headers sanitized as they are for a database load."""
    display_df = layout.conform(
        read_table(spark, data_dir, "informacoes_empresas"),
        layout.Layout(COMPANY_HEADINGS),
    )
    return layout.sanitize_headers(display_df)


STAMPED_FILINGS_SQL = (
    "SELECT *, '202409' AS dt_ref, DATE '2024-11-05' AS dt_geracao FROM pedidos_pi"
)


def stamped_filings(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Add the run's reporting period and generation date to the filings."""
    return periods.with_period_columns(
        read_table(spark, data_dir, "pedidos_pi"), period
    )


FILINGS_TO_DATE_SQL = "SELECT * FROM pedidos_pi WHERE data_pedido <= DATE '2024-09-30'"


def filings_to_date(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return the filings dated on or before the period end, which feed the cumulative counts."""
    return periods.filter_to_period_end(
        read_table(spark, data_dir, "pedidos_pi"), "data_pedido", period
    )


FILINGS_IN_PERIOD_SQL = "SELECT * FROM pedidos_pi WHERE data_pedido BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'"


def filings_in_period(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return the filings dated within the period, which feed the per-period counts."""
    return periods.filter_within_period(
        read_table(spark, data_dir, "pedidos_pi"), "data_pedido", period
    )
