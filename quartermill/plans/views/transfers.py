"""Views that each use one source or sink. Views that write read their output back and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import parse_timestamp
from quartermill.operators.merging import union_all
from quartermill.operators.periods import filter_within_period
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.plans.landing.workbooks import load_inputs_from_workbooks
from quartermill.sinks.delimited import write_csv
from quartermill.sinks.tables import CatalogTables
from quartermill.sources.delimited import read_csv
from quartermill.sources.files import FileRequest
from quartermill.sources.tables import read_table
from quartermill.storage import output_folder, stage


def landed_sheet_sizes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the landing folders as named input tables and return the row count of each."""
    inputs = load_inputs_from_workbooks(
        read_table(spark, data_dir, "planilhas"), output_folder(spark, destination)
    )
    row_count = F.count("*").alias("row_count")
    return union_all(
        [
            df.agg(F.lit(name).alias("table_name"), row_count)
            for name, df in vars(inputs).items()
        ]
    )


TYPED_LISTING_SQL = """
SELECT DISTINCT * REPLACE (
    try_strptime(time_created, '%Y-%m-%dT%H:%M:%SZ') AS time_created,
    try_strptime(time_last_modified, '%Y-%m-%dT%H:%M:%SZ') AS time_last_modified
)
FROM arquivos
"""


def typed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated library file listing with versions, sizes and parsed timestamps."""
    timestamp_columns = {
        name: parse_timestamp(name) for name in ("time_created", "time_last_modified")
    }
    return (
        read_table(spark, data_dir, "arquivos")
        .withColumns(timestamp_columns)
        .distinct()
    )


LIBRARY_SEARCH_SQL = f"SELECT * FROM ({TYPED_LISTING_SQL}) WHERE regexp_matches(file_name, 'portfolio|_empresas')"


def library_search(
    spark: SparkSession, data_dir: str, regex: str = "portfolio|_empresas"
) -> DataFrame:
    """Return the library files whose name contains a match for ``regex``."""
    return typed_listing(spark, data_dir).filter(FileRequest(regex=regex).matches())


COMPANIES_AS_CSV_SQL = (
    "SELECT linha, nullif(COLUMNS(* EXCLUDE (linha)), '') FROM informacoes_empresas"
)


def companies_as_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the company table as CSV."""
    companies = read_table(spark, data_dir, "informacoes_empresas")
    return read_csv(
        spark,
        write_csv(companies, output_folder(spark, destination), "companies"),
        companies.schema,
    )


APPENDED_FILINGS_SQL = "SELECT * FROM pedidos_pi"


def appended_filings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Append the filings to the catalog table ``filings``, creating it if it does not exist."""
    tables = CatalogTables(spark, output_folder(spark, destination))
    tables.append("filings", read_table(spark, data_dir, "pedidos_pi"))
    return tables.read("filings")


REFRESHED_FILINGS_SQL = "SELECT * FROM pedidos_pi WHERE data_pedido BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'"


def refreshed_filings(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Overwrite the catalog table ``period_filings`` with the period's filings."""
    tables = CatalogTables(spark, output_folder(spark, destination))
    tables.replace(
        "period_filings",
        filter_within_period(
            read_table(spark, data_dir, "pedidos_pi"), "data_pedido", period
        ),
    )
    return tables.read("period_filings")


STAGED_PROJECTS_SQL = """
-- uses: projects
SELECT linha, codigo_projeto, unidade, contracted AS data_contrato, ended AS data_termino, valor_fomento FROM projects
"""


def staged_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the typed projects in the shared folder as a quick starting point for interactive work."""
    projects = entities.projects(read_table(spark, data_dir, "portfolio"))
    columns = [
        "linha",
        "codigo_projeto",
        "unidade",
        "data_contrato",
        "data_termino",
        "valor_fomento",
    ]
    return stage(projects.select(columns), "projects")
