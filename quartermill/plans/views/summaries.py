"""Views that each apply one aggregation or ranking to the raw input rows, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import total
from quartermill.operators.aggregates import (
    attach_group_size,
    collapse_by_key,
    first_non_null_values,
    group_by_non_null_key,
    ordered_concat,
)
from quartermill.operators.joins import join_to_spine
from quartermill.operators.layout import parse_dates
from quartermill.operators.ordering import with_global_row_number
from quartermill.operators.periods import (
    count_distinct_for_period,
    period_measures,
    filter_to_period_end,
)
from quartermill.operators.ranking import get_top_n_rows
from quartermill.operators.skew import HotKeys
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.landing.library import dated_files, newest_first_order
from quartermill.sources.tables import read_table

FILINGS_PER_PROJECT_SQL = """
SELECT codigo_projeto, count(*) AS filing_count FROM pedidos_pi WHERE codigo_projeto IS NOT NULL GROUP BY ALL
"""


def filings_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings for each project."""
    filings = read_table(spark, data_dir, "pedidos_pi")
    return group_by_non_null_key(filings, "codigo_projeto").agg(
        F.count("*").alias("filing_count")
    )


FUNDING_PER_UNIT_SQL = """
SELECT unidade, coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding
FROM portfolio WHERE unidade IS NOT NULL GROUP BY ALL
"""


def funding_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the portfolio funding for each unit."""
    portfolio = read_table(spark, data_dir, "portfolio")
    return group_by_non_null_key(portfolio, "unidade").agg(
        total("valor_fomento").alias("funding")
    )


COMPANIES_PER_PROJECT_SQL = """
SELECT codigo_projeto, count(DISTINCT cnpj) AS company_count
FROM projetos_empresas WHERE codigo_projeto IS NOT NULL GROUP BY ALL
"""


def companies_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct companies linked to each project."""
    links = read_table(spark, data_dir, "projetos_empresas")
    return group_by_non_null_key(links, "codigo_projeto").agg(
        F.count_distinct("cnpj").alias("company_count")
    )


FIRST_KNOWN_COMPANY_DETAILS_SQL = """
SELECT cnpj, arg_min(empresa, linha) AS empresa, arg_min(porte, linha) AS porte
FROM informacoes_empresas WHERE cnpj IS NOT NULL GROUP BY cnpj
"""


def first_known_company_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null company name and first non-null size for each tax ID."""
    companies = read_table(spark, data_dir, "informacoes_empresas")
    return group_by_non_null_key(companies, "cnpj").agg(
        *first_non_null_values(["empresa", "porte"], ["linha"])
    )


TAX_ID_LISTS_SQL = """
SELECT codigo_projeto, nullif(string_agg(coalesce(cnpj, 'nan'), '; ' ORDER BY linha), 'nan') AS cnpj
FROM projetos_empresas WHERE codigo_projeto IS NOT NULL GROUP BY codigo_projeto
"""


def tax_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each project's tax IDs in source row order. The project report omits this list."""
    links = read_table(spark, data_dir, "projetos_empresas")
    return ordered_concat(
        links,
        "codigo_projeto",
        ["linha"],
        ["cnpj"],
        HotKeys.of(links, "codigo_projeto"),
    )


COMPANY_REGISTRATIONS_SQL = """
SELECT
    cnpj,
    arg_min(empresa, linha) AS empresa,
    nullif(string_agg(coalesce(municipio, 'nan'), '; ' ORDER BY linha), 'nan') AS municipio,
    nullif(string_agg(coalesce(uf, 'nan'), '; ' ORDER BY linha), 'nan') AS uf
FROM informacoes_empresas WHERE cnpj IS NOT NULL GROUP BY cnpj
"""


def company_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax ID, with its first non-null name and aligned lists of its municipalities and states."""
    companies = read_table(spark, data_dir, "informacoes_empresas")
    return collapse_by_key(
        companies,
        "cnpj",
        ["linha"],
        ["empresa"],
        ["municipio", "uf"],
        HotKeys.of(companies, "cnpj"),
    )


AREA_INDICATORS_SQL = """
-- uses: dated_portfolio
SELECT
    area_aplicacao,
    count(*) AS rows_acum,
    count(*) FILTER (contracted >= DATE '2024-07-01') AS rows_trim,
    coalesce(sum(valor_fomento), 0)::DECIMAL(28, 2) AS funding_acum,
    coalesce(sum(valor_fomento) FILTER (contracted >= DATE '2024-07-01'), 0)::DECIMAL(28, 2) AS funding_trim,
    count(DISTINCT unidade) AS units_acum,
    count(DISTINCT unidade) FILTER (contracted >= DATE '2024-07-01') AS units_trim
FROM dated_portfolio WHERE area_aplicacao IS NOT NULL AND contracted <= DATE '2024-09-30' GROUP BY ALL
"""


def area_indicators(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Compute cumulative and per-period portfolio row counts, funding and distinct units by application area."""
    contracted = filter_to_period_end(
        parse_dates(read_table(spark, data_dir, "portfolio"), "data_contrato"),
        "data_contrato",
        period,
    )
    measures = period_measures(
        "data_contrato", period, "rows", {"funding": "valor_fomento"}
    )
    unit_counts = count_distinct_for_period(
        contracted, ["area_aplicacao"], "unidade", "data_contrato", period, "units"
    )
    return join_to_spine(
        group_by_non_null_key(contracted, "area_aplicacao").agg(*measures),
        [unit_counts],
        ["area_aplicacao"],
    )


LINKS_WITH_COUNTS_SQL = """
SELECT
    linha, codigo_projeto, cnpj,
    nullif(count(codigo_projeto) OVER (PARTITION BY codigo_projeto), 0) AS project_links,
    nullif(count(cnpj) OVER (PARTITION BY cnpj), 0) AS company_links
FROM projetos_empresas
"""


def links_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link with the link counts of its project and its company."""
    links = read_table(spark, data_dir, "projetos_empresas").drop("registrado_em")
    with_project_counts = attach_group_size(
        links, "codigo_projeto", "project_links", HotKeys.of(links, "codigo_projeto")
    )
    return attach_group_size(
        with_project_counts, "cnpj", "company_links", HotKeys.of(links, "cnpj")
    )


LINKS_IN_REPORT_ORDER_SQL = """
SELECT linha, codigo_projeto, cnpj, row_number() OVER (ORDER BY codigo_projeto NULLS FIRST, linha) AS row_no
FROM projetos_empresas
"""


def links_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link a global row number, ordered by project code and then by source row."""
    links = read_table(spark, data_dir, "projetos_empresas").drop("registrado_em")
    return with_global_row_number(links, ["codigo_projeto", "linha"], "row_no")


RANKED_FILES_SQL = """
-- uses: dated_files
SELECT *, row_number() OVER (ORDER BY modified_at DESC, file_name, file_id) AS recency_rank
FROM dated_files WHERE modified_at IS NOT NULL
"""
FILES_BY_RECENCY_SQL = (
    f"SELECT *, 'extrato_' || recency_rank AS label FROM ({RANKED_FILES_SQL})"
)


def _read_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_files(read_table(spark, data_dir, "arquivos")).filter(
        "modified_at IS NOT NULL"
    )


def files_by_recency(
    spark: SparkSession, data_dir: str, base_name: str = "extrato"
) -> DataFrame:
    """Rank library files with a valid modification time, newest first, and add a label such as ``extrato_1``."""
    ranked = with_global_row_number(
        _read_dated_files(spark, data_dir), newest_first_order(), "recency_rank"
    )
    return ranked.withColumn(
        "label", F.concat_ws("_", F.lit(base_name), "recency_rank")
    )


NEWEST_FILES_SQL = f"""
SELECT * REPLACE (recency_rank::INTEGER AS recency_rank) FROM ({RANKED_FILES_SQL}) WHERE recency_rank <= 7
"""


def newest_files(spark: SparkSession, data_dir: str, count: int = 7) -> DataFrame:
    """Return the ``count`` most recently modified files in the library."""
    return get_top_n_rows(
        _read_dated_files(spark, data_dir),
        [],
        newest_first_order(),
        count,
        "recency_rank",
    )


NEWEST_FILE_SQL = (
    f"SELECT * EXCLUDE (recency_rank) FROM ({RANKED_FILES_SQL}) WHERE recency_rank = 1"
)


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified file in the library, or an empty DataFrame if there is none."""
    return _read_dated_files(spark, data_dir).orderBy(*newest_first_order()).limit(1)
