"""Views that each isolate one join, to expose fan-out and unmatched rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import (
    join_to_spine,
    attach_child_count,
    lookup,
    skewed_lookup,
)
from quartermill.operators.merging import overlay_by_priority
from quartermill.operators.periods import filter_to_period_end
from quartermill.operators.skew import HotKeys
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.reports.dimensions import COMPANY_PLACE_ALIASES, resolve_places
from quartermill.sources.tables import read_tables

LINKS_WITH_PROJECTS_SQL = """
SELECT l.linha, l.codigo_projeto, l.cnpj, p.linha AS project_linha, p.unidade AS project_unidade
FROM portfolio p RIGHT JOIN projetos_empresas l ON l.codigo_projeto = p.codigo_projeto
"""


def links_with_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join links to the portfolio on project code. Projects without links are excluded."""
    links, portfolio = read_tables(spark, data_dir, "projetos_empresas", "portfolio")
    joined = skewed_lookup(links, portfolio, "codigo_projeto", role="project")
    return joined.select(
        "linha", "codigo_projeto", "cnpj", "project_linha", "project_unidade"
    )


PROJECTS_WITH_UNITS_SQL = """
SELECT p.linha, p.unidade, u.linha AS unit_linha, u.tipo_instituicao AS unit_tipo_instituicao
FROM portfolio p LEFT JOIN info_unidades u ON u.unidade = p.unidade
"""


def projects_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the portfolio to the unit table."""
    portfolio, units = read_tables(spark, data_dir, "portfolio", "info_unidades")
    joined = skewed_lookup(portfolio, units, "unidade", role="unit")
    return joined.select("linha", "unidade", "unit_linha", "unit_tipo_instituicao")


LINKS_WITH_COMPANIES_SQL = """
SELECT l.linha, l.cnpj, e.linha AS company_linha, e.empresa AS company_empresa
FROM projetos_empresas l LEFT JOIN informacoes_empresas e ON e.cnpj IS NOT DISTINCT FROM l.cnpj
"""


def links_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join links to companies on tax ID, using null-safe equality as the reports do."""
    links, companies = read_tables(
        spark, data_dir, "projetos_empresas", "informacoes_empresas"
    )
    joined = skewed_lookup(links, companies, "cnpj", null_safe=True, role="company")
    return joined.select("linha", "cnpj", "company_linha", "company_empresa")


COMPANY_INDUSTRIES_SQL = """
SELECT e.linha, cnae_subclasse, subclasse2, nome_subclasse
FROM informacoes_empresas e LEFT JOIN cnae ON subclasse2 = cnae_subclasse
"""


def company_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row's raw industry code alongside its match in the lookup table."""
    companies, industries = read_tables(spark, data_dir, "informacoes_empresas", "cnae")
    joined = lookup(
        companies, industries.drop("linha"), {"cnae_subclasse": "subclasse2"}
    )
    return joined.select("linha", "cnae_subclasse", "subclasse2", "nome_subclasse")


COMPANY_PLACE_CODES_SQL = """
-- uses: company_dimension
SELECT DISTINCT empresa_linha AS linha, municipio, uf, municipio_linha, cod_municipio, cod_uf FROM company_dimension
"""


def company_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row with the official municipalities that match its normalized location."""
    companies, places = read_tables(
        spark, data_dir, "informacoes_empresas", "municipios"
    )
    resolved = resolve_places(companies, places, COMPANY_PLACE_ALIASES)
    return resolved.select(
        "linha", "municipio", "uf", "municipio_linha", "cod_municipio", "cod_uf"
    )


FILING_AND_PROJECT_STATES_SQL = """
SELECT f.linha, f.unidade, filer.uf AS filer_uf, p.unidade AS project_unidade, holder.uf AS holder_uf
FROM pedidos_pi f
LEFT JOIN portfolio p ON p.codigo_projeto = f.codigo_projeto
LEFT JOIN info_unidades filer ON filer.unidade = f.unidade
LEFT JOIN info_unidades holder ON holder.unidade = p.unidade
"""


def filing_and_project_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing with the state (``uf``) of the filing unit and of the unit that owns its project."""
    filings, portfolio, units = read_tables(
        spark, data_dir, "pedidos_pi", "portfolio", "info_unidades"
    )
    joined = skewed_lookup(filings, portfolio, "codigo_projeto", role="project")
    join_units = partial(lookup, dimension=units, crowded=HotKeys.of(units, "unidade"))
    joined = join_units(
        joined, on=["unidade"], role="filer", hot=HotKeys.of(filings, "unidade")
    )
    joined = join_units(
        joined,
        on={"project_unidade": "unidade"},
        role="holder",
        hot=HotKeys.of(portfolio, "unidade"),
    )
    return joined.select("linha", "unidade", "filer_uf", "project_unidade", "holder_uf")


PROJECTS_WITH_FILING_COUNTS_SQL = """
SELECT linha, codigo_projeto, (
    SELECT count(*) FROM pedidos_pi f WHERE f.codigo_projeto = p.codigo_projeto AND data_pedido <= DATE '2024-09-30'
) AS filing_count
FROM portfolio p
"""


def projects_with_filing_counts(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return each portfolio row with its project's cumulative filing count as of the period end."""
    portfolio, filings = read_tables(spark, data_dir, "portfolio", "pedidos_pi")
    to_date_df = filter_to_period_end(filings, "data_pedido", period)
    hot_keys = HotKeys.of(portfolio, "codigo_projeto")
    with_counts = attach_child_count(
        portfolio, to_date_df, ["codigo_projeto"], "filing_count", hot_keys
    )
    return with_counts.select("linha", "codigo_projeto", "filing_count")


ROWS_PER_UNIT_SQL = """
SELECT
    unidade,
    count(*) AS portfolio_rows,
    (SELECT count(*) FROM info_unidades u WHERE u.unidade = p.unidade) AS info_unidades_rows,
    (SELECT count(*) FROM pedidos_pi f WHERE f.unidade = p.unidade) AS pedidos_pi_rows
FROM portfolio p WHERE unidade IS NOT NULL GROUP BY unidade
"""


def rows_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portfolio unit's rows in the portfolio, unit and filing tables."""
    table_names = ("portfolio", "info_unidades", "pedidos_pi")
    spine, *other_counts = (
        group_by_non_null_key(df, "unidade").agg(F.count("*").alias(f"{name}_rows"))
        for name, df in zip(table_names, read_tables(spark, data_dir, *table_names))
    )
    return join_to_spine(spine, other_counts, ["unidade"])


REVISED_OR_ORIGINAL_FUNDING_SQL = """
SELECT codigo_projeto, valor_fomento, true AS revised FROM portfolio_revisoes WHERE codigo_projeto IS NOT NULL
UNION ALL
SELECT codigo_projeto, valor_fomento, false
FROM portfolio ANTI JOIN portfolio_revisoes USING (codigo_projeto) WHERE codigo_projeto IS NOT NULL
"""


def revised_or_original_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding from all of a project's revisions, falling back to its portfolio rows if it has none."""
    portfolio, revisions = read_tables(
        spark, data_dir, "portfolio", "portfolio_revisoes"
    )
    combined = portfolio.selectExpr(
        "codigo_projeto", "valor_fomento", "false AS revised"
    ).union(revisions.selectExpr("codigo_projeto", "valor_fomento", "true"))
    return overlay_by_priority(
        combined, ["codigo_projeto"], "revised", HotKeys.of(combined, "codigo_projeto")
    ).drop("replaced")
