"""Geographic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.money import ratio, total
from quartermill.operators.joins import fill_nulls_with_zero
from quartermill.operators.merging import union_all
from quartermill.operators.periods import count_distinct_for_period, period_measures
from quartermill.operators.skew import HotKeys, broadcast_if_small, salted_join
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.plans.reports.basis import ReportBasis
from quartermill.session import literal_table
from quartermill.sources.tables import read_inputs, read_tables

TERRITORY_KEYS = ["geo_level", "uf", "cod_ibge"]


def _expand_geo_levels(df: DataFrame) -> DataFrame:
    """Expand each row into three geographic levels: its unit's municipality, state and country."""
    levels = "'municipality', unit_cod_uf, unit_cod_municipio, 'state', unit_cod_uf, NULL, 'country', NULL, NULL"
    return df.selectExpr("*", f"stack(3, {levels}) AS ({', '.join(TERRITORY_KEYS)})")


def territory_indicators(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Roll up the reported projects to municipality, state and country by unit location.

    Project counts and values are additive across levels. Distinct unit and company counts are recomputed per level.
    """
    basis = ReportBasis(read_inputs(spark, data_dir), period)
    projects = basis.reusable_projects(
        "unit_cod_uf", "unit_cod_municipio", "valor_total"
    )
    contract_totals = (
        _expand_geo_levels(projects)
        .groupBy(*TERRITORY_KEYS, "unidade")
        .agg(
            *period_measures(
                "data_contrato", period, "projects", {"value": "valor_total"}
            )
        )
    )
    partners = basis.links.rows_with(projects)
    company_counts = count_distinct_for_period(
        _expand_geo_levels(partners),
        TERRITORY_KEYS,
        "cnpj",
        "data_contrato",
        period,
        "companies",
    )
    country_placeholder = literal_table(spark, [("country",)], "geo_level string")
    territories = (
        union_all([contract_totals, company_counts, country_placeholder])
        .groupBy(TERRITORY_KEYS)
        .agg(
            F.count("unidade").alias("unit_count"),
            *[F.sum(name).alias(name) for name in ("projects_acum", "projects_trim")],
            *[total(name).alias(name) for name in ("value_acum", "value_trim")],
            *[F.sum(name).alias(name) for name in ("companies_acum", "companies_trim")],
        )
    )
    return fill_nulls_with_zero(
        territories,
        ["projects_acum", "projects_trim", "companies_acum", "companies_trim"],
    )


def state_flows(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Aggregate links by company state and unit state, with each flow's share of the company state's links."""
    portfolio, link_sheet, companies, units = read_tables(
        spark,
        data_dir,
        "portfolio",
        "projetos_empresas",
        "informacoes_empresas",
        "info_unidades",
    )
    links = entities.Links(link_sheet)
    projects = entities.contracted_projects(portfolio, period)
    unit_states = entities.units(units).selectExpr(
        "unidade", "upper(trim(uf)) AS unit_uf"
    )
    company_states = entities.companies(companies).selectExpr(
        "cnpj", "upper(trim(uf)) AS company_uf"
    )
    projects_with_state = salted_join(
        projects, unit_states, "unidade", HotKeys.of(portfolio, "unidade"), "left"
    )
    flows = (
        links.join_companies(
            links.pairs_with(broadcast_if_small(projects_with_state, portfolio)),
            company_states,
        )
        .groupBy("company_uf", "unit_uf")
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("cnpj").alias("company_count"),
            F.count_distinct("codigo_projeto").alias("project_count"),
        )
    )
    state_link_total = F.sum("link_count").over(Window.partitionBy("company_uf"))
    return flows.withColumn("link_share", ratio("link_count", state_link_total))
