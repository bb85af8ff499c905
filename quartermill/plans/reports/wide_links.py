"""The denormalized table of project-company links, for ad hoc analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.joins import lookup, skewed_lookup
from quartermill.operators.skew import HotKeys, is_small
from quartermill.plans.reports.dimensions import (
    build_company_dimension,
    build_unit_dimension,
)
from quartermill.sources.schemas import PROJECT_FIELDS
from quartermill.sources.tables import read_tables


def _find_hot_units(links: DataFrame, portfolio: DataFrame) -> HotKeys:
    """Find hot unit keys after the join. One project with many links can cause skew that neither table shows alone."""
    if is_small(links) and is_small(portfolio):
        return HotKeys()
    return HotKeys.of(
        skewed_lookup(links, portfolio, "codigo_projeto", null_safe=True), "unidade"
    )


def project_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every link to its project, its company, the project's unit and both municipalities.

    All links are kept and no date filter is applied. Joins are null-safe, and duplicate keys cause fan-out.
    """
    links, portfolio, companies, units, places, industries = read_tables(
        spark,
        data_dir,
        "projetos_empresas",
        "portfolio",
        "informacoes_empresas",
        "info_unidades",
        "municipios",
        "cnae",
    )

    def join_dimension(
        df: DataFrame,
        dimension: DataFrame,
        key: str,
        source_tables: Sequence[DataFrame],
    ) -> DataFrame:
        left_hot_keys, right_hot_keys = (
            HotKeys.of(table, key) for table in source_tables
        )
        return lookup(
            df,
            dimension,
            [key],
            null_safe=True,
            hot=left_hot_keys,
            crowded=right_hot_keys,
        )

    # Join companies first, while the rows are still narrow.
    wide = links.selectExpr("linha AS link_linha", "codigo_projeto", "cnpj")
    wide = join_dimension(
        wide,
        build_company_dimension(companies, places, industries),
        "cnpj",
        [links, companies],
    )
    wide = join_dimension(wide, portfolio, "codigo_projeto", [links, portfolio])
    wide = lookup(
        wide,
        build_unit_dimension(units, places),
        ["unidade"],
        null_safe=True,
        role="unit",
        hot=_find_hot_units(links, portfolio),
        crowded=HotKeys.of(units, "unidade"),
    )
    return wide.selectExpr(
        "link_linha",
        "linha AS portfolio_linha",
        "empresa_linha",
        "unit_unidade_linha AS unidade_linha",
        *PROJECT_FIELDS,
        "cnpj",
        "empresa",
        "porte",
        "cnae_subclasse",
        "nome_subclasse",
        "municipio AS empresa_municipio",
        "cod_municipio AS empresa_cod_municipio",
        "cod_uf AS empresa_cod_uf",
        "unit_tipo_instituicao AS tipo_instituicao",
        "unit_no_municipio AS unidade_municipio",
        "unit_cod_municipio AS unidade_cod_municipio",
        "unit_cod_uf AS unidade_cod_uf",
    )
