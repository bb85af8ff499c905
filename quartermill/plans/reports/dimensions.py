"""Company and research unit dimensions, with free-text municipalities resolved to official codes.

Joins use exact, null-safe key equality, and duplicate keys in a lookup table cause fan-out. The audits
in :mod:`quartermill.plans.quality` show where that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import AliasRules, fold_name, rewrite_aliases
from quartermill.operators.joins import lookup
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.tables import read_tables
from quartermill.storage import output_folder

# Alternative spellings, former names and city districts, mapped to their official municipality names.
COMPANY_PLACE_ALIASES = (
    ("MOGI-GUACU", "MOGI GUACU"),
    ("FORTALEZA DO TABOCAO", "TABOCAO"),
)
UNIT_PLACE_ALIASES = (("BARRA DA TIJUCA|BOTAFOGO", "RIO DE JANEIRO"),)

PLACE_JOIN_KEYS = {"municipio": "no_municipio", "uf": "sg_uf"}


def build_place_lookup(municipios: DataFrame) -> DataFrame:
    """Build the municipality lookup table with normalized names."""
    return municipios.withColumn(
        "no_municipio", fold_name("no_municipio")
    ).withColumnRenamed("linha", "municipio_linha")


def clean_places(df: DataFrame, aliases: AliasRules) -> DataFrame:
    """Normalize ``municipio`` and replace known aliases, regardless of state."""
    normalized = df.withColumn("municipio", fold_name("municipio"))
    return normalized.withColumn("municipio", rewrite_aliases("municipio", aliases))


def resolve_places(
    df: DataFrame, municipios: DataFrame, aliases: AliasRules, role: str | None = None
) -> DataFrame:
    """Clean ``municipio`` and join the official municipalities on name and state, keeping unmatched rows."""
    return lookup(
        clean_places(df, aliases),
        build_place_lookup(municipios),
        PLACE_JOIN_KEYS,
        null_safe=True,
        role=role,
    )


def build_company_dimension(
    informacoes_empresas: DataFrame, municipios: DataFrame, cnae: DataFrame
) -> DataFrame:
    """Return one row per combination of company row, matching municipality and matching industry."""
    with_places = resolve_places(
        informacoes_empresas, municipios, COMPANY_PLACE_ALIASES
    )
    industries = cnae.withColumnRenamed("linha", "cnae_linha")
    return lookup(
        with_places, industries, {"cnae_subclasse": "subclasse2"}, null_safe=True
    ).selectExpr(
        "linha AS empresa_linha",
        "municipio_linha",
        "cnae_linha",
        "cnpj",
        "empresa",
        "porte",
        "municipio",
        "uf",
        "cod_municipio",
        "cod_uf",
        "cnae_subclasse",
        "nome_subclasse",
    )


def drop_lookup_columns(companies: DataFrame) -> DataFrame:
    """Drop the values that can be restored from the municipality and industry row numbers. Keep unmatched values."""
    row_number_cols = {"municipio": "municipio_linha", "cnae_subclasse": "cnae_linha"}
    unmatched = {
        name: F.when(F.isnull(row_number_col), F.col(name))
        for name, row_number_col in row_number_cols.items()
    }
    return companies.withColumns(unmatched).drop(
        "cod_municipio", "cod_uf", "nome_subclasse"
    )


def restore_lookup_columns(
    df: DataFrame, municipios: DataFrame, cnae: DataFrame
) -> DataFrame:
    """Reverse :func:`drop_lookup_columns`, broadcasting both lookup tables to avoid a shuffle."""
    places = build_place_lookup(municipios).select(
        "municipio_linha", "no_municipio", "cod_municipio", "cod_uf"
    )
    industries = cnae.selectExpr("linha AS cnae_linha", "subclasse2", "nome_subclasse")
    joined = lookup(
        lookup(df, F.broadcast(places), ["municipio_linha"]),
        F.broadcast(industries),
        ["cnae_linha"],
    )
    lookup_cols = {"municipio": "no_municipio", "cnae_subclasse": "subclasse2"}
    return joined.withColumns(
        {name: F.coalesce(name, lookup_col) for name, lookup_col in lookup_cols.items()}
    ).drop(*lookup_cols.values())


def build_unit_dimension(info_unidades: DataFrame, municipios: DataFrame) -> DataFrame:
    """Return one row per combination of unit row and matching municipality."""
    return resolve_places(info_unidades, municipios, UNIT_PLACE_ALIASES).selectExpr(
        "linha AS unidade_linha",
        "municipio_linha",
        "unidade",
        "tipo_instituicao",
        "municipio",
        "uf",
        "no_municipio",
        "cod_municipio",
        "cod_uf",
    )


def company_dimension(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the company dimension with cleaned municipality names, official location codes and industry names."""
    dimension = build_company_dimension(
        *read_tables(spark, data_dir, "informacoes_empresas", "municipios", "cnae")
    )
    return replace_dataset(
        dimension, output_folder(spark, destination), "company_dimension"
    )


def unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research units with cleaned municipality names and official location codes."""
    return build_unit_dimension(
        *read_tables(spark, data_dir, "info_unidades", "municipios")
    )
