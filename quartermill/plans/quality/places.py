"""Find places with no official municipality code and suggest corrections by fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.text import AliasRules
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import join_to_spine, lookup
from quartermill.operators.merging import union_all
from quartermill.operators.similarity import fuzzy_join
from quartermill.plans.reports.dimensions import (
    COMPANY_PLACE_ALIASES,
    PLACE_JOIN_KEYS,
    UNIT_PLACE_ALIASES,
    clean_places,
    build_place_lookup,
)
from quartermill.sources.tables import read_tables


def _find_unmatched_places(
    sheet: DataFrame, aliases: AliasRules, places: DataFrame
) -> DataFrame:
    """Return cleaned names and states with no official match. Aggregates first to clean each spelling only once."""
    spellings = sheet.groupBy("municipio", "uf").agg(F.count("*").alias("uses"))
    unmatched = lookup(
        clean_places(spellings, aliases),
        places,
        PLACE_JOIN_KEYS,
        how="anti",
        null_safe=True,
    )
    return unmatched.groupBy("municipio", "uf").agg(F.sum("uses").alias("row_count"))


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company and unit places that have no official match, with the likely cause and affected row count."""
    companies, units, municipios = read_tables(
        spark, data_dir, "informacoes_empresas", "info_unidades", "municipios"
    )
    places = build_place_lookup(municipios)
    unmatched = union_all(
        [
            _find_unmatched_places(companies, COMPANY_PLACE_ALIASES, places).withColumn(
                "origin", F.lit("company")
            ),
            _find_unmatched_places(units, UNIT_PLACE_ALIASES, places).withColumn(
                "origin", F.lit("unit")
            ),
        ]
    )
    state_counts = group_by_non_null_key(
        places.selectExpr("no_municipio AS municipio", "sg_uf"), "municipio"
    ).agg(F.count_distinct("sg_uf").alias("states_with_name"))
    reason = (
        F.when(F.isnull("municipio"), "no_name")
        .when(F.isnull("uf"), "no_state")
        .when(F.col("states_with_name") > 0, "wrong_state")
        .otherwise("unknown_name")
    )
    return join_to_spine(unmatched, [state_counts], ["municipio"]).select(
        "origin",
        "municipio",
        "uf",
        reason.alias("reason"),
        "row_count",
        "states_with_name",
    )


def place_alias_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest an alias rule for each unmatched company place: the closest official name in the same state.

    Ties in edit distance go to the first place in the lookup table; ``tied_count`` is the number of tied candidates.
    """
    return suggest_place_names(
        *read_tables(spark, data_dir, "informacoes_empresas", "municipios"), max_edits
    )


def suggest_place_names(
    companies: DataFrame, municipios: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the closest ``suggested_name`` within ``max_edits`` for each company place unmatched after cleaning."""
    places = build_place_lookup(municipios)
    unmatched = _find_unmatched_places(
        companies, COMPANY_PLACE_ALIASES, places
    ).dropna()
    candidates = places.withColumnRenamed("sg_uf", "uf").filter(
        "no_municipio IS NOT NULL"
    )
    distance_window = Window.partitionBy("municipio", "uf").orderBy("edits")
    return (
        fuzzy_join(
            unmatched, "municipio", candidates, "no_municipio", ["uf"], max_edits
        )
        .groupBy("municipio", "uf", "row_count", "edits")
        .agg(
            F.min_by("no_municipio", "municipio_linha").alias("suggested_name"),
            F.min_by("cod_municipio", "municipio_linha").alias("cod_municipio"),
            F.count("*").alias("tied_count"),
        )
        .withColumn("edit_count", F.first("edits").over(distance_window))
        .filter("edits = edit_count")
        .select(
            "municipio",
            "uf",
            "suggested_name",
            "cod_municipio",
            "edit_count",
            "tied_count",
            "row_count",
        )
    )
