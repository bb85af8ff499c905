"""Uniqueness and referential integrity audits for join keys, as the source sheets enforce no constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import fold_name, normal_tax_id
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import anti_join_aggregate
from quartermill.operators.merging import union_all
from quartermill.sources.schemas import BOOKKEEPING_COLUMNS
from quartermill.sources.tables import read_tables

# Relation name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS = {
    "link_project": (
        "projetos_empresas",
        "codigo_projeto",
        "portfolio",
        "codigo_projeto",
    ),
    "filing_project": ("pedidos_pi", "codigo_projeto", "portfolio", "codigo_projeto"),
    "link_company": ("projetos_empresas", "cnpj", "informacoes_empresas", "cnpj"),
    "project_unit": ("portfolio", "unidade", "info_unidades", "unidade"),
    "filing_unit": ("pedidos_pi", "unidade", "info_unidades", "unidade"),
    "company_industry": (
        "informacoes_empresas",
        "cnae_subclasse",
        "cnae",
        "subclasse2",
    ),
}

# The columns that should uniquely identify a row in each sheet.
NATURAL_KEYS = {
    "portfolio": ("codigo_projeto", None),
    "projetos_empresas": ("codigo_projeto", "cnpj"),
    "informacoes_empresas": ("cnpj", None),
    "info_unidades": ("unidade", None),
    "municipios": ("no_municipio", "sg_uf"),
    "cnae": ("subclasse2", None),
}


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values missing from their parent table, with row counts. Null keys count as orphans."""
    names = sorted(
        {table for relation in FOREIGN_KEYS.values() for table in relation[::2]}
    )
    tables = dict(zip(names, read_tables(spark, data_dir, *names)))
    child_keys = union_all(
        [
            tables[child].selectExpr(
                f"'{relation}' AS relation",
                f"'{parent}' AS target",
                f"{key} AS key_value",
                "linha",
            )
            for relation, (child, key, parent, _) in FOREIGN_KEYS.items()
        ]
    )
    parent_keys = union_all(
        [
            tables[parent].selectExpr(f"'{parent}' AS target", f"{key} AS key_value")
            for parent, key in sorted(
                {relation[2:] for relation in FOREIGN_KEYS.values()}
            )
        ]
    )
    key_counts = child_keys.groupBy("relation", "target", "key_value").agg(
        F.count("*").alias("row_count"), F.min("linha").alias("first_linha")
    )
    orphans = anti_join_aggregate(
        key_counts, parent_keys.distinct(), ["target", "key_value"]
    )
    return orphans.select("relation", "key_value", "row_count", "first_linha")


def _key_and_hash_rows(name: str, sheet: DataFrame) -> DataFrame:
    """Return each row's key, normalized as in the reports, and a content hash to avoid shuffling the full row."""
    first_key, second_key = NATURAL_KEYS[name]
    content = F.to_json(F.struct(*sheet.drop(*BOOKKEEPING_COLUMNS).columns))
    return sheet.select(
        F.lit(name).alias("table_name"),
        (fold_name(first_key) if name == "municipios" else F.col(first_key)).alias(
            "key_1"
        ),
        (F.col(second_key) if second_key else F.lit(None).cast("string")).alias(
            "key_2"
        ),
        F.unhex(F.sha2(content, 256)).alias("version"),
        "linha",
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that fan out report joins. ``version_count`` is 1 for exact copies, higher for conflicts."""
    sheets = zip(NATURAL_KEYS, read_tables(spark, data_dir, *NATURAL_KEYS))
    return (
        union_all([_key_and_hash_rows(name, sheet) for name, sheet in sheets])
        .groupBy("table_name", "key_1", "key_2")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("version").alias("version_count"),
            F.min("linha").alias("first_linha"),
            F.max("linha").alias("last_linha"),
        )
        .filter("row_count > 1")
    )


def tax_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan tax ID in the links to the company with the same normalized ID, if there is exactly one.

    Spreadsheets drop punctuation and leading zeros. Check digits are not validated.
    """
    return find_tax_id_repairs(
        *read_tables(spark, data_dir, "projetos_empresas", "informacoes_empresas")
    )


def find_tax_id_repairs(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each orphan tax ID in ``links`` with its ``status`` and, for a unique match, its ``repaired_cnpj``."""
    known_ids = companies.select("cnpj").dropna().distinct()
    candidates = group_by_non_null_key(
        known_ids.withColumn("normal_form", normal_tax_id("cnpj")), "normal_form"
    ).agg(F.count("*").alias("candidates"), F.min("cnpj").alias("candidate"))
    status = (
        F.when(F.isnull("normal_form"), "malformed")
        .when(F.isnull("candidates"), "unknown")
        .when(F.col("candidates") == 1, "repaired")
        .otherwise("ambiguous")
    )
    return (
        anti_join_aggregate(
            group_by_non_null_key(links, "cnpj").agg(F.count("*").alias("link_rows")),
            known_ids,
            ["cnpj"],
        )
        .withColumn("normal_form", normal_tax_id("cnpj"))
        .join(candidates, "normal_form", "left")
        .withColumn("status", status)
        .selectExpr(
            "cnpj",
            "link_rows",
            "normal_form",
            "status",
            "if(candidates = 1, candidate, NULL) AS repaired_cnpj",
        )
    )
