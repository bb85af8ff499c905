"""Row-level validation of the portfolio and column profiling of all inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import as_date
from quartermill.functions.lists import SEPARATOR, split_list
from quartermill.functions.money import row_total
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.layout import parse_dates
from quartermill.operators.profiling import profile_columns
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.schemas import (
    AMOUNT_COLUMNS,
    BOOKKEEPING_COLUMNS,
    DATE_TEXT_COLUMNS,
)
from quartermill.sources.tables import read_inputs, read_tables
from quartermill.storage import output_folder


def _validation_rules(portfolio: DataFrame) -> dict[str, Column]:
    """Map each rule name to the condition that is true when a row violates it."""
    start, end = (
        as_date(name, portfolio.schema[name].dataType) for name in DATE_TEXT_COLUMNS
    )
    return {
        "missing_code": F.isnull("codigo_projeto"),
        "repeated_code": F.col("linha") > F.col("first_linha"),
        "unknown_unit": F.isnull("known_unit"),
        "bad_contract_date": start.isNull(),
        "bad_end_date": F.isnotnull("data_termino") & end.isNull(),
        "ends_before_start": end < start,
        "missing_amount": row_total(*AMOUNT_COLUMNS).isNull(),
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
    }


def find_invalid_rows(portfolio: DataFrame, info_unidades: DataFrame) -> DataFrame:
    """Return the portfolio rows that fail validation, unchanged, with the violated rules listed in ``reasons``."""
    duplicate_codes = (
        group_by_non_null_key(portfolio, "codigo_projeto")
        .agg(F.min("linha").alias("first_linha"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    units = info_unidades.selectExpr("unidade", "true AS known_unit").distinct()
    reasons = F.concat_ws(
        SEPARATOR,
        *[
            F.when(violated, name)
            for name, violated in _validation_rules(portfolio).items()
        ],
    )
    joined = portfolio
    for key, lookup_df in (("codigo_projeto", duplicate_codes), ("unidade", units)):
        joined = salted_join(joined, lookup_df, key, HotKeys.of(portfolio, key), "left")
    return joined.select(*portfolio.columns, reasons.alias("reasons")).filter(
        "reasons != ''"
    )


def portfolio_validation(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Split the portfolio into a clean, typed table and a quarantine table, and return one row per rule violation."""
    portfolio, units = read_tables(spark, data_dir, "portfolio", "info_unidades")
    output_dir = output_folder(spark, destination)
    quarantine = replace_dataset(
        find_invalid_rows(portfolio, units), output_dir, "portfolio_quarantine"
    )
    valid_rows = parse_dates(
        portfolio.join(quarantine, "linha", "anti"), *DATE_TEXT_COLUMNS
    )
    replace_dataset(valid_rows, output_dir, "portfolio_clean")
    return quarantine.select(
        "linha", F.explode(split_list("reasons")).alias("rule_name"), "codigo_projeto"
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven inputs to detect a bad extract before a period close."""
    sheets = {
        name: sheet.drop(*BOOKKEEPING_COLUMNS)
        for name, sheet in vars(read_inputs(spark, data_dir)).items()
    }
    return profile_columns(sheets).drop("total_length")
