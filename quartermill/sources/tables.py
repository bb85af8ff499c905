"""Readers for the input tables, which are stored as Parquet in a single data folder."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import start_of_day
from quartermill.operators.layout import require_columns
from quartermill.session import run_concurrently
from quartermill.sinks.table_sets import TableSetVersion, TableSet
from quartermill.sources.schemas import DATE_TEXT_COLUMNS, SCHEMAS, SHEET_SCHEMAS


def loaded_tables(spark: SparkSession, data_dir: str) -> TableSet:
    """Return the tables that load jobs wrote to ``data_dir``. Each takes precedence over its ``NAME.parquet``."""
    return TableSet(spark, f"{data_dir}/loads")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a loaded table with its declared schema, falling back to ``data_dir/NAME.parquet`` (a file or folder).

    Passing the schema to the reader would fill a missing column with nulls. It is validated against
    the stored schema instead, so an invalid extract fails the job before anything is written. Columns
    in ``DATE_TEXT_COLUMNS`` keep their stored type.
    """
    return _read_with_declared_schema(
        loaded_tables(spark, data_dir).current(), data_dir, name
    )


def _read_with_declared_schema(
    loaded: TableSetVersion, data_dir: str, name: str
) -> DataFrame:
    schema = SCHEMAS[name]
    df = (
        loaded.read(name)
        if name in loaded
        else loaded.spark.read.parquet(f"{data_dir}/{name}.parquet")
    )
    if df.schema == schema:
        return df
    require_columns(df, schema.names, name)
    cast_columns = {
        field.name: F.col(field.name).cast(field.dataType) for field in schema
    }
    return df.select(
        *[
            column if column in DATE_TEXT_COLUMNS else cast_columns[column]
            for column in schema.names
        ]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently, all from the same load version."""
    loaded = loaded_tables(spark, data_dir).current()
    return run_concurrently(
        spark,
        *[
            partial(_read_with_declared_schema, loaded, data_dir, name)
            for name in names
        ],
    )


@dataclass(frozen=True)
class Inputs:
    """The seven source sheets for the reports."""

    portfolio: DataFrame
    projetos_empresas: DataFrame
    informacoes_empresas: DataFrame
    info_unidades: DataFrame
    pedidos_pi: DataFrame
    municipios: DataFrame
    cnae: DataFrame

    def entered_before(self, cutoff_date: date, *names: str) -> Inputs:
        """Return a copy with the named sheets filtered to rows entered before 00:00 UTC on ``cutoff_date``.

        Rows with a null entry timestamp are kept.
        """
        entered_at = F.col("registrado_em")
        is_before_cutoff = entered_at.isNull() | (
            entered_at < start_of_day(cutoff_date)
        )
        return replace(
            self,
            **{name: getattr(self, name).filter(is_before_cutoff) for name in names},
        )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read all seven sheets and validate their schemas."""
    return Inputs(
        **dict(zip(SHEET_SCHEMAS, read_tables(spark, data_dir, *SHEET_SCHEMAS)))
    )
