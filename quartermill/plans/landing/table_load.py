"""Load workbooks with unknown schemas into tables named after the files.

All tables share one dataset, with one partition per table. Each row is a map from column name to cell, so a single
write handles any number of tables and columns, and adding columns needs no rewrite. Each file also produces a
file-level record with a null ``sheet_row`` that lists its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quartermill.functions.text import ascii_only
from quartermill.plans.landing.files import SOURCE_FOLDER
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources import xlsx
from quartermill.sources.files import FileRequest, file_stem, repartition_files
from quartermill.sources.tables import read_table
from quartermill.sources.workbooks import (
    UNREADABLE,
    cell_value,
    decode_workbooks,
    is_file_record,
)
from quartermill.storage import output_folder, stage

_STORED_SCHEMA = "planilha_id bigint, sheet_row bigint, cells map<string, struct<kind: string, value: string>>, file_name string"
# A double represents every integer of up to 15 digits exactly.
_COLUMN_TYPE = f"""CASE
    WHEN every(value.kind = '{xlsx.NUMBER}' AND value.value RLIKE '^-?[0-9]{{1,15}}$') THEN 'bigint'
    WHEN every(value.kind = '{xlsx.NUMBER}') THEN 'double'
    WHEN every(value.kind = '{xlsx.DATE}' AND length(value.value) = 10) THEN 'date'
    WHEN every(value.kind = '{xlsx.DATE}') THEN 'timestamp_ntz'
    ELSE 'string' END"""


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    stored_df = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/tables")
    return stored_df.withColumn("table_name", file_stem("file_name"))


def read_loaded_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table written by :func:`load_workbook_tables`, with its columns in first-seen order.

    Columns containing only numbers or only dates are cast to that type; all others are strings.
    """
    rows = _stored(spark, folder).filter(F.col("table_name") == table_name)
    column_types = (
        rows.select("planilha_id", F.posexplode("cells"))
        .groupBy("key")
        .agg(
            F.expr(_COLUMN_TYPE),
            F.min(F.struct("planilha_id", "pos")).alias("first_seen"),
        )
        .orderBy("first_seen", "key")
    )
    typed_columns = [
        F.col("cells")[name]["value"].try_cast(data_type).alias(name)
        for name, data_type, _ in column_types.collect()
    ]
    return rows.filter(~is_file_record()).select(*typed_columns)


def judged_files(records: DataFrame) -> DataFrame:
    """Validate each file, returning its ASCII-normalized ``header`` and a rejection ``reason`` (null if valid)."""
    header = F.transform("header", lambda name: F.coalesce(ascii_only(name), F.lit("")))
    reason = (
        F.when(
            F.col("damage").isNotNull(), F.concat(F.lit(f"{UNREADABLE}: "), "damage")
        )
        .when((F.size(header) == 0) | F.array_contains(header, ""), "empty_column_name")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_column_name")
    )
    files = records.filter(is_file_record())
    return files.select(
        "planilha_id", "file_name", header.alias("header"), reason.alias("reason")
    )


def load_workbook_tables(files: DataFrame, folder: str) -> DataFrame:
    """Append each workbook's first sheet to its table, and return row and non-null counts for all stored tables.

    Tables are created as needed and their schemas evolve as files add columns; column names are
    case-sensitive. Files that are unreadable, have data in an unnamed column, or have empty or duplicate
    column names after ASCII normalization are listed in ``skipped_files``.
    """
    spark = files.sparkSession
    records = stage(
        decode_workbooks(repartition_files(files), ["planilha_id", "file_name"]),
        "decoded-workbooks",
    )
    validation_results = judged_files(records)
    skipped_files = validation_results.filter("reason IS NOT NULL").drop("header")
    padded_cells = F.zip_with(
        "header", F.coalesce("cells", F.array()), lambda _, cell: cell
    )
    cells = F.transform(
        padded_cells,
        lambda cell: cell.withField("value", cell_value(cell, StringType())),
    )
    rows = (
        records.select("planilha_id", "sheet_row", "cells")
        .join(validation_results.filter("reason IS NULL"), "planilha_id")
        .select(
            "planilha_id",
            "sheet_row",
            F.map_from_arrays("header", cells).alias("cells"),
            "file_name",
        )
    )
    run_concurrently(
        spark,
        lambda: replace_dataset(skipped_files, folder, "skipped_files"),
        lambda: rows.write.partitionBy("file_name")
        .mode("append")
        .parquet(f"{folder}/tables"),
    )
    stored_df = _stored(spark, folder)
    row_counts = stored_df.groupBy("table_name").agg(
        F.count("sheet_row").alias("row_count")
    )
    exploded_cells = stored_df.select(
        "table_name", F.explode("cells").alias("column_name", "cell")
    )
    non_null_counts = exploded_cells.groupBy("table_name", "column_name").agg(
        F.count("cell").alias("filled_count")
    )
    return non_null_counts.join(row_counts, "table_name").select(
        "table_name", "column_name", "row_count", "filled_count"
    )


def read_landed_workbooks(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the ``.xlsx`` files in a landing folder."""
    files = read_table(spark, data_dir, "planilhas")
    return files.filter(
        (F.col("folder_path") == folder) & FileRequest(suffix=".xlsx").matches()
    )


def workbook_table_load(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    folder: str = SOURCE_FOLDER,
) -> DataFrame:
    """Load every workbook in a landing folder into the table named after it, with ASCII column names."""
    return load_workbook_tables(
        read_landed_workbooks(spark, data_dir, folder),
        output_folder(spark, destination),
    )
