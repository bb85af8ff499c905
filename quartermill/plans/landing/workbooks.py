"""Validate landed workbooks and read them as typed input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.lists import join_list
from quartermill.plans.landing.files import resolve_file_precedence
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import replace_dataset, write_validation_result
from quartermill.sources.files import repartition_files
from quartermill.sources.schemas import WORKBOOK_SCHEMAS
from quartermill.sources.tables import Inputs, read_table
from quartermill.sources.workbooks import (
    decode_workbooks,
    ingest_workbooks,
    is_file_record,
    missing_columns,
    rejection_reason,
    with_typed_columns,
)
from quartermill.storage import output_folder, stage

EXPECTED_FILES = {f"{name}.xlsx": schema for name, schema in WORKBOOK_SCHEMAS.items()}

# Exceeds the row limit of a sheet, so file ID and row number combine into a unique position.
_ROWS_PER_FILE = 10_000_000


def _is_expected_file() -> Column:
    return F.col("file_name").isin(*EXPECTED_FILES)


def _required_columns() -> Column:
    return F.coalesce(
        *[
            F.when(F.col("file_name") == name, F.lit(schema.names))
            for name, schema in EXPECTED_FILES.items()
        ]
    )


def _decode_and_validate(files: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Decode and validate the expected files. Rejected files have a ``reason`` and no data rows."""
    expected_files = repartition_files(files.filter(_is_expected_file()), scan)
    records = decode_workbooks(
        expected_files, ["planilha_id", "file_name"], _required_columns()
    )
    return records.withColumn("reason", rejection_reason(_required_columns()))


def _quarantine_files(files: DataFrame, judged: DataFrame, folder: str) -> None:
    """Write rejected files to quarantine with their content and rejection reason."""
    rejected = judged.filter(is_file_record() & F.col("reason").isNotNull()).select(
        "planilha_id", "reason"
    )
    replace_dataset(files.join(rejected, "planilha_id"), folder, "quarantined_files")


def workbook_validation(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate landed files against the input schemas, and quarantine those that are corrupt or missing columns.

    ``status`` is ``ok``, ``missing_columns``, ``unreadable``, or ``ignored`` for files whose name matches
    no input sheet. Ignored files are not opened.
    """
    files = read_table(spark, data_dir, "planilhas")
    validation_results = stage(
        _decode_and_validate(files).filter(is_file_record()), "judged-files"
    )
    _quarantine_files(files, validation_results, output_folder(spark, destination))
    required = _required_columns()
    checked_files = validation_results.select(
        "planilha_id",
        "file_name",
        F.coalesce(F.substring_index("reason", ":", 1), F.lit("ok")).alias("status"),
        join_list(missing_columns(required)).alias("missing_columns"),
        join_list(
            F.sort_array(F.array_except(F.array_compact("header"), required))
        ).alias("extra_columns"),
        "row_count",
    )
    ignored_files = files.filter(~_is_expected_file()).select(
        "planilha_id", "file_name", F.lit("ignored").alias("status")
    )
    return checked_files.unionByName(ignored_files, allowMissingColumns=True)


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    sheet: str = "portfolio",
) -> DataFrame:
    """Decode all landed workbooks for one input sheet into a typed table with each record's source file and row.

    Invalid files are quarantined alongside the table, with their rejection reason.
    """
    files = read_table(spark, data_dir, "planilhas").filter(
        F.col("file_name") == f"{sheet}.xlsx"
    )
    rows = ingest_workbooks(
        repartition_files(files), WORKBOOK_SCHEMAS[sheet], ["planilha_id"]
    )
    return write_validation_result(
        rows, output_folder(spark, destination), sheet
    ).accepted


def load_inputs_from_workbooks(files: DataFrame, folder: str) -> Inputs:
    """Load the seven inputs from each delivery's highest-precedence files, quarantining invalid ones in ``folder``.

    Each workbook is decoded once. Rows are ordered by file and then by their position within it.
    """
    records = stage(
        _decode_and_validate(resolve_file_precedence(files), files), "decoded-workbooks"
    )
    position = F.col("planilha_id").cast("decimal(20,0)") * _ROWS_PER_FILE + F.col(
        "sheet_row"
    )
    rows = records.filter(~is_file_record()).withColumn("linha", position)

    def build_typed_table(name: str) -> DataFrame:
        return with_typed_columns(
            rows.filter(F.col("file_name") == f"{name}.xlsx"),
            WORKBOOK_SCHEMAS[name],
            ["linha"],
        )

    _, *tables = run_concurrently(
        files.sparkSession,
        partial(_quarantine_files, files, records, folder),
        *[
            lambda name=name: stage(build_typed_table(name), name)
            for name in WORKBOOK_SCHEMAS
        ],
    )
    return Inputs(**dict(zip(WORKBOOK_SCHEMAS, tables)))
