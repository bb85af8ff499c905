"""Load CSV extracts of any size into typed tables. A failed load leaves the existing data unchanged."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.operators.merging import union_all
from quartermill.operators.profiling import profile_columns
from quartermill.session import literal_table
from quartermill.sinks.table_sets import TableSet
from quartermill.sinks.versions import new_version, read_version
from quartermill.sources.csv_ranges import (
    RANGE_BYTES,
    CsvFiles,
    MalformedCsvError,
    sound_records,
)
from quartermill.sources.files import list_files
from quartermill.sources.schemas import SCHEMAS
from quartermill.sources.tables import loaded_tables, read_tables

_REJECTION_SCHEMA = "delivery string, rejected_at timestamp, reason string"


class MissingExtractError(FileNotFoundError):
    """Raised when a delivery is missing a required file."""


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    table_names: Sequence[str],
    on_written: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite the given tables in ``data_dir`` from the files directly under ``folder``.

    The table name is the file name up to the first dot, and each row records its ``source_file``. Readers see the old
    data until all tables are written, and never see a partial load. Raises if a record is malformed, or if a table has
    no files or only empty ones (not even a header). ``on_written`` is called with each table name after its write.
    """
    table_name_col = F.substring_index("relative_path", ".", 1)
    manifest = list_files(spark, folder, recursive=False).filter(
        (F.col("file_size") > 0) & table_name_col.isin(*table_names)
    )
    if missing := sorted(
        set(table_names)
        - {name for (name,) in manifest.select(table_name_col).distinct().collect()}
    ):
        raise MissingExtractError(f"{folder} has no extract of {', '.join(missing)}")
    files = CsvFiles(manifest, folder)
    with loaded_tables(spark, data_dir).change() as txn:
        for name in table_names:
            with sound_records(
                files.read(SCHEMAS[name], table_name_col == name)
            ) as rows:
                txn.replace(
                    name,
                    rows.select(
                        *SCHEMAS[name].names,
                        F.col("relative_path").alias("source_file"),
                    ),
                )
            if on_written:
                on_written(name)
    return {name: txn.read(name) for name in table_names}


def load_delivery(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    table_names: Sequence[str],
    on_written: Callable[[str], None] | None = None,
) -> bool:
    """Run :func:`ingest_csv_folder` unattended, returning whether it succeeded and recording any rejection reason.

    Only missing or malformed extracts are caught. Any other error propagates, and the delivery can be retried.
    """
    try:
        ingest_csv_folder(spark, folder, data_dir, table_names, on_written)
    except (MissingExtractError, MalformedCsvError) as error:
        rejection = literal_table(
            spark, [(folder, datetime.now(timezone.utc), str(error))], _REJECTION_SCHEMA
        )
        with TableSet(spark, f"{data_dir}/rejected").change() as txn:
            txn.append("deliveries", rejection)
        return False
    return True


def read_rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``delivery`` rejected by :func:`load_delivery`, with its timestamp and ``reason``."""
    snapshot = TableSet(spark, f"{data_dir}/rejected").current()
    return (
        snapshot.read("deliveries")
        if "deliveries" in snapshot
        else literal_table(spark, [], _REJECTION_SCHEMA)
    )


def load_totals(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Return current control totals for the given project tables: row count, project count and sum of row positions."""
    totals = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullif("codigo_projeto", F.lit(""))).alias(
                "project_count"
            ),
            F.coalesce(F.sum(F.col("linha").cast("decimal(38,0)")), F.lit(0)).alias(
                "linha_sum"
            ),
        )
        for name, table in zip(table_names, read_tables(spark, data_dir, *table_names))
    ]
    return union_all(totals)


def ingest_csv_file(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_dir: str,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read one CSV file in parallel and write it as the next version of the table in ``table_dir``.

    Each row gets a 1-based ``record_no`` in file order, which can be used as its position in a sheet.
    """
    directory = posixpath.dirname(path) or "."
    name = posixpath.basename(path)
    manifest = list_files(spark, directory, recursive=False).filter(
        (F.col("file_name") == name) & (F.col("file_size") > 0)
    )
    if manifest.isEmpty():
        raise MissingExtractError(f"{path} is absent or empty")
    records = CsvFiles(manifest, directory, range_bytes).read(schema)
    with new_version(spark, table_dir) as version_dir, sound_records(records) as rows:
        rows.drop("relative_path").write.mode("append").parquet(version_dir)
    return read_version(spark, table_dir)


def summarize_ingestion(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and total text length per column, for reconciliation with the source."""
    profile = profile_columns(
        {name: table.drop("source_file") for name, table in tables.items()}
    )
    return profile.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "total_length",
    )
