"""Infer schemas for workbooks that declare none, and load them into typed, named tables.

Column types are inferred by majority vote: a column takes the type shared by more than half of its non-empty cells
across all files. Votes are plain counts, so they can be aggregated map-side and do not depend on file order. Cells
that do not match their column's type are quarantined with their source location, so no data is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from quartermill.functions import quoted
from quartermill.operators.joins import join_to_spine
from quartermill.operators.merging import union_all
from quartermill.plans.landing.files import SOURCE_FOLDER
from quartermill.plans.landing.table_load import judged_files, read_landed_workbooks
from quartermill.session import literal_table, run_concurrently
from quartermill.sinks.datasets import replace_dataset
from quartermill.sinks.table_sets import PartitionLayout, TableSet
from quartermill.sinks.tables import CatalogTables, Tables
from quartermill.sources import xlsx
from quartermill.sources.files import file_stem, repartition_files
from quartermill.sources.workbooks import (
    cell_kind,
    cell_value,
    decode_workbooks,
    is_file_record,
)
from quartermill.storage import output_folder, scratch_folder, stage

# The cell kind accepted by each column type. String columns accept every kind.
CELL_KIND_BY_TYPE = {
    "timestamp": xlsx.DATE,
    "boolean": xlsx.BOOLEAN,
    "bigint": xlsx.NUMBER,
    "double": xlsx.NUMBER,
}
# Every stored row carries its lineage so that quarantined cells can be joined back to it.
LINEAGE_COLUMNS = {"planilha_id": "_planilha_id", "sheet_row": "_sheet_row"}

COLUMN_KEYS = ["table_name", "column_name"]
# Per-column counts of non-empty cells, dates, booleans, numbers, and numbers that are fractional or overflow a bigint.
VOTE_COLUMNS = ("votes", "dates", "booleans", "numbers", "doubles")
TABLE_BATCH_SIZE = 32

_COLUMN_STATS_SCHEMA = (
    "table_name string, column_name string, stored_table string, stored_column string, data_type string, "
    "filled_count bigint, number_sum double, earliest timestamp, latest timestamp"
)


@dataclass(frozen=True)
class InferredTables:
    """Inference result: ``columns`` with their stored names and statistics, plus mismatched cells and skipped files."""

    columns: DataFrame
    misfit_cells: DataFrame
    skipped_files: DataFrame


def decode_workbook_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-file validation results, and the valid files' rows with ``table_name``, ``header`` and ``cells``."""
    records = stage(
        decode_workbooks(repartition_files(files), ["planilha_id", "file_name"]),
        "decoded-workbooks",
    )
    validation_results = stage(judged_files(records), "judged-files")
    # The file-level record has no cells, so it contributes its columns without affecting the vote.
    rows = (
        records.select(*LINEAGE_COLUMNS, F.coalesce("cells", F.array()).alias("cells"))
        .join(validation_results.filter("reason IS NULL"), "planilha_id")
        .withColumn("table_name", file_stem("file_name"))
    )
    return validation_results, rows


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode rows from :func:`decode_workbook_rows` into one row per cell, with ``place``, ``cell`` and ``kind``."""
    return (
        rows.select(
            "table_name",
            "file_name",
            *LINEAGE_COLUMNS,
            F.posexplode(F.arrays_zip("header", "cells")),
        )
        .withColumns(
            {
                "place": F.col("pos"),
                "column_name": F.col("col.header"),
                "cell": F.col("col.cells"),
            }
        )
        .withColumn("kind", cell_kind(F.col("cell")))
    )


def cells_by_name() -> Column:
    """Return the ``cells`` of a row from :func:`decode_workbook_rows` as a map keyed by column name."""
    return F.map_from_arrays(
        "header", F.zip_with("header", "cells", lambda _, cell: cell)
    ).alias("cells")


def count_type_votes(cells: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`explode_cells` into each column's leftmost ``place`` and ``VOTE_COLUMNS``."""
    is_date, is_boolean, is_number = (
        F.col("kind") == kind for kind in (xlsx.DATE, xlsx.BOOLEAN, xlsx.NUMBER)
    )
    conditions = (
        F.isnotnull("kind"),
        is_date,
        is_boolean,
        is_number,
        is_number & cell_value(F.col("cell"), LongType()).isNull(),
    )
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(VOTE_COLUMNS, conditions)
    ]
    return cells.groupBy(*COLUMN_KEYS).agg(F.min("place").alias("place"), *counts)


def infer_column_type() -> Column:
    """Infer a column's data type from its ``VOTE_COLUMNS`` counts."""

    def has_majority(count_column: str) -> Column:
        return 2 * F.col(count_column) > F.col("votes")

    return (
        F.when(has_majority("dates"), "timestamp")
        .when(has_majority("booleans"), "boolean")
        .when(
            has_majority("numbers"),
            F.when(F.col("doubles") == 0, "bigint").otherwise("double"),
        )
        .otherwise("string")
    )


def collect_ordered_columns() -> Column:
    """Aggregate a table's columns into (``place``, ``column_name``, ``data_type``) structs, sorted by position."""
    return F.sort_array(F.collect_list(F.struct("place", "column_name", "data_type")))


def find_type_mismatches(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Return cells from :func:`explode_cells` that do not match their column's ``data_type``, with string values."""
    expected_kind = F.create_map(*map(F.lit, chain(*CELL_KIND_BY_TYPE.items())))[
        F.col("data_type")
    ]
    return (
        cells.join(
            types.filter("data_type != 'string'").select(
                *COLUMN_KEYS, expected_kind.alias("wanted")
            ),
            COLUMN_KEYS,
        )
        .filter("kind != wanted")
        .select(
            *COLUMN_KEYS,
            "file_name",
            *LINEAGE_COLUMNS,
            "kind",
            cell_value(F.col("cell"), StringType()).alias("value"),
        )
    )


def sanitize_table_name(table: Column) -> Column:
    """Return the name if it is a valid catalog identifier; otherwise sanitize it and add a hash to avoid collisions."""
    slug = F.left(F.lower(F.regexp_replace(table, r"\W+", "_")), F.lit(48))
    fallback_name = F.concat_ws(
        "_", F.lit("t"), slug, F.left(F.sha2(table, 256), F.lit(12))
    )
    return F.when(table.rlike(r"\A[a-z0-9][a-z0-9_]{0,62}\z"), table).otherwise(
        fallback_name
    )


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or lineage column, ignoring case as catalogs do."""
    used_names = set(LINEAGE_COLUMNS.values())
    input_names = {name.lower() for name in names}
    unique_names = []
    for name in names:
        suffixed_names = (
            f"{name}_{suffix}"
            for suffix in count(2)
            if f"{name.lower()}_{suffix}" not in input_names
        )
        unique_names.append(
            next(
                candidate
                for candidate in chain([name], suffixed_names)
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names


def cast_rows(rows: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Cast :func:`cells_by_name` maps to the schema from :func:`collect_ordered_columns`, using disambiguated names."""
    stored_names = disambiguate_names([column.column_name for column in columns])
    cells = rows.select(
        *[
            F.col("cells")[column.column_name].alias(name)
            for column, name in zip(columns, stored_names)
        ],
        *[F.col(source).alias(name) for source, name in LINEAGE_COLUMNS.items()],
    )
    typed_columns = [
        cell_value(F.col(quoted(name)), DataType.fromDDL(column.data_type)).alias(name)
        for column, name in zip(columns, stored_names)
    ]
    return cells.select(*typed_columns, *LINEAGE_COLUMNS.values())


def _store_table(rows: DataFrame, table: Row, tables: Tables) -> DataFrame:
    """Write one table and return column statistics computed from the stored data."""
    stored_names = disambiguate_names([column.column_name for column in table.columns])
    tables.replace(table.stored_table, cast_rows(rows, table.columns))
    stored_df = tables.read(table.stored_table)

    def build_column_stats(column_name: str, stored_name: str) -> Column:
        value = F.col(quoted(stored_name))
        data_type = stored_df.schema[stored_name].dataType.simpleString()
        total = {
            "bigint": F.sum(value.cast("decimal(28,0)")),
            "double": F.sum(value),
        }.get(data_type)
        min_max = (
            (F.min(value), F.max(value)) if data_type == "timestamp" else (None, None)
        )
        fields = (
            table.table_name,
            column_name,
            table.stored_table,
            stored_name,
            data_type,
            F.count(value),
            total,
            *min_max,
        )
        return F.struct(*map(F.lit, fields)).cast(f"struct<{_COLUMN_STATS_SCHEMA}>")

    stats = F.array(
        *[
            build_column_stats(column.column_name, name)
            for column, name in zip(table.columns, stored_names)
        ]
    )
    return stored_df.agg(stats.alias("columns")).select(F.inline("columns"))


def _store_tables(rows: DataFrame, types: DataFrame, tables: Tables) -> DataFrame:
    """Write each table from its own partition of the staged rows. Schemas are fetched to the driver in batches."""
    spark = rows.sparkSession
    stored_table = sanitize_table_name(F.col("table_name")).alias("stored_table")
    with TableSet(spark, scratch_folder(spark, "rows-by-table")).change() as txn:
        txn.replace(
            "rows",
            rows.select("table_name", *LINEAGE_COLUMNS, cells_by_name()),
            PartitionLayout(stored_table),
        )
    ordered_columns = collect_ordered_columns().alias("columns")
    batch_stats = [literal_table(spark, [], _COLUMN_STATS_SCHEMA)]
    for batch in batched(
        types.groupBy("table_name", stored_table)
        .agg(ordered_columns)
        .toLocalIterator(),
        TABLE_BATCH_SIZE,
    ):
        write_tasks = [
            partial(_store_table, txn.read("rows", [table.stored_table]), table, tables)
            for table in batch
        ]
        batch_stats.append(
            stage(union_all(run_concurrently(spark, *write_tasks)), "column-measures")
        )
    return union_all(batch_stats)


def infer_tables(
    files: DataFrame, folder: str, tables: Tables | None = None
) -> InferredTables:
    """Overwrite one table per workbook name with the typed first sheets of all workbooks of that name.

    File selection, column naming and alignment match the untyped load. Date cells and day/month/year strings become
    UTC timestamps. Numeric columns are ``bigint`` if all numbers are integers in range, else ``double``. Columns with
    no majority type are strings. The three result datasets go to ``folder``, as do the tables unless ``tables`` is set.
    """
    spark = files.sparkSession
    tables = tables or CatalogTables(spark, f"{folder}/tables")
    validation_results, rows = decode_workbook_rows(files)
    cells = explode_cells(rows)
    types = stage(
        count_type_votes(cells).withColumn("data_type", infer_column_type()),
        "column-types",
    )
    column_stats, mismatched_cells, skipped_files = run_concurrently(
        spark,
        partial(_store_tables, rows.filter(~is_file_record()), types, tables),
        partial(
            replace_dataset, find_type_mismatches(cells, types), folder, "misfit_cells"
        ),
        partial(
            replace_dataset,
            validation_results.filter("reason IS NOT NULL").drop("header"),
            folder,
            "skipped_files",
        ),
    )
    columns = join_to_spine(
        column_stats,
        [
            mismatched_cells.groupBy(*COLUMN_KEYS).agg(
                F.count("*").alias("misfit_count")
            )
        ],
        COLUMN_KEYS,
    )
    return InferredTables(
        replace_dataset(columns, folder, "columns"), mismatched_cells, skipped_files
    )


def workbook_schema_inference(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    folder: str = SOURCE_FOLDER,
) -> DataFrame:
    """Load a landing folder's workbooks into tables typed by majority vote, and return per-column statistics."""
    inferred = infer_tables(
        read_landed_workbooks(spark, data_dir, folder),
        f"{output_folder(spark, destination)}/inferred",
    )
    return inferred.columns.select(
        *COLUMN_KEYS,
        "data_type",
        "filled_count",
        "misfit_count",
        "number_sum",
        "earliest",
        "latest",
    )
