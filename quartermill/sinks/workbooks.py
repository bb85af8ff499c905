"""Export a table of any size as row-limited XLSX workbooks, serialized and written by Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from quartermill.functions import quoted
from quartermill.operators.layout import select_columns
from quartermill.operators.ordering import with_group_row_number
from quartermill.session import literal_table, register_pickle_by_value
from quartermill.sinks import xlsx
from quartermill.sinks.datasets import replace_dataset
from quartermill.sinks.files import archive_files, write_files
from quartermill.sources.files import FileRequest, list_files, load_files
from quartermill.sources.workbooks import workbook_rows
from quartermill.storage import exists, stage, stage_with_count

# XLSX format limits.
MAX_CELL_CHARACTERS = 32_767
MAX_DATA_ROWS = 1_048_575

ROWS_PER_WORKBOOK = 10_000

_FILE_SCHEMA = (
    "relative_path string, file_series string, file_no int, file_content binary"
)


@dataclass(frozen=True)
class WorkbookExport:
    """The result of an export: its folder, a file manifest, and the rows rejected for exceeding the cell limit."""

    folder: str
    manifest: DataFrame
    rejects: DataFrame

    def files(self) -> DataFrame:
        """Return the manifest (``relative_path``, ``file_series``, ``file_no``) with ``file_content`` loaded."""
        return load_files(self.manifest, self.folder)

    def rows(self) -> DataFrame:
        """Read the exported table back from the workbooks."""
        return self.located_rows(self.rejects.columns).drop(
            "file_series", "file_no", "sheet_row"
        )

    def located_rows(self, columns: Sequence[str]) -> DataFrame:
        """Read back the given columns, with each row's ``file_series``, ``file_no`` and ``sheet_row``."""
        schema = StructType([self.rejects.schema[name] for name in columns])
        return workbook_rows(self.files(), schema, ["file_series", "file_no"])


def _fits_in_cells(schema: StructType) -> Column:
    string_columns = [
        quoted(field.name) for field in schema if isinstance(field.dataType, StringType)
    ]
    too_long = " OR ".join(
        [
            "false",
            *(f"length({name}) > {MAX_CELL_CHARACTERS}" for name in string_columns),
        ]
    )
    return F.expr(f"({too_long}) IS NOT TRUE")


def _file_name(name: str, has_series: bool) -> Column:
    """Build a name like ``report_35_00001.xlsx``. URL-encoding keeps series values distinct from the null marker."""
    series = (
        F.coalesce(F.url_encode("_series"), F.lit("(none)"))
        if has_series
        else F.lit(None)
    )
    return F.concat_ws(
        "_", F.lit(name), series, F.format_string("%05d.xlsx", "_file_no")
    )


def _build_workbooks(
    numbered_df: DataFrame,
    schema: StructType,
    rows_per_file: int,
    file_name: Column,
    num_partitions: int,
) -> DataFrame:
    """Build workbooks from rows numbered by ``_row`` within each ``_series``, streaming the rows into each file."""
    header = schema.names
    file_schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_key, sheet_rows in groupby(rows, key=lambda row: row[:-1]):
            content = xlsx.serialize_workbook(header, (row[-1] for row in sheet_rows))
            yield pa.record_batch(
                [[value] for value in (*file_key, content)], schema=file_schema
            )

    register_pickle_by_value()
    return (
        numbered_df.withColumn(
            "_file_no", F.expr(f"int((_row - 1) div {rows_per_file} + 1)")
        )
        .repartition(num_partitions, "_series", "_file_no")
        .sortWithinPartitions("_series", "_row")
        .withColumn("_sheet_row", F.expr(f"string((_row - 1) % {rows_per_file} + 2)"))
        .select(
            file_name.alias("name"),
            "_series",
            "_file_no",
            xlsx.row_xml(schema, "_sheet_row").alias("xml"),
        )
        .mapInArrow(serialize_partition, _FILE_SCHEMA)
    )


def _list_exported_workbooks(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a manifest of the workbooks in ``folder`` that belong to the export ``name``."""
    request = FileRequest(regex=rf"\A{re.escape(name)}(_.*)?_\d{{5,}}\.xlsx\z")
    return (
        list_files(spark, folder, recursive=False)
        .where(request.matches())
        .select("relative_path")
    )


def _replace_workbooks(
    files_df: DataFrame, target: str, name: str, archive_dir: str
) -> DataFrame:
    """Write ``files_df`` to ``target``, archive stale workbooks of the export ``name``, and return the new manifest."""
    spark = files_df.sparkSession
    if not exists(spark, target):
        return write_files(files_df, target)
    manifest = write_files(stage(files_df, "workbooks"), target)
    stale_df = _list_exported_workbooks(spark, target, name).join(
        manifest, "relative_path", "anti"
    )
    archive_files(stale_df, target, f"{archive_dir}/{name}-{uuid.uuid4().hex}")
    return manifest


def export_workbooks(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str],
    series: str | None = None,
    rows_per_file: int = ROWS_PER_WORKBOOK,
    columns: Sequence[str] | None = None,
    archive_dir: str | None = None,
) -> WorkbookExport:
    """Write ``df`` as numbered workbooks sorted by ``order_by``, with one file sequence per ``series`` value.

    The workbooks always go to ``folder/name``. Once all are serialized, they overwrite files of the same name, and
    stale workbooks from an earlier export are moved to ``archive_dir`` (default ``folder/superseded``). No other
    file is touched. Rows with a string too long for a cell go to the ``rejects`` dataset instead of being
    truncated. An empty table without ``series`` produces one header-only workbook. If ``columns`` is given, the
    remaining columns are used only for ordering.
    """
    if not 1 <= rows_per_file <= MAX_DATA_ROWS:
        raise ValueError(f"a sheet holds from 1 to {MAX_DATA_ROWS} data rows")
    spark = df.sparkSession
    schema = StructType([df.schema[column] for column in columns or df.columns])
    flagged_df, valid_count = stage_with_count(
        df.withColumn("_fits", _fits_in_cells(schema)), "export", F.col("_fits")
    )
    if valid_count or series:
        numbered_df = with_group_row_number(
            flagged_df.where("_fits"), [series] if series else [], order_by, "_row"
        )
        numbered_df = numbered_df.withColumn(
            "_series", (F.col(series) if series else F.lit(None)).cast("string")
        )
        num_partitions = 2 * valid_count // rows_per_file + (
            spark.sparkContext.defaultParallelism if series else 1
        )
        files_df = _build_workbooks(
            numbered_df,
            schema,
            rows_per_file,
            _file_name(name, series is not None),
            num_partitions,
        )
    else:
        files_df = literal_table(
            spark,
            [
                (
                    f"{name}_00001.xlsx",
                    None,
                    1,
                    xlsx.serialize_workbook(schema.names, []),
                )
            ],
            _FILE_SCHEMA,
        )
    target = f"{folder}/{name}"
    manifest = _replace_workbooks(
        files_df, target, name, archive_dir or f"{folder}/superseded"
    )
    rejects_df = replace_dataset(
        select_columns(flagged_df.where("NOT _fits"), schema.names), target, "rejects"
    )
    return WorkbookExport(target, manifest, rejects_df)


def copy_export(
    spark: SparkSession, source: str, folder: str, name: str, archive_dir: str
) -> None:
    """Copy an export and its rejects from ``source/name`` to ``folder/name``, with the same effect as re-exporting."""
    source_dir = f"{source}/{name}"
    target = f"{folder}/{name}"
    _replace_workbooks(
        load_files(_list_exported_workbooks(spark, source_dir, name), source_dir),
        target,
        name,
        archive_dir,
    )
    replace_dataset(spark.read.parquet(f"{source_dir}/rejects"), target, "rejects")
