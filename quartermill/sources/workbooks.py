"""Read many XLSX workbooks into one typed DataFrame.

Tasks decode each file into raw cells. XLSX files are not splittable, so parallelism depends on the file count.
Type conversion and file validation are implemented as column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from quartermill.functions.dates import parse_date, ntz_to_utc_timestamp
from quartermill.session import register_pickle_by_value
from quartermill.sources import xlsx
from quartermill.sources.files import FileRequest, list_files, load_files

UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"

_RECORD_SCHEMA = (
    "sheet_row bigint, header array<string>, cells array<struct<kind: string, value: string>>, "
    "row_count bigint, damage string"
)
_ROWS_PER_BATCH = 2_000


def _records(
    content: bytes, wanted: Sequence[str] | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a workbook's row records, then its file record. Only one batch at a time is held as Python objects."""

    def build_batch(size: int, **columns: Sequence) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, [None] * size) for name in schema.names], schema=schema
        )

    try:
        rows = xlsx.read_first_sheet(content, wanted)
        first_row = next(rows, (1, {}))
        header = (
            {index: name for index, (_, name) in first_row[1].items()}
            if first_row[0] == 1
            else {}
        )
        first_index_by_name = {
            name: index for index, name in sorted(header.items(), reverse=True)
        }
        width, batches = max(header, default=-1) + 1, []
        for chunk in batched(
            rows if first_row[0] == 1 else chain([first_row], rows), _ROWS_PER_BATCH
        ):
            row_numbers, row_cells = zip(*chunk)
            width = max(width, *(max(row, default=-1) + 1 for row in row_cells))
            indices = (
                range(width)
                if wanted is None
                else [first_index_by_name.get(name) for name in wanted]
            )
            batches.append(
                build_batch(
                    len(chunk),
                    sheet_row=row_numbers,
                    cells=[[*map(row.get, indices)] for row in row_cells],
                )
            )
    except MemoryError:
        raise
    except Exception as error:
        yield build_batch(1, damage=[f"{type(error).__name__}: {error}"])
        return
    if first_index_by_name.keys() >= set(wanted or ()):
        yield from batches
    yield build_batch(
        1, header=[[*map(header.get, range(width))]], row_count=[sum(map(len, batches))]
    )


def decode_workbooks(
    files: DataFrame, keep_columns: Sequence[str], wanted: Column | None = None
) -> DataFrame:
    """Decode the first sheet of each ``file_content``. Supports batch and streaming DataFrames.

    Every record includes its file's ``keep_columns``. Each file produces one file record, with a null ``sheet_row``,
    that holds its ``row_count`` and ``header`` (unnamed columns are null) or, if the file is unreadable, the error
    in ``damage``. Each non-empty data row produces a row record whose ``cells`` are aligned with the header, or with
    the ``wanted`` array of column names if given. A file that is corrupt anywhere or is missing a ``wanted`` column
    produces no row records.
    """
    keep_columns = list(keep_columns)
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(record_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (content, column_names) in enumerate(
                zip(batch["file_content"], batch["wanted"])
            ):
                for records in _records(
                    content.as_py(), column_names.as_py(), arrow_schema
                ):
                    passthrough = batch.select(keep_columns).take(
                        pa.repeat(index, len(records))
                    )
                    yield pa.record_batch(
                        passthrough.columns + records.columns,
                        keep_columns + records.column_names,
                    )

    register_pickle_by_value()
    contents = files.select(
        *keep_columns,
        "file_content",
        F.lit(wanted).cast("array<string>").alias("wanted"),
    )
    return contents.mapInArrow(
        decode_batches,
        StructType([*contents.select(keep_columns).schema, *record_schema]),
    )


def is_file_record() -> Column:
    """Return whether a decoded record describes a whole file rather than one of its rows."""
    return F.col("sheet_row").isNull()


def missing_columns(required: Column) -> Column:
    """Return the sorted names in the ``required`` array that are missing from a file record's header."""
    return F.sort_array(F.array_except(required, "header"))


def rejection_reason(required: Column) -> Column:
    """Return a file record's rejection reason with details, or null for valid files and for row records."""
    missing = missing_columns(required)
    return F.coalesce(
        F.concat(F.lit(f"{UNREADABLE}: "), "damage"),
        F.when(
            F.size(missing) > 0,
            F.concat(F.lit(f"{MISSING_COLUMNS}: "), F.array_join(missing, ", ")),
        ),
    )


def cell_value(cell: Column, data_type: DataType) -> Column:
    """Convert a decoded cell to ``data_type``.

    Text is unchanged, and an integer in a string column is formatted as plain digits. Dates and UTC timestamps
    are parsed from date cells or day/month/year text. Numeric types accept only number cells, and booleans
    only boolean cells. Any other value becomes null.
    """
    kind, value = cell["kind"], cell["value"]
    number = F.when(kind == xlsx.NUMBER, value)
    if isinstance(data_type, DateType):
        return F.when(kind == xlsx.DATE, value.try_cast("date")).otherwise(
            parse_date(value)
        )
    if isinstance(data_type, TimestampType):
        return ntz_to_utc_timestamp(
            F.when(kind == xlsx.DATE, value.try_cast("timestamp_ntz")).otherwise(
                parse_date(value)
            )
        )
    if isinstance(data_type, BooleanType):
        return F.when(kind == xlsx.BOOLEAN, value == "TRUE")
    if isinstance(data_type, (StringType, IntegralType)):
        integer = F.when(
            number.try_cast("double") % 1 == 0, value.try_cast("decimal(38,0)")
        ).try_cast(data_type)
        return (
            F.coalesce(integer, value) if isinstance(data_type, StringType) else integer
        )
    if isinstance(data_type, NumericType):
        return number.try_cast(data_type)
    raise TypeError(f"cells cannot be read as {data_type.simpleString()}")


def cell_kind(cell: Column) -> Column:
    """Infer a decoded cell's type: date (even if entered as text), number, boolean or text. Null for an empty cell."""
    return (
        F.when(cell_value(cell, TimestampType()).isNotNull(), xlsx.DATE)
        .when(
            (cell["kind"] == xlsx.NUMBER)
            & cell["value"].try_cast("double").isNotNull(),
            xlsx.NUMBER,
        )
        .when(cell["kind"] == xlsx.BOOLEAN, xlsx.BOOLEAN)
        .when(cell.isNotNull(), xlsx.TEXT)
    )


def with_typed_columns(
    records: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and the typed ``schema`` columns from records decoded with its names as ``wanted``."""
    cells = [
        cell_value(F.get("cells", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return records.select(*keep_columns, *cells)


def ingest_workbooks(
    files: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of all ``files``, converted to ``schema``, with their ``keep_columns`` and ``sheet_row``.

    If a column name is duplicated, the leftmost column is used. A file that is corrupt or is missing a column
    produces a single row with a non-null ``reason`` instead.
    """
    column_names = F.lit(schema.names)
    records = decode_workbooks(files, keep_columns, column_names).withColumn(
        "reason", rejection_reason(column_names)
    )
    rows_and_rejections = records.where(is_file_record() == F.col("reason").isNotNull())
    return with_typed_columns(
        rows_and_rejections, schema, [*keep_columns, "sheet_row", "reason"]
    )


def workbook_rows(
    files: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`ingest_workbooks`, but fail the job if any file is invalid."""
    validity_check = F.assert_true(
        F.col("reason").isNull(), F.concat_ws(": ", *keep_columns, "reason")
    ).isNull()
    return (
        ingest_workbooks(files, schema, keep_columns)
        .where(validity_check)
        .drop("reason")
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    request: FileRequest = FileRequest(suffix=".xlsx"),
) -> DataFrame:
    """Read the matching workbooks directly in ``folder``, adding ``relative_path`` and ``sheet_row`` to each row."""
    manifest = list_files(spark, folder, recursive=False).where(request.matches())
    return workbook_rows(load_files(manifest, folder), schema, ["relative_path"])
