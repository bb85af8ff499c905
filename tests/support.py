"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quartermill.sources.schemas import AMOUNT_COLUMNS, SCHEMAS


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write an input table to Parquet. ``linha`` defaults to the row number and other columns default to null."""
    records = [
        {
            "linha": row_number,
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in AMOUNT_COLUMNS
                if row.get(name) is not None
            },
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(query))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, query))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and strings to ``large_string``, then sort the rows."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.large_string() if "string" in str(dtype) else dtype

    table = pa.table(
        [column.cast(normalize_type(column.type)) for column in table.columns],
        table.column_names,
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _are_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """The result has the columns, types and rows of the statement, in any row order."""
    actual = _normalize_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_table(run_sql(data_dir, query))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    if actual.equals(expected):
        return
    for actual_row, expected_row in zip(_to_tuples(actual), _to_tuples(expected)):
        assert all(
            map(_are_equal, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert actual.num_rows == expected.num_rows


def drop_stored_column(data_dir: str, table_name: str, column: str) -> None:
    path = Path(data_dir, f"{table_name}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(column: str, *dfs: DataFrame) -> int:
    """Execute the DataFrames that contain ``column`` and count the rows written by shuffles that include it."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    dfs_with_column = [df for df in dfs if column in df.columns]
    assert dfs_with_column
    for df in dfs_with_column:
        df.collect()
    return sum(
        count_in_subtree(df._jdf.queryExecution().executedPlan())
        for df in dfs_with_column
    )


def get_latest_job_id(spark: SparkSession) -> int:
    """Return the ID of the most recently started Spark job, or -1 if there is none."""
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1)
