"""Incremental workbook loads with schema evolution. Column types are inferred by majority vote over all loaded cells.

Vote counts are additive, so a load decodes only its own files and adds their votes to the stored totals. If a table's
types are unchanged, new rows are appended and new columns extend its schema. If a majority type changes, only that
table is rebuilt from its raw cells, recovering values that did not match the previous type. The result always equals a
single full load of all files. Cells, votes, tables and schema history are committed atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.joins import lookup
from quartermill.plans.landing import inference
from quartermill.plans.landing.files import SOURCE_FOLDER
from quartermill.plans.landing.inference import (
    COLUMN_KEYS,
    LINEAGE_COLUMNS,
    VOTE_COLUMNS,
)
from quartermill.plans.landing.table_load import read_landed_workbooks
from quartermill.session import run_concurrently
from quartermill.sinks.table_sets import PartitionLayout, Draft, TableSet
from quartermill.sources.workbooks import cell_kind, is_file_record
from quartermill.storage import output_folder

MIDDAY_LOAD = datetime(2025, 3, 31, 12, tzinfo=timezone.utc)

_FILES = "files"
_CELLS = "cells"
_TALLY = "votes"
_HISTORY = "column_history"
# The file ID is not a stable key, because re-ingesting a directory renumbers its files.
_FILE_KEYS = ["remessa_id", "folder_path", "file_name", "recebido_em"]


def _columns_by_table(votes: DataFrame, output_col: str) -> DataFrame:
    column_types = votes.withColumn("data_type", inference.infer_column_type())
    return column_types.groupBy("table_name").agg(
        inference.collect_ordered_columns().alias(output_col)
    )


def _column_signatures(columns: Sequence[Row]) -> set[tuple[str, str, str]]:
    """Return the source name, stored name and data type of each column."""
    names = [column.column_name for column in columns]
    return set(
        zip(
            names,
            inference.disambiguate_names(names),
            (column.data_type for column in columns),
        )
    )


def _store_table(draft: Draft, table: Row) -> None:
    name = draft.facts["tables"][table.table_name] = f"table_{table.stored_table}"
    cells = draft.read(_CELLS, [table.stored_table])
    if name in draft and _column_signatures(
        table.earlier_columns
    ) <= _column_signatures(table.columns):
        new_rows = inference.cast_rows(
            cells.filter(F.col("version") == draft.version), table.columns
        )
        draft.widen(name, new_rows.schema)
        draft.append(name, new_rows)
    else:
        draft.replace(name, inference.cast_rows(cells, table.columns))


def _build_schema_history(
    load_number: int, previous_votes: DataFrame, votes: DataFrame
) -> DataFrame:
    """Build a load's schema history rows. Cell counts come from the type votes, so no table scan is needed."""
    change_kind_expr = "CASE WHEN previous_type IS NULL THEN 'added' WHEN previous_type != data_type THEN 'retyped' END"
    filled_count_expr = "decode(data_type, 'string', votes, 'timestamp', dates, 'boolean', booleans, numbers)"
    return (
        votes.withColumn("data_type", inference.infer_column_type())
        .join(
            previous_votes.select(
                *COLUMN_KEYS, inference.infer_column_type().alias("previous_type")
            ),
            COLUMN_KEYS,
            "left",
        )
        .selectExpr(
            f"{load_number:d} AS load_no",
            *COLUMN_KEYS,
            f"{change_kind_expr} AS change_kind",
            "previous_type",
            "data_type",
            f"{filled_count_expr} AS filled_count",
            f"votes - {filled_count_expr} AS misfit_count",
        )
    )


class EvolvingTables:
    """Tables stored under ``folder``, each combining the first sheet of every loaded workbook with a matching name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableSet(spark, folder)

    def load(self, load_number: int, files: DataFrame) -> None:
        """Load ``files`` from a landing table and record every column in the schema history under ``load_number``.

        Files already loaded (same delivery, path and received time) are skipped without being opened, so batches may
        overlap or be replayed. Invalid files are recorded with a rejection reason. A failed load commits nothing and
        is safe to retry.
        """
        snapshot = self._tables.current()
        stored_table = inference.sanitize_table_name(F.col("table_name"))
        if _FILES in snapshot:
            files = lookup(
                files,
                snapshot.read(_FILES).select(_FILE_KEYS),
                _FILE_KEYS,
                how="anti",
                null_safe=True,
            )
        file_statuses, rows = inference.decode_workbook_rows(files)
        processed_files = files.select("planilha_id", *_FILE_KEYS).join(
            file_statuses.select("planilha_id", "reason"), "planilha_id"
        )
        with self._tables.change() as draft:
            spark = draft.spark
            version = F.lit(draft.version).alias("version")
            cells = rows.filter(~is_file_record()).select(
                "table_name", "file_name", *LINEAGE_COLUMNS, inference.cells_by_name()
            )
            new_votes, *_ = run_concurrently(
                spark,
                partial(
                    draft.replace,
                    "latest_votes",
                    inference.count_type_votes(inference.explode_cells(rows)),
                ),
                partial(
                    draft.append,
                    _CELLS,
                    cells.select("*", version),
                    PartitionLayout(stored_table),
                ),
                partial(
                    draft.append,
                    _FILES,
                    processed_files.withColumn("load_no", F.lit(load_number)),
                ),
            )
            previous_votes = (
                snapshot.read(_TALLY)
                if _TALLY in snapshot
                else new_votes.filter("false")
            )
            agg_exprs = [
                F.min("place").alias("place"),
                *[F.sum(name).alias(name) for name in VOTE_COLUMNS],
            ]
            votes = draft.replace(
                _TALLY,
                previous_votes.unionByName(new_votes)
                .groupBy(COLUMN_KEYS)
                .agg(*agg_exprs),
            )
            affected_tables = (
                _columns_by_table(
                    votes.join(new_votes, "table_name", "semi"), "columns"
                )
                .join(
                    _columns_by_table(previous_votes, "earlier_columns"),
                    "table_name",
                    "left",
                )
                .withColumn("stored_table", stored_table)
            )
            draft.facts.setdefault("tables", {})
            for batch in batched(
                affected_tables.toLocalIterator(), inference.TABLE_BATCH_SIZE
            ):
                run_concurrently(
                    spark, *[partial(_store_table, draft, table) for table in batch]
                )
            if _HISTORY not in draft or not new_votes.isEmpty():
                draft.append(
                    _HISTORY, _build_schema_history(load_number, previous_votes, votes)
                )

    def table(self, name: str) -> DataFrame:
        """Return the typed rows of the workbooks called ``name``, with source file and sheet row lineage."""
        snapshot = self._tables.current()
        if name not in snapshot.facts.get("tables", {}):
            raise FileNotFoundError(
                f"no workbook called {name} was loaded into {snapshot.root}"
            )
        return snapshot.read(snapshot.facts["tables"][name])

    def history(self) -> DataFrame:
        """Return one row per column for each load with a valid file, flagging added columns and type changes."""
        return self._tables.current().read(_HISTORY)

    def misfit_cells(self) -> DataFrame:
        """Return the cells that do not match their column's current type and are therefore null in the typed table."""
        snapshot = self._tables.current()
        cells = snapshot.read(_CELLS).select(
            "*", F.explode("cells").alias("column_name", "cell")
        )
        column_types = snapshot.read(_TALLY).withColumn(
            "data_type", inference.infer_column_type()
        )
        return inference.find_type_mismatches(
            cells.withColumn("kind", cell_kind(F.col("cell"))), column_types
        )

    def skipped_files(self) -> DataFrame:
        """Return the rejected files with their rejection reason and load number."""
        return self._tables.current().read(_FILES).filter("reason IS NOT NULL")


def workbook_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    folder: str = SOURCE_FOLDER,
    load_times: Sequence[datetime] = (MIDDAY_LOAD,),
) -> DataFrame:
    """Incrementally load a landing folder into typed tables and return the history of column types and cell counts.

    Runs one load for the files received before each cutoff in ``load_times``, then a final load for the remainder.
    """
    files = read_landed_workbooks(spark, data_dir, folder)
    tables = EvolvingTables(spark, f"{output_folder(spark, destination)}/evolving")
    for load_number, cutoff in enumerate([*load_times, None], start=1):
        tables.load(
            load_number,
            files.filter(F.col("recebido_em") < cutoff) if cutoff else files,
        )
    return tables.history()
