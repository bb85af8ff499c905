"""Atomic commits across multiple Parquet tables.

A transaction writes only new folders, followed by a small commit record that lists the folders of every table. Readers
use the latest complete record, so they never see a partial commit, and unchanged data is not rewritten. A table may be
split into named partitions (*parts*), which can be read and overwritten individually.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quartermill.operators.skew import estimated_bytes
from quartermill.session import literal_table
from quartermill.sinks.versions import current_version, has_version, new_version
from quartermill.storage import (
    child_names,
    zstd_writer,
    read_text_file,
    write_text_file,
)

PART_BYTES = 128 << 20
# A partition's appended folders are compacted once their count exceeds this limit.
MAX_ADDITIONS = 16

_RECORD, _PART, _WHOLE = "_RECORD", "_part", "all"


def bucket_count(tables: Iterable[DataFrame]) -> int:
    """Choose a bucket count for the stored tables: one per core, or more if the buckets would be too large."""
    tables = list(tables)
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        sum(map(estimated_bytes, tables)) // PART_BYTES,
    )


@dataclass(frozen=True)
class PartitionLayout:
    """A partition expression ``part`` (a non-null number or simple string) and the sort ``order`` within each file."""

    part: Column
    order: Sequence[str] = ()


@dataclass
class TableSetVersion:
    """A table set as of one commit, with the labels of ``applied`` changes and caller-defined metadata in ``facts``."""

    spark: SparkSession
    root: str
    version: str | None = None
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)
    facts: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def parts(self, name: str) -> list[str]:
        """Return the names of a table's non-empty partitions."""
        return sorted(self.folders[name])

    def read(self, name: str, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Folders of pruned partitions are never listed."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        part_folders = self.folders[name]
        selected_parts = (
            part_folders
            if parts is None
            else set(map(str, parts)) & part_folders.keys()
        )
        return self._read_folders(
            name,
            [
                folder
                for part in sorted(selected_parts)
                for folder in part_folders[part]
            ],
        )

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )


@dataclass
class Draft(TableSetVersion):
    """An uncommitted version of a table set. Different tables may be written from different threads."""

    _writes: Iterator[int] = field(default_factory=count)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a table and read it back. Without ``gather``, ``df`` is assumed to be grouped by partition."""
        new_folders = self._write(name, df, layout, gather)
        self.schemas[name], self.folders[name] = (
            df.schema.toNullable().toDDL(),
            new_folders,
        )
        return self.read(name)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionLayout,
        parts: Iterable[object],
        gather: bool = False,
    ) -> None:
        """Overwrite the given partitions. Without ``gather``, ``df`` is assumed to be grouped by partition."""
        target_parts = set(map(str, parts))
        new_folders = self._write(name, self._aligned(name, df), layout, gather)
        if unexpected_parts := new_folders.keys() - target_parts:
            raise ValueError(
                f"rows for the parts {sorted(unexpected_parts)} of {name} would replace those unasked"
            )
        self.folders[name] = {
            part: folders
            for part, folders in self.folders[name].items()
            if part not in target_parts
        } | new_folders

    def append(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. Partitions that receive no rows are left unchanged."""
        if name not in self:
            self.replace(name, df, layout)
            return
        part_folders = self.folders[name]
        for part, new_folders in self._write(
            name, self._aligned(name, df), layout
        ).items():
            part_folders[part] = part_folders.get(part, []) + new_folders
        if to_compact := [
            part
            for part, folders in part_folders.items()
            if len(folders) - 1 > MAX_ADDITIONS
        ]:
            appended_df = self._read_folders(
                name,
                [folder for part in to_compact for folder in part_folders[part][1:]],
            )
            compacted_folders = self._write(name, appended_df, layout)
            part_folders.update(
                {
                    part: part_folders[part][:1] + compacted_folders[part]
                    for part in to_compact
                }
            )

    def widen(self, name: str, schema: StructType) -> None:
        """Evolve a table's schema to a superset of its current columns. New columns are null in existing rows."""
        target_columns = {
            (column.name, column.dataType.simpleString()) for column in schema
        }
        if missing_columns := set(self.read(name, parts=[]).dtypes) - target_columns:
            raise ValueError(f"{name} would lose the columns {sorted(missing_columns)}")
        self.schemas[name] = schema.toNullable().toDDL()

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        target_df = self.read(name, parts=[])
        if sorted(df.dtypes) != sorted(target_df.dtypes):
            raise ValueError(
                f"{name} has the columns {target_df.dtypes}, not {df.dtypes}"
            )
        return df.to(target_df.schema)

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionLayout | None,
        gather: bool = True,
    ) -> dict[str, list[str]]:
        folder = f"{self.version}/{name}-{next(self._writes)}"
        path = f"{self.root}/{folder}"
        if layout is None:
            zstd_writer(df).parquet(path)
            return {_WHOLE: [folder]}
        output_df = df.withColumn(_PART, layout.part)
        # Rebalance so a small partition gets a single file and a skewed one is split across tasks by size.
        output_df = output_df.hint("rebalance", _PART) if gather else output_df
        zstd_writer(output_df.sortWithinPartitions(_PART, *layout.order)).partitionBy(
            _PART
        ).parquet(path)
        children = (
            child
            for child in child_names(self.spark, path)
            if child.startswith(f"{_PART}=")
        )
        return {child.partition("=")[2]: [f"{folder}/{child}"] for child in children}


@dataclass(frozen=True)
class TableSet:
    """Versioned tables under one folder. Versions reuse earlier versions' folders, so never expire them by age alone."""

    spark: SparkSession
    root: str

    def current(self) -> TableSetVersion:
        """Return the latest version, or an empty one before the first commit. It stays readable after later commits."""
        if not has_version(self.spark, self.root):
            return TableSetVersion(self.spark, self.root)
        record = read_text_file(
            self.spark, f"{current_version(self.spark, self.root)}/{_RECORD}"
        )
        return TableSetVersion(self.spark, self.root, **json.loads(record))

    @contextmanager
    def change(self, label: str | None = None) -> Iterator[Draft]:
        """Yield a draft based on the current version and commit it if the block exits without an error."""
        draft = Draft(**vars(self.current()))
        base_version = draft.version
        with new_version(self.spark, self.root) as folder:
            draft.version = folder.rpartition("/")[2]
            yield draft
            if self.current().version != base_version:
                raise RuntimeError(
                    f"{self.root} was changed by another writer meanwhile"
                )
            draft.applied += [label] if label else []
            record = {
                name: getattr(draft, name)
                for name in ("version", "schemas", "folders", "applied", "facts")
            }
            write_text_file(
                self.spark, f"{folder}/{_RECORD}", json.dumps(record, indent=1)
            )
