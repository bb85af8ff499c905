"""Immutable snapshots of a run's outputs, stored under the run's label."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quartermill.session import run_concurrently
from quartermill.sinks.datasets import replace_dataset
from quartermill.storage import (
    child_names,
    is_complete,
    mark_complete,
    read_text_file,
    write_text_file,
)

# A DataFrame, or a callable that builds one while the other tables are being written.
Source = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Snapshots:
    """A snapshot store under one folder. A snapshot becomes visible only once all its named tables are written."""

    spark: SparkSession
    root: str

    def __contains__(self, label: str) -> bool:
        return is_complete(self.spark, f"{self.root}/{label}")

    def labels(self) -> list[str]:
        """Return the labels of all complete snapshots, oldest first."""
        return [label for label in child_names(self.spark, self.root) if label in self]

    def tables(self, label: str) -> list[str]:
        """Return the names of a snapshot's tables."""
        return [
            name
            for name in child_names(self.spark, f"{self.root}/{label}")
            if not name.startswith("_")
        ]

    def note(self, label: str) -> str:
        """Return the note saved with a snapshot."""
        return read_text_file(self.spark, f"{self.root}/{label}/_NOTE")

    def take(self, label: str, tables: Mapping[str, Source], note: str = "") -> None:
        """Snapshot ``tables`` under ``label``. An incomplete snapshot is rewritten; a complete one raises an error."""
        if label in self:
            raise FileExistsError(f"snapshot {label} already exists in {self.root}")
        folder = f"{self.root}/{label}"

        def write_table(name: str, source: Source) -> None:
            replace_dataset(
                source if isinstance(source, DataFrame) else source(), folder, name
            )

        run_concurrently(
            self.spark,
            *[partial(write_table, name, source) for name, source in tables.items()],
        )
        write_text_file(self.spark, f"{folder}/_NOTE", note)
        mark_complete(self.spark, folder)

    def restore(self, label: str, name: str) -> DataFrame:
        """Read a table from a snapshot with its original column types."""
        if label not in self:
            raise FileNotFoundError(
                f"there is no complete snapshot {label} in {self.root}"
            )
        return self.spark.read.parquet(f"{self.root}/{label}/{name}")
