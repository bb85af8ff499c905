"""Atomic output replacement, with each version written to its own numbered folder.

A version becomes visible once it is marked complete, so readers see either the old data or the new,
and an interrupted write does not affect them. Assumes a single writer at a time. Cleanup of superseded
versions is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quartermill.storage import (
    child_names,
    zstd_writer,
    is_complete,
    make_folder,
    mark_complete,
)


def _list_versions(spark: SparkSession, root: str) -> list[str]:
    return [name for name in child_names(spark, root) if re.fullmatch(r"v\d{8}", name)]


def has_version(spark: SparkSession, root: str) -> bool:
    """Return whether a complete version exists."""
    return any(
        is_complete(spark, f"{root}/{name}")
        for name in reversed(_list_versions(spark, root))
    )


def current_version(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest complete version."""
    for name in reversed(_list_versions(spark, root)):
        if is_complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"{root} has no complete version")


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield an empty folder and commit it as the current version if the block exits without an error."""
    next_version = (
        max((int(name[1:]) for name in _list_versions(spark, root)), default=0) + 1
    )
    folder = f"{root}/v{next_version:08d}"
    make_folder(spark, folder)
    yield folder
    mark_complete(spark, folder)


def write_version(df: DataFrame, root: str) -> None:
    """Write ``df`` as the next version of a table. It may be derived from the current version."""
    with new_version(df.sparkSession, root) as folder:
        zstd_writer(df).mode("append").parquet(folder)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table."""
    return spark.read.parquet(current_version(spark, root))
