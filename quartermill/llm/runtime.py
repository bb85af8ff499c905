"""Helpers for running Arrow functions in Spark tasks and staging intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill import storage
from quartermill.llm.arrays import bounded_slices, run_starts
from quartermill.session import register_pickle_by_value, setting

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def stage_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` to shared storage and return the staged DataFrame and its row count.

    Staging truncates lineage, so Spark is told to delete the upstream shuffle files immediately. They are
    as large as the corpus and would otherwise accumulate until the next garbage collection.
    """
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return storage.stage_with_count(df, label)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and return the staged DataFrame."""
    return stage_and_count(df, label)[0]


def sample_by_hash(
    df: DataFrame, hash_col: str, total_rows: int, size: int
) -> DataFrame:
    """Deterministically sample the ``size`` rows, out of ``total_rows``, with the lowest 64-bit ``hash_col``.

    Higher hashes are filtered out during the scan, so the final top-k task gets few more rows than it needs.
    """
    fraction = (2 * size + 100) / max(total_rows, 1)
    return (
        df.where(df[hash_col] <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(size)
    )


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, using the names and types in ``schema``."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        return (record_batch(columns, arrow_schema) for columns in func(batches))

    register_pickle_by_value()
    return df.mapInArrow(map_partition, schema)


def rebatch_by_group(batches: Batches, key: str, max_rows: int) -> Batches:
    """Rebatch input sorted by ``key`` without splitting groups. Each batch has up to ``max_rows`` rows, or one larger group."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        starts = run_starts(combined[key].to_numpy())
        for group_slice in bounded_slices(starts, max_rows):
            yield combined[starts[group_slice.start] : starts[group_slice.stop]]
        pending = [combined[starts[-1] :]]
    yield from pending


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a function that tasks call to get ``factory(*args)``, which is built once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
