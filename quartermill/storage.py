"""Hadoop file system helpers, and staging of intermediate tables in shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from itertools import cycle
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

_COMPLETE = "_COMPLETE"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data, which outlives any executor: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartermill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return (
        f"{shared_folder(spark).rstrip('/')}/quartermill/{purpose}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, destination: str | None) -> str:
    """Return a job's output folder: ``destination`` if given, otherwise a new scratch folder."""
    return (
        str(destination).rstrip("/") if destination else scratch_folder(spark, "output")
    )


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet with Zstandard, which compresses codes, names and titles far better than Snappy."""
    return df.write.option("compression", "zstd")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    zstd_writer(df).mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _write_with_metrics(
    df: DataFrame, folder: str, metrics: Sequence[Column]
) -> tuple[DataFrame, list]:
    observation = Observation()
    staged = _stored(
        df.observe(
            observation, *[metric.alias(str(i)) for i, metric in enumerate(metrics)]
        ),
        folder,
    )
    return staged, [observation.get[str(i)] for i in range(len(metrics))]


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads it back.

    Staging truncates the lineage, survives executor loss, allows column pruning, and
    gives the optimizer accurate size statistics.
    """
    return _stored(df, scratch_folder(df.sparkSession, purpose))


def stage_by_key(
    df: DataFrame, key: str, purpose: str, gather: bool = True
) -> DataFrame:
    """Stage ``df`` with one bucket per shuffle partition, so that joins and aggregations on ``key`` avoid a shuffle.

    The key must not be skewed. Bucketing requires a catalog table, so an external one is created and dropped right
    away. Pass ``gather=False`` to skip the repartition if ``df`` is already hash-partitioned by ``key``.
    """
    spark = df.sparkSession
    table_name = f"quartermill_staged_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        zstd_writer(df.repartition(num_buckets, key) if gather else df)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=unquote(absolute_uri(spark, scratch_folder(spark, purpose))),
    )
    staged = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged


def stage_with_metrics(
    df: DataFrame, purpose: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Stage ``df`` and compute the aggregate ``metrics`` in the same pass."""
    return _write_with_metrics(df, scratch_folder(df.sparkSession, purpose), metrics)


def stage_with_count(
    df: DataFrame, purpose: str = "stage", where: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows, or only those matching ``where``, in the same pass."""
    count_expr = F.count("*") if where is None else F.count_if(where)
    staged, (count,) = stage_with_metrics(df, purpose, count_expr)
    return staged, count


class IterativeStager:
    """Staging for loops that need only their latest result. Writes alternate between two new scratch folders."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folders = cycle([scratch_folder(spark, purpose) for _ in range(2)])

    def stage(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
        """Stage ``df`` and compute the aggregate ``metrics`` in the same pass."""
        return _write_with_metrics(df, next(self._folders), metrics)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI that resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. ``target`` must not exist, but its parent must."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted entry names in a folder of periods, versions or snapshots. Empty if the folder does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting it if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the commit marker for a fully written ``folder``. Fails if the marker already exists."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/{_COMPLETE}")
    file_system.create(marker, False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` was marked complete."""
    return exists(spark, f"{folder}/{_COMPLETE}")
