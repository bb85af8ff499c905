"""File manifests: list directories as DataFrames, filter files by name, and load their contents."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.functions import ColumnOrName
from quartermill.operators.merging import union_all
from quartermill.operators.skew import estimated_bytes
from quartermill.session import literal_table, register_pickle_by_value
from quartermill.storage import absolute_uri, stage_with_count

FOLDERS_PER_TASK = 500
# File sizes vary, so schedule extra tasks for cores that finish early.
TASKS_PER_CORE = 2
FILE_BYTES_PER_TASK = 16 << 20
_ENTRIES_PER_BATCH = 10_000
_DIGEST_BYTES_PER_TASK = 1 << 30

# Checksum files and commit markers that the storage layer writes alongside the data.
_HELPER_FILES = r"(?s)\A(\..+\.crc|_SUCCESS|_COMPLETE)\z"
_ENTRY_SCHEMA = (
    "relative_path string, is_folder boolean, file_size bigint, modified_at timestamp"
)
_GLOB_TOKEN = re.compile(r"\[(!?)([^\]]+)\]|.", re.DOTALL)


@dataclass(frozen=True)
class FileRequest:
    """A case-sensitive file name filter. All specified conditions must hold; an empty filter matches every file."""

    name: str | None = None
    regex: str | None = None
    suffix: str | None = None
    glob: str | None = None

    def matches(self) -> Column:
        """Return the predicate on ``file_name``. A regex may match anywhere; a glob must match the whole name."""
        file_name = F.col("file_name")
        condition = F.lit(True)
        if self.name is not None:
            condition &= file_name == self.name
        if self.regex is not None:
            condition &= file_name.rlike(self.regex)
        if self.suffix is not None:
            condition &= file_name.endswith(self.suffix)
        if self.glob is not None:
            condition &= file_name.rlike(
                rf"(?s)\A{_GLOB_TOKEN.sub(_glob_token_as_regex, self.glob)}\z"
            )
        return condition


def _glob_token_as_regex(token: re.Match) -> str:
    negation, char_class = token.groups()
    if char_class:
        return (
            "["
            + "^" * len(negation)
            + "-".join(map(re.escape, char_class.split("-")))
            + "]"
        )
    return {"*": ".*", "?": "."}.get(token[0]) or re.escape(token[0])


def file_stem(file_name: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def parent_path(path: ColumnOrName) -> Column:
    """Return the part of a path before its last slash, or null if it has no slash."""
    return F.when(F.contains(path, F.lit("/")), F.regexp_replace(path, r"/[^/]*\z", ""))


def repartition_files(files: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition files into at least one partition per core, roughly balanced by size.

    The shuffle is cheap compared with decoding the files. If the size of ``files`` cannot be estimated, pass the
    stored table they were selected from as ``source``. Streams cannot be sorted, so they are balanced by file count.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming:
        return files.repartition(num_cores * TASKS_PER_CORE)
    num_partitions = max(
        num_cores, estimated_bytes(source or files) // FILE_BYTES_PER_TASK
    )
    largest_first = files.sortWithinPartitions(
        F.length("file_content").desc(), *files.columns
    )
    round_robin_key = (
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    ).alias("_turn")
    repartitioned = largest_first.select("*", round_robin_key).repartitionById(
        num_partitions, F.pmod("_turn", num_partitions).cast("int")
    )
    return repartitioned.drop("_turn")


def list_files(
    spark: SparkSession, directory: str, recursive: bool = True
) -> DataFrame:
    """Build a manifest of the files in ``directory``.

    The columns are ``relative_path``, ``parent_path``, ``file_name``, ``file_size`` and ``modified_at``.
    Folders are listed breadth-first on the executors, without opening any file. Unlike Spark's built-in
    file sources, the listing includes empty files and names that start with ``_`` or ``.``.
    """
    root_uri = absolute_uri(spark, directory)
    entry_schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for prefix in batch.column("prefix").to_pylist():
                entries = (
                    {
                        "relative_path": prefix + entry.base_name,
                        "is_folder": entry.type == fs.FileType.Directory,
                        "file_size": entry.size,
                        "modified_at": entry.mtime,
                    }
                    for entry in file_system.get_file_info(
                        fs.FileSelector(f"{root}/{prefix}")
                    )
                )
                for chunk in batched(entries, _ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(chunk), entry_schema)

    register_pickle_by_value()
    levels = []
    folders = literal_table(spark, [("",)], "prefix string")
    folder_count = 1
    while folder_count and (recursive or not levels):
        num_partitions = max(
            min(folder_count, spark.sparkContext.defaultParallelism),
            folder_count // FOLDERS_PER_TASK,
        )
        listing = folders.repartition(num_partitions).mapInArrow(
            list_folders, _ENTRY_SCHEMA
        )
        level, folder_count = stage_with_count(
            listing, "listing", where=F.col("is_folder")
        )
        folders = level.where("is_folder").select(
            F.concat("relative_path", F.lit("/")).alias("prefix")
        )
        levels.append(level)
    return (
        union_all(levels)
        .where("NOT is_folder")
        .select(
            "relative_path",
            parent_path("relative_path").alias("parent_path"),
            F.substring_index("relative_path", "/", -1).alias("file_name"),
            "file_size",
            "modified_at",
        )
        .where(~F.col("file_name").rlike(_HELPER_FILES))
    )


def load_files(manifest: DataFrame, directory: str) -> DataFrame:
    """Add ``file_content`` to a manifest of ``directory``. Filter it first: only the listed files are opened."""
    root_uri = absolute_uri(manifest.sparkSession, directory)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for index, path in enumerate(batch.column("relative_path").to_pylist()):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    yield batch.slice(index, 1).append_column(
                        "file_content", pa.array([file.read()], pa.binary())
                    )

    register_pickle_by_value()
    num_partitions = (
        manifest.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_contents, StructType(list(manifest.schema)).add("file_content", "binary")
    )


def digest_files(manifest: DataFrame, directory: str) -> DataFrame:
    """Add ``content_sha256`` to a manifest of ``directory``. Files are streamed, so they can be of any size."""
    root_uri = absolute_uri(manifest.sparkSession, directory)

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)

        def hash_file(path: str) -> str:
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as file:
                return hashlib.file_digest(file, "sha256").hexdigest()

        for batch in batches:
            digests = map(hash_file, batch.column("relative_path").to_pylist())
            yield batch.append_column("content_sha256", pa.array(digests, pa.string()))

    register_pickle_by_value()
    total_bytes = manifest.agg(F.sum("file_size")).first()[0] or 0
    num_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _DIGEST_BYTES_PER_TASK,
    )
    return manifest.repartition(num_partitions).mapInArrow(
        add_digests, StructType(list(manifest.schema)).add("content_sha256", "string")
    )
