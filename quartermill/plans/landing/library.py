"""Jobs over the document library listing, ``arquivos``. Every job deduplicates repeated file entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import parse_timestamp
from quartermill.operators.joins import attach_child_count
from quartermill.operators.ranking import get_top_n_rows
from quartermill.sinks.datasets import replace_dataset
from quartermill.sinks.delimited import write_csv
from quartermill.sinks.workbooks import export_workbooks
from quartermill.sources.delimited import read_csv
from quartermill.sources.files import FileRequest, parent_path
from quartermill.sources.tables import read_table
from quartermill.storage import output_folder

EXPORT_TYPES = ("CSV", "Excel")


def dated_files(listing: DataFrame) -> DataFrame:
    """Return distinct files with ``modified_at``, which is null if the listed time is not a valid UTC timestamp."""
    modified_at = parse_timestamp("time_last_modified").alias("modified_at")
    return listing.select("folder_path", "file_id", "file_name", modified_at).distinct()


def newest_first_order() -> list:
    """Return sort keys for :func:`dated_files`: newest first, with ties broken by ascending name, then ID."""
    return [F.desc("modified_at"), "file_name", "file_id"]


def manifest_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    export_type: str = "CSV",
    name: str = "library_manifest",
) -> DataFrame:
    """Export the library's file metadata as CSV or Excel for downstream tools, then read it back and return it."""
    if export_type not in EXPORT_TYPES:
        raise ValueError(
            f"the export type must be one of {EXPORT_TYPES}, not {export_type!r}"
        )
    listing = read_table(spark, data_dir, "arquivos")
    files = listing.select(
        "folder_path", *listing.drop("folder_path").columns
    ).distinct()
    folder = f"{output_folder(spark, destination)}/{export_type.lower()}"
    if export_type == "CSV":
        return read_csv(spark, write_csv(files, folder, name), files.schema)
    return export_workbooks(files, folder, name, ["folder_path", "file_id"]).rows()


def latest_downloads_intake(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    count: int = 7,
    base_name: str = "extrato",
) -> DataFrame:
    """Select the latest ``count`` spreadsheets per folder and assign numbered intake names, newest first."""
    spreadsheets = read_table(spark, data_dir, "arquivos").filter(
        FileRequest(glob="[!.]*.xlsx").matches()
    )
    timestamped_files = dated_files(spreadsheets).filter("modified_at IS NOT NULL")
    intake = get_top_n_rows(
        timestamped_files, ["folder_path"], newest_first_order(), count, "recency_rank"
    ).select(
        "folder_path",
        "recency_rank",
        "file_id",
        "file_name",
        "modified_at",
        F.format_string("%s_%d.xlsx", F.lit(base_name), "recency_rank").alias(
            "new_name"
        ),
    )
    return replace_dataset(intake, output_folder(spark, destination), "intake")


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's most recently modified file, its file count and its count of invalid timestamps."""
    has_timestamp = F.col("modified_at").isNotNull()
    recency_key = F.struct(
        (-F.unix_micros("modified_at")).alias("age"),
        "file_name",
        "file_id",
        "modified_at",
    )
    return (
        dated_files(read_table(spark, data_dir, "arquivos"))
        .groupBy("folder_path")
        .agg(
            F.min(F.when(has_timestamp, recency_key)).alias("latest"),
            F.count("*").alias("file_count"),
            F.count_if(~has_timestamp).alias("invalid_count"),
        )
        .select(
            "folder_path",
            "latest.file_id",
            "latest.file_name",
            "latest.modified_at",
            "file_count",
            "invalid_count",
        )
    )


def folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every library folder with its subfolder count, direct file count, and recursive file and byte totals.

    Files are pre-aggregated per folder, so only those totals are rolled up to the folder's ancestors.
    """
    segments = F.split("own_path", "/", -1)
    ancestors = F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "/")
    )
    direct_file_count = F.when(
        F.col("folder_path") == F.col("own_path"), F.col("files")
    ).otherwise(0)
    folders = (
        read_table(spark, data_dir, "arquivos")
        .selectExpr(
            "file_id", "folder_path AS own_path", "coalesce(file_size, 0) AS file_size"
        )
        .distinct()
        .groupBy("own_path")
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        .withColumn("folder_path", F.explode(ancestors))
        .groupBy("folder_path")
        .agg(
            F.sum(direct_file_count).alias("direct_files"),
            F.sum("files").alias("total_files"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    parents = folders.select(parent_path("folder_path").alias("folder_path"))
    return attach_child_count(
        folders, parents, ["folder_path"], "subfolder_count"
    ).select(
        "folder_path",
        parent_path("folder_path").alias("parent_path"),
        F.size(F.split("folder_path", "/", -1)).alias("folder_depth"),
        "subfolder_count",
        "direct_files",
        "total_files",
        "total_bytes",
    )
