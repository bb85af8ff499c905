"""Select landed files by precedence or name pattern.

These jobs use the landing table, ``planilhas``, which has one row per file with its delivery, folder and content.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.merging import overlay_by_priority
from quartermill.operators.ordering import with_global_row_number
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.files import FileRequest, file_stem, list_files, load_files
from quartermill.sources.schemas import SCHEMAS
from quartermill.sources.tables import read_table
from quartermill.storage import output_folder

# Extracts land in the first folder; lookups and corrected copies land in the second, which takes precedence.
SOURCE_FOLDER = "origem"
LANDING_FOLDERS = (SOURCE_FOLDER, "apoio")

DEFAULT_FILE_REQUESTS = {
    "all": FileRequest(),
    "name": FileRequest(name="pedidos_pi.xlsx"),
    "regex": FileRequest(regex="portfolio|_empresas"),
    "suffix": FileRequest(suffix=".xlsx"),
    "glob": FileRequest(glob="p*.xlsx"),
}


def land_directory(spark: SparkSession, directory: str, data_dir: str) -> DataFrame:
    """Write a directory laid out as ``[delivery number/]folder/file`` as the landing table of ``data_dir``.

    File IDs are assigned in delivery and path order. Files outside a numbered folder belong to delivery 0.
    """
    delivery_prefix = r"\A([0-9]{1,18})(/|\z)"
    folder = F.coalesce("parent_path", F.lit(""))
    manifest = list_files(spark, directory).select(
        F.coalesce(
            F.regexp_extract(folder, delivery_prefix, 1).try_cast("bigint"), F.lit(0)
        ).alias("remessa_id"),
        F.regexp_replace(folder, delivery_prefix, "").alias("folder_path"),
        "file_name",
        F.col("modified_at").alias("recebido_em"),
        "relative_path",
    )
    files = load_files(
        with_global_row_number(
            manifest, ["remessa_id", "relative_path"], "planilha_id"
        ),
        directory,
    )
    return replace_dataset(
        files.select(SCHEMAS["planilhas"].names), data_dir, "planilhas.parquet"
    )


def resolve_file_precedence(
    files: DataFrame, folders: Sequence[str] = LANDING_FOLDERS
) -> DataFrame:
    """Return each delivery's files directly under ``folders``, preferring the later folder when names conflict."""
    prioritized_files = files.filter(F.col("folder_path").isin(*folders)).withColumn(
        "layer", F.array_position(F.lit(list(folders)), F.col("folder_path"))
    )
    return overlay_by_priority(
        prioritized_files, ["remessa_id", "file_name"], "layer"
    ).drop("layer")


def landing_overlay(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    folders: Sequence[str] = LANDING_FOLDERS,
) -> DataFrame:
    """Stage each delivery's highest-precedence files unchanged, and return a manifest with checksums."""
    resolved_files = resolve_file_precedence(
        read_table(spark, data_dir, "planilhas"), folders
    )
    return replace_dataset(
        resolved_files, output_folder(spark, destination), "staged_files"
    ).select(
        "remessa_id",
        "file_name",
        "planilha_id",
        "folder_path",
        file_stem("file_name").alias("table_name"),
        F.octet_length("file_content").cast("bigint").alias("file_size"),
        F.sha2("file_content", 256).alias("content_sha256"),
        "replaced",
    )


def file_pattern_scan(
    spark: SparkSession,
    data_dir: str,
    folder: str = SOURCE_FOLDER,
    requests: Mapping[str, FileRequest] = DEFAULT_FILE_REQUESTS,
) -> DataFrame:
    """Match a folder's files against several requests (name, regex, suffix or glob) in a single scan."""
    matched_labels = F.array_compact(
        F.array(
            *[F.when(request.matches(), label) for label, request in requests.items()]
        )
    )
    return (
        read_table(spark, data_dir, "planilhas")
        .filter(F.col("folder_path") == folder)
        .withColumn("file_size", F.octet_length("file_content").cast("bigint"))
        .select(
            F.explode(matched_labels).alias("request"),
            "planilha_id",
            "remessa_id",
            "file_name",
            "file_size",
        )
    )
