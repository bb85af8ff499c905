"""Streaming ingestion of project-company link workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quartermill.sinks.datasets import (
    ValidationResult,
    read_validation_result,
    with_outcome,
)
from quartermill.sources.files import repartition_files
from quartermill.sources.schemas import WORKBOOK_SCHEMAS
from quartermill.sources.workbooks import ingest_workbooks
from quartermill.streaming.feeds import (
    REPLAY_BATCHES,
    start_append_stream,
    read_feed,
    replay,
)

SHEET = "projetos_empresas"


def start_workbook_ingest(
    spark: SparkSession, feeds: str, folder: str
) -> list[StreamingQuery]:
    """Append the rows of newly landed link workbooks to a table, and quarantine invalid files."""
    files = read_feed(spark, feeds, "planilhas").filter(
        F.col("file_name") == f"{SHEET}.xlsx"
    )
    parsed_rows = ingest_workbooks(
        repartition_files(files), WORKBOOK_SCHEMAS[SHEET], ["planilha_id", "remessa_id"]
    )
    return [
        start_append_stream(
            with_outcome(parsed_rows), folder, SHEET, partition_by=["outcome"]
        )
    ]


def read_ingested_links(spark: SparkSession, folder: str) -> ValidationResult:
    """Read the links ingested so far, along with the quarantined files."""
    lineage_ddl = "planilha_id bigint, sheet_row bigint, remessa_id bigint"
    schema = StructType.fromDDL(
        f"{lineage_ddl}, {WORKBOOK_SCHEMAS[SHEET].toDDL()}, reason string, outcome string"
    )
    return read_validation_result(spark, f"{folder}/{SHEET}", schema)


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the landing table through workbook ingestion, and return the links with their source file and row."""
    folder = replay(
        spark, data_dir, {"planilhas": "recebido_em"}, start_workbook_ingest, batches
    )
    return read_ingested_links(spark, folder).accepted
