"""Maintain each revised project's current values, handling late, out-of-order and duplicate revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartermill.plans.revisions.current import REVISION_ORDER, STORED_COLUMNS
from quartermill.streaming.feeds import (
    REPLAY_BATCHES,
    start_append_stream,
    read_feed,
    replay,
)
from quartermill.streaming.keyed_table import KeyedTable

REVISED_PROJECTS = KeyedTable("revised_projects", ["codigo_projeto"])
# Salt buckets for the first deduplication pass, so at most this many copies of a revision reach one task in the second.
RESEND_BUCKETS = 1024


def start_portfolio_upsert(
    spark: SparkSession, feeds: str, folder: str
) -> list[StreamingQuery]:
    """Upsert new revisions into the revised projects table, and quarantine those with a null project code."""
    revisions = read_feed(spark, feeds, "portfolio_revisoes")
    latest_revisions = (
        revisions.filter("codigo_projeto IS NOT NULL")
        .withColumn("share", F.spark_partition_id() % RESEND_BUCKETS)
        .dropDuplicates(["revisao_id", "share"])
        .dropDuplicates(["revisao_id"])
        .groupBy("codigo_projeto")
        .agg(
            F.max_by(F.struct(*STORED_COLUMNS), F.struct(*REVISION_ORDER)).alias(
                "winner"
            ),
            F.count("*").alias("revision_count"),
        )
        .select("winner.*", "revision_count")
    )
    return [
        REVISED_PROJECTS.follow(latest_revisions, folder),
        start_append_stream(
            revisions.filter("codigo_projeto IS NULL"), folder, "quarantined_revisions"
        ),
    ]


def stream_portfolio_upsert(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the revisions in arrival order, and return each project's latest revision and revision count."""
    folder = replay(
        spark,
        data_dir,
        {"portfolio_revisoes": "recebido_em"},
        start_portfolio_upsert,
        batches,
    )
    return REVISED_PROJECTS.read(spark, folder)
