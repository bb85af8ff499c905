"""Helpers for reading feeds, running streaming queries, and replaying stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quartermill.session import run_concurrently
from quartermill.sources.schemas import SCHEMAS
from quartermill.sources.tables import read_tables
from quartermill.storage import scratch_folder

# Caps the micro-batch size, which also limits how much data a hot key can send to a single task.
BYTES_PER_BATCH = 64 << 30
REPLAY_BATCHES = 3


def read_feed(spark: SparkSession, feeds_dir: str, table_name: str) -> DataFrame:
    """Read ``feeds_dir/table_name`` as a Parquet stream, using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(f"{feeds_dir}/{table_name}")


def start(writer: DataStreamWriter, folder: str, name: str) -> StreamingQuery:
    """Start a query that resumes from its checkpoint under ``folder``, processes all available data, and stops."""
    return (
        writer.option("checkpointLocation", f"{folder}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )


def start_append_stream(
    stream: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Start appending a stream to the dataset ``name``. The file sink's metadata log gives exactly-once output."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/{name}")
        .partitionBy(*partition_by)
    )
    return start(writer, folder, name)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def split_into_ordered_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of ``order_col``. Each row is in exactly one batch."""
    position = order_col.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    batch_index = sum(
        ((position > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    spark: SparkSession,
    data_dir: str,
    arrival_order: Mapping[str, str],
    start_job: Callable[[SparkSession, str, str], Sequence[StreamingQuery]],
    batches: int = REPLAY_BATCHES,
) -> str:
    """Rebuild a streaming job's output from stored tables, and return the scratch folder that contains it.

    ``arrival_order`` maps each table name to the column that orders its rows by arrival. After each batch is
    written to the feeds, the job is restarted from its checkpoint.
    """
    folder = scratch_folder(spark, "replay")
    tables = dict(zip(arrival_order, read_tables(spark, data_dir, *arrival_order)))
    for batch in zip(
        *[
            split_into_ordered_batches(tables[name], F.col(order_col), batches)
            for name, order_col in arrival_order.items()
        ]
    ):
        writes = [
            partial(df.write.parquet, f"{folder}/feeds/{name}", "append")
            for name, df in zip(tables, batch)
        ]
        run_concurrently(spark, *writes)
        await_queries(start_job(spark, f"{folder}/feeds", folder))
    return folder
