"""An upsert sink for streaming aggregations, with a write cost that scales with the number of changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartermill.operators.ranking import get_latest_rows
from quartermill.sinks.datasets import replace_dataset
from quartermill.storage import child_names, is_complete, mark_complete
from quartermill.streaming.feeds import start


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as one delta per micro-batch.

    Every ``full_every``-th batch writes a full snapshot instead, so a reader never merges more batches
    than that. A batch becomes visible once it is marked complete, and redelivering it leaves the table unchanged.
    """

    name: str
    key: Sequence[str]
    full_every: int = 16

    def follow(self, updates: DataFrame, folder: str) -> StreamingQuery:
        """Start upserting the output of a streaming aggregation into the table under ``folder``."""
        writer = updates.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.store(batch_df, batch_id, folder)
        )
        return start(writer.outputMode("update"), folder, self.name)

    def store(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Write a micro-batch's updated rows as a delta, or merge them into a new snapshot when one is due."""
        spark = batch_df.sparkSession
        table_dir = f"{folder}/{self.name}"
        is_snapshot = batch_id % self.full_every == 0
        batch_name = f"{batch_id:012d}-{'full' if is_snapshot else 'changes'}"
        if is_complete(spark, f"{table_dir}/{batch_name}"):
            # The batch is already written, but must still be evaluated for Spark to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if is_snapshot and batch_id:
            output_df = get_latest_rows(
                self._log(spark, folder).unionByName(output_df), self.key, ["batch_id"]
            ).select(output_df.columns)
        replace_dataset(output_df, table_dir, batch_name)
        mark_complete(spark, f"{table_dir}/{batch_name}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the latest row for each key as of the last completed batch."""
        return get_latest_rows(self._log(spark, folder), self.key, ["batch_id"]).drop(
            "batch_id"
        )

    def _log(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest completed snapshot and all completed deltas after it."""
        table_dir = f"{folder}/{self.name}"
        batch_paths = []
        for batch_name in reversed(child_names(spark, table_dir)):
            if is_complete(spark, f"{table_dir}/{batch_name}"):
                batch_paths.append(f"{table_dir}/{batch_name}")
                if batch_name.endswith("-full"):
                    return spark.read.parquet(*batch_paths)
        raise FileNotFoundError(f"no batch of {table_dir} is complete yet")
