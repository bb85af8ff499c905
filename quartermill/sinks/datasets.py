"""Parquet sinks for full datasets, period-partitioned histories, and tables with a quarantine partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.storage import child_names, zstd_writer, exists, move


def overwrite_dataset(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Create or overwrite ``folder/name`` using the ``write`` callback, and return that path.

    Existing output is left intact if the write fails, and is archived under ``folder/_replaced`` if it succeeds.
    """
    path = f"{folder}/{name}"
    backup_dir = f"{folder}/_replaced/{uuid.uuid4().hex}"
    if not exists(spark, path):
        write(path)
        return path
    write(f"{backup_dir}/draft-{name}")
    move(spark, path, f"{backup_dir}/{name}")
    move(spark, f"{backup_dir}/draft-{name}", path)
    return path


def replace_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name``, replacing any existing dataset, and read it back."""
    path = overwrite_dataset(df.sparkSession, folder, name, zstd_writer(df).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _overwrite_period_partitions(
    df: DataFrame, history: str, label: Column
) -> set[str]:
    """Replace the period partitions present in ``df`` once all rows are written, and return their labels."""
    observation = Observation()
    # Add the partition column last so the writer can skip its sort when the label is a constant.
    writer = zstd_writer(
        df.observe(observation, F.collect_set(label).alias("written")).withColumn(
            "period", label
        )
    )
    writer.partitionBy("period").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).parquet(history)
    return set(observation.get["written"])


def publish_period(df: DataFrame, history: str, label: str) -> DataFrame:
    """Overwrite one period partition of ``history`` with ``df`` and read it back.

    If computing ``df`` fails, the existing data is preserved. An empty ``df`` clears the partition.
    Other partitions are never modified.
    """
    if not _overwrite_period_partitions(df, history, F.lit(label)):
        return replace_dataset(df.limit(0), history, f"period={label}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{history}/period={label}")


def publish_periods(df: DataFrame, history: str, labels: Sequence[str]) -> DataFrame:
    """Publish multiple periods in one write, partitioned by ``dt_ref``. Periods in ``labels`` with no rows are cleared."""
    written_labels = _overwrite_period_partitions(
        df.hint("rebalance", "dt_ref"), history, F.col("dt_ref")
    )
    existing_partitions = child_names(df.sparkSession, history)
    for label in set(labels) - written_labels:
        if f"period={label}" in existing_partitions:
            replace_dataset(df.limit(0), history, f"period={label}")
    return read_history(df.sparkSession, history, df.schema, labels)


def read_history(
    spark: SparkSession,
    history: str,
    schema: StructType,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Read all period partitions of ``history``, or only those in ``labels``."""
    df = spark.read.schema(StructType(list(schema)).add("period", "string")).parquet(
        history
    )
    return (df if labels is None else df.filter(F.col("period").isin(*labels))).drop(
        "period"
    )


@dataclass(frozen=True)
class ValidationResult:
    """A job's accepted rows, and its quarantined rows with their rejection ``reason``."""

    accepted: DataFrame
    quarantine: DataFrame


def with_outcome(df: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column, marking rows with a non-null ``reason`` as quarantined."""
    return df.withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    )


def read_validation_result(
    spark: SparkSession, path: str, schema: StructType
) -> ValidationResult:
    """Read the accepted and quarantined rows of a dataset partitioned by :func:`with_outcome`."""
    df = spark.read.schema(schema).parquet(path)
    return ValidationResult(
        accepted=df.filter("outcome = 'accepted'").drop("outcome", "reason"),
        quarantine=df.filter("outcome = 'quarantine'").drop("outcome"),
    )


def write_validation_result(df: DataFrame, folder: str, name: str) -> ValidationResult:
    """Write accepted and quarantined rows to separate partitions in a single pass over ``df``."""
    output_df = with_outcome(df)
    path = overwrite_dataset(
        df.sparkSession, folder, name, output_df.write.partitionBy("outcome").parquet
    )
    return read_validation_result(df.sparkSession, path, output_df.schema)
