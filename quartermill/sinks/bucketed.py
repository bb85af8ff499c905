"""Catalog tables bucketed and sorted by the same key, so Spark can combine them without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.functions import quoted
from quartermill.operators.layout import require_columns
from quartermill.session import run_concurrently
from quartermill.sinks.table_sets import Draft, TableSetVersion, TableSet, bucket_count
from quartermill.sinks.tables import Database, sql_string_literal


class BucketedTables:
    """Bucketed and sorted Parquet tables under ``location``, loaded in batches.

    Each batch is one partition per table and becomes visible only once all its tables are written. The first batch
    fixes the bucket count, which is derived from its size unless ``buckets`` is given. The count is persisted with the
    data, so later sessions can use the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        buckets: int | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = key
        self._buckets = buckets
        self._database = Database(spark, location, database)
        self._loads = TableSet(spark, f"{location}/_loads")

    def append(self, batch_id: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append rows to the named tables. This is a no-op if ``batch_id`` was already applied."""
        if batch_id in self._loads.current().applied:
            return
        with self._loads.change(batch_id) as draft:
            defaults = {
                "key": self.key,
                "buckets": self._buckets or bucket_count(tables.values()),
                "loads": [],
            }
            schemas = {
                name: df.schema.toNullable().toDDL() for name, df in tables.items()
            }
            draft.facts = (
                defaults
                | draft.facts
                | {"schemas": schemas | draft.facts.get("schemas", {})}
            )
            run_concurrently(
                self.spark,
                *[
                    partial(self._insert, draft, name, df)
                    for name, df in tables.items()
                ],
            )
            draft.facts["loads"].append(draft.version)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables as of the same committed batch."""
        version = self._loads.current()
        is_committed = F.col("_load").isin(version.facts["loads"])
        return [
            self.spark.table(self._registered(version, name))
            .filter(is_committed)
            .drop("_load")
            for name in names
        ]

    def _insert(self, draft: Draft, name: str, df: DataFrame) -> None:
        """Insert ``df``, rebalancing to write one file per bucket. Skewed buckets are split across several tasks."""
        schema = StructType.fromDDL(draft.facts["schemas"][name])
        require_columns(df, schema.names, name)
        with_bucket_id = df.to(schema).withColumn(
            "_bucket", F.pmod(F.hash(self.key), draft.facts["buckets"])
        )
        rebalanced = with_bucket_id.hint("rebalance", "_bucket").drop("_bucket")
        rebalanced.withColumn("_load", F.lit(draft.version)).write.insertInto(
            self._registered(draft, name)
        )

    def _registered(self, version: TableSetVersion, name: str) -> str:
        metadata = version.facts
        table = self._database.table(name)
        key = quoted(self.key)
        if metadata["key"] != self.key:
            raise ValueError(
                f"the tables in {self._database.location} are arranged by {metadata['key']}"
            )
        self._database.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({metadata['schemas'][name]}, _load string) USING parquet "
            f"PARTITIONED BY (_load) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata['buckets']} BUCKETS "
            f"LOCATION {sql_string_literal(f'{self._database.location}/{name}')}"
        )
        if partitions := " ".join(
            f"PARTITION (_load = '{load_id}')" for load_id in metadata["loads"]
        ):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return table
