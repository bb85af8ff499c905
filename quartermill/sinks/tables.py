"""SQL table sinks for the Spark catalog and JDBC databases.

Both create tables on first load and sanitize column names to ASCII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quartermill.functions import quoted
from quartermill.operators.layout import sanitize_headers
from quartermill.session import literal_table
from quartermill.sinks.versions import current_version, has_version, write_version
from quartermill.storage import absolute_uri


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A catalog database for the tables under ``location``. Without a ``name``, one is derived from the location."""

    def __init__(
        self, spark: SparkSession, location: str, name: str | None = None
    ) -> None:
        self.spark = spark
        self.location = unquote(absolute_uri(spark, location))
        self.name = (
            name
            or f"quartermill_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def create(self) -> None:
        """Create the database in the catalog if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {sql_string_literal(self.location)}"
        )

    def table(self, name: str) -> str:
        """Return a table's quoted, database-qualified name for use in SQL."""
        return f"{quoted(self.name)}.{quoted(name)}"


class CatalogTables:
    """A catalog database whose tables are Parquet folders under ``location``.

    An overwrite writes a new version folder before updating the table's location in the catalog, so a failed load
    leaves the old rows intact and running queries can still read them. The data persists independently of the catalog:
    a session registers a table's latest version if it has not seen it yet.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.database = Database(spark, location, database)
        self._known_versions: dict[str, str] = {}

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without deduplicating them.

        Columns are matched by name and cast to the table's types. Missing columns are filled with nulls, and new
        columns are added to the table's schema without rewriting existing data.
        """
        if not has_version(self.spark, self._root(name)):
            self.replace(name, df)
            return
        sanitized_df = sanitize_headers(df)
        existing_schema = self.read(name).schema
        existing_names = {column.lower() for column in existing_schema.names}
        new_fields = [
            field
            for field in sanitized_df.schema.toNullable()
            if field.name.lower() not in existing_names
        ]
        schema = StructType([*existing_schema, *new_fields])
        sanitized_df.to(schema).write.mode("append").parquet(
            current_version(self.spark, self._root(name))
        )
        self._point_catalog(name, schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema with ``df``, which may be derived from the table itself."""
        sanitized_df = sanitize_headers(df)
        write_version(sanitized_df, self._root(name))
        self._point_catalog(name, sanitized_df.schema.toNullable())

    def empty(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        self.replace(
            name, literal_table(self.spark, [], self.read(name).schema.toDDL())
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        folder = current_version(self.spark, self._root(name))
        if self._known_versions.get(name) != folder:
            self._point_catalog(
                name, self.spark.read.parquet(folder, mergeSchema=True).schema
            )
        return self.spark.table(self.database.table(name))

    def _root(self, name: str) -> str:
        return f"{self.database.location}/{name}"

    def _point_catalog(self, name: str, schema: StructType) -> None:
        table = self.database.table(name)
        folder = current_version(self.spark, self._root(name))
        self.database.create()
        if not (
            self.spark.catalog.tableExists(table)
            and self._altered(table, folder, schema)
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, folder, "parquet", schema)
        self._known_versions[name] = folder

    def _altered(self, table: str, folder: str, schema: StructType) -> bool:
        """Try to alter a table's schema and location in place, and return whether it succeeded.

        The catalog allows this only if the schema is unchanged or has new columns appended.
        """
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{table} exists and keeps its own files; choose another name or database"
            )
        catalog_fields = [
            (field.name, field.dataType) for field in self.spark.table(table).schema
        ]
        if catalog_fields != [
            (field.name, field.dataType)
            for field in schema.fields[: len(catalog_fields)]
        ]:
            return False
        if new_fields := schema.fields[len(catalog_fields) :]:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string_literal(folder)}")
        return True


@dataclass(frozen=True)
class JdbcTables:
    """Tables in an external JDBC database. At most ``connections`` tasks write to it concurrently."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] | None = None
    connections: int = 8

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. JDBC commits per task, so use :meth:`replace` to recover from a failed load."""
        self._load(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self._load(name, df, "overwrite")

    def empty(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        self.replace(name, self.read(name).limit(0))

    def read(self, name: str) -> DataFrame:
        """Read a table, in parallel if ``properties`` specifies a ``partitionColumn``."""
        return self.spark.read.jdbc(
            self.url, f'"{name}"', properties=dict(self.properties or {})
        )

    def _load(self, name: str, df: DataFrame, mode: str) -> None:
        writer = sanitize_headers(df).write.options(
            truncate=True, numPartitions=self.connections
        )
        writer.jdbc(self.url, f'"{name}"', mode, dict(self.properties or {}))


Tables = CatalogTables | JdbcTables
