"""Helpers for processing document text in size-bounded slices and joining results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.llm.arrays import bounded_slices, get_binary_buffers
from quartermill.llm.runtime import Batches, Columns, record_batch
from quartermill.session import register_pickle_by_value

# Bytes of text a task processes at a time. A larger document is processed on its own.
SLICE_BYTES = 2 << 20

# Composite key that identifies a document even when ids are null or duplicated. Sorts by id, nulls last.
KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def _key_values() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64("doc_id", "text"),
    ]


def document_key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions. Duplicate texts with different ids get different keys, avoiding skew."""
    return [value.alias(name) for name, value in zip(KEY_COLUMNS, _key_values())]


def _unused_column_name(docs: DataFrame) -> str:
    name = "_result"
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join documents to ``results`` on ``KEY_COLUMNS``.

    Returns the joined DataFrame and a struct column that nests the result columns to avoid name collisions.
    """
    struct_name = _unused_column_name(docs)
    result_struct = F.col(struct_name)
    join_conditions = [
        value == result_struct[field]
        for field, value in zip(KEY_COLUMNS, _key_values())
    ]
    return (
        docs.join(
            results.select(F.struct("*").alias(struct_name)), join_conditions, how
        ),
        result_struct,
    )


def rebatch_by_text_bytes(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        for row_slice in bounded_slices(
            get_binary_buffers(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]


def apply_text_udf(func: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Apply ``func`` to slices of ``text`` and return its output columns as a struct. Null text is treated as empty."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(get_binary_buffers(texts)[1], SLICE_BYTES)
        batches = [
            record_batch(func(texts[row_slice]), arrow_schema) for row_slice in slices
        ]
        return pa.concat_batches(batches).to_struct_array()

    register_pickle_by_value()
    return F.arrow_udf(evaluate_batch, spark_schema)(text_or_empty())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = _unused_column_name(docs)
    nested = docs.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
