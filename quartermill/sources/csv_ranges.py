"""Parallel reader for CSV files of any size, including files with multiline fields.

A line feed terminates a record only after an even number of quotes, which a task starting mid-file cannot know. A first
pass therefore collects each byte range's quote count and its record boundaries for both parities. Running totals over
these statistics then give each task's start offset and record numbers. Tasks only split records; Spark parses them.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.functions import quoted
from quartermill.session import register_pickle_by_value
from quartermill.sources.delimited import CSV_OPTIONS
from quartermill.storage import absolute_uri, stage

RANGE_BYTES = 32 << 20
# An unbalanced quote can turn the rest of a file into a single record. Records over this limit are malformed.
MAX_RECORD_BYTES = 128 << 20

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
# Each array has two elements: index 0 applies if the range starts outside quotes, index 1 if it starts inside.
_TALLY = "relative_path string, file_size long, start long, quotes long, records array<long>, stops array<long>"
_RECORDS = "relative_path string, record_no long, record binary, damage string"


class MalformedCsvError(ValueError):
    """Raised when a file has an invalid header or a record that does not match its schema."""


def _read_byte_range(root_uri: str, path: str, start: int, length: int) -> np.ndarray:
    file_system, root = fs.FileSystem.from_uri(root_uri)
    with file_system.open_input_file(f"{root}/{path}") as file:
        return np.frombuffer(file.read_at(length, start), np.uint8)


def _find_line_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the offset after each line feed, the quote parity at each one, and the total quote count."""
    quote_offsets = np.flatnonzero(data == _QUOTE)
    line_feed_offsets = np.flatnonzero(data == _LINE_FEED)
    return (
        line_feed_offsets + 1,
        np.searchsorted(quote_offsets, line_feed_offsets) % 2,
        len(quote_offsets),
    )


def _scan_byte_ranges(
    batches: Iterator[pa.RecordBatch],
    root_uri: str,
    range_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        length = min(range_bytes, split["file_size"] - split["start"])
        ends, parities, quote_count = _find_line_ends(
            _read_byte_range(root_uri, split["relative_path"], split["start"], length)
        )
        ends_by_parity = [
            split["start"] + ends[parities == parity] for parity in (0, 1)
        ]
        stats = {
            "records": [*map(len, ends_by_parity)],
            "stops": [
                int(offsets[-1]) if len(offsets) else None for offsets in ends_by_parity
            ],
        }
        yield pa.RecordBatch.from_pylist(
            [{**split, "quotes": quote_count, **stats}], schema
        )


def _split_records(data: np.ndarray) -> tuple[pa.Array, bool]:
    """Split bytes that start at a record boundary into records.

    Returns the records without line terminators, and whether the last one has an unclosed quote.
    """
    ends, parities, quote_count = _find_line_ends(data)
    ends = ends[parities == 0]
    is_crlf = (ends > 1) & (data[ends - 2] == _RETURN)
    content = np.delete(data, np.append(ends - 1, ends[is_crlf] - 2))
    unterminated_end = [len(content)] if len(data) > ends.max(initial=0) else []
    offsets = np.concatenate(
        [[0], ends - np.cumsum(1 + is_crlf), unterminated_end]
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return (
        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        quote_count % 2 == 1,
    )


def _records(
    batches: Iterator[pa.RecordBatch], root_uri: str, max_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for span in (row for batch in batches for row in batch.to_pylist()):
        path = span["relative_path"]
        first_record_no = span["first_record"]
        length = span["stop"] - span["begin"]
        if length > max_bytes:
            yield pa.record_batch(
                [[path], [first_record_no], [None], ["the record is too long"]],
                schema=schema,
            )
            continue
        data = _read_byte_range(root_uri, path, span["begin"], length)
        has_bom = span["begin"] == 0 and data[:3].tobytes() == codecs.BOM_UTF8
        records, has_unclosed_quote = _split_records(data[3:] if has_bom else data)
        complete_count = len(records) - has_unclosed_quote
        record_numbers = np.arange(first_record_no, first_record_no + complete_count)
        yield pa.record_batch(
            [
                pa.repeat(path, complete_count),
                record_numbers,
                records[:complete_count],
                pa.nulls(complete_count),
            ],
            schema=schema,
        )
        if has_unclosed_quote or not len(records):
            error_message = (
                "a quote is never closed"
                if has_unclosed_quote
                else "the header is missing"
            )
            yield pa.record_batch(
                [[path], [first_record_no + complete_count], [None], [error_message]],
                schema=schema,
            )


class CsvFiles:
    """The CSV files in a manifest of ``directory``, split into spans aligned to record boundaries.

    Files must be UTF-8 with a header, RFC 4180 quoting, and LF or CRLF line endings. Byte ranges are at most
    ``range_bytes`` long, and shorter if a core would otherwise be idle; the range size never affects the result.
    Zero-byte files are ignored.
    """

    def __init__(
        self, manifest: DataFrame, directory: str, range_bytes: int = RANGE_BYTES
    ) -> None:
        spark = manifest.sparkSession
        total_bytes = manifest.agg(F.sum("file_size")).first()[0] or 1
        self._root_uri = absolute_uri(spark, directory)
        self._tasks = max(
            spark.sparkContext.defaultParallelism, total_bytes // RANGE_BYTES
        )
        self._range_bytes = min(range_bytes, -(-total_bytes // self._tasks))
        self._spans = stage(
            self._divide(manifest.where("file_size > 0")), "record-spans"
        )

    def _divide(self, manifest: DataFrame) -> DataFrame:
        starts_expr = (
            f"explode(sequence(0L, file_size - 1, {self._range_bytes}L)) AS start"
        )
        ranges = manifest.selectExpr(
            "relative_path", "file_size", starts_expr
        ).repartition(self._tasks)
        range_stats = self._in_tasks(
            ranges, partial(_scan_byte_ranges, range_bytes=self._range_bytes), _TALLY
        )
        preceding = (
            Window.partitionBy("relative_path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_last = F.col("start") + self._range_bytes >= F.col("file_size")
        return (
            range_stats.withColumn(
                "inside",
                (F.zeroifnull(F.sum("quotes").over(preceding)) % 2).cast("int"),
            )
            .select(
                "relative_path",
                F.zeroifnull(F.sum(F.expr("records[inside]")).over(preceding)).alias(
                    "first_record"
                ),
                F.zeroifnull(F.max(F.expr("stops[inside]")).over(preceding)).alias(
                    "begin"
                ),
                F.when(is_last, F.col("file_size"))
                .otherwise(F.expr("stops[inside]"))
                .alias("stop"),
            )
            .where("stop IS NOT NULL")
        )

    def _in_tasks(self, rows: DataFrame, func: partial, schema: str) -> DataFrame:
        register_pickle_by_value()
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return rows.mapInArrow(
            partial(func, root_uri=self._root_uri, schema=arrow_schema), schema
        )

    def read(self, schema: StructType, where: Column | None = None) -> DataFrame:
        """Read all files, or only those whose ``relative_path`` satisfies ``where``. Empty fields are null.

        In addition to the ``schema`` columns, each row has its ``relative_path``, its 1-based ``record_no`` within
        that file, and a ``reason`` if it is malformed. A header is returned, as record 0, only if it is invalid. In
        multi-column files, blank lines are skipped but still consume a record number.
        """
        spans = (
            self._spans if where is None else self._spans.where(where)
        ).repartition(self._tasks)
        records = self._in_tasks(
            spans,
            partial(_records, max_bytes=self._range_bytes + MAX_RECORD_BYTES),
            _RECORDS,
        )
        text = F.col("record").cast("string")
        is_header = F.col("record_no") == 0
        options = CSV_OPTIONS | {
            "header": "false",
            "columnNameOfCorruptRecord": "_malformed",
        }

        header_ddl = ", ".join(f"{quoted(name)} string" for name in schema.names)
        expected = F.struct(*map(F.lit, schema.names), F.lit(None).cast("string"))
        is_valid_header = F.when(
            is_header,
            F.from_csv(text, f"{header_ddl}, _malformed string", options) == expected,
        )
        is_blank = ~is_header & (F.length("record") == 0) & F.lit(len(schema) > 1)
        reason = (
            F.when(F.isnotnull("damage"), F.col("damage"))
            .when(is_header, f"the header is not {','.join(schema.names)}")
            .when(~F.is_valid_utf8(text), "the text is not UTF-8")
            .when(
                F.isnotnull("row._malformed"),
                F.concat(F.lit("the fields do not fit: "), F.left(text, F.lit(200))),
            )
        )
        return (
            records.where(~F.coalesce(is_valid_header, is_blank, F.lit(False)))
            .withColumn(
                "row", F.from_csv(text, f"{schema.toDDL()}, _malformed string", options)
            )
            .select(
                "relative_path",
                "record_no",
                *[F.col("row")[name].alias(name) for name in schema.names],
                reason,
            )
            .toDF("relative_path", "record_no", *schema.names, "reason")
        )


@contextmanager
def sound_records(records: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of :meth:`CsvFiles.read` for the caller to write. On exit, raise for the first malformed one."""
    observation = Observation()
    error_key = F.when(
        F.isnotnull("reason"), F.struct("relative_path", "record_no", "reason")
    )
    first_error = F.min_by(
        F.format_string("%s, record %d: %s", "relative_path", "record_no", "reason"),
        error_key,
    )
    yield records.observe(
        observation, F.count("reason").alias("faults"), first_error.alias("first")
    ).drop("reason")
    if observation.get["faults"]:
        raise MalformedCsvError(
            "{first} ({faults} malformed in all)".format_map(observation.get)
        )
