"""CSV file sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quartermill.sinks.datasets import overwrite_dataset
from quartermill.sources.delimited import CSV_OPTIONS

# Preserve microseconds; Spark's default format truncates to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, folder: str, name: str, order: Sequence[str] = ()) -> str:
    """Write ``df`` as the CSV dataset ``name``, replacing any existing one, and return its path.

    Each file is UTF-8 with a header, and nulls are written as empty fields. If ``order`` is given,
    rows are globally sorted by those columns when the part files are read in filename order.
    """
    output_df = df.orderBy(*order) if order else df
    writer = output_df.write.options(**CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT)
    return overwrite_dataset(df.sparkSession, folder, name, writer.csv)
