"""Reader for multi-file CSV datasets. For single large files, see :mod:`quartermill.sources.csv_ranges`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.storage import absolute_uri

# RFC 4180 with a header. Spark's defaults would trim spaces and escape quotes with backslashes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
_PATH_NAME = "[^/]+"


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, glob: str = "*"
) -> DataFrame:
    """Read the CSV files directly in ``folder`` whose names match ``glob``. Empty fields are null.

    A header that differs from the schema, or a value that cannot be parsed as its type, fails the read
    instead of producing nulls. Multiline fields are supported, so each file is read by a single task.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Recursive lookup disables partition discovery, which would make Spark read a subfolder like ``ano=2023`` instead.
    df = reader.options(pathGlobFilter=glob, recursiveFileLookup=True).csv(folder)
    depth = len(re.findall(_PATH_NAME, absolute_uri(spark, folder)))
    return df.filter(
        F.regexp_count("_metadata.file_path", F.lit(_PATH_NAME)) == depth + 1
    )
