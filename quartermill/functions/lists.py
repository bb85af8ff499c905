"""Helpers for lists stored as delimited strings, the format used in published reports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName

# The delimiter and null placeholder used in published lists.
SEPARATOR = "; "
NULL_TOKEN = "nan"


def join_list(items: ColumnOrName) -> Column:
    """Join an array into a delimited string. Nulls become ``NULL_TOKEN`` so parallel lists stay aligned."""
    return F.array_join(items, SEPARATOR, NULL_TOKEN)


def split_list(text: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split a string on ``separator``, keeping empty and duplicate items. Return null for null input."""
    return F.split(text, re.escape(separator), -1)


def restore_null(text: ColumnOrName) -> Column:
    """Replace values equal to ``NULL_TOKEN`` with null."""
    return F.nullif(text, F.lit(NULL_TOKEN))
