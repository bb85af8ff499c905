"""Select, rename, cast and reorder columns. Requesting a missing column always raises an error."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.functions.dates import as_date, format_date
from quartermill.functions.money import TOTAL_TYPE, format_money
from quartermill.functions.text import as_text


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Layout:
    """Schema specification for an output table.

    ``names`` maps source columns to output columns, in output order. ``keep`` lists additional required
    source columns. ``dates``, ``amounts`` and ``texts`` assign types by output column name; names
    that are not in the output are ignored.
    """

    names: Mapping[str, str]
    keep: Sequence[str] = ()
    dates: Sequence[str] = ()
    amounts: Sequence[str] = ()
    texts: Sequence[str] = ()


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all of ``columns``. Matching is case-sensitive."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{table_name} lacks the columns {missing}")


def _validate_column_names(names: Sequence[str]) -> Sequence[str]:
    invalid_names = [
        name for name, count in Counter(names).items() if count > 1 or not name
    ]
    if invalid_names:
        raise ValueError(f"empty or repeated column names: {invalid_names}")
    return names


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on unknown names so a typo cannot silently retain a column."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that names can be swapped or reused."""
    require_columns(df, mapping)
    return df.toDF(
        *_validate_column_names([mapping.get(name, name) for name in df.columns])
    )


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Strip non-ASCII characters from column names, for databases that only accept ASCII identifiers."""
    return df.toDF(
        *_validate_column_names(
            ["".join(filter(str.isascii, name)) for name in df.columns]
        )
    )


def parse_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Convert ``columns`` to dates, accepting day/month/year strings or already typed values."""
    require_columns(df, columns)
    return df.withColumns(
        {name: as_date(quoted(name), df.schema[name].dataType) for name in columns}
    )


def conform(df: DataFrame, layout: Layout) -> DataFrame:
    """Select, rename and cast columns to match ``layout``. The optimizer collapses this into a single projection."""
    require_columns(df, [*layout.keep, *layout.names])
    _validate_column_names(list(layout.names.values()))
    projected = df.selectExpr(
        *[
            f"{quoted(source)} AS {quoted(name)}"
            for source, name in layout.names.items()
        ]
    )
    casts: dict[str, Column] = {}
    for source, name in layout.names.items():
        if name in layout.dates:
            casts[name] = as_date(quoted(name), df.schema[source].dataType)
        elif name in layout.amounts:
            casts[name] = F.expr(f"CAST({quoted(name)} AS {TOTAL_TYPE})")
        if name in layout.texts:
            casts[name] = as_text(casts.get(name, quoted(name)))
    return projected.withColumns(casts)


def format_for_display(df: DataFrame, layout: Layout) -> DataFrame:
    """Format the date and amount columns of a conformed table as human-readable strings."""
    formatters = {
        **dict.fromkeys(layout.dates, format_date),
        **dict.fromkeys(layout.amounts, format_money),
    }
    return df.withColumns(
        {
            name: formatter(quoted(name))
            for name, formatter in formatters.items()
            if name in df.columns
        }
    )
