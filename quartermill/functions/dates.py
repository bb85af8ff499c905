"""Strict date and timestamp parsing, and calendar arithmetic in UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from quartermill.functions import ColumnOrName, as_column

_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year string such as ``5/1/2024``. Return null for other formats and invalid dates."""
    text = as_column(text)
    day, day_and_month, year = (
        F.substring_index(text, "/", count) for count in (1, 2, -1)
    )
    reordered = F.concat_ws("-", year, F.substring_index(day_and_month, "/", -1), day)
    return F.when(text.rlike(_DAY_MONTH_YEAR_PATTERN), reordered.try_cast("date"))


def as_date(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column to a date. Dates and timestamps convert directly; other types are parsed as strings."""
    if isinstance(data_type, TimestampType):
        return utc_date(value)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return as_column(value).cast("date")
    return parse_date(as_column(value).cast("string"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Read exactly the form ``2024-11-05T13:04:05Z``. Fractions, offsets and bare dates are null."""
    text = as_column(text)
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` value to a timestamp, interpreting it as UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    elapsed = as_column(timestamp_ntz).cast("timestamp_ntz") - epoch
    return F.timestamp_seconds(elapsed.cast("interval second").cast("decimal(24,6)"))


def start_of_day(day: date) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * _MICROS_PER_DAY))


def format_date(day: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``, e.g. ``05/01/2024``."""
    return F.date_format(day, "dd/MM/yyyy")


def format_run_time(instant: ColumnOrName) -> Column:
    """Write an instant as a label fit for folder names, like ``2024.11.05_13h04m05s``, in UTC."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.regexp_replace(
        utc_ntz.cast("string"),
        r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+).*",
        "$1.$2.$3_$4h$5m$6s",
    )


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(month_index: ColumnOrName) -> Column:
    """Return the last day of the month for a :func:`month_number` value."""
    month_index = as_column(month_index)
    return F.last_day(
        F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
    )


def quarter_number(day: ColumnOrName) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by 1."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_label(quarter_index: ColumnOrName) -> Column:
    """Format a :func:`quarter_number` value as the quarter's year and last month, e.g. ``202409``."""
    quarter_index = as_column(quarter_index)
    return F.lpad(
        (F.floor(quarter_index / 4) * 100 + quarter_index % 4 * 3 + 3).cast("string"),
        6,
        "0",
    )
