"""The reporting period that defines each report's date range."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range, with the label and generation date shown on its reports."""

    label: str
    first_day: date
    last_day: date
    generated_on: date

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.label, re.ASCII):
            raise ValueError(
                f"a period label names folders and tables, so it must be one word: {self.label!r}"
            )
        if self.last_day < self.first_day:
            raise ValueError(f"period {self.label} ends before it starts")

    @classmethod
    def quarter(cls, year: int, quarter_number: int, generated_on: date) -> Period:
        """Create the period for calendar quarter ``quarter_number`` (1 to 4), labelled by its year and last month."""
        end_month = 3 * quarter_number
        last_day = date(year, end_month, calendar.monthrange(year, end_month)[1])
        return cls(
            f"{year:04d}{end_month:02d}",
            date(year, end_month - 2, 1),
            last_day,
            generated_on,
        )

    @property
    def first_late_day(self) -> date:
        """The first date on which data counts as late-arriving for the period's reports."""
        return self.generated_on + timedelta(days=1)

    def reaches(self, date_col: str) -> Column:
        """Return a predicate matching rows whose ``date_col`` is on or before the period's last day."""
        return F.col(date_col) <= self.last_day

    def contains(self, date_col: str) -> Column:
        """Return a predicate matching rows whose ``date_col`` is within the period."""
        return F.col(date_col).between(self.first_day, self.last_day)


def quarter_of(day: date, offset: int = 0) -> str:
    """Return the label (e.g. ``202409``) of the calendar quarter containing ``day``, shifted by ``offset`` quarters."""
    year, quarter_index = divmod(4 * day.year + (day.month - 1) // 3 + offset, 4)
    return f"{year:04d}{3 * quarter_index + 3:02d}"


def run_label(run_time: datetime) -> str:
    """Name a run after its UTC time, like ``2024.11.05_13h04m05s``; a time without zone is taken as UTC."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc)
    return f"{run_time:%Y.%m.%d_%Hh%Mm%Ss}"


# The default period and run time for jobs, and those of the previous close.
CURRENT_PERIOD = Period.quarter(2024, 3, generated_on=date(2024, 11, 5))
CURRENT_RUN_TIME = datetime(2024, 11, 5, 13, 4, 5, tzinfo=timezone.utc)
PREVIOUS_PERIOD = Period.quarter(2024, 2, generated_on=date(2024, 8, 5))
PREVIOUS_RUN_TIME = datetime(2024, 8, 5, 9, 0, 0, tzinfo=timezone.utc)

# Start date for time series.
PROGRAMME_START = date(2015, 1, 1)
