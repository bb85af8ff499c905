"""Portfolio store with typed dates, partitioned by contract quarter and sorted by contract date.

The source sheet holds dates as strings, so every date filter must read and parse all rows. Here a date range query
prunes partitions to the matching quarters, and file statistics enable data skipping within the first and last of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import quarter_label, quarter_number
from quartermill.functions.money import total
from quartermill.operators.layout import parse_dates
from quartermill.operators.merging import union_all
from quartermill.period import CURRENT_PERIOD, Period, quarter_of
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.sinks.table_sets import PartitionLayout, TableSet
from quartermill.sources.schemas import DATE_TEXT_COLUMNS
from quartermill.storage import output_folder

UNDATED_PARTITION = "undated"

_TABLE, _DAY = "portfolio", "data_contrato"


class PortfolioByDate:
    """A portfolio store under ``folder``, partitioned by contract quarter."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableSet(spark, folder)

    def add(self, batch_id: str, portfolio: DataFrame) -> None:
        """Append portfolio rows to their quarter partitions, leaving others untouched. Replaying a ``batch_id`` is a no-op.

        Unparseable dates become null. ``invalid_end`` distinguishes an unparseable end date from a missing one.
        """
        if batch_id in self._tables.current().applied:
            return
        parsed = parse_dates(
            portfolio.withColumn("invalid_end", F.isnotnull("data_termino")),
            *DATE_TEXT_COLUMNS,
        )
        flagged = parsed.withColumn(
            "invalid_end", F.col("invalid_end") & F.isnull("data_termino")
        )
        quarter = F.coalesce(
            quarter_label(quarter_number(_DAY)), F.lit(UNDATED_PARTITION)
        )
        with self._tables.change(batch_id) as draft:
            draft.append(_TABLE, flagged, PartitionLayout(quarter, [_DAY]))

    def between(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Return the rows with a contract date between ``first_day`` and ``last_day``, inclusive."""
        state = self._tables.current()
        first_quarter = quarter_of(first_day)
        last_quarter = quarter_of(last_day)
        quarters = [
            partition
            for partition in state.parts(_TABLE)
            if partition != UNDATED_PARTITION
            and first_quarter <= partition <= last_quarter
        ]
        return state.read(_TABLE, quarters).filter(
            f"{_DAY} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
        )

    def undated(self) -> DataFrame:
        """Return the rows without a valid contract date."""
        return self._tables.current().read(_TABLE, [UNDATED_PARTITION])

    def for_reports(self, period: Period) -> DataFrame:
        """Return a portfolio that yields the same period reports as the source sheet, without reading later contracts.

        Reports use a project's first non-null end date, valid or not, so that column is converted back to a string.
        """
        end_date_str = F.when(F.col("invalid_end"), "").otherwise(
            F.date_format("data_termino", "d/M/yyyy")
        )
        return (
            self.between(last_day=period.last_day)
            .withColumn("data_termino", end_date_str)
            .drop("invalid_end")
        )


def aggregate_contracts_by_unit(requests: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate row count, project count, funding and first and last contract date per named ``request`` and unit."""
    return (
        union_all(
            [df.withColumn("request", F.lit(name)) for name, df in requests.items()]
        )
        .groupBy("request", "unidade")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("codigo_projeto").alias("project_count"),
            total("valor_fomento").alias("funding"),
            F.min(_DAY).alias("first_contract"),
            F.max(_DAY).alias("last_contract"),
        )
    )


def portfolio_date_store(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Store the portfolio by contract date, append late-arriving rows, and aggregate four date queries per unit.

    These cover the quarter, all dates up to its end, the year ending on the generation date, and the undated rows.
    """
    tables = read_arrivals(spark, data_dir, _TABLE)
    first_late_day = period.first_late_day
    store = PortfolioByDate(spark, f"{output_folder(spark, destination)}/by_date")
    store.add(
        f"known at {period.label}",
        filter_by_arrival_date(tables, before=first_late_day)[_TABLE],
    )
    store.add(
        f"late for {period.label}",
        filter_by_arrival_date(tables, since=first_late_day)[_TABLE],
    )
    trailing_year_start = date(
        first_late_day.year - 1, first_late_day.month, 1
    ) + timedelta(days=first_late_day.day - 1)
    requests = {
        "quarter": store.between(period.first_day, period.last_day),
        "to_date": store.between(last_day=period.last_day),
        "last_year": store.between(trailing_year_start, period.generated_on),
        UNDATED_PARTITION: store.undated(),
    }
    return aggregate_contracts_by_unit(requests)
