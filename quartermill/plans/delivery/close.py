"""The quarterly close: build the three reports, back them up, load them into tables and publish them.

A run first writes all reports to a snapshot and then delivers from it, so the three destinations
always contain the same rows. Recovery depends only on persisted state: a restarted run rebuilds
the reports if there is no complete snapshot, and otherwise only repeats the deliveries. Each
delivery is idempotent and overwrites any output from an earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import total
from quartermill.operators.merging import union_all
from quartermill.period import (
    CURRENT_PERIOD,
    CURRENT_RUN_TIME,
    PREVIOUS_PERIOD,
    PREVIOUS_RUN_TIME,
    Period,
    run_label,
)
from quartermill.plans.reports.quarterly import (
    PROJECT_REPORT,
    REPORTS,
    Report,
    build_shared_basis,
)
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import publish_period
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.tables import CatalogTables, Tables
from quartermill.sources.tables import read_inputs
from quartermill.storage import scratch_folder


@dataclass(frozen=True)
class Delivery:
    """A report for one period, as stored in one destination."""

    period: Period
    report: Report
    destination: str
    stored: DataFrame


def table_name(period: Period, report: Report) -> str:
    """What a period's report is called among tables and in snapshots, like ``202409_project_report``."""
    return f"{period.label}_{report.name}"


def close_period(
    spark: SparkSession,
    data_dir: str,
    destination: str,
    period: Period,
    run_time: datetime | None = None,
    tables: Tables | None = None,
    on_delivered: Callable[[Report], None] | None = None,
) -> list[Delivery]:
    """Close ``period``, writing to the ``snapshots``, ``tables`` and ``published`` folders under ``destination``.

    ``run_time`` identifies the run and defaults to now. Pass an interrupted run's time to resume it from
    its snapshot, which requires the same period and dates, or a new time to rebuild from the current
    inputs. ``tables`` overrides the default catalog database. ``on_delivered`` is called with each report
    once it has been written to all three destinations.
    """
    label = run_label(run_time or datetime.now(timezone.utc))
    snapshots = Snapshots(spark, f"{destination}/snapshots")
    period_metadata = " ".join(map(str, astuple(period)))
    if label not in snapshots:
        basis = build_shared_basis(read_inputs(spark, data_dir), period)
        snapshots.take(
            label,
            {
                table_name(period, report): partial(report.build, basis)
                for report in REPORTS
            },
            period_metadata,
        )
    elif (stored_metadata := snapshots.note(label)) != period_metadata:
        raise FileExistsError(
            f"snapshot {label} belongs to the close of another period: {stored_metadata}"
        )

    tables = tables or CatalogTables(spark, f"{destination}/tables")
    deliveries = []
    for report in REPORTS:
        name = table_name(period, report)
        snapshot_df = snapshots.restore(label, name)
        published_df, _ = run_concurrently(
            spark,
            partial(
                publish_period,
                snapshot_df,
                f"{destination}/published/{report.name}",
                period.label,
            ),
            partial(tables.replace, name, snapshot_df),
        )
        outputs = {
            "table": tables.read(name),
            "snapshot": snapshot_df,
            "published": published_df,
        }
        deliveries += [
            Delivery(period, report, sink, df) for sink, df in outputs.items()
        ]
        if on_delivered:
            on_delivered(report)
    return deliveries


def compute_control_totals(deliveries: list[Delivery]) -> DataFrame:
    """Read back each delivery and return its row count, column count and total value."""
    return union_all(
        [
            delivery.stored.agg(
                F.lit(delivery.period.label).alias("dt_ref"),
                F.lit(delivery.report.name).alias("report"),
                F.lit(delivery.destination).alias("destination"),
                F.count("*").alias("row_count"),
                F.lit(len(delivery.stored.columns)).alias("column_count"),
                total(delivery.report.value).alias("total_value"),
            )
            for delivery in deliveries
        ]
    )


def period_close(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    run_time: datetime = CURRENT_RUN_TIME,
) -> DataFrame:
    """Run the full close in a scratch folder and return control totals per report and destination."""
    deliveries = close_period(
        spark, data_dir, scratch_folder(spark, "close"), period, run_time
    )
    return compute_control_totals(deliveries).drop("dt_ref")


class RunStopped(Exception):
    """Raised to deliberately interrupt a period close."""


def period_close_restart(
    spark: SparkSession, data_dir: str, stop_after: str = PROJECT_REPORT.name
) -> DataFrame:
    """Simulate failure recovery in a scratch folder.

    Close one period, interrupt and restart the next, and return control totals for both.
    """

    def inject_failure(report: Report) -> None:
        if report.name == stop_after:
            raise RunStopped(report.name)

    run_close = partial(close_period, spark, data_dir, scratch_folder(spark, "close"))
    previous_deliveries = run_close(PREVIOUS_PERIOD, PREVIOUS_RUN_TIME)
    with suppress(RunStopped):
        run_close(CURRENT_PERIOD, CURRENT_RUN_TIME, on_delivered=inject_failure)
    resumed_deliveries = run_close(CURRENT_PERIOD, CURRENT_RUN_TIME)
    visible_deliveries = [
        delivery
        for delivery in previous_deliveries + resumed_deliveries
        if delivery.destination != "snapshot"
    ]
    return compute_control_totals(visible_deliveries).drop("column_count")
