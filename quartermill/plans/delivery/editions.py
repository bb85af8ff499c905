"""Jobs that write successive versions of a report to history datasets, backups and tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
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
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import (
    COMPANY_REPORT,
    PROJECT_REPORT,
    UNIT_INDICATORS,
)
from quartermill.session import run_concurrently
from quartermill.sinks.datasets import publish_period, read_history, replace_dataset
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.tables import CatalogTables
from quartermill.sources.tables import read_inputs
from quartermill.storage import output_folder, scratch_folder, stage

DRAFT_DAY = date(2024, 10, 5)
RECENT_RUNS = ((PREVIOUS_PERIOD, PREVIOUS_RUN_TIME), (CURRENT_PERIOD, CURRENT_RUN_TIME))


def period_publish(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    previous_period: Period = PREVIOUS_PERIOD,
    period: Period = CURRENT_PERIOD,
    draft_day: date = DRAFT_DAY,
) -> DataFrame:
    """Publish the previous period's indicators, then this period's draft and final versions, and return the history.

    The draft includes only projects entered before ``draft_day``. The final version fully overwrites it.
    """
    inputs = read_inputs(spark, data_dir)
    bases = [
        ReportBasis(inputs, previous_period),
        ReportBasis(
            inputs.entered_before(draft_day, "portfolio"),
            replace(period, generated_on=draft_day),
        ),
        ReportBasis(inputs, period),
    ]
    indicator_dfs = run_concurrently(
        spark, *[partial(_staged_indicators, basis) for basis in bases]
    )
    history_path = f"{output_folder(spark, destination)}/{UNIT_INDICATORS.name}"
    for basis, indicator_df in zip(bases, indicator_dfs):
        publish_period(indicator_df, history_path, basis.period.label)
    return read_history(spark, history_path, indicator_dfs[0].schema)


def _staged_indicators(basis: ReportBasis) -> DataFrame:
    return stage(UNIT_INDICATORS.build(basis), "edition")


def snapshot_backup(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    runs: Sequence[tuple[Period, datetime]] = RECENT_RUNS,
) -> DataFrame:
    """Overwrite and snapshot the project report for each run, then return per-unit totals of each restored snapshot."""
    inputs = read_inputs(spark, data_dir)
    folder = output_folder(spark, destination)
    name = PROJECT_REPORT.name
    snapshots = Snapshots(spark, f"{folder}/snapshots")
    labels = [run_label(run_time) for _, run_time in runs]
    for (period, _), label in zip(runs, labels):
        report_df = replace_dataset(
            PROJECT_REPORT.build(ReportBasis(inputs, period)), f"{folder}/latest", name
        )
        snapshots.take(label, {name: report_df})
    return (
        union_all(
            [
                snapshots.restore(label, name).withColumn("snapshot_id", F.lit(label))
                for label in labels
            ]
        )
        .groupBy("snapshot_id", F.col("proj_02_nome_ict").alias("unidade"), "dt_ref")
        .agg(
            F.count("*").alias("row_count"),
            total(PROJECT_REPORT.value).alias("total_value"),
            F.sum("proj_17_pedidos_pi").alias("filing_count"),
        )
    )


def report_table_refresh(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Append to, overwrite and truncate a scratch company report table, and return its totals after each load."""
    report_df = stage(
        COMPANY_REPORT.build(ReportBasis(read_inputs(spark, data_dir), period)),
        "company-report",
    )
    in_quarter = period.contains("emp_15_dt_contrato")
    historical_df = report_df.filter(~in_quarter)
    quarter_df = report_df.filter(in_quarter)
    tables = CatalogTables(spark, scratch_folder(spark, "tables"))
    name = COMPANY_REPORT.name
    loads = [
        partial(tables.append, name, historical_df),
        partial(tables.append, name, quarter_df),
        partial(tables.append, name, quarter_df),
        partial(tables.replace, name, quarter_df),
        partial(tables.empty, name),
        partial(tables.append, name, report_df),
    ]
    load_totals = []
    for load_no, load in enumerate(loads, start=1):
        load()
        table_df = tables.read(name)
        totals_df = table_df.agg(
            F.lit(load_no).alias("load_no"),
            F.count("*").alias("row_count"),
            F.lit(len(table_df.columns)).alias("column_count"),
            F.count_distinct("emp_06_cod_proj").alias("project_count"),
            total(COMPANY_REPORT.value).alias("total_value"),
        )
        load_totals.append(stage(totals_df, "load-totals"))
    return union_all(load_totals)
