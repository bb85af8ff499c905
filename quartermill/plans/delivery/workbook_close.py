"""Workbook jobs: the project report export and an end-to-end period close that reads and writes workbooks."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import total
from quartermill.period import CURRENT_PERIOD, CURRENT_RUN_TIME, Period, run_label
from quartermill.plans.delivery.close import table_name
from quartermill.plans.landing.workbooks import load_inputs_from_workbooks
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import PROJECT_REPORT, REPORTS, UNIT_INDICATORS
from quartermill.session import run_concurrently
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.tables import Tables
from quartermill.sinks.workbooks import ROWS_PER_WORKBOOK, WorkbookExport
from quartermill.sources.tables import read_inputs, read_table
from quartermill.storage import output_folder, scratch_folder


def workbook_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the project report as workbooks partitioned by state, then read back and summarize each workbook."""
    code_col = "proj_01_cod_projeto"
    value_col = PROJECT_REPORT.value
    basis = ReportBasis(read_inputs(spark, data_dir), period)
    export = PROJECT_REPORT.export(
        basis, output_folder(spark, destination), "uf", rows_per_file
    )
    # Reported project codes are never null, so an empty cell represents an empty string.
    return (
        export.located_rows([code_col, value_col])
        .fillna({code_col: ""})
        .groupBy(F.col("file_series").alias("uf"), "file_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min_by(code_col, "sheet_row").alias("first_code"),
            F.max_by(code_col, "sheet_row").alias("last_code"),
            total(value_col).alias("total_value"),
        )
    )


def close_from_workbooks(
    landing_df: DataFrame,
    destination: str,
    period: Period,
    run_time: datetime | None = None,
    tables: Tables | None = None,
) -> dict[str, WorkbookExport]:
    """Close ``period`` using only a landing table, publish the three reports as workbooks, and back them up.

    Writes the ``workbooks``, ``workbook_backups`` and ``quarantined_files`` folders under ``destination``. The
    backup is labelled with ``run_time``, which defaults to now and must not match a completed run.
    If ``tables`` is given, the workbook rows are also loaded into it, overwriting the period's existing rows.
    """
    spark = landing_df.sparkSession
    label = run_label(run_time or datetime.now(timezone.utc))
    backups = Snapshots(spark, f"{destination}/workbook_backups")
    if label in backups:
        raise FileExistsError(
            f"the run {label} has finished before; give this one another run time"
        )
    basis = ReportBasis(
        load_inputs_from_workbooks(landing_df, destination), period
    ).staged()
    export_results = run_concurrently(
        spark,
        *[
            partial(report.export, basis, f"{destination}/workbooks")
            for report in REPORTS
        ],
    )
    exports = {report.name: export for report, export in zip(REPORTS, export_results)}
    if tables:
        loads = [
            partial(
                tables.replace, table_name(period, report), exports[report.name].rows()
            )
            for report in REPORTS
        ]
        run_concurrently(spark, *loads)
    backups.take(label, {name: export.files() for name, export in exports.items()})
    return exports


def period_close_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    run_time: datetime = CURRENT_RUN_TIME,
) -> DataFrame:
    """Run the close from workbooks in a scratch folder, and return the unit indicators read back from its output."""
    landing_df = read_table(spark, data_dir, "planilhas")
    exports = close_from_workbooks(
        landing_df, scratch_folder(spark, "close"), period, run_time
    )
    return exports[UNIT_INDICATORS.name].rows()
