"""Release review: diff two releases and verify the integrity of delivered workbooks and tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.comparing import diff_tables
from quartermill.operators.merging import diff_row_counts, union_all
from quartermill.period import CURRENT_PERIOD, CURRENT_RUN_TIME, Period
from quartermill.plans.delivery.close import table_name
from quartermill.plans.delivery.release import (
    MORNING_RUN_TIME,
    PeriodReleases,
    exclude_corrections,
)
from quartermill.plans.reports.quarterly import (
    COMPANY_REPORT,
    PROJECT_REPORT,
    REPORTS,
    UNIT_INDICATORS,
    Report,
)
from quartermill.session import literal_table, run_concurrently
from quartermill.sources.files import FileRequest, digest_files, list_files
from quartermill.sources.tables import read_table
from quartermill.storage import exists, scratch_folder

# Each report's published business key columns, mapped to their names in the errata.
ROW_KEYS = {
    PROJECT_REPORT.name: {"proj_01_cod_projeto": "codigo_projeto"},
    UNIT_INDICATORS.name: {"ind_01_nome_ict": "unidade"},
    COMPANY_REPORT.name: {
        "emp_06_cod_proj": "codigo_projeto",
        "emp_01_cnpj_empresa": "cnpj",
    },
}


def errata(releases: PeriodReleases, old_label: str, new_label: str) -> DataFrame:
    """Return the row and value differences between two backups per ``report``. Neither has to have been delivered."""

    def diff_report(report: Report) -> DataFrame:
        keys = ROW_KEYS[report.name]
        name = table_name(releases.period, report)
        diff_df = diff_tables(
            releases.backups.restore(old_label, name),
            releases.backups.restore(new_label, name),
            list(keys),
        )
        return diff_df.withColumnsRenamed(keys).withColumn("report", F.lit(report.name))

    return union_all(
        run_concurrently(
            releases.spark, *[partial(diff_report, report) for report in REPORTS]
        )
    ).select(
        "report",
        "codigo_projeto",
        "cnpj",
        "unidade",
        "change_kind",
        "column_name",
        "value",
        "rows_old",
        "rows_new",
    )


def _workbook_checksums(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not exists(spark, folder):
        return literal_table(spark, [], f"item string, {name} string")
    workbooks = list_files(spark, folder).filter(FileRequest(suffix=".xlsx").matches())
    return digest_files(workbooks, folder).selectExpr(
        "relative_path AS item", f"content_sha256 AS {name}"
    )


def _audit_table(releases: PeriodReleases, label: str, name: str) -> str | None:
    try:
        delivered_df = releases.tables.read(name)
    except FileNotFoundError:
        return "missing"
    backup_df = releases.backups.restore(label, name)
    return (
        None
        if delivered_df.columns == backup_df.columns
        and diff_row_counts(backup_df, delivered_df).isEmpty()
        else "altered"
    )


def audit_delivery(releases: PeriodReleases) -> DataFrame:
    """List workbooks and tables that are ``missing``, ``altered`` or ``surplus`` relative to the active release's backup.

    An intact delivery returns no rows. Restoring the release fixes everything except files whose names match no report.
    """
    if not (history := releases.history()):
        raise FileNotFoundError(
            f"{releases.period.label} was not released in {releases.destination}"
        )
    spark = releases.spark
    label = history[-1]
    table_names = [table_name(releases.period, report) for report in REPORTS]
    backup_checksums, delivered_checksums, *table_findings = run_concurrently(
        spark,
        partial(_workbook_checksums, spark, releases.workbook_folder(label), "kept"),
        partial(_workbook_checksums, spark, releases.workbook_folder(), "delivered"),
        *[partial(_audit_table, releases, label, name) for name in table_names],
    )
    finding_expr = "CASE WHEN kept IS NULL THEN 'surplus' WHEN delivered IS NULL THEN 'missing' ELSE 'altered' END"
    workbook_mismatches = backup_checksums.join(
        delivered_checksums, "item", "full"
    ).filter("kept IS DISTINCT FROM delivered")
    table_mismatches = [
        ("table", name, finding)
        for name, finding in zip(table_names, table_findings)
        if finding
    ]
    return literal_table(
        spark, table_mismatches, "kind string, item string, finding string"
    ).union(workbook_mismatches.selectExpr("'workbook'", "item", finding_expr))


def release_errata(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    first_run_time: datetime = MORNING_RUN_TIME,
    run_time: datetime = CURRENT_RUN_TIME,
) -> DataFrame:
    """Prepare a period's release with and without its corrected workbooks, and return the differences."""
    landing_df = read_table(spark, data_dir, "planilhas")
    releases = PeriodReleases(spark, scratch_folder(spark, "release"), period)
    runs = [(exclude_corrections(landing_df), first_run_time), (landing_df, run_time)]
    return errata(
        releases,
        *run_concurrently(
            spark, *[partial(releases.prepare, *run_args) for run_args in runs]
        ),
    )
