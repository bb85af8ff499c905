"""The quarterly delivery as a single release: report workbooks, typed tables loaded from them, and a backup of both.

A run first writes a complete, immutable backup that is not visible to consumers. It then commits the release with a
single record referencing that backup. The period's published workbooks and tables are copies of the backup, so a run
interrupted while copying can resume from persisted state alone. Rolling back to an earlier release works the same way.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quartermill.operators.joins import join_to_spine, lookup
from quartermill.operators.merging import union_all
from quartermill.operators.profiling import profile_columns
from quartermill.period import CURRENT_PERIOD, CURRENT_RUN_TIME, Period, run_label
from quartermill.plans.delivery.close import table_name
from quartermill.plans.landing.files import LANDING_FOLDERS
from quartermill.plans.landing.workbooks import load_inputs_from_workbooks
from quartermill.plans.reports.quarterly import REPORTS, Report, build_shared_basis
from quartermill.session import run_concurrently
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.table_sets import TableSet
from quartermill.sinks.tables import CatalogTables, Tables
from quartermill.sinks.workbooks import copy_export
from quartermill.sources.files import FileRequest, list_files, load_files
from quartermill.sources.tables import read_table
from quartermill.sources.workbooks import decode_workbooks, is_file_record
from quartermill.storage import scratch_folder

MORNING_RUN_TIME = datetime(2024, 11, 5, 9, tzinfo=timezone.utc)


class PeriodReleases:
    """Manages one period's releases under ``destination``, which may be shared with other periods.

    Writes the ``workbooks``, ``backups`` and ``releases`` subfolders, plus ``tables`` unless a table sink is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        period: Period,
        tables: Tables | None = None,
    ) -> None:
        self.spark = spark
        self.destination = destination
        self.period = period
        self.tables = tables or CatalogTables(spark, f"{destination}/tables")
        self.backups = Snapshots(spark, f"{destination}/backups")
        self._records = TableSet(spark, f"{destination}/releases/period={period.label}")
        self._description = " ".join(map(str, astuple(period)))

    def history(self) -> list[str]:
        """Return the labels of released backups in commit order. The last one is the active release."""
        return self._records.current().applied

    def is_delivered(self) -> bool:
        """Return whether the active release has been delivered to all published paths and tables."""
        return self._records.current().facts.get("delivered", False)

    def workbook_folder(self, label: str | None = None) -> str:
        """Return the period's published workbook folder, or its folder in backup ``label`` if given."""
        root = f"{self.backups.root}/{label}" if label else self.destination
        return f"{root}/workbooks/period={self.period.label}"

    def prepare(self, landing_df: DataFrame, run_time: datetime | None = None) -> str:
        """Create the run's backup unless a complete one exists, and return its label. Nothing is delivered yet."""
        label = run_label(run_time or datetime.now(timezone.utc))
        if label not in self.backups:
            self._back_up(landing_df, label)
        return label

    def release(self, landing_df: DataFrame, run_time: datetime | None = None) -> str:
        """Build the reports from a landing table, back them up and deliver them. Return the backup's label.

        ``run_time`` identifies the run and defaults to now. Passing an interrupted run's time resumes it, skipping the
        build if its backup is complete. Passing a superseded release's time raises ``FileExistsError``.
        """
        label = self.prepare(landing_df, run_time)
        if label in (history := self.history()) and label != history[-1]:
            raise FileExistsError(
                f"the release {label} was replaced by {history[-1]}; restore it, or use another time"
            )
        self.restore(label)
        return label

    def restore(self, label: str) -> None:
        """Make backup ``label`` the active release and deliver its workbooks and tables."""
        if label not in self.backups:
            raise FileNotFoundError(
                f"there is no complete backup {label} in {self.backups.root}"
            )
        if (stored_metadata := self.backups.note(label)) != self._description:
            raise FileExistsError(
                f"backup {label} belongs to the release of another period: {stored_metadata}"
            )
        if self.history()[-1:] != [label]:
            with self._records.change(label) as record:
                record.facts["delivered"] = False
        run_concurrently(
            self.spark, *[partial(self._deliver, report, label) for report in REPORTS]
        )
        with self._records.change() as record:
            record.facts["delivered"] = True

    def _back_up(self, landing_df: DataFrame, label: str) -> None:
        """Write the backup. Tables are read from the exported workbooks, so values match and rejected rows are omitted."""
        folder = f"{self.backups.root}/{label}"
        basis = build_shared_basis(
            load_inputs_from_workbooks(landing_df, folder), self.period
        )

        def export_and_read_back(report: Report) -> DataFrame:
            return report.export(basis, f"{folder}/workbooks").rows()

        table_builders = {
            table_name(self.period, report): partial(export_and_read_back, report)
            for report in REPORTS
        }
        self.backups.take(label, table_builders, self._description)

    def _deliver(self, report: Report, label: str) -> None:
        name = table_name(self.period, report)
        archive_path = f"{self.destination}/superseded/period={self.period.label}"
        copy_export(
            self.spark,
            self.workbook_folder(label),
            self.workbook_folder(),
            report.name,
            archive_path,
        )
        self.tables.replace(name, self.backups.restore(label, name))

    def workbook_rows(self, count_col: str, label: str | None = None) -> DataFrame:
        """Count data rows per ``report`` across all workbooks under :meth:`workbook_folder`, recursively."""
        folder = self.workbook_folder(label)
        files = load_files(
            list_files(self.spark, folder).filter(
                FileRequest(suffix=".xlsx").matches()
            ),
            folder,
        )
        row_counts = decode_workbooks(
            files, ["relative_path"], wanted=F.array()
        ).filter(is_file_record())
        report_col = F.substring_index("relative_path", "/", 1).alias("report")
        return row_counts.groupBy(report_col).agg(F.sum("row_count").alias(count_col))

    def column_totals(self) -> DataFrame:
        """Return the type and statistics of each column in the period's tables, with its report's ``published_rows``."""
        tables = {
            report.name: self.tables.read(table_name(self.period, report))
            for report in REPORTS
        }
        return join_to_spine(
            _column_totals(tables), [self.workbook_rows("published_rows")], ["report"]
        )


def _column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    def sum_columns(name: str, df: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                (
                    F.zeroifnull(F.sum(field.name))
                    if isinstance(field.dataType, NumericType)
                    else F.lit(None)
                )
                .cast("decimal(38,2)")
                .alias("total"),
            )
            for field in df.schema
        ]
        return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    totals_df = union_all([sum_columns(name, df) for name, df in tables.items()])
    return totals_df.join(
        profile_columns(tables), ["table_name", "column_name"]
    ).selectExpr(
        "table_name AS report",
        "column_name",
        "data_type",
        "row_count AS table_rows",
        "row_count - null_count AS filled_count",
        "distinct_count",
        "total",
    )


def exclude_corrections(landing_df: DataFrame) -> DataFrame:
    """Return the landing table without correction files that supersede a file in the source folder."""
    source_folder, corrections_folder = LANDING_FOLDERS
    originals_df = landing_df.filter(F.col("folder_path") == source_folder).withColumn(
        "folder_path", F.lit(corrections_folder)
    )
    join_keys = ["remessa_id", "folder_path", "file_name"]
    return lookup(landing_df, originals_df.select(join_keys), join_keys, how="anti")


def period_release(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    first_run_time: datetime = MORNING_RUN_TIME,
    run_time: datetime = CURRENT_RUN_TIME,
) -> DataFrame:
    """Release a period to a scratch folder before and after corrections, and profile every delivered column.

    ``first_backup_rows`` shows that the first release's workbooks are retained in its backup.
    """
    landing_df = read_table(spark, data_dir, "planilhas")
    releases = PeriodReleases(spark, scratch_folder(spark, "release"), period)
    first_label = releases.release(exclude_corrections(landing_df), first_run_time)
    releases.release(landing_df, run_time)
    return join_to_spine(
        releases.column_totals(),
        [releases.workbook_rows("first_backup_rows", first_label)],
        ["report"],
    )
