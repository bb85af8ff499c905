"""Test releasing a period as workbooks, tables and a backup. All landing files are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD, CURRENT_RUN_TIME, PREVIOUS_PERIOD
from quartermill.plans.delivery.release import PeriodReleases, period_release
from quartermill.plans.reports.quarterly import REPORTS
from quartermill.sinks.workbooks import MAX_CELL_CHARACTERS
from quartermill.sources.schemas import WORKBOOK_SCHEMAS
from quartermill.sources.tables import read_table
from tests.support import bag, get_file_mtimes, run_sql, write_inputs
from tests.test_workbooks import expected_input_rows
from tests.workbook_files import make_landing_rows, make_workbook

TYPE_NAMES = {
    "string": "string",
    "date32[day]": "date",
    "int64": "bigint",
    "decimal128(28, 2)": "decimal(28,2)",
}


def test_release_column_stats_match_reference_sql(spark, medium_dir, tmp_path):
    files = run_sql(medium_dir, "FROM planilhas").to_pylist()
    source_file_keys = {
        (file["remessa_id"], file["file_name"])
        for file in files
        if file["folder_path"] == "origem"
    }
    initial_files = [
        f
        for f in files
        if f["folder_path"] != "apoio"
        or (f["remessa_id"], f["file_name"]) not in source_file_keys
    ]
    first_dir = write_inputs(
        tmp_path / "first",
        **expected_input_rows(
            write_inputs(tmp_path / "early", planilhas=initial_files)
        ),
    )
    second_dir = write_inputs(tmp_path / "second", **expected_input_rows(medium_dir))
    expected = set()
    for report in REPORTS:
        table, first_row_count = run_sql(second_dir, build_job_sql(report.name)), len(
            run_sql(first_dir, build_job_sql(report.name))
        )
        for field in table.schema:
            values = [
                value
                for value in table[field.name].to_pylist()
                if value not in (None, "")
            ]
            type_name = TYPE_NAMES[str(field.type)]
            column_stats = (
                len(values),
                len(set(values)),
                None if type_name in ("string", "date") else sum(values),
            )
            expected.add(
                (
                    report.name,
                    field.name,
                    type_name,
                    len(table),
                    *column_stats,
                    len(table),
                    first_row_count,
                )
            )
    assert len(initial_files) < len(files) and len(expected) == 66
    assert set(bag(period_release(spark, medium_dir))) == expected


def test_release_can_be_replaced_resumed_and_restored(spark, tmp_path):
    def make_landing_df(dir_name, **titles):
        def make_workbook_file(name, rows):
            header = WORKBOOK_SCHEMAS[name].names
            return f"{name}.xlsx", make_workbook(
                [header, *([*map(row.get, header)] for row in rows)]
            )

        rows = [
            {
                "codigo_projeto": code,
                "data_contrato": "1/7/2024",
                "titulo_publico": title,
            }
            for code, title in titles.items()
        ]
        files = make_landing_rows(
            make_workbook_file("portfolio", rows),
            make_workbook_file("projetos_empresas", rows),
            ("cnae.xlsx", b"PK"),
        )
        return read_table(
            spark, write_inputs(tmp_path / dir_name, planilhas=files), "planilhas"
        )

    def read_workbooks(label=None):
        return {
            path.name: path.read_bytes()
            for path in Path(releases.workbook_folder(label)).rglob("*.xlsx")
        }

    def read_titles():
        return set(
            bag(releases.tables.read("202409_project_report"), "proj_09_titulo_projeto")
        )

    output_dir = tmp_path / "out"
    other_period_file = (
        output_dir
        / "workbooks"
        / "period=202406"
        / "project_report"
        / "project_report_00002.xlsx"
    )
    other_period_file.parent.mkdir(parents=True)
    other_period_file.write_bytes(b"published before")
    releases = PeriodReleases(spark, str(output_dir), CURRENT_PERIOD)
    first_label = releases.release(
        make_landing_df("draft", p1="Draft", p2="x" * (MAX_CELL_CHARACTERS + 1)),
        CURRENT_RUN_TIME,
    )
    backup_mtimes = get_file_mtimes(output_dir / "backups" / first_label)
    assert read_titles() == {("Draft",)} and releases.is_delivered()
    assert (
        spark.read.parquet(
            f"{releases.workbook_folder()}/project_report/rejects"
        ).count()
        == 1
    )
    assert bag(
        releases.backups.restore(first_label, "quarantined_files"), "file_name"
    ) == {("cnae.xlsx",): 1}

    second_run_time = CURRENT_RUN_TIME + timedelta(hours=1)
    with patch.object(
        releases.tables, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        releases.release(make_landing_df("final", p1="Final"), second_run_time)
    assert read_titles() == {("Draft",)} and not releases.is_delivered()
    second_label = releases.release("no files are needed", second_run_time)
    assert read_titles() == {("Final",)} and read_workbooks() == read_workbooks(
        second_label
    ) != read_workbooks(first_label)

    with pytest.raises(FileExistsError, match="was replaced"):
        releases.release("no files are needed", CURRENT_RUN_TIME)
    with pytest.raises(FileExistsError, match="another period"):
        PeriodReleases(spark, str(output_dir), PREVIOUS_PERIOD).restore(first_label)
    main(
        [
            "restore-release",
            str(output_dir),
            first_label,
            "--period",
            "202409",
            "2024-07-01",
            "2024-09-30",
            "2024-11-05",
        ]
    )
    assert (
        read_titles() == {("Draft",)}
        and read_workbooks() == read_workbooks(first_label)
        and releases.history() == [first_label, second_label, first_label]
    )
    assert (
        get_file_mtimes(output_dir / "backups" / first_label) == backup_mtimes
        and other_period_file.read_bytes() == b"published before"
    )
