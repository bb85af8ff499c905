"""Tests for the quarterly close: reruns, restarts and the CLI."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.operators.layout import MissingColumnsError
from quartermill.period import (
    CURRENT_PERIOD,
    CURRENT_RUN_TIME,
    PREVIOUS_PERIOD,
    PREVIOUS_RUN_TIME,
)
from quartermill.plans.delivery.close import RunStopped, close_period
from quartermill.sinks.tables import CatalogTables
from tests.support import (
    assert_matches_sql,
    drop_stored_column,
    get_file_mtimes,
    write_inputs,
)

PREVIOUS_PERIOD_ARGUMENTS = [
    "--period",
    "202406",
    "2024-04-01",
    "2024-06-30",
    "2024-08-05",
]


class FailingTables(CatalogTables):
    """Table sink that simulates a failure partway through loading the second report."""

    def replace(self, name, df):
        if name.endswith("unit_indicators"):
            super().replace(name, df.limit(1))
            raise RunStopped(name)
        super().replace(name, df)


def test_restart_resumes_from_storage_and_preserves_previous_period(
    spark, messy_dir, tmp_path
):
    destination = str(tmp_path)
    close_period(spark, messy_dir, destination, PREVIOUS_PERIOD, PREVIOUS_RUN_TIME)
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="another period"):
        close_period(spark, messy_dir, destination, CURRENT_PERIOD, PREVIOUS_RUN_TIME)

    failing_tables = FailingTables(
        spark, f"{destination}/tables", database="stopped_session"
    )
    with pytest.raises(RunStopped):
        close_period(
            spark,
            messy_dir,
            destination,
            CURRENT_PERIOD,
            CURRENT_RUN_TIME,
            failing_tables,
        )
    assert not (tmp_path / "published" / "company_report" / "period=202409").exists()

    corrected_period = replace(CURRENT_PERIOD, last_day=date(2024, 9, 29))
    with pytest.raises(
        FileExistsError, match="another period: 202409 2024-07-01 2024-09-30"
    ):
        close_period(spark, messy_dir, destination, corrected_period, CURRENT_RUN_TIME)

    deliveries = close_period(
        spark, "no inputs are needed", destination, CURRENT_PERIOD, CURRENT_RUN_TIME
    )
    assert len(deliveries) == 9
    for delivery in deliveries:
        assert_matches_sql(
            delivery.stored, messy_dir, build_job_sql(delivery.report.name)
        )
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_rerun_overwrites_reports_and_preserves_first_snapshot(
    spark, messy_dir, empty_dir, tmp_path
):
    first_deliveries = close_period(
        spark, messy_dir, str(tmp_path), CURRENT_PERIOD, CURRENT_RUN_TIME
    )
    second_deliveries = close_period(
        spark,
        empty_dir,
        str(tmp_path),
        CURRENT_PERIOD,
        CURRENT_RUN_TIME + timedelta(hours=1),
    )
    assert all(delivery.stored.isEmpty() for delivery in second_deliveries)
    assert not any(
        delivery.stored.isEmpty()
        for delivery in first_deliveries
        if delivery.destination == "snapshot"
    )
    assert {path.name for path in tmp_path.glob("snapshots/*")} == {
        "2024.11.05_13h04m05s",
        "2024.11.05_14h04m05s",
    }


def test_missing_column_fails_close_before_any_write(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "data")
    drop_stored_column(data_dir, "pedidos_pi", "unidade")
    with pytest.raises(MissingColumnsError):
        main(["close", data_dir, str(tmp_path / "out"), *PREVIOUS_PERIOD_ARGUMENTS])
    assert not (tmp_path / "out").exists()


def test_cli_closes_specified_period(spark, messy_dir, tmp_path, capsys):
    main(
        [
            "close",
            messy_dir,
            str(tmp_path),
            *PREVIOUS_PERIOD_ARGUMENTS,
            "--database",
            "closed",
        ]
    )
    assert capsys.readouterr().out.count("202406") == 9
    assert_matches_sql(
        spark.table("closed.202406_company_report"),
        messy_dir,
        build_job_sql("company_report", PREVIOUS_PERIOD),
    )


def test_cli_runs_job_with_settings(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "top_companies_per_unit",
            messy_dir,
            "--set",
            "count=1",
            "--output",
            output_dir,
            *PREVIOUS_PERIOD_ARGUMENTS,
        ]
    )
    expected_sql = f"FROM ({build_job_sql('top_companies_per_unit', PREVIOUS_PERIOD)}) WHERE company_rank = 1"
    assert_matches_sql(spark.read.parquet(output_dir), messy_dir, expected_sql)
    with pytest.raises(SystemExit, match="no setting 'size'"):
        main(["run", "top_companies_per_unit", messy_dir, "--set", "size=1"])


def test_cli_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"period_close", "stream_unit_filings", "folder_tree"} <= descriptions.keys()
