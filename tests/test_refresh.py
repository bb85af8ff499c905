"""Test incremental refresh of the materialized project report. All names and tax IDs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD
from quartermill.plans.revisions import refresh
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.plans.revisions.bridge import funding_bridge
from quartermill.plans.revisions.refresh import MaterializedReport
from quartermill.sinks.table_sets import Draft
from quartermill.sources.tables import read_inputs
from tests.support import assert_matches_sql, bag, records, write_inputs


def test_incremental_refresh_matches_full_rebuild(
    spark, messy_dir, tmp_path, as_if_large
):
    tables = read_arrivals(spark, messy_dir)
    materialized = MaterializedReport(spark, str(tmp_path))
    materialized.start(
        read_inputs(spark, messy_dir),
        filter_by_arrival_date(tables, before=date(2024, 7, 1)),
        CURRENT_PERIOD,
    )
    # Batches are cumulative: each one replays all earlier rows.
    for batch_number, cutoff_date in enumerate([date(2024, 10, 2), date.max], start=1):
        materialized.refresh(
            batch_number, filter_by_arrival_date(tables, before=cutoff_date)
        )
        assert_matches_sql(
            materialized.report(),
            messy_dir,
            build_job_sql(f"project_report_on_arrivals_{cutoff_date:%Y%m%d}"),
        )
    change_log = bag(materialized.changes())
    files = materialized.report().inputFiles()
    assert {change_type for _, _, change_type, *_ in change_log} == {
        "added",
        "changed",
        "removed",
    }
    materialized.refresh(2, tables)
    assert (bag(materialized.changes()), materialized.report().inputFiles()) == (
        change_log,
        files,
    )


def test_refresh_is_atomic_and_rebuilds_only_affected_projects(spark, tmp_path):
    project_codes = [f"p{i}" for i in range(60)]
    report_dir = str(tmp_path / "report")
    data_dir = write_inputs(
        tmp_path / "data",
        portfolio=records(
            "codigo_projeto data_contrato",
            *((code, "1/7/2024") for code in project_codes),
        ),
        projetos_empresas=records(
            "codigo_projeto cnpj", *((code, "01") for code in project_codes)
        ),
        informacoes_empresas=records("cnpj", *((f"{i:02d}",) for i in range(60))),
    )
    filings = [
        ("p7", date(2024, 9, 30)),
        ("p8", date(2024, 10, 1)),
        (None, date(2024, 9, 30)),
    ]
    late_dir = write_inputs(
        tmp_path / "late", pedidos_pi=records("codigo_projeto data_pedido", *filings)
    )
    period_args = ["--period", "202409", "2024-07-01", "2024-09-30", "2024-11-05"]
    main(["start-report", data_dir, report_dir, *period_args, "--buckets", "8"])
    materialized = MaterializedReport(spark, report_dir)
    initial_files = set(materialized.report().inputFiles())

    with patch.object(
        Draft, "replace_parts", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        materialized.refresh(1, read_arrivals(spark, late_dir))
    assert (
        materialized.changes().isEmpty()
        and set(materialized.report().inputFiles()) == initial_files
    )

    with patch.object(
        refresh, "report_differences", wraps=refresh.report_differences
    ) as diff_spy:
        main(["refresh-report", late_dir, report_dir, "pedidos_pi", "--number", "1"])
    stored_df, rebuilt_df = diff_spy.call_args.args
    assert len(initial_files & set(stored_df.inputFiles())) <= 2
    assert sum("informacoes_empresas" in file for file in rebuilt_df.inputFiles()) == 1
    assert set(bag(rebuilt_df, "proj_01_cod_projeto")) == {("p7",), ("p8",)}
    assert (
        len(initial_files) == 8
        and len(initial_files & set(materialized.report().inputFiles())) == 7
    )
    assert bag(materialized.changes()) == {
        (1, "p7", "changed", "proj_17_pedidos_pi", None, None, 0, 1): 1
    }
    assert bag(
        materialized.report(), "proj_01_cod_projeto", "proj_17_pedidos_pi"
    ) == Counter((code, int(code == "p7")) for code in project_codes)


def test_refresh_raises_if_report_is_not_initialized(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no report was started"):
        MaterializedReport(spark, str(tmp_path)).refresh(1, {})


def test_funding_bridge_reconciles_opening_and_closing_balances(spark, medium_dir):
    units = funding_bridge(spark, medium_dir).collect()
    assert all(
        any(unit[column] for unit in units)
        for column in ("contracted", "late", "revalued", "moved_in")
    )
    for unit in units:
        additions = unit.contracted + unit.late + unit.revalued + unit.moved_in
        assert unit.closing == unit.opening + additions - unit.moved_out - unit.dropped
