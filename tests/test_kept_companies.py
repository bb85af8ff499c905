"""Tests for incremental refresh of the materialized company report. All names and tax IDs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD
from quartermill.plans.reports.quarterly import ENTRIES_PER_BLOCK
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.plans.revisions.kept_companies import ENTRIES
from quartermill.plans.revisions.refresh import FIXED_TABLES, REPORT, MaterializedReport
from quartermill.session import literal_table
from quartermill.sinks.table_sets import TableSet
from quartermill.sources.tables import read_inputs, read_table
from tests.messy import messy_tables
from tests.support import assert_matches_sql, bag, records, write_inputs
from tests.test_corrections import PERIOD_ARGUMENTS


def test_report_matches_full_rebuild_after_sheet_corrections(
    spark, messy_dir, tmp_path, as_if_large
):
    original_tables = messy_tables(seed=1)
    replacement_tables = messy_tables(seed=2)
    corrections = {
        name: original_tables[name][2:] + replacement_tables[name][:2]
        for name in FIXED_TABLES
    }
    corrected_dir = write_inputs(
        tmp_path / "corrected", **original_tables | corrections
    )
    cutoff = date(2024, 10, 2)
    arrivals = filter_by_arrival_date(read_arrivals(spark, messy_dir), before=cutoff)
    materialized = MaterializedReport(spark, f"{tmp_path}/out")
    materialized.start(
        read_inputs(spark, messy_dir), arrivals, CURRENT_PERIOD, companies=True
    )
    materialized.correct(
        1, {name: read_table(spark, corrected_dir, name) for name in FIXED_TABLES}
    )
    rebuild_sql = build_job_sql(f"company_report_on_arrivals_{cutoff:%Y%m%d}")
    assert_matches_sql(materialized.company_report(), corrected_dir, rebuild_sql)
    assert not materialized.partner_changes().isEmpty()


def test_late_link_for_large_company_updates_all_its_rows_but_rewrites_one_bucket(
    spark, tmp_path
):
    def get_table_files(table_name):
        return set(TableSet(spark, output_dir).current().read(table_name).inputFiles())

    codes = [f"p{n}" for n in range(60)]
    output_dir = f"{tmp_path}/out"
    repeats = 2 * ENTRIES_PER_BLOCK + 5
    data_dir = write_inputs(
        tmp_path / "data",
        portfolio=records(
            "codigo_projeto data_contrato", *((code, "1/7/2024") for code in codes)
        ),
        projetos_empresas=records(
            "codigo_projeto cnpj",
            *((code, "01") for code in codes),
            *[("p9", None)] * repeats,
        ),
        informacoes_empresas=records("cnpj", ("01",)),
    )
    late_dir = write_inputs(
        tmp_path / "late",
        projetos_empresas=records(
            "linha codigo_projeto cnpj",
            (999, "p7", "01"),
            (999, "p7", "01"),
            (1, "p0", "01"),
        ),
        portfolio_revisoes=records(
            "revisao_id codigo_projeto data_contrato valor_fomento",
            (1, "p8", "1/7/2024", 5),
        ),
    )
    main(
        [
            "start-report",
            data_dir,
            output_dir,
            *PERIOD_ARGUMENTS,
            "--buckets",
            "8",
            "--companies",
        ]
    )
    initial_files = get_table_files(ENTRIES)
    materialized = MaterializedReport(spark, output_dir)
    materialized.refresh(1, read_arrivals(spark, late_dir))
    assert (
        len(initial_files) == 8 and len(initial_files & get_table_files(ENTRIES)) == 7
    )
    assert bag(
        materialized.partner_changes(), "refresh_no", "codigo_projeto", "rows_gained"
    ) == {(1, "p7", 1): 1}

    report_df = materialized.company_report()
    expected = Counter(
        (code, 61, 1, "Não", 5 if code == "p8" else None)
        for code in codes
        if code not in ("p7", "p9")
    )
    expected.update({("p7", 61, 2, "Sim", None): 2})
    expected.update(
        {
            ("p9", 61, repeats + 1, "Sim", None): 1,
            ("p9", None, repeats + 1, "Sim", None): repeats,
        }
    )
    count_columns = "emp_05_num_proj_empresa", "emp_13_num_empresas_projeto"
    assert (
        bag(
            report_df,
            "emp_06_cod_proj",
            *count_columns,
            "emp_12_cooperativo",
            "emp_21_val_aporte",
        )
        == expected
    )
    scanned_tables = {
        Path(file).parents[1].name.partition("-")[0]
        for file in report_df.inputFiles()
        if output_dir in file
    }
    assert scanned_tables == {ENTRIES, REPORT, "company_rows", "project_rows"}


def test_cli_raises_when_report_was_initialized_without_companies(spark, tmp_path):
    with TableSet(spark, str(tmp_path)).change() as draft:
        draft.replace(REPORT, literal_table(spark, [], "proj_01_cod_projeto string"))
    with pytest.raises(FileNotFoundError, match="without companies"):
        main(["kept-companies", str(tmp_path)])
