"""Tests for input cleansing."""

from __future__ import annotations

from pathlib import Path

from quartermill.plans.quality.cleansing import input_cleansing
from quartermill.plans.quality.keys import NATURAL_KEYS, duplicate_key_audit
from quartermill.sources.tables import loaded_tables, read_inputs
from tests.support import assert_matches_sql, bag, get_file_mtimes


def test_cleansing_accounts_for_all_rows_and_yields_one_report_row_per_link(
    spark, messy_dir, tmp_path
):
    original_mtimes = get_file_mtimes(Path(messy_dir))
    cleansed_dir = f"{tmp_path}/mended"
    input_cleansing(spark, messy_dir, str(tmp_path))
    inputs = vars(read_inputs(spark, messy_dir))
    cleansed_tables = loaded_tables(spark, cleansed_dir).current()
    assert (
        get_file_mtimes(Path(messy_dir)) == original_mtimes
        and duplicate_key_audit(spark, cleansed_dir).isEmpty()
    )
    assert all(
        cleansed_tables.read(name).dtypes == input_df.dtypes
        for name, input_df in inputs.items()
    )
    assert bag(cleansed_tables.read("pedidos_pi")) == bag(inputs["pedidos_pi"])
    for name in NATURAL_KEYS:
        valid_rows, quarantined_rows = (
            bag(cleansed_tables.read(table), "linha")
            for table in (name, f"quarantined_{name}")
        )
        assert valid_rows + quarantined_rows == bag(inputs[name], "linha")
    expected_sql = "SELECT arg_min(COLUMNS(*), linha) FROM portfolio WHERE codigo_projeto IS NOT NULL GROUP BY codigo_projeto"
    assert_matches_sql(cleansed_tables.read("portfolio"), messy_dir, expected_sql)

    reports_dir = f"{tmp_path}/mended_reports"
    projects_df, companies_df = (
        spark.read.parquet(f"{reports_dir}/{name}")
        for name in ("project_report", "company_report")
    )
    reported_keys_df = projects_df.selectExpr("proj_01_cod_projeto AS codigo_projeto")
    links = bag(
        cleansed_tables.read("projetos_empresas").join(
            reported_keys_df, "codigo_projeto"
        ),
        "codigo_projeto",
    )
    assert links and bag(companies_df, "emp_06_cod_proj") == links
