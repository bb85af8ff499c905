"""Tests for input table corrections and materialized unit indicators. All names and tax IDs are synthetic."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from quartermill.cli import main
from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD
from quartermill.plans.revisions import kept_indicators, refresh
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.plans.revisions.mentions import corrected_keys
from quartermill.plans.revisions.refresh import FIXED_TABLES, MaterializedReport
from quartermill.session import literal_table
from quartermill.sinks.key_buckets import adjust_sums, key_bucket_layout
from quartermill.sinks.table_sets import TableSet
from quartermill.sources.tables import read_inputs, read_table
from tests.messy import messy_tables
from tests.support import assert_matches_sql, bag, records, write_inputs

PERIOD_ARGUMENTS = ["--period", "202409", "2024-07-01", "2024-09-30", "2024-11-05"]


def test_report_and_indicators_match_full_rebuild_after_corrections_and_arrivals(
    spark, messy_dir, tmp_path, as_if_large
):
    def assert_matches_rebuild(cutoff_date):
        for name, actual_df in [
            ("project_report", materialized.report()),
            ("unit_indicators", materialized.indicators()),
        ]:
            assert_matches_sql(
                actual_df,
                corrected_dir,
                build_job_sql(f"{name}_on_arrivals_{cutoff_date:%Y%m%d}"),
            )

    original_tables = messy_tables(seed=1)
    other_tables = messy_tables(seed=2)
    corrected_tables = {
        name: original_tables[name][2:] + other_tables[name][:2]
        for name in FIXED_TABLES
    }
    corrected_dir = write_inputs(
        tmp_path / "corrected", **original_tables | corrected_tables
    )
    cutoff_date = date(2024, 10, 2)
    arrivals = read_arrivals(spark, messy_dir)
    materialized = MaterializedReport(spark, str(tmp_path / "report"))
    materialized.start(
        read_inputs(spark, messy_dir),
        filter_by_arrival_date(arrivals, before=cutoff_date),
        CURRENT_PERIOD,
        indicators=True,
    )
    materialized.correct(
        1, {name: read_table(spark, corrected_dir, name) for name in FIXED_TABLES}
    )
    assert_matches_rebuild(cutoff_date)
    # This batch also replays all earlier rows.
    materialized.refresh(2, arrivals)
    assert_matches_rebuild(date.max)
    assert set(bag(materialized.changes(), "refresh_no")) == {(1,), (2,)}


def test_project_transfer_moves_metrics_and_correction_resolves_late_arriving_link(
    spark, tmp_path
):
    def collect_metrics():
        columns = (
            "ind_01_nome_ict",
            "ind_02_tipo_ict",
            "ind_03_proj_contrat_acum",
            "ind_09_emp_contrat_acum",
        )
        return set(
            bag(
                materialized.indicators(),
                *columns,
                "ind_10_emp_contrat_trim",
                "ind_11_prop_intelec_acum",
            )
        )

    project_columns = "codigo_projeto unidade data_contrato"
    report_dir = str(tmp_path / "report")
    contracts = [
        ("p1", "Um", "1/7/2024"),
        ("p2", "Um", "1/7/2020"),
        ("p3", "Dois", "1/7/2020"),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        portfolio=records(project_columns, *contracts),
        projetos_empresas=records(
            "codigo_projeto cnpj",
            ("p1", "01"),
            ("p1", "02"),
            ("p2", "01"),
            ("p3", "03"),
        ),
        info_unidades=records("unidade tipo_instituicao", ("Um", "Federal")),
    )
    late_dir = write_inputs(
        tmp_path / "late",
        portfolio_revisoes=records(
            f"revisao_id {project_columns}",
            (1, "p1", "Três", "1/7/2024"),
            (2, "p3", "Dois", ""),
        ),
        projetos_empresas=records("linha codigo_projeto cnpj", (9, "p1", "04")),
        pedidos_pi=records(
            "unidade data_pedido",
            ("Um", date(2024, 9, 30)),
            ("Dois", date(2024, 9, 30)),
        ),
        informacoes_empresas=records("cnpj empresa", ("04", "Delta")),
    )
    main(["start-report", data_dir, report_dir, *PERIOD_ARGUMENTS, "--indicators"])
    materialized = MaterializedReport(spark, report_dir)
    assert collect_metrics() == {
        ("Um", "Pública", 2, 2, 2, 0),
        ("Dois", "Privada", 1, 1, 0, 0),
    }
    with patch.object(
        kept_indicators,
        "projects_mentioning",
        wraps=kept_indicators.projects_mentioning,
    ) as lookup_spy:
        materialized.refresh(1, read_arrivals(spark, late_dir))
    assert set(bag(lookup_spy.call_args.args[1], "key")) == {("Um",), ("Dois",)}
    assert collect_metrics() == {
        ("Um", "Pública", 1, 1, 0, 1),
        ("Três", "Privada", 1, 3, 3, 0),
    }

    company_corrections = {
        "informacoes_empresas": read_table(spark, late_dir, "informacoes_empresas")
    }
    with patch.object(
        refresh, "corrected_keys", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        materialized.correct(2, company_corrections)
    with patch.object(
        refresh, "report_differences", wraps=refresh.report_differences
    ) as diff_spy:
        main(
            [
                "correct-report",
                late_dir,
                report_dir,
                "informacoes_empresas",
                "--number",
                "2",
            ]
        )
        materialized.correct(3, company_corrections)
    assert diff_spy.call_count == 1
    assert bag(diff_spy.call_args.args[1], "proj_06_nome_empresa") == {
        ("nan; nan; Delta",): 1
    }
    logged_changes = bag(
        materialized.changes().filter("refresh_no > 1"),
        "refresh_no",
        "codigo_projeto",
        "changed_columns",
    )
    assert logged_changes == {(2, "p1", "proj_06_nome_empresa"): 1}
    with pytest.raises(ValueError, match="cannot be corrected"):
        materialized.correct(4, read_arrivals(spark, late_dir, "portfolio"))


def test_lookup_correction_affects_previously_and_newly_matched_keys(spark, tmp_path):
    companies = [
        ("01", "itú", "1"),
        ("02", "Mogi-Guaçu", "2"),
        ("03", "Ita", None),
        (None, "Itu", "2"),
    ]
    old_dir = write_inputs(
        tmp_path / "old",
        informacoes_empresas=records("cnpj municipio cnae_subclasse", *companies),
        info_unidades=records("unidade municipio", ("Um", "ITU"), ("Dois", "Ita")),
        municipios=records("no_municipio", ("Ita",), ("Itu",)),
        cnae=records("subclasse2", ("2",), ("1",)),
    )
    new_dir = write_inputs(
        tmp_path / "new",
        municipios=records("no_municipio", ("Ita",), ("Mogi Guaçu",)),
        cnae=records("subclasse2", ("2",), (None,)),
    )
    with TableSet(spark, str(tmp_path / "state")).change() as transaction:
        for name in FIXED_TABLES:
            transaction.replace(name, read_table(spark, old_dir, name))
    for name, expected_keys in [
        ("municipios", {"01", "02", None, "Um"}),
        ("cnae", {"01", "03"}),
    ]:
        assert {
            key
            for key, _ in bag(
                corrected_keys(transaction, {name: read_table(spark, new_dir, name)})
            )
        } == expected_keys


def test_adjust_sums_rewrites_only_changed_buckets(spark, tmp_path):
    def make_sums_df(*rows):
        return literal_table(spark, rows, "name string, total bigint")

    rows = [(None, 5), *((f"k{number}", 1) for number in range(60))]
    with TableSet(spark, str(tmp_path)).change() as transaction:
        transaction.facts["buckets"] = 8
        original_files = set(
            transaction.replace(
                "sums", make_sums_df(*rows), key_bucket_layout(transaction, "name")
            ).inputFiles()
        )
        before_df, after_df = adjust_sums(
            transaction, "sums", ["name"], make_sums_df(*rows[1:]), make_sums_df(*rows)
        )
    assert bag(before_df) - bag(after_df) == {(None, 5): 1} and set(
        bag(transaction.read("sums"))
    ) == set(rows[1:])
    assert (
        len(original_files) == 8
        and len(original_files & set(transaction.read("sums").inputFiles())) == 7
    )
