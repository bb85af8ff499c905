"""Test the three quarterly reports against hand-calculated results. All names are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from quartermill import storage
from quartermill.operators.layout import MissingColumnsError
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import (
    COMPANY_REPORT,
    REPORTS,
    company_report,
    project_report,
    unit_indicators,
)
from quartermill.sources.tables import read_inputs
from tests.support import bag, drop_stored_column, records, write_inputs
from tests.workbook_files import read_workbook

EXAMPLE = {
    "portfolio": records(
        "codigo_projeto unidade data_contrato valor_fomento valor_empresa valor_unidade valor_parceiro",
        ("proj1", "unit1", "30/06/2024", 100, 50, 25, 0),
        ("proj2", "unit1", "1/7/2024", 200, 100, 50, 10),
        ("proj3", "unit2", "30/09/2024", 300, 100, 100, None),
        ("proj4", "unit2", "01/10/2024", 10, 10, 10, 10),
        ("proj5", "unit3", "15/01/2023", 40, 30, 20, 10),
        ("proj6", "unit1", "01/08/2024", 10, 10, 10, 10),
        ("proj7", "unit1", "31/02/2024", 10, 10, 10, 10),
    ),
    "projetos_empresas": [
        {"codigo_projeto": f"proj{project}", "cnpj": f"co{company}"}
        for project, company in [
            (1, 2),
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 9),
            (4, 1),
            (5, 3),
            (5, 3),
            (7, 1),
            (9, 1),
        ]
    ],
    "informacoes_empresas": records(
        "cnpj empresa municipio uf cnae_subclasse",
        ("co1", "Alfa", "Mogi-Guaçu", "SP", "N1"),
        ("co2", "Beta", "Fortaleza do Tabocão", "TO", "N2"),
        ("co3", "Gama", "bom jesus", "RS", "N9"),
    ),
    "info_unidades": records(
        "unidade municipio uf tipo_instituicao",
        ("unit1", "Praia de Botafogo", "RJ", "Instituição Privada"),
        ("unit2", "São Paulo", "SP", "Universidade Federal"),
        ("unit3", "Atlântida", "SP", None),
        ("unit4", "São Paulo", "SP", "Instituto Privado"),
    ),
    "municipios": records(
        "no_municipio sg_uf cod_municipio cod_uf",
        ("São Paulo", "SP", "3501", "35"),
        ("Mogi Guaçu", "SP", "3502", "35"),
        ("Rio de Janeiro", "RJ", "3301", "33"),
        ("Tabocão", "TO", "1701", "17"),
        ("Bom Jesus", "PI", "2201", "22"),
        ("Bom Jesus", "RS", "4301", "43"),
    ),
    "cnae": records("subclasse2 nome_subclasse", ("N1", "Software"), ("N2", "Motores")),
    "pedidos_pi": records(
        "codigo_projeto unidade data_pedido",
        ("proj1", "unit1", date(2024, 6, 30)),
        ("proj1", "unit1", date(2024, 7, 1)),
        ("proj1", "unit1", date(2024, 10, 1)),
        ("proj6", "unit1", date(2024, 9, 30)),
        ("proj8", "unit4", date(2024, 8, 1)),
    ),
}


@pytest.fixture
def example_dir(tmp_path):
    return write_inputs(tmp_path / "data", **EXAMPLE)


def lines(report_df, column_numbers):
    """Return the location columns and selected numbered columns as sorted, comma-separated lines."""
    columns = [
        name
        for number in column_numbers
        for name in report_df.columns
        if f"_{number:02d}_" in name
    ]
    rows = report_df.select("cod_ibge", "nome", "uf", *columns).collect()
    return sorted(
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )


def test_project_report(spark, example_dir):
    report_df = project_report(spark, example_dir)
    assert lines(report_df, [1, 2, 3, 15, 16, 17]) == [
        ",,,proj5,unit3,Privada,100.00,40.00,0",
        "3301,RIO DE JANEIRO,33,proj1,unit1,Privada,175.00,100.00,2",
        "3301,RIO DE JANEIRO,33,proj2,unit1,Privada,360.00,200.00,0",
        "3501,SAO PAULO,35,proj3,unit2,Pública,,300.00,0",
    ]
    assert lines(report_df, [4, 5, 6, 7, 8]) == [
        ",,,4301; 4301,BOM JESUS; BOM JESUS,Gama; Gama,N9; N9,nan; nan",
        "3301,RIO DE JANEIRO,33,1701; 3502,TABOCAO; MOGI GUACU,Beta; Alfa,N2; N1,Motores; Software",
        "3301,RIO DE JANEIRO,33,3502,MOGI GUACU,Alfa,N1,Software",
        "3501,SAO PAULO,35,4301; nan,BOM JESUS; nan,Gama; nan,N9; nan,nan; nan",
    ]
    assert len(report_df.columns) == 22 and not any(
        "cnpj" in name for name in report_df.columns
    )


def test_unit_indicators(spark, example_dir):
    assert lines(unit_indicators(spark, example_dir), range(1, 13)) == [
        ",,,unit3,Privada,1,0,100.00,0.00,40.00,0.00,1,0,0,0",
        "3301,RIO DE JANEIRO,33,unit1,Privada,2,1,535.00,360.00,300.00,200.00,2,1,3,2",
        "3501,SAO PAULO,35,unit2,Pública,1,1,0.00,0.00,300.00,300.00,2,2,0,0",
    ]


def test_company_report(spark, example_dir):
    assert lines(company_report(spark, example_dir), [6, 1, 2, 5, 7, 12, 13, 20]) == [
        ",,,proj3,,,1,35,Sim,2,",
        "1701,TABOCAO,17,proj1,co2,Beta,1,33,Sim,2,175.00",
        "3502,MOGI GUACU,35,proj1,co1,Alfa,2,33,Sim,2,175.00",
        "3502,MOGI GUACU,35,proj2,co1,Alfa,2,33,Não,1,360.00",
        "4301,BOM JESUS,43,proj3,co3,Gama,3,35,Sim,2,",
        "4301,BOM JESUS,43,proj5,co3,Gama,3,,Sim,2,100.00",
        "4301,BOM JESUS,43,proj5,co3,Gama,3,,Sim,2,100.00",
    ]


def test_company_workbook_lists_partners_in_link_order(spark, example_dir, tmp_path):
    export = COMPANY_REPORT.export(
        ReportBasis(read_inputs(spark, example_dir), CURRENT_PERIOD), str(tmp_path)
    )
    sheet = read_workbook(Path(export.folder, "company_report_00001.xlsx").read_bytes())
    assert len(sheet.pop(1)) == 27
    assert [row.get("F") for row in sheet.values()] == [
        "co2",
        "co1",
        "co1",
        "co3",
        None,
        "co3",
        "co3",
    ]


def test_quarter_without_contracts_keeps_cumulative_totals(spark, example_dir):
    empty_quarter = Period.quarter(2023, 4, generated_on=date(2024, 2, 5))
    report_df = unit_indicators(spark, example_dir, period=empty_quarter)
    assert lines(report_df, range(1, 13)) == [
        ",,,unit3,Privada,1,0,100.00,0.00,40.00,0.00,1,0,0,0"
    ]
    assert bag(report_df, "dt_ref", "dt_geracao") == Counter(
        [("202312", date(2024, 2, 5))]
    )


@pytest.mark.parametrize("job", [project_report, unit_indicators, company_report])
def test_missing_input_column_raises_before_writing_output(
    spark, example_dir, tmp_path, job
):
    drop_stored_column(example_dir, "informacoes_empresas", "porte")
    with pytest.raises(MissingColumnsError, match="informacoes_empresas.*porte"):
        job(spark, example_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_plans_avoid_expensive_operators_and_use_pushdown(
    spark, example_dir, capsys, monkeypatch, report
):
    original_stored = storage._stored
    monkeypatch.setattr(
        storage,
        "_stored",
        lambda df, folder: df.explain("formatted") or original_stored(df, folder),
    )
    report.build(ReportBasis(read_inputs(spark, example_dir), CURRENT_PERIOD)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    for forbidden_term in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "Window",
        "SinglePartition",
        "registrado_em",
    ):
        assert forbidden_term not in plan
    assert "LessThanOrEqual(data_pedido,2024-09-30)" in plan
