"""Format the project report for display and explode its partner lists into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.aggregates import explode_lists
from quartermill.operators.layout import Layout, conform, format_for_display
from quartermill.operators.ordering import with_global_row_number
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import PROJECT_REPORT
from quartermill.sinks.delimited import write_csv
from quartermill.sources.tables import read_inputs
from quartermill.storage import output_folder

DISPLAY_LAYOUT = Layout(
    names={
        "codigo_projeto": "cod_projeto",
        "unidade": "nome_ict",
        "titulo_publico": "titulo",
        "data_contrato": "dt_contrato",
        "data_termino": "dt_final",
        "valor_total": "val_total",
        "valor_fomento": "val_aporte",
    },
    dates=("dt_contrato", "dt_final"),
    amounts=("val_total", "val_aporte"),
)

PARTNER_ITEMS_LAYOUT = Layout(
    names={
        "proj_01_cod_projeto": "cod_projeto",
        "proj_04_cod_ibge_empresa": "cod_ibge_empresa",
        "proj_06_nome_empresa": "nome_empresa",
        "proj_07_cnae_empresa": "cnae_empresa",
    }
)


def report_display(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Write the project report as CSV, numbered in project code order, with amounts and dates formatted for display."""
    projects = conform(
        ReportBasis(read_inputs(spark, data_dir), period).projects, DISPLAY_LAYOUT
    )
    numbered = with_global_row_number(projects, ["cod_projeto"], "row_no").select(
        "row_no", *projects.columns
    )
    formatted = format_for_display(numbered, DISPLAY_LAYOUT)
    write_csv(
        formatted, output_folder(spark, destination), "report_display", order=["row_no"]
    )
    return formatted


def partner_list_explode(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Explode the published partner lists as a downstream consumer would, and flag projects with misaligned lists.

    Lists become misaligned when a company name contains the delimiter.
    """
    report = PROJECT_REPORT.build(ReportBasis(read_inputs(spark, data_dir), period))
    return explode_lists(
        conform(report, PARTNER_ITEMS_LAYOUT),
        ["cod_ibge_empresa", "nome_empresa", "cnae_empresa"],
    )
