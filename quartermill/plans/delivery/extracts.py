"""Input table extracts conformed to a consumer-defined layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.layout import Layout, conform
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.tables import read_table
from quartermill.storage import output_folder

# Consumers use "linha" for the policy line, so the sheet row number is renamed to "registro".
CONTRACT_REGISTER = Layout(
    names={
        "codigo_projeto": "cod_projeto",
        "missoes": "linha",
        "linha": "registro",
        "unidade": "nome_ict",
        "data_contrato": "dt_contrato",
        "data_termino": "dt_final",
        "valor_fomento": "val_aporte",
    },
    keep=("area_aplicacao",),
    dates=("dt_contrato", "dt_final", "dt_geracao"),
    texts=("registro",),
)


def conform_report(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    layout: Layout = CONTRACT_REGISTER,
    table: str = "portfolio",
) -> DataFrame:
    """Write an extract of ``table`` with columns selected, renamed, cast and ordered according to ``layout``."""
    extract_df = conform(read_table(spark, data_dir, table), layout)
    return replace_dataset(
        extract_df, output_folder(spark, destination), f"{table}_extract"
    )
