"""Filter incremental tables by arrival time and build point-in-time report inputs from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import start_of_day
from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.ranking import get_latest_rows
from quartermill.plans.revisions.current import REVISION_ORDER, STORED_COLUMNS
from quartermill.sources.schemas import PROJECT_FIELDS
from quartermill.sources.tables import Inputs, read_tables

# DataFrames for any subset of the incremental tables, keyed by table name.
Arrivals = Mapping[str, DataFrame]

# Maps each incremental table to its row ID column and arrival timestamp column.
INCREMENTAL_TABLES = {
    "portfolio": ("linha", "registrado_em"),
    "projetos_empresas": ("linha", "registrado_em"),
    "pedidos_pi": ("linha", "registrado_em"),
    "portfolio_revisoes": ("revisao_id", "recebido_em"),
}


def read_arrivals(spark: SparkSession, data_dir: str, *names: str) -> Arrivals:
    """Read the named incremental tables from ``data_dir``, or all of them if no names are given."""
    names = names or tuple(INCREMENTAL_TABLES)
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def filter_by_arrival_date(
    tables: Arrivals, since: date | None = None, before: date | None = None
) -> Arrivals:
    """Keep rows whose UTC arrival date is in ``[since, before)``. Null timestamps count as earlier than any date."""

    def filter_table(name: str) -> DataFrame:
        df = tables[name]
        arrived_at = F.col(INCREMENTAL_TABLES[name][1])
        df = df.filter(arrived_at >= start_of_day(since)) if since else df
        return (
            df.filter(arrived_at.isNull() | (arrived_at < start_of_day(before)))
            if before
            else df
        )

    return {name: filter_table(name) for name in tables}


def revised_portfolio(
    portfolio: DataFrame, revisions: DataFrame, part: Column | None = None
) -> DataFrame:
    """Replace each revised project's rows with its latest revision. Unrevised projects keep all their rows.

    If the portfolio is clustered by ``part``, the unrevised rows preserve that clustering.
    """
    latest_revisions = get_latest_rows(
        revisions.select(*STORED_COLUMNS), ["codigo_projeto"], REVISION_ORDER
    )
    revised_keys = KeyFilter(revisions.select("codigo_projeto").dropna().distinct())
    _, unrevised = revised_keys.split(
        portfolio.select("linha", *PROJECT_FIELDS), ["codigo_projeto"], part
    )
    return unrevised.unionByName(
        latest_revisions.select(F.col("revisao_id").alias("linha"), *PROJECT_FIELDS)
    )


def with_arrivals(inputs: Inputs, arrivals: Arrivals) -> Inputs:
    """Return a copy of ``inputs`` with the revised portfolio, links and filings taken from ``arrivals``."""
    portfolio = revised_portfolio(arrivals["portfolio"], arrivals["portfolio_revisoes"])
    return replace(
        inputs,
        portfolio=portfolio,
        projetos_empresas=arrivals["projetos_empresas"],
        pedidos_pi=arrivals["pedidos_pi"],
    )
