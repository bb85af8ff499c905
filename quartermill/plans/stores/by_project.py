"""Store projects, links and filings bucketed by project code, so they are shuffled only once, at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.layout import parse_dates
from quartermill.operators.merging import union_all
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.revisions.arrivals import filter_by_arrival_date, read_arrivals
from quartermill.sinks.bucketed import BucketedTables
from quartermill.storage import output_folder

PROJECT_TABLES = ("portfolio", "projetos_empresas", "pedidos_pi")

_PROJECT_KEY = "codigo_projeto"
_FIRST_ROW_COLUMNS = ("unidade", "data_contrato", "valor_fomento")
_COUNT_COLUMNS = ("portfolio_rows", "link_rows", "company_count", "filing_rows")


def open_project_store(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> BucketedTables:
    """Open the tables under ``folder`` that are bucketed by project code."""
    return BucketedTables(spark, folder, _PROJECT_KEY, buckets)


def summarize_projects(store: BucketedTables) -> DataFrame:
    """Return the first portfolio row's values, the counts and the latest filing date for each project in any table.

    Each task reads the same bucket of all three tables and aggregates each to one row per project before combining them.
    This avoids shuffles, broadcasts, join fan-out and buffering all of a project's rows in memory.
    """
    portfolio, links, filings = (
        group_by_non_null_key(df, _PROJECT_KEY) for df in store.read(*PROJECT_TABLES)
    )
    aggregates = [
        portfolio.agg(
            *[F.min_by(name, "linha").alias(name) for name in _FIRST_ROW_COLUMNS],
            F.count("*").alias("portfolio_rows"),
        ),
        links.agg(
            F.count("*").alias("link_rows"),
            F.count_distinct("cnpj").alias("company_count"),
        ),
        filings.agg(
            F.count("*").alias("filing_rows"), F.max("data_pedido").alias("last_filing")
        ),
    ]
    # A full outer join would lose the partitioning. A union preserves it once the rename strips the key's table qualifier.
    combined = (
        union_all([df.withColumnRenamed(_PROJECT_KEY, "code") for df in aggregates])
        .groupBy(F.col("code").alias(_PROJECT_KEY))
        .agg(
            *[F.max(name).alias(name) for name in _FIRST_ROW_COLUMNS],
            *[F.zeroifnull(F.max(name)).alias(name) for name in _COUNT_COLUMNS],
            F.max("last_filing").alias("last_filing"),
        )
    )
    return parse_dates(combined, "data_contrato")


def colocated_project_store(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Bucket projects, links and filings by project code, append late-arriving rows, and summarize each project."""
    tables = read_arrivals(spark, data_dir, *PROJECT_TABLES)
    store = open_project_store(spark, f"{output_folder(spark, destination)}/by_project")
    store.append(
        f"known at {period.label}",
        filter_by_arrival_date(tables, before=period.first_late_day),
    )
    store.append(
        f"late for {period.label}",
        filter_by_arrival_date(tables, since=period.first_late_day),
    )
    return summarize_projects(store)
