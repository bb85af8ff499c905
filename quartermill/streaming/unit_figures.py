"""Streaming aggregations that keep per-unit metrics up to date between quarterly closes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartermill.functions.dates import (
    month_end,
    quarter_label,
    quarter_number,
    utc_date,
)
from quartermill.functions.money import total
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.sources.tables import read_table
from quartermill.storage import make_folder, stage
from quartermill.streaming.feeds import (
    BYTES_PER_BATCH,
    REPLAY_BATCHES,
    start_append_stream,
    await_queries,
    read_feed,
    replay,
    start,
)
from quartermill.streaming.keyed_table import KeyedTable

# A quarter is reported this many days after it ends.
REPORTING_LAG_DAYS = 36

UNIT_FILINGS = KeyedTable("unit_filings", ["unidade", "dt_ref"])
UNIT_COMPANIES = KeyedTable("unit_companies", ["unidade"])
_FACT_SCHEMA = "unidade string, fact string, subject string, valor_fomento decimal(18,2), recent boolean"


def start_unit_filings(
    spark: SparkSession, feeds: str, folder: str
) -> list[StreamingQuery]:
    """Update filing counts per unit and quarter, even for closed quarters. Quarantine filings with no unit or date."""
    filings = read_feed(spark, feeds, "pedidos_pi")
    is_valid = F.isnotnull("unidade") & F.isnotnull("data_pedido")
    quarter = quarter_number("data_pedido")
    is_late = (
        F.datediff(utc_date("registrado_em"), month_end(quarter * 3 + 2))
        > REPORTING_LAG_DAYS
    )
    counts = (
        filings.filter(is_valid)
        .groupBy("unidade", quarter_label(quarter).alias("dt_ref"))
        .agg(
            F.count("*").alias("filing_count"),
            F.count_if(is_late).alias("late_count"),
            F.max("data_pedido").alias("last_filing"),
        )
    )
    return [
        UNIT_FILINGS.follow(counts, folder),
        start_append_stream(filings.filter(~is_valid), folder, "quarantined_filings"),
    ]


def stream_unit_filings(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the filings, and return counts per unit and quarter, including how many missed the reporting cutoff."""
    return UNIT_FILINGS.read(
        spark,
        replay(spark, data_dir, {"pedidos_pi": "linha"}, start_unit_filings, batches),
    )


def stage_eligible_projects(portfolio: DataFrame, period: Period) -> DataFrame:
    """Stage the contracted projects that have a unit, to avoid recomputing them in every micro-batch."""
    projects = entities.contracted_projects(portfolio, period).filter(
        "unidade IS NOT NULL"
    )
    is_in_period = period.contains("data_contrato").alias("recent")
    return stage(
        projects.select("codigo_projeto", "unidade", "valor_fomento", is_in_period),
        "projects",
    )


def link_facts(links: DataFrame, projects: DataFrame) -> DataFrame:
    """Join links to projects and unpivot into distinct project, company and in-period company facts per unit."""
    stack_args = "'project', codigo_projeto, 'company', cnpj, 'recent_company', if(recent, cnpj, NULL)"
    return (
        salted_join(
            links, projects, "codigo_projeto", HotKeys.of(links, "codigo_projeto")
        )
        .selectExpr(
            "unidade",
            f"stack(3, {stack_args}) AS (fact, subject)",
            "valor_fomento",
            "recent",
        )
        .filter("subject IS NOT NULL")
        .withColumns(
            {
                name: F.when(F.col("fact") == "project", F.col(name))
                for name in ("valor_fomento", "recent")
            }
        )
        .distinct()
    )


def start_unit_companies(
    spark: SparkSession, feeds: str, folder: str, projects: DataFrame
) -> list[StreamingQuery]:
    """Update per-unit project, funding and company metrics from new links to :func:`stage_eligible_projects` rows.

    The first query, which this call blocks on, reduces each batch with :func:`link_facts`, so a hot project or
    company reaches the state store as one row. The second deduplicates facts before aggregating, which also
    makes it safe to write a batch twice. Its state is one small key per fact, evenly distributed.
    """
    facts_folder = f"{folder}/link_facts"

    def append_facts(links: DataFrame, _batch_id: int) -> None:
        link_facts(links, projects).write.mode("append").parquet(facts_folder)

    links = read_feed(spark, feeds, "projetos_empresas")
    make_folder(spark, facts_folder)
    await_queries(
        [start(links.writeStream.foreachBatch(append_facts), folder, "link_facts")]
    )

    fact_type = F.col("fact")
    is_project = fact_type == "project"
    is_recent_project = (fact_type == "project") & F.col("recent")
    metrics = (
        spark.readStream.schema(_FACT_SCHEMA)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(facts_folder)
        .dropDuplicates(["unidade", "fact", "subject"])
        .groupBy("unidade")
        .agg(
            F.count_if(is_project).alias("projects_acum"),
            F.count_if(is_recent_project).alias("projects_trim"),
            total("valor_fomento", is_project).alias("funding_acum"),
            total("valor_fomento", is_recent_project).alias("funding_trim"),
            F.count_if(fact_type == "company").alias("companies_acum"),
            F.count_if(fact_type == "recent_company").alias("companies_trim"),
        )
    )
    return [UNIT_COMPANIES.follow(metrics, folder)]


def stream_unit_companies(
    spark: SparkSession,
    data_dir: str,
    period: Period = CURRENT_PERIOD,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the links against the portfolio, and return project, funding and company metrics per unit."""
    start_job = partial(
        start_unit_companies,
        projects=stage_eligible_projects(
            read_table(spark, data_dir, "portfolio"), period
        ),
    )
    return UNIT_COMPANIES.read(
        spark,
        replay(spark, data_dir, {"projetos_empresas": "linha"}, start_job, batches),
    )
