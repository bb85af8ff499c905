"""Indicators based on bounded-size sketches, for when exact computation would shuffle every company or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.dates import quarter_label, quarter_number
from quartermill.functions.money import row_total
from quartermill.operators.joins import lookup
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.sinks.datasets import replace_dataset
from quartermill.sources.schemas import AMOUNT_COLUMNS
from quartermill.sources.tables import read_table, read_tables
from quartermill.storage import output_folder

# 2^15 buckets: at most 32 KB per sketch and a standard error of 0.6%.
SKETCH_BITS = 15
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def company_sketches(projects: DataFrame, projetos_empresas: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the partner companies for each technology and quarter."""
    return (
        entities.Links(projetos_empresas)
        .rows_with(projects)
        .groupBy(
            "tecnologia_habilitadora",
            quarter_label(quarter_number("data_contrato")).alias("dt_ref"),
        )
        .agg(F.hll_sketch_agg(F.xxhash64("cnpj"), SKETCH_BITS).alias("sketch"))
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly and cumulative distinct companies from sketches alone. A quarter may have several sketches."""
    cumulative_window = Window.partitionBy("tecnologia_habilitadora").orderBy("dt_ref")
    return (
        sketches.groupBy("tecnologia_habilitadora", "dt_ref")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "tecnologia_habilitadora",
            "dt_ref",
            F.hll_sketch_estimate("sketch").alias("companies_trim"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("companies_acum"),
        )
    )


def approx_company_reach(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Write company sketches per technology and quarter, and use them to estimate distinct company counts."""
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    sketches = company_sketches(entities.contracted_projects(portfolio, period), links)
    return estimate_reach_from_sketches(
        replace_dataset(sketches, output_folder(spark, destination), "company_sketches")
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Estimate quantiles of project totals per application area and year. Each estimate is an actual project total.

    The quantile sketch uses doubles, which lose cent precision on the largest amounts, so a
    second pass maps each estimate back to the corresponding exact total.
    """
    group_keys = ["area_aplicacao", "contract_year"]
    totals = (
        entities.contracted_projects(read_table(spark, data_dir, "portfolio"), period)
        .select(
            "area_aplicacao",
            F.year("data_contrato").alias("contract_year"),
            row_total(*AMOUNT_COLUMNS).alias("total"),
        )
        .filter("total IS NOT NULL")
        .withColumn("rough", F.col("total").cast("double"))
    )
    estimates = totals.groupBy(group_keys).agg(
        F.percentile_approx("rough", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        )
    )
    return (
        lookup(totals, estimates, group_keys, null_safe=True)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("project_count"),
            F.min("total").alias("min_total"),
            *[
                F.expr(f"min(if(rough = estimates[{index}], total, NULL)) AS {name}")
                for index, name in enumerate(QUANTILES)
            ],
            F.max("total").alias("max_total"),
        )
    )


def frequent_companies(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Return the companies in at least ``min_support`` of the link rows with a non-null tax ID, with their row counts.

    A frequent-items sketch finds at most ``2 / min_support`` candidates, with no false negatives. A second
    pass counts only those candidates, so neither pass shuffles a row per company.
    """
    tax_ids = read_table(spark, data_dir, "projetos_empresas").select("cnpj").dropna()
    candidates = tax_ids.stat.freqItems(["cnpj"], min_support / 2).select(
        F.explode("cnpj_freqItems").alias("candidate")
    )
    return (
        tax_ids.join(
            F.broadcast(candidates), F.col("cnpj") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("cnpj"))
        .agg(F.count("*").alias("estimated_links"))
        .agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("estimated_links").alias("total_links"),
        )
        .select(F.inline("counts"), "total_links")
        .filter(
            F.isnotnull("cnpj")
            & (F.col("estimated_links") / F.col("total_links") >= min_support)
        )
    )
