"""Project indicators: policy missions, funding sources, cooperation and IP filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import quarter_label, quarter_number
from quartermill.functions.lists import split_list
from quartermill.functions.money import ratio, row_total, total
from quartermill.operators.periods import filter_to_period_end
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.sources.schemas import AMOUNT_COLUMNS
from quartermill.sources.tables import read_table, read_tables

LARGE_SIZES = ("Grande",)
SMALL_SIZES = ("Micro", "Pequena")


def mission_indicators(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Aggregate projects, units and funding by mission and year. A project counts in full for each of its missions."""
    missions = F.transform(
        split_list(F.coalesce("missoes", F.lit(""))), lambda mission: F.trim(mission)
    )
    return (
        entities.contracted_projects(read_table(spark, data_dir, "portfolio"), period)
        .withColumn("missions", F.array_except(missions, F.array(F.lit(""))))
        .select(
            "*",
            (F.size("missions") <= 1).alias("sole"),
            F.explode_outer("missions").alias("mission"),
        )
        .groupBy("mission", F.year("data_contrato").alias("contract_year"))
        .agg(
            F.count("*").alias("project_count"),
            F.count_if("sole").alias("sole_count"),
            F.count_distinct("unidade").alias("unit_count"),
            total("valor_fomento").alias("funding"),
        )
    )


def funding_mix(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Compute the four payers' amounts and shares per unit and year, summing only projects with no null amounts."""
    is_complete = row_total(*AMOUNT_COLUMNS).isNotNull()
    payer_cols = {name.removeprefix("valor_"): name for name in AMOUNT_COLUMNS}
    count_cols = ["complete_projects", "incomplete_projects"]
    return (
        entities.contracted_projects(read_table(spark, data_dir, "portfolio"), period)
        .filter("unidade IS NOT NULL")
        .groupBy("unidade", F.year("data_contrato").alias("contract_year"))
        .agg(
            F.count_if(is_complete).alias("complete_projects"),
            F.count_if(~is_complete).alias("incomplete_projects"),
            *[
                total(amount_col, is_complete).alias(f"paid_{payer}")
                for payer, amount_col in payer_cols.items()
            ],
        )
        .withColumn("whole", row_total(*[f"paid_{payer}" for payer in payer_cols]))
        .unpivot(
            ["unidade", "contract_year", "whole", *count_cols], None, "paid", "amount"
        )
        .select(
            "unidade",
            "contract_year",
            F.substring_index("paid", "_", -1).alias("payer"),
            "amount",
            ratio("amount", "whole").alias("amount_share"),
            *count_cols,
        )
    )


def cooperation_by_quarter(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Count projects per quarter that are flagged cooperative, have multiple companies, or mix large and small ones.

    The published flag counts link rows rather than distinct companies, so a duplicate link is enough to set it.
    """
    portfolio, links, companies = read_tables(
        spark, data_dir, "portfolio", "projetos_empresas", "informacoes_empresas"
    )
    size = F.col("porte")
    cooperation_flags = (
        entities.Links(links)
        .join_companies(links, entities.companies(companies).select("cnpj", "porte"))
        .groupBy("codigo_projeto")
        .agg(
            (F.count("*") > 1).alias("flagged"),
            (F.min("cnpj") < F.max("cnpj")).alias("cooperative"),
            (
                F.bool_or(size.isin(*LARGE_SIZES)) & F.bool_or(size.isin(*SMALL_SIZES))
            ).alias("mixed_size"),
        )
    )
    return (
        entities.contracted_projects(portfolio, period)
        .join(cooperation_flags, "codigo_projeto")
        .groupBy(quarter_label(quarter_number("data_contrato")).alias("dt_ref"))
        .agg(
            F.count("*").alias("project_count"),
            *[
                F.count_if(flag).alias(f"{flag}_count")
                for flag in ("flagged", "cooperative", "mixed_size")
            ],
        )
    )


def time_to_first_filing(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Count projects with a filing and summarize days from contract to first filing, by technology and contract year.

    The median is exact. Spark keeps a count per distinct duration, so its buffer is bounded by the date range.
    """
    portfolio, filings = read_tables(spark, data_dir, "portfolio", "pedidos_pi")
    filing_dates = (
        filter_to_period_end(filings, "data_pedido", period)
        .select("codigo_projeto", "data_pedido")
        .distinct()
    )
    days_to_filing = F.datediff("data_pedido", "data_contrato")
    return (
        entities.contracted_projects(portfolio, period)
        .join(filing_dates, "codigo_projeto", "left")
        .groupBy(
            "codigo_projeto",
            "tecnologia_habilitadora",
            F.year("data_contrato").alias("contract_year"),
        )
        .agg(F.min(F.when(days_to_filing >= 0, days_to_filing)).alias("wait"))
        .groupBy("tecnologia_habilitadora", "contract_year")
        .agg(
            F.count("*").alias("project_count"),
            F.count("wait").alias("filed_count"),
            F.count_if(F.col("wait") <= 365).alias("within_year_count"),
            F.avg("wait").alias("mean_days"),
            F.median("wait").alias("median_days"),
        )
    )
