"""Partner company indicators. Companies are identified by their raw tax ID, whether or not they are registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.money import allocate_evenly, ratio, total
from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import attach_child_count, lookup
from quartermill.operators.ordering import with_group_row_number
from quartermill.operators.periods import period_measures, filter_to_period_end
from quartermill.operators.ranking import get_top_n_rows
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans import entities
from quartermill.sources.tables import read_tables

BREAKDOWN_KEYS = ["breakdown", "divisao", "porte"]


def company_indicators(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Aggregate projects, units, funding, filings, and first and latest contract dates per partner company."""
    portfolio, link_sheet, companies, filings = read_tables(
        spark,
        data_dir,
        "portfolio",
        "projetos_empresas",
        "informacoes_empresas",
        "pedidos_pi",
    )
    links = entities.Links(link_sheet)
    projects = entities.contracted_projects(portfolio, period)
    projects = attach_child_count(projects, links.pairs, ["codigo_projeto"], "partners")
    projects = attach_child_count(
        projects,
        filter_to_period_end(filings, "data_pedido", period),
        ["codigo_projeto"],
        "filings",
    )
    indicators = (
        links.pairs_with(projects)
        .groupBy("cnpj")
        .agg(
            *period_measures("data_contrato", period, "projects"),
            F.count_if(F.col("partners") > 1).alias("shared_projects"),
            F.count_distinct("unidade").alias("unit_count"),
            F.min("data_contrato").alias("first_contract"),
            F.max("data_contrato").alias("last_contract"),
            total("valor_fomento").alias("funding"),
            F.sum("filings").alias("filing_count"),
        )
    )
    enriched = indicators.join(entities.companies(companies), "cnpj", "left")
    return enriched.select("cnpj", "empresa", *indicators.columns[1:])


def _expand_grouping_sets(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each row into four grouping sets: division and size, division only, size only, and grand total."""
    grouping_sets = "'division_size', divisao, porte, 'division', divisao, NULL, 'size', NULL, porte, 'total', NULL, NULL"
    return df.selectExpr(
        f"stack(4, {grouping_sets}) AS ({', '.join(BREAKDOWN_KEYS)})", *passthrough_cols
    )


def industry_size_indicators(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Aggregate companies, projects and funding by industry division and size, without double counting in subtotals."""
    portfolio, link_sheet, companies = read_tables(
        spark, data_dir, "portfolio", "projetos_empresas", "informacoes_empresas"
    )
    links = entities.Links(link_sheet)
    segments = entities.companies(companies).selectExpr(
        "cnpj", "left(cnae_subclasse, 2) AS divisao", "porte"
    )
    partners = links.rows_with(entities.contracted_projects(portfolio, period))
    company_counts = (
        _expand_grouping_sets(
            partners.select("cnpj").distinct().join(segments, "cnpj", "left")
        )
        .groupBy(BREAKDOWN_KEYS)
        .agg(F.count("*").alias("company_count"))
    )
    project_counts = (
        _expand_grouping_sets(
            links.join_companies(partners, segments), "codigo_projeto", "valor_fomento"
        )
        .distinct()
        .groupBy(BREAKDOWN_KEYS)
        .agg(
            F.count("*").alias("project_count"), total("valor_fomento").alias("funding")
        )
    )
    return lookup(
        company_counts, project_counts, BREAKDOWN_KEYS, how="inner", null_safe=True
    )


def partner_value_allocation(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Allocate each project's funding evenly across its companies, to the cent, so that totals reconcile."""
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    partners = group_by_non_null_key(links, "codigo_projeto", "cnpj").agg(
        F.min("linha").alias("listed_at")
    )
    projects = entities.contracted_projects(portfolio, period)
    projects_with_counts = attach_child_count(
        projects, partners, ["codigo_projeto"], "partner_count"
    )
    numbered_partners = with_group_row_number(
        partners, ["codigo_projeto"], ["listed_at"], "partner_no"
    )
    return (
        entities.Links(links)
        .join_projects(numbered_partners, projects_with_counts)
        .select(
            "codigo_projeto",
            "cnpj",
            F.col("partner_no").cast("int"),
            "partner_count",
            allocate_evenly("valor_fomento", "partner_no", "partner_count").alias(
                "allocated"
            ),
        )
    )


def top_companies_per_unit(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD, top_n: int = 5
) -> DataFrame:
    """Return each unit's ``top_n`` partner companies by project count, with their share of the unit's projects."""
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    projects = entities.contracted_projects(portfolio, period)
    unit_company_totals = group_by_non_null_key(
        entities.Links(links).pairs_with(projects), "unidade", "cnpj"
    ).agg(F.count("*").alias("project_count"), total("valor_fomento").alias("funding"))
    top_companies = get_top_n_rows(
        unit_company_totals,
        ["unidade"],
        [F.desc("project_count"), F.desc("funding"), "cnpj"],
        top_n,
        "company_rank",
    )
    return attach_child_count(
        top_companies, projects, ["unidade"], "unit_projects"
    ).select(
        "unidade",
        "company_rank",
        "cnpj",
        "project_count",
        "funding",
        ratio("project_count", "unit_projects").alias("project_share"),
    )


def company_cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = CURRENT_PERIOD
) -> DataFrame:
    """Compute yearly retention by first-contract cohort. A company is active in any year it signs a contract."""
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    return (
        entities.Links(links)
        .rows_with(entities.contracted_projects(portfolio, period))
        .select("cnpj", F.year("data_contrato").alias("year"))
        .distinct()
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("cnpj")))
        .groupBy(
            "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")
        )
        .agg(F.count("*").alias("active_companies"))
        .withColumn(
            "cohort_size",
            F.max("active_companies").over(Window.partitionBy("cohort_year")),
        )
        .withColumn("retention", ratio("active_companies", "cohort_size"))
    )


def company_engagement_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each company's overlapping or adjacent project intervals (gaps and islands) and report the gaps in days.

    Projects are pre-aggregated to one row per company and start date, so even the largest window
    partition is bounded by the number of calendar days.
    """
    portfolio, links = read_tables(spark, data_dir, "portfolio", "projetos_empresas")
    company_window = Window.partitionBy("cnpj").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("start_date", previous_max_end) - 1
    return (
        entities.Links(links)
        .pairs_with(
            entities.projects(portfolio).filter("data_contrato <= data_termino")
        )
        .groupBy("cnpj", F.col("data_contrato").alias("start_date"))
        .agg(F.max("data_termino").alias("end_date"), F.count("*").alias("started"))
        .withColumn("gap_days", F.when(gap_days > 0, gap_days))
        .withColumn(
            "spell_no", (F.count("gap_days").over(company_window) + 1).cast("int")
        )
        .groupBy("cnpj", "spell_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("started").alias("project_count"),
            F.max("gap_days").alias("gap_days"),
        )
    )
