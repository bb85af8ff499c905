"""The project report, the unit indicators and the company report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import threshold_flag
from quartermill.operators.aggregates import (
    first_non_null_values,
    group_by_non_null_key,
    ordered_concat,
)
from quartermill.operators.joins import join_to_spine, lookup
from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.layout import Layout, conform
from quartermill.operators.merging import union_all
from quartermill.operators.periods import (
    count_distinct_for_period,
    period_measures,
    with_period_columns,
    filter_to_period_end,
)
from quartermill.operators.skew import is_small, get_shuffle_partitions
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.entities import Links
from quartermill.plans.reports import layouts
from quartermill.plans.reports.basis import UNIT_ATTRIBUTES, PartnerBlocks, ReportBasis
from quartermill.sinks.datasets import publish_period
from quartermill.sinks.workbooks import (
    ROWS_PER_WORKBOOK,
    WorkbookExport,
    export_workbooks,
)
from quartermill.sources.tables import Inputs, read_inputs
from quartermill.storage import output_folder, stage, stage_by_key, stage_with_count

# Tax IDs are deliberately excluded: the project report is published without them.
PARTNER_LIST_COLUMNS = (
    "cod_municipio",
    "municipio",
    "empresa",
    "cnae_subclasse",
    "nome_subclasse",
)
COMPANY_ORDER = ("empresa_linha", "municipio_linha", "cnae_linha")
LINK_ORDER = ("linha", "portfolio_linha", *COMPANY_ORDER)
ENTRIES_PER_BLOCK = 32


def cooperative(link_count_col: str) -> Column:
    """Flag a project as cooperative if it has more than one link."""
    return threshold_flag(link_count_col, 1, "Sim", otherwise="Não")


def _build_project_rows(basis: ReportBasis) -> DataFrame:
    """Return one row per project, with its partners concatenated into five aligned lists."""
    links = basis.links
    versions = basis.contracts.selectExpr(
        "codigo_projeto", "linha AS portfolio_linha", "explode(sequence(1, unit_rows))"
    )
    if basis.partner_blocks:
        enriched = basis.partner_blocks.described.filter("first_entry = 1")
    else:
        companies = basis.slim_companies
        enriched = links.join_companies(
            links.sheet, companies, null_safe=True, crowded=basis.crowded_companies
        )
    enriched = enriched.filter("codigo_projeto IS NOT NULL")
    hot_keys = links.hot_projects.without_null()
    partners = lookup(
        enriched,
        versions,
        ["codigo_projeto"],
        how="inner",
        hot=hot_keys,
        crowded=basis.crowded_projects,
    )
    partner_lists = ordered_concat(
        basis.with_company_texts(partners),
        "codigo_projeto",
        LINK_ORDER,
        PARTNER_LIST_COLUMNS,
        hot_keys,
    )
    return basis.contracted.join(partner_lists, "codigo_projeto")


def _build_unit_rows(basis: ReportBasis) -> DataFrame:
    """Return one row per unit with a reported project, with five measures, both cumulative and for the period.

    Amounts, companies and filings are each aggregated at their own grain to avoid double-counting amounts
    across partners. A filing is attributed to the unit that filed it, regardless of its project.
    """
    period = basis.period
    projects = basis.reusable_projects(*UNIT_ATTRIBUTES, "valor_total", "valor_fomento")
    contracts = group_by_non_null_key(projects, "unidade").agg(
        *first_non_null_values(UNIT_ATTRIBUTES, ["codigo_projeto"]),
        *period_measures(
            "data_contrato",
            period,
            "projects",
            {"value": "valor_total", "funding": "valor_fomento"},
        ),
    )
    if blocks := basis.partner_blocks:
        partners = blocks.links.join_projects(
            Links(blocks.described.filter("first_entry = 1")).rows, projects
        )
    else:
        partners = basis.links.rows_with(projects)
    companies = count_distinct_for_period(
        partners, ["unidade"], "cnpj", "data_contrato", period, "companies"
    )
    filings = group_by_non_null_key(
        filter_to_period_end(basis.inputs.pedidos_pi, "data_pedido", period), "unidade"
    ).agg(*period_measures("data_pedido", period, "filings"))
    return join_to_spine(contracts, [companies, filings], ["unidade"])


def weighted_links(basis: ReportBasis, projects: DataFrame) -> DataFrame:
    """Return the links of the reported ``projects``, each with its company report row count as ``report_rows``.

    A link appears ``entries`` times in its project's partner lists: once per project version and
    matching company row. Each entry is then joined to every matching company row again.
    """
    links = basis.links.sheet.select("linha", "codigo_projeto", "cnpj")
    duplicates = (
        basis.companies.groupBy("cnpj")
        .agg(F.count("*").alias("matches"))
        .filter("matches > 1")
    )
    if is_small(basis.links.sheet):
        with_counts = basis.links.join_companies(links, duplicates, null_safe=True)
    else:
        duplicates = stage(duplicates, "repeated-companies")
        candidates, unmatched = KeyFilter(duplicates.select("cnpj")).sift(
            links, ["cnpj"]
        )
        with_counts = union_all(
            [
                basis.links.join_companies(candidates, duplicates, null_safe=True),
                unmatched,
            ]
        )
    return basis.links.join_projects(
        with_counts, projects.select("codigo_projeto", "versions")
    ).selectExpr(
        "linha",
        "codigo_projeto",
        "cnpj",
        "versions * coalesce(matches, 1) AS entries",
        "versions * coalesce(matches * matches, 1) AS report_rows",
    )


def _stage_entry_blocks(links: DataFrame) -> DataFrame:
    """Stage :func:`weighted_links` in entry blocks, since duplicate keys can fan one link out to millions of entries.

    Only links that span multiple blocks are repartitioned.
    """
    block_size = ENTRIES_PER_BLOCK
    is_large = F.col("entries") > ENTRIES_PER_BLOCK
    links, large_link_count = stage_with_count(links, "weighted-links", is_large)
    single_blocks = links.filter(~is_large).selectExpr(
        "linha",
        "codigo_projeto",
        "cnpj",
        "1L AS first_entry",
        "entries AS last_entry",
        "report_rows",
    )
    if not large_link_count:
        return single_blocks
    blocks = (
        links.filter(is_large)
        .selectExpr("*", f"explode(sequence(1, entries, {block_size})) AS first_entry")
        .selectExpr(
            "linha",
            "codigo_projeto",
            "cnpj",
            "first_entry",
            f"least(first_entry + {block_size} - 1, entries) AS last_entry",
            "report_rows DIV entries * (last_entry - first_entry + 1) AS report_rows",
        )
    )
    return single_blocks.union(
        stage(
            blocks.repartition(get_shuffle_partitions(links), "linha", "first_entry"),
            "entry-blocks",
        )
    )


def _build_partner_blocks(basis: ReportBasis) -> PartnerBlocks:
    blocks = _stage_entry_blocks(weighted_links(basis, basis.contracted))
    links = Links(blocks, weight="report_rows")
    company_counts = group_by_non_null_key(blocks, "cnpj").agg(
        F.sum("report_rows").alias("company_rows")
    )
    companies = basis.slim_companies.withColumn("is_known", F.lit(True)).join(
        company_counts, "cnpj", "full"
    )
    enriched = links.join_companies(
        blocks, companies, null_safe=True, crowded=basis.crowded_companies
    )
    return PartnerBlocks(links, enriched.drop("report_rows", "porte", "uf"))


def build_shared_basis(inputs: Inputs, period: Period) -> ReportBasis:
    """Build and stage the shared tables for a run that produces all three reports.

    A large link table is joined to companies once and staged by project code for both reports that list partners.
    If any project is a hot key, it is staged without repartitioning, and each report handles the skew itself.
    """
    basis = ReportBasis(inputs, period).staged()
    if not is_small(inputs.projetos_empresas):
        links, enriched = _build_partner_blocks(basis)
        stage_fn = (
            stage if links.hot_projects else partial(stage_by_key, key="codigo_projeto")
        )
        basis.partner_blocks = PartnerBlocks(
            links, stage_fn(enriched, purpose="partner-blocks")
        )
    return basis


def _build_company_rows(basis: ReportBasis) -> DataFrame:
    """Return one row per partner entry and matching company. Each row repeats the project's full amounts.

    Both row counts are summed from link weights and joined to the project and company tables, so the
    wide rows are built last and are neither shuffled nor windowed.
    """
    links, enriched = basis.partner_blocks or _build_partner_blocks(basis)
    project_counts = group_by_non_null_key(links.sheet, "codigo_projeto").agg(
        F.sum("report_rows").alias("project_rows")
    )
    flagged = project_counts.withColumn("cooperative", cooperative("project_rows"))
    partners = enriched.withColumn(
        "known_cnpj", F.when(F.col("is_known"), F.col("cnpj"))
    )
    df = basis.with_company_texts(
        links.join_projects(partners, basis.contracted.join(flagged, "codigo_projeto"))
    )
    return df.selectExpr("*", "explode(sequence(first_entry, last_entry)) AS entry")


@dataclass(frozen=True)
class Report:
    """A report definition: its ``rows`` builder, ``layout``, sort ``order`` and control total column (``value``)."""

    name: str
    rows: Callable[[ReportBasis], DataFrame]
    layout: Layout
    order: Sequence[str]
    value: str

    def build(self, basis: ReportBasis) -> DataFrame:
        """Build the report and conform it to its published schema."""
        return conform(with_period_columns(self.rows(basis), basis.period), self.layout)

    def publish(
        self,
        spark: SparkSession,
        data_dir: str,
        destination: str | None,
        period: Period,
    ) -> DataFrame:
        """Build only this report and overwrite the period's existing output under ``destination``."""
        report = self.build(ReportBasis(read_inputs(spark, data_dir), period))
        return publish_period(
            report, f"{output_folder(spark, destination)}/{self.name}", period.label
        )

    def export(
        self,
        basis: ReportBasis,
        folder: str,
        series: str | None = None,
        rows_per_file: int = ROWS_PER_WORKBOOK,
    ) -> WorkbookExport:
        """Write the report as workbooks under the period's folder, with its rows in published order."""
        df = with_period_columns(self.rows(basis), basis.period).withColumn(
            "position", F.struct(*self.order)
        )
        report = conform(
            df,
            replace(self.layout, names={**self.layout.names, "position": "position"}),
        )
        output_cols = list(self.layout.names.values())
        target, archive = (
            f"{root}/period={basis.period.label}"
            for root in (folder, f"{folder}/superseded")
        )
        return export_workbooks(
            report,
            target,
            self.name,
            ["position"],
            series,
            rows_per_file,
            output_cols,
            archive,
        )


PROJECT_REPORT = Report(
    name="project_report",
    rows=_build_project_rows,
    layout=layouts.PROJECT_REPORT,
    order=("codigo_projeto",),
    value="proj_15_val_total",
)
UNIT_INDICATORS = Report(
    name="unit_indicators",
    rows=_build_unit_rows,
    layout=layouts.UNIT_INDICATORS,
    order=("unidade",),
    value="ind_05_valor_proj_acum",
)
COMPANY_REPORT = Report(
    name="company_report",
    rows=_build_company_rows,
    layout=layouts.COMPANY_REPORT,
    order=("codigo_projeto", "linha", "entry", *COMPANY_ORDER),
    value="emp_20_val_total",
)
REPORTS = (PROJECT_REPORT, UNIT_INDICATORS, COMPANY_REPORT)


def project_report(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Write the project report: each contracted project with its unit, partner lists, total value and filings."""
    return PROJECT_REPORT.publish(spark, data_dir, destination, period)


def unit_indicators(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Write each research unit's projects, value, funding, companies and filings, to date and for the quarter."""
    return UNIT_INDICATORS.publish(spark, data_dir, destination, period)


def company_report(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Write the company report: each project's partners with their details, counts and cooperative flag."""
    return COMPANY_REPORT.publish(spark, data_dir, destination, period)
