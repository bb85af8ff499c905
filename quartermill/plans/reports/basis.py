"""The project and company tables that all three reports are built from.

The reports are defined on the denormalized link table, ordered by the source row numbers of the link,
portfolio row, company, company municipality, industry, unit and unit municipality. That table is never
materialized. Every link of a project joins to the same portfolio and unit rows, so project attributes can
be aggregated from those rows alone, and the links only need their row count. Titles and amounts are
therefore shuffled once per project, not once per partner.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.money import row_total
from quartermill.functions.text import classify
from quartermill.operators.aggregates import (
    first_non_null_values,
    group_by_non_null_key,
)
from quartermill.operators.joins import attach_child_count, lookup
from quartermill.operators.layout import parse_dates
from quartermill.operators.periods import filter_to_period_end
from quartermill.operators.skew import HotKeys, broadcast_if_small, is_small
from quartermill.period import Period
from quartermill.plans.entities import Links
from quartermill.plans.reports.dimensions import (
    build_company_dimension,
    build_unit_dimension,
    restore_lookup_columns,
    drop_lookup_columns,
)
from quartermill.session import run_concurrently
from quartermill.sources.schemas import AMOUNT_COLUMNS
from quartermill.sources.tables import Inputs
from quartermill.storage import stage, stage_by_key

# The two published unit types, and the pattern that matches private institution types.
PRIVATE, PUBLIC = "Privada", "Pública"
PRIVATE_INSTITUTION_PATTERN = "Privada|Privado"

UNIT_ATTRIBUTES = (
    "unit_cod_municipio",
    "unit_no_municipio",
    "unit_cod_uf",
    "unit_type",
)
PROJECT_ATTRIBUTES = (
    "unidade",
    "titulo_publico",
    "data_contrato",
    "data_termino",
    "area_aplicacao",
    "tecnologia_habilitadora",
    "missoes",
    "valor_total",
    "valor_fomento",
)


def unit_type(institution_type_col: str) -> Column:
    """Classify a unit as private or public. A null institution type is reported as private."""
    return classify(
        institution_type_col,
        PRIVATE_INSTITUTION_PATTERN,
        PRIVATE,
        otherwise=PUBLIC,
        on_null=PRIVATE,
    )


class PartnerBlocks(NamedTuple):
    """Reported links split into entry blocks (``links``), and those blocks joined to companies (``described``)."""

    links: Links
    described: DataFrame


@dataclass
class ReportBasis:
    """The tables shared by one period's reports. Each query plan is built lazily on first access."""

    inputs: Inputs
    period: Period
    is_staged: bool = field(default=False, init=False)
    partner_blocks: PartnerBlocks | None = field(default=None, init=False)

    @cached_property
    def links(self) -> Links:
        return Links(self.inputs.projetos_empresas)

    @cached_property
    def units(self) -> DataFrame:
        """One row per unit name, including null, with its first non-null location and type and ``unit_rows`` count."""
        unit_dim = build_unit_dimension(
            self.inputs.info_unidades, self.inputs.municipios
        ).withColumn("unit_type", unit_type("tipo_instituicao"))
        units = (
            unit_dim.withColumnsRenamed(
                {
                    name: f"unit_{name}"
                    for name in ("cod_municipio", "no_municipio", "cod_uf")
                }
            )
            .groupBy("unidade")
            .agg(
                *first_non_null_values(
                    UNIT_ATTRIBUTES, ["unidade_linha", "municipio_linha"]
                ),
                F.count("*").alias("unit_rows"),
            )
        )
        return broadcast_if_small(units, self.inputs.info_unidades)

    @cached_property
    def _dated(self) -> DataFrame:
        return filter_to_period_end(
            parse_dates(self.inputs.portfolio, "data_contrato"),
            "data_contrato",
            self.period,
        )

    def _with_units(self, df: DataFrame) -> DataFrame:
        hot_keys = (
            HotKeys()
            if is_small(self.inputs.info_unidades)
            else HotKeys.of(self.inputs.portfolio, "unidade")
        )
        joined = lookup(df, self.units, ["unidade"], null_safe=True, hot=hot_keys)
        return joined.fillna({"unit_rows": 1, "unit_type": PRIVATE})

    @cached_property
    def contracts(self) -> DataFrame:
        """Portfolio rows contracted by the period end, joined to their unit. An unmatched unit counts as one row."""
        return self._with_units(self._dated)

    @cached_property
    def contracted(self) -> DataFrame:
        """One row per contracted project, with its first non-null attributes, ``versions`` and ``filings``.

        ``versions`` is the number of (portfolio row, unit row) combinations that each of its links joins to.
        Projects without links may be included, so the result is meant to be joined to links. Unless a project code
        is a hot key, map-side aggregation would add a sort of the wide rows and barely reduce the row count.
        A broadcastable unit table is joined after the shuffle; a larger one is joined only to the project codes,
        never to the wide rows.
        """
        with_totals = self._dated.filter("codigo_projeto IS NOT NULL").withColumn(
            "valor_total", row_total(*AMOUNT_COLUMNS)
        )
        df = (
            with_totals
            if self.crowded_projects.without_null()
            else with_totals.repartition("codigo_projeto")
        )
        unit_aggs, project_aggs = (
            first_non_null_values(columns, ["linha"])
            for columns in (UNIT_ATTRIBUTES, PROJECT_ATTRIBUTES)
        )
        versions = F.sum("unit_rows").alias("versions")
        if is_small(self.inputs.info_unidades):
            aggregated = (
                self._with_units(df)
                .groupBy("codigo_projeto")
                .agg(*unit_aggs, *project_aggs, versions)
            )
        else:
            project_units = group_by_non_null_key(self.contracts, "codigo_projeto").agg(
                *unit_aggs, versions
            )
            joined = (
                df.groupBy("codigo_projeto")
                .agg(*project_aggs)
                .join(project_units, "codigo_projeto")
            )
            aggregated = joined.select(
                "codigo_projeto", *UNIT_ATTRIBUTES, *PROJECT_ATTRIBUTES, "versions"
            )
        filings = filter_to_period_end(
            self.inputs.pedidos_pi, "data_pedido", self.period
        )
        return attach_child_count(
            parse_dates(aggregated, "data_termino"),
            filings,
            ["codigo_projeto"],
            "filings",
        )

    @cached_property
    def projects(self) -> DataFrame:
        """The reported projects: those in :attr:`contracted` with at least one link."""
        return self.contracted.join(
            self.links.sheet.select("codigo_projeto").distinct(), "codigo_projeto"
        )

    @cached_property
    def crowded_projects(self) -> HotKeys:
        """The project codes that are hot keys in the portfolio."""
        return HotKeys.of(self.inputs.portfolio, "codigo_projeto")

    @cached_property
    def crowded_companies(self) -> HotKeys:
        """The tax IDs that are hot keys in the company table."""
        return HotKeys.of(self.inputs.informacoes_empresas, "cnpj")

    @cached_property
    def companies(self) -> DataFrame:
        """The company dimension."""
        return build_company_dimension(
            self.inputs.informacoes_empresas, self.inputs.municipios, self.inputs.cnae
        )

    @cached_property
    def _defers_lookups(self) -> bool:
        """Whether the link table is large and both lookup tables are broadcastable and have unique row numbers."""

        def is_deferrable(table: DataFrame) -> bool:
            return (
                is_small(table)
                and table.selectExpr("count(*) = count(DISTINCT linha)").first()[0]
            )

        return (
            not is_small(self.links.sheet)
            and is_deferrable(self.inputs.municipios)
            and is_deferrable(self.inputs.cnae)
        )

    @property
    def slim_companies(self) -> DataFrame:
        """:attr:`companies` without any deferred lookup columns. Call :meth:`with_company_texts` after the shuffle."""
        return (
            drop_lookup_columns(self.companies)
            if self._defers_lookups
            else self.companies
        )

    def with_company_texts(self, df: DataFrame) -> DataFrame:
        """Restore the municipality and industry names and codes on rows derived from :attr:`slim_companies`."""
        return (
            restore_lookup_columns(df, self.inputs.municipios, self.inputs.cnae)
            if self._defers_lookups
            else df
        )

    def staged(self) -> ReportBasis:
        """Materialize the project table and company dimension once, and use the staged copies from then on.

        Hot keys for the link joins are computed at the same time, so concurrent reports do not each recompute them.
        A large project table is staged by project code, so no report has to reshuffle its titles and amounts.
        """

        def stage_projects() -> DataFrame:
            if is_small(self.inputs.portfolio):
                return stage(self.projects, "projects")
            return stage_by_key(self.projects, "codigo_projeto", "projects")

        if not self.is_staged:
            links = self.links
            self.projects, self.companies, _ = run_concurrently(
                self.inputs.portfolio.sparkSession,
                stage_projects,
                lambda: stage(self.companies, "companies"),
                lambda: (
                    links.hot_projects,
                    links.hot_companies,
                    self.crowded_companies,
                ),
            )
            self.contracted, self.is_staged = self.projects, True
        return self

    def reusable_projects(self, *columns: str) -> DataFrame:
        """Return each project's code, unit, contract date and ``columns``, staged for reuse."""
        projects = self.projects.selectExpr(
            "codigo_projeto", "unidade", "data_contrato", *columns
        )
        return projects if self.is_staged else stage(projects, "projects")
