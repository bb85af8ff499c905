"""Shared definitions of the project, link, company and unit entities used by the analyses.

The source sheets contain duplicate keys. The published reports retain the duplicates; the analyses
deduplicate by key, keeping the first row in sheet order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import lookup
from quartermill.operators.layout import parse_dates
from quartermill.operators.periods import filter_to_period_end
from quartermill.operators.ranking import get_first_rows
from quartermill.operators.skew import HotKeys, salted_join
from quartermill.period import Period
from quartermill.sources.schemas import DATE_TEXT_COLUMNS


def projects(portfolio: DataFrame) -> DataFrame:
    """Return the first portfolio row for each project code, with date columns parsed."""
    return get_first_rows(
        parse_dates(portfolio, *DATE_TEXT_COLUMNS), "codigo_projeto", "linha"
    )


def contracted_projects(portfolio: DataFrame, period: Period) -> DataFrame:
    """Return the deduplicated projects contracted by the end of ``period``."""
    return filter_to_period_end(projects(portfolio), "data_contrato", period)


def companies(informacoes_empresas: DataFrame) -> DataFrame:
    """Deduplicate companies by tax ID, keeping the first row."""
    return get_first_rows(informacoes_empresas, "cnpj", "linha")


def units(info_unidades: DataFrame) -> DataFrame:
    """Deduplicate units by name, keeping the first row."""
    return get_first_rows(info_unidades, "unidade", "linha")


@dataclass
class Links:
    """The project-company link sheet. Joins salt hot keys, as a single company or consortium can cause skew."""

    sheet: DataFrame
    weight: str | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with a non-null project code and company tax ID, including duplicates."""
        return self.sheet.selectExpr("codigo_projeto", "cnpj").filter(
            "codigo_projeto IS NOT NULL AND cnpj IS NOT NULL"
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """The distinct pairs of project code and company tax ID."""
        return self.rows.distinct()

    @cached_property
    def hot_projects(self) -> HotKeys:
        return HotKeys.of(self.sheet, "codigo_projeto", self.weight)

    @cached_property
    def hot_companies(self) -> HotKeys:
        return HotKeys.of(self.sheet, "cnpj", self.weight)

    def join_projects(self, links: DataFrame, projects_df: DataFrame) -> DataFrame:
        """Inner join ``links``, which must derive from this sheet, to ``projects_df`` on project code."""
        return salted_join(links, projects_df, "codigo_projeto", self.hot_projects)

    def join_companies(
        self, links: DataFrame, companies_df: DataFrame, **options
    ) -> DataFrame:
        """Left join ``links``, which must derive from this sheet, to ``companies_df`` on tax ID."""
        return lookup(links, companies_df, ["cnpj"], hot=self.hot_companies, **options)

    def rows_with(self, projects_df: DataFrame) -> DataFrame:
        """Inner join :attr:`rows` to ``projects_df`` on project code."""
        return self.join_projects(self.rows, projects_df)

    def pairs_with(self, projects_df: DataFrame) -> DataFrame:
        """Inner join :attr:`pairs` to ``projects_df`` on project code."""
        return self.join_projects(self.pairs, projects_df)

    def collaborations(self, projects_df: DataFrame) -> DataFrame:
        """Count the projects in ``projects_df`` for each company-unit pair, in a ``projects`` column."""
        return group_by_non_null_key(
            self.pairs_with(projects_df), "cnpj", "unidade"
        ).agg(F.count("*").alias("projects"))
