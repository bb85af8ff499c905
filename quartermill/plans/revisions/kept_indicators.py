"""Incremental maintenance of the unit indicators alongside a materialized project report, without re-aggregating units.

Counts and amounts are additive: a refresh subtracts its projects' old contributions and adds their new ones. Distinct
company counts are not, so a link count is stored per unit and company, and the company counts while that is above 0.
A unit's location and type labels come from its lowest project code with a non-null value. Each label's source project
is stored, and the unit's other projects are read only when the source project no longer has that label value.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.joins import join_to_spine
from quartermill.operators.layout import conform
from quartermill.operators.merging import diff_row_counts, union_all
from quartermill.operators.periods import (
    period_measures,
    with_period_columns,
    filter_to_period_end,
)
from quartermill.period import Period
from quartermill.plans.entities import Links
from quartermill.plans.reports.basis import UNIT_ATTRIBUTES
from quartermill.plans.reports.quarterly import PROJECT_REPORT, UNIT_INDICATORS
from quartermill.plans.revisions.mentions import to_index_keys, projects_mentioning
from quartermill.session import run_concurrently
from quartermill.sinks.key_buckets import (
    KeyLookup,
    adjust_sums,
    key_bucket_layout,
    needs_bucket_repartition,
    replace_buckets,
    stage_with_buckets,
)
from quartermill.sinks.table_sets import Draft, TableSetVersion
from quartermill.storage import stage, stage_with_count

CONTRACTS = "unit_contracts"
COMPANIES = "unit_companies"
FILINGS = "unit_filings"
LABELS = "unit_labels"
PARTNERS = "unit_partners"
COUNTED_FILINGS = "counted_filings"

_UNIT = ["unidade"]
_PAIR = ["unidade", "cnpj"]
_LABEL = ["unidade", "label"]
_PROJECT_COLUMNS = (
    "codigo_projeto",
    "unidade",
    "data_contrato",
    "valor_total",
    "valor_fomento",
    *UNIT_ATTRIBUTES,
)


def _select_projects(report: DataFrame) -> DataFrame:
    columns = [
        F.col(PROJECT_REPORT.layout.names[name]).alias(name)
        for name in _PROJECT_COLUMNS
    ]
    return report.select(columns).filter("unidade IS NOT NULL")


def _unpivot_labels(report: DataFrame) -> DataFrame:
    """Unpivot the unit attributes into one row per project and ``label`` with a non-null ``value``."""
    return (
        _select_projects(report)
        .unpivot(["unidade", "codigo_projeto"], list(UNIT_ATTRIBUTES), "label", "value")
        .dropna()
    )


@dataclass(frozen=True)
class Contribution:
    """The contribution of a set of project ``report`` rows and their ``links`` to the unit aggregates."""

    report: DataFrame
    links: DataFrame
    period: Period

    def contracts(self) -> DataFrame:
        """Aggregate project count, value and funding per unit."""
        amounts = {"value": "valor_total", "funding": "valor_fomento"}
        measures = period_measures("data_contrato", self.period, "projects", amounts)
        return _select_projects(self.report).groupBy(_UNIT).agg(*measures)

    def partners(self) -> DataFrame:
        """Count links per unit and company."""
        project_links = Links(self.links).rows_with(_select_projects(self.report))
        return project_links.groupBy(_PAIR).agg(
            *period_measures("data_contrato", self.period, "links")
        )


def _count_companies(partners: DataFrame) -> DataFrame:
    counts = [
        F.count_if(F.col(f"links_{suffix}") > 0).alias(f"companies_{suffix}")
        for suffix in ("acum", "trim")
    ]
    return partners.groupBy(_UNIT).agg(*counts)


def _select_label_sources(labels: DataFrame) -> DataFrame:
    source_project = F.min(F.struct("codigo_projeto", "value")).alias("holder")
    return labels.groupBy(_LABEL).agg(source_project).select(*_LABEL, "holder.*")


def _filter_eligible_filings(filings: DataFrame, period: Period) -> DataFrame:
    """Select filings up to the period end. Each counts for the unit that filed it, even without a project code."""
    return (
        filter_to_period_end(filings, "data_pedido", period)
        .select("linha", "unidade", "data_pedido")
        .dropna()
    )


def _filing_counts(filings: DataFrame, period: Period) -> DataFrame:
    return group_by_non_null_key(filings, *_UNIT).agg(
        *period_measures("data_pedido", period, "filings")
    )


def has_indicators(state: TableSetVersion) -> bool:
    """Return whether the unit indicators are maintained alongside this report."""
    return state.facts.get("indicators", False)


def init_indicators(draft: Draft, whole: Contribution, filings: DataFrame) -> None:
    """Write the initial aggregates and labels from the full report (``whole``) and all ``filings`` to date."""

    def write_table(
        name: str, df: DataFrame, keys: list[str], repartition: bool = True
    ) -> DataFrame:
        return draft.replace(name, df, key_bucket_layout(draft, *keys), repartition)

    def write_company_tables() -> None:
        partners = write_table(
            PARTNERS,
            whole.partners(),
            _PAIR,
            needs_bucket_repartition(draft, whole.links),
        )
        write_table(COMPANIES, _count_companies(partners), _UNIT)

    eligible_filings = _filter_eligible_filings(filings, whole.period)
    run_concurrently(
        draft.spark,
        write_company_tables,
        partial(write_table, CONTRACTS, whole.contracts(), _UNIT),
        partial(
            write_table,
            LABELS,
            _select_label_sources(_unpivot_labels(whole.report)),
            _UNIT,
        ),
        partial(
            write_table, FILINGS, _filing_counts(eligible_filings, whole.period), _UNIT
        ),
        partial(
            write_table, COUNTED_FILINGS, eligible_filings.select("linha"), ["linha"]
        ),
    )
    draft.facts["indicators"] = True


def update_filing_counts(draft: Draft, filings: DataFrame, period: Period) -> None:
    """Add filings to the per-unit counts, skipping any that were already counted."""
    incoming = stage(
        _filter_eligible_filings(filings, period).dropDuplicates(["linha"]),
        "arrived-filings",
    )
    uncounted = incoming.join(
        KeyLookup(draft, incoming.select("linha")).rows(COUNTED_FILINGS),
        "linha",
        "anti",
    )
    new_filings, new_count = stage_with_count(uncounted, "new-filings")
    if new_count:
        draft.append(
            COUNTED_FILINGS,
            new_filings.select("linha"),
            key_bucket_layout(draft, "linha"),
        )
        adjust_sums(draft, FILINGS, _UNIT, _filing_counts(new_filings, period))


def _update_partners(draft: Draft, old: Contribution, new: Contribution) -> None:
    before, after = adjust_sums(draft, PARTNERS, _PAIR, new.partners(), old.partners())
    adjust_sums(
        draft, COMPANIES, _UNIT, _count_companies(after), _count_companies(before)
    )


def _recompute_label_sources(draft: Draft, stale_labels: DataFrame) -> DataFrame:
    """Recompute the source project of each stale label from all projects in its unit."""
    projects = projects_mentioning(
        draft, to_index_keys(stale_labels, "unidade"), kinds=_UNIT
    )
    report = projects.rows(
        PROJECT_REPORT.name, PROJECT_REPORT.layout.names["codigo_projeto"]
    )
    return _select_label_sources(_unpivot_labels(report)).join(
        stale_labels.select(_LABEL), _LABEL
    )


def _update_labels(draft: Draft, old: Contribution, new: Contribution) -> None:
    changes, buckets = stage_with_buckets(
        draft,
        diff_row_counts(_unpivot_labels(old.report), _unpivot_labels(new.report)),
        _UNIT,
    )
    if not buckets:
        return
    stored = draft.read(LABELS, buckets)
    removed = changes.filter("copies < 0")
    stale_labels, stale_count = stage_with_count(
        stored.join(removed, stored.columns, "semi"), "vacant-labels"
    )
    candidates = [
        stored.join(stale_labels, _LABEL, "anti"),
        changes.filter("copies > 0"),
    ]
    if stale_count:
        candidates.append(_recompute_label_sources(draft, stale_labels))
    replace_buckets(
        draft, LABELS, _select_label_sources(union_all(candidates)), _UNIT, buckets
    )


def replace_contribution(draft: Draft, old: Contribution, new: Contribution) -> None:
    """Replace the ``old`` contribution with the ``new`` one. The draft's report must already contain the new rows."""
    run_concurrently(
        draft.spark,
        partial(adjust_sums, draft, CONTRACTS, _UNIT, new.contracts(), old.contracts()),
        partial(_update_partners, draft, old, new),
        partial(_update_labels, draft, old, new),
    )


def read_indicators(state: TableSetVersion, period: Period) -> DataFrame:
    """Return the unit indicators in their published schema, reading only a few stored rows per unit."""
    labels = (
        state.read(LABELS)
        .groupBy(_UNIT)
        .pivot("label", list(UNIT_ATTRIBUTES))
        .agg(F.min("value"))
    )
    units = state.read(CONTRACTS).join(labels, _UNIT, "left")
    indicators = join_to_spine(
        units, [state.read(COMPANIES), state.read(FILINGS)], _UNIT
    )
    return conform(with_period_columns(indicators, period), UNIT_INDICATORS.layout)
