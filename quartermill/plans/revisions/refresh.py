"""Incrementally refresh a materialized project report with late rows and revisions. Cost scales with the affected data.

A project's report row depends on its own portfolio rows, revisions, links and filings, and not on other projects.
Those source rows are therefore stored with the report, co-bucketed by project code. A refresh reads the buckets for the
incoming project codes, rebuilds only those projects, and rewrites only the buckets in which a report row changed.
Corrected companies, units and lookups are traced to the projects that use them, which are then rebuilt in the same way.
The new rows, the report, its change log and the other two reports (if maintained) are committed atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.lists import SEPARATOR
from quartermill.operators.key_filter import KeyFilter
from quartermill.operators.merging import union_all
from quartermill.operators.skew import get_shuffle_partitions
from quartermill.period import CURRENT_PERIOD, Period
from quartermill.plans.quality.cleansing import deduplicate_sheet
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import PROJECT_REPORT
from quartermill.plans.revisions.arrivals import (
    INCREMENTAL_TABLES,
    Arrivals,
    filter_by_arrival_date,
    read_arrivals,
    revised_portfolio,
)
from quartermill.plans.revisions.kept_companies import (
    ENTRY_LOG,
    replace_entries,
    has_company_report,
    read_company_report,
    init_company_report,
)
from quartermill.plans.revisions.kept_indicators import (
    Contribution,
    update_filing_counts,
    replace_contribution,
    has_indicators,
    read_indicators,
    init_indicators,
)
from quartermill.plans.revisions.mentions import (
    MENTIONS_TABLE,
    corrected_keys,
    projects_mentioning,
    index_mentions,
)
from quartermill.session import literal_table, run_concurrently
from quartermill.sinks.key_buckets import (
    KeyLookup,
    aligned_bucket_count,
    key_bucket_layout,
    needs_bucket_repartition,
    patch_buckets,
    stage_with_buckets,
    can_stage_without_shuffle,
)
from quartermill.sinks.table_sets import Draft, TableSetVersion, TableSet, bucket_count
from quartermill.sources.schemas import SCHEMAS, SHEET_SCHEMAS
from quartermill.sources.tables import Inputs, read_inputs
from quartermill.storage import output_folder, stage, stage_by_key, stage_with_count

FIXED_TABLES = tuple(name for name in SHEET_SCHEMAS if name not in INCREMENTAL_TABLES)
REPORT = PROJECT_REPORT.name
LOG = "report_changes"
LOG_SCHEMA = (
    "refresh_no int, codigo_projeto string, change_kind string, changed_columns string, "
    "value_old decimal(28,2), value_new decimal(28,2), filings_old bigint, filings_new bigint"
)
NEW_YEAR = date(2025, 1, 1)

_CODE = "codigo_projeto"
_REPORTED_CODE = "proj_01_cod_projeto"
_LINKS = "projetos_empresas"
_SHEET_KEYS = {"informacoes_empresas": "cnpj", "info_unidades": "unidade"}


def _read_period(state: TableSetVersion) -> Period:
    label, *iso_dates = state.facts["period"]
    return Period(label, *map(date.fromisoformat, iso_dates))


def _filter_with_project_code(arrivals: Arrivals) -> Arrivals:
    """Drop rows without a project code, which cannot affect the report. Tables omitted from a batch have no new rows."""
    if invalid_tables := sorted(arrivals.keys() - INCREMENTAL_TABLES.keys()):
        raise ValueError(
            f"{invalid_tables} do not grow by rows; give them whole, as a correction"
        )
    return {
        name: df.select(SCHEMAS[name].names).filter(F.isnotnull(_CODE))
        for name, df in arrivals.items()
    }


def _store_sheet(draft: Draft, name: str, sheet: DataFrame) -> DataFrame:
    """Write a sheet. Companies and units grow with the portfolio, so they are bucketed by key; lookup tables are not."""
    key = _SHEET_KEYS.get(name)
    return draft.replace(
        name,
        sheet.select(SCHEMAS[name].names),
        key_bucket_layout(draft, key) if key else None,
    )


def _build_basis(
    state: TableSetVersion, source_tables: Arrivals, whole: bool = False
) -> ReportBasis:
    """Build the report basis for the projects in ``source_tables``, which must contain all of their rows.

    A partial build reads only the companies and units they reference. A full build (``whole``) reuses the stored
    bucketing by project code to avoid shuffling titles and amounts a second time.
    """

    def read_dimension(name: str, referencing_df: DataFrame) -> DataFrame:
        return (
            state.read(name)
            if whole
            else KeyLookup(state, referencing_df.select(_SHEET_KEYS[name])).rows(name)
        )

    def stage_revised_portfolio() -> DataFrame:
        apply_revisions = partial(
            revised_portfolio,
            source_tables["portfolio"],
            source_tables["portfolio_revisoes"],
        )
        if whole and can_stage_without_shuffle(
            state, source_tables["portfolio"], _CODE
        ):
            return stage_by_key(
                apply_revisions(key_bucket_layout(state, _CODE).part),
                _CODE,
                "revised-portfolio",
                gather=False,
            )
        return stage(apply_revisions(), "revised-portfolio")

    portfolio, companies = run_concurrently(
        state.spark,
        stage_revised_portfolio,
        partial(read_dimension, "informacoes_empresas", source_tables[_LINKS]),
    )
    inputs = Inputs(
        portfolio=portfolio,
        projetos_empresas=source_tables[_LINKS],
        informacoes_empresas=companies,
        info_unidades=read_dimension("info_unidades", portfolio),
        pedidos_pi=source_tables["pedidos_pi"],
        municipios=state.read("municipios"),
        cnae=state.read("cnae"),
    )
    return ReportBasis(inputs, _read_period(state))


def report_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the projects that differ between two report versions, with both rows as the structs ``old`` and ``new``."""

    def to_keyed_struct(report: DataFrame, name: str) -> DataFrame:
        return report.select(
            F.col(_REPORTED_CODE).alias(_CODE), F.struct("*").alias(name)
        )

    def name_if_changed(column: str) -> Column:
        return F.when(~F.col("old")[column].eqNullSafe(F.col("new")[column]), column)

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(
        change_kind == "changed",
        F.concat_ws(SEPARATOR, *map(name_if_changed, old.columns)),
    )
    diff = (
        to_keyed_struct(old, "old")
        .join(to_keyed_struct(new, "new"), _CODE, "full")
        .filter("old IS DISTINCT FROM new")
    )
    return diff.withColumns(
        {"change_kind": change_kind, "changed_columns": changed_columns}
    )


class _Refresh:
    """A single incremental refresh of ``projects``, applied to a draft of the stored state."""

    def __init__(self, draft: Draft, projects: KeyLookup, arrivals: Arrivals) -> None:
        self.draft = draft
        self.projects = projects
        self.arrivals = arrivals
        self.known: dict[str, DataFrame] = {}
        self.new: dict[str, DataFrame] = {}

    def absorb(self, name: str) -> None:
        """Load the projects' stored rows of a table into ``known``; append unseen arrivals and record them in ``new``."""
        existing_rows = self.known[name] = stage(self.projects.rows(name), "known-rows")
        if name not in self.arrivals:
            return
        dedup_keys = [_CODE, INCREMENTAL_TABLES[name][0]]
        unseen = (
            self.arrivals[name]
            .dropDuplicates(dedup_keys)
            .join(existing_rows.select(dedup_keys), dedup_keys, "anti")
        )
        new_rows, new_count = stage_with_count(unseen, "new-rows")
        if new_count:
            self.new[name] = new_rows
            self.draft.append(name, new_rows, key_bucket_layout(self.draft, _CODE))

    def apply(self, number: int) -> None:
        draft = self.draft
        run_concurrently(
            draft.spark, *[partial(self.absorb, name) for name in INCREMENTAL_TABLES]
        )
        if self.arrivals and not self.new:
            return
        if MENTIONS_TABLE in draft:
            index_mentions(draft, self.new)
        updated_tables = self.known | {
            name: self.known[name].unionByName(df) for name, df in self.new.items()
        }
        basis = _build_basis(draft, updated_tables)
        stored = self.projects.rows(REPORT, _REPORTED_CODE)
        rebuilt = PROJECT_REPORT.build(basis)
        if has_company_report(draft):
            replace_entries(draft, number, self.projects, basis)
        if not has_indicators(draft):
            self.rewrite(number, stored, rebuilt)
            return
        rebuilt = stage(rebuilt, "rebuilt-projects")
        period = _read_period(draft)
        self.rewrite(number, stored, rebuilt)
        # Include unchanged report rows: they contain no tax IDs, so their linked companies may still have changed.
        replace_contribution(
            draft,
            Contribution(stored, self.known[_LINKS], period),
            Contribution(rebuilt, updated_tables[_LINKS], period),
        )

    def rewrite(self, number: int, stored: DataFrame, rebuilt: DataFrame) -> None:
        """Replace ``stored`` report rows with ``rebuilt`` ones where they differ, and log the changes."""
        changes, buckets = stage_with_buckets(
            self.draft, report_differences(stored, rebuilt), [_CODE]
        )
        if not buckets:
            return
        keys = [_REPORTED_CODE]
        changed_filter = KeyFilter(changes.select(_CODE))
        _, unchanged = changed_filter.split(
            self.draft.read(REPORT, buckets),
            keys,
            key_bucket_layout(self.draft, *keys).part,
        )
        new = changes.filter("new IS NOT NULL").select("new.*")
        measures = {"value": PROJECT_REPORT.value, "filings": "proj_17_pedidos_pi"}
        log_entries = changes.selectExpr(
            f"{number:d} AS refresh_no",
            _CODE,
            "change_kind",
            "changed_columns",
            *[
                f"{side}.{column} AS {name}_{side}"
                for name, column in measures.items()
                for side in ("old", "new")
            ],
        )
        run_concurrently(
            self.draft.spark,
            partial(patch_buckets, self.draft, REPORT, unchanged, new, keys, buckets),
            partial(self.draft.append, LOG, log_entries),
        )


class MaterializedReport:
    """One period's project report, materialized under ``folder`` with its source rows and a change log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableSet(spark, folder)

    def start(
        self,
        inputs: Inputs,
        source_tables: Arrivals,
        period: Period,
        buckets: int | None = None,
        indicators: bool = False,
        companies: bool = False,
    ) -> None:
        """Build the full report from ``source_tables``, which holds every incremental table, and start a new change log.

        Companies, units and lookups come from ``inputs`` until they are corrected. With more ``buckets``, a small
        refresh reads and rewrites less data; the default count is based on the input size. Set ``indicators`` to also
        maintain the unit indicators, and ``companies`` to also maintain the company report.
        """
        spark, filings, source_tables = (
            self._tables.spark,
            source_tables["pedidos_pi"],
            _filter_with_project_code(source_tables),
        )
        buckets = buckets or aligned_bucket_count(
            bucket_count(source_tables.values()), get_shuffle_partitions(filings)
        )
        with self._tables.change() as draft:
            draft.schemas, draft.folders = {}, {}
            draft.facts = {
                "period": [*map(str, astuple(period))],
                "buckets": buckets,
                "shuffle_hash": True,
            }
            run_concurrently(
                spark,
                *[
                    partial(
                        draft.replace,
                        name,
                        source_tables[name],
                        key_bucket_layout(draft, _CODE),
                    )
                    for name in INCREMENTAL_TABLES
                ],
                *[
                    partial(_store_sheet, draft, name, getattr(inputs, name))
                    for name in FIXED_TABLES
                ],
                partial(draft.replace, LOG, literal_table(spark, [], LOG_SCHEMA)),
            )
            basis = _build_basis(
                draft,
                {name: draft.read(name) for name in INCREMENTAL_TABLES},
                whole=True,
            )
            # The report is already shuffled by project code, so aligned buckets need no further repartition.
            needs_repartition = needs_bucket_repartition(
                draft, source_tables["portfolio"]
            )
            stored = draft.replace(
                REPORT,
                PROJECT_REPORT.build(basis),
                key_bucket_layout(draft, _REPORTED_CODE),
                needs_repartition,
            )
            if companies:
                init_company_report(draft, basis)
            if indicators:
                init_indicators(
                    draft, Contribution(stored, draft.read(_LINKS), period), filings
                )

    def refresh(self, number: int, arrivals: Arrivals) -> None:
        """Ingest new rows for any of the incremental tables, and log the resulting changes under refresh ``number``.

        The result matches a full rebuild. Rows whose project and ID are already stored are skipped as duplicates, so
        batches may overlap or be replayed. An interrupted refresh commits nothing and can safely be retried.
        """
        self._started()
        if project_arrivals := _filter_with_project_code(arrivals):
            with self._tables.change() as draft:
                project_codes = union_all(
                    [df.select(_CODE) for df in project_arrivals.values()]
                )
                _Refresh(
                    draft, KeyLookup(draft, project_codes), project_arrivals
                ).apply(number)
                if has_indicators(draft) and "pedidos_pi" in arrivals:
                    update_filing_counts(
                        draft, arrivals["pedidos_pi"], _read_period(draft)
                    )

    def correct(self, number: int, sheets: Mapping[str, DataFrame]) -> None:
        """Replace any of the company, unit, location and industry sheets, and log the changes under refresh ``number``.

        Each sheet must be a full snapshot. Only projects that reference a changed row are rebuilt, so resubmitting
        a sheet is idempotent. The result matches a full rebuild.
        """
        self._started()
        if invalid_tables := sorted(sheets.keys() - set(FIXED_TABLES)):
            raise ValueError(
                f"{invalid_tables} cannot be corrected; only {list(FIXED_TABLES)} can"
            )
        if sheets:
            with self._tables.change() as draft:
                stored = {
                    name: _store_sheet(draft, name, sheet)
                    for name, sheet in sheets.items()
                }
                if projects := projects_mentioning(
                    draft, corrected_keys(self._tables.current(), stored)
                ):
                    _Refresh(draft, projects, {}).apply(number)

    def _started(self) -> TableSetVersion:
        if REPORT not in (state := self._tables.current()):
            raise FileNotFoundError(f"no report was started in {self._tables.root}")
        return state

    def indicators(self) -> DataFrame:
        """Return the current unit indicators."""
        if not has_indicators(state := self._started()):
            raise FileNotFoundError(
                f"the report in {self._tables.root} was started without indicators"
            )
        return read_indicators(state, _read_period(state))

    def _with_companies(self) -> TableSetVersion:
        if not has_company_report(state := self._started()):
            raise FileNotFoundError(
                f"the report in {self._tables.root} was started without companies"
            )
        return state

    def company_report(self) -> DataFrame:
        """Return the current company report."""
        return read_company_report(self._with_companies())

    def partner_changes(self) -> DataFrame:
        """Return company report row count changes per refresh, project and partner; ``rows_gained`` < 0 means removals.

        A change to a company's attributes is logged as rows removed under the old values and added under the new ones.
        """
        return self._with_companies().read(ENTRY_LOG)

    def report(self) -> DataFrame:
        """Return the current project report."""
        return self._tables.current().read(REPORT)

    def changes(self) -> DataFrame:
        """Return the projects added, removed or changed by each refresh, with their old and new value and filing count."""
        return self._tables.current().read(LOG)


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    refresh_days: Sequence[date] = (NEW_YEAR,),
) -> DataFrame:
    """Materialize the project report as of its generation date, apply late-arriving rows, and return the change log.

    Runs one refresh for the rows that arrived before each of ``refresh_days``, and a final one for the remaining rows.
    """
    tables = read_arrivals(spark, data_dir)
    report = MaterializedReport(
        spark, f"{output_folder(spark, destination)}/maintained_report/{period.label}"
    )
    report.start(
        read_inputs(spark, data_dir),
        filter_by_arrival_date(tables, before=period.first_late_day),
        period,
    )
    for number, date_range in enumerate(
        pairwise([period.first_late_day, *refresh_days, None]), start=1
    ):
        report.refresh(number, filter_by_arrival_date(tables, *date_range))
    return report.changes()


def report_dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Materialize the project report, deduplicate its company and location sheets, and return the change log.

    Duplicates in those two sheets fan out the entries in the partner lists. Only the affected projects are rebuilt.
    """
    inputs = read_inputs(spark, data_dir)
    report = MaterializedReport(
        spark, f"{output_folder(spark, destination)}/maintained_report/{period.label}"
    )
    report.start(inputs, read_arrivals(spark, data_dir), period)
    sheets = {
        "informacoes_empresas": inputs.informacoes_empresas,
        "municipios": inputs.municipios,
    }
    report.correct(
        1,
        {
            name: deduplicate_sheet(name, sheet).remaining
            for name, sheet in sheets.items()
        },
    )
    return report.changes()


def company_report_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    refresh_days: Sequence[date] = (),
) -> DataFrame:
    """Materialize the company report as of its generation date, apply late-arriving rows, and return the updated report.

    Runs one refresh for the rows that arrived before each of ``refresh_days``, and a final one for the remaining rows.
    """
    tables = read_arrivals(spark, data_dir)
    first_late_day = period.first_late_day
    report = MaterializedReport(
        spark, f"{output_folder(spark, destination)}/maintained_report/{period.label}"
    )
    report.start(
        read_inputs(spark, data_dir),
        filter_by_arrival_date(tables, before=first_late_day),
        period,
        companies=True,
    )
    for number, date_range in enumerate(
        pairwise([first_late_day, *refresh_days, None]), start=1
    ):
        report.refresh(number, filter_by_arrival_date(tables, *date_range))
    return report.company_report()


def unit_indicators_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    refresh_days: Sequence[date] = (),
) -> DataFrame:
    """Materialize the unit indicators as of their generation date, and refresh them with late-arriving rows.

    Runs one refresh for the rows that arrived before each of ``refresh_days``, and a final one for the remaining rows.
    Returns every snapshot tagged with its ``refresh_no``, starting at 0 for the initial build.
    """
    tables = read_arrivals(spark, data_dir)
    first_late_day = period.first_late_day
    report = MaterializedReport(
        spark, f"{output_folder(spark, destination)}/maintained_report/{period.label}"
    )
    report.start(
        read_inputs(spark, data_dir),
        filter_by_arrival_date(tables, before=first_late_day),
        period,
        indicators=True,
    )
    snapshots = [report.indicators()]
    for number, date_range in enumerate(
        pairwise([first_late_day, *refresh_days, None]), start=1
    ):
        report.refresh(number, filter_by_arrival_date(tables, *date_range))
        snapshots.append(report.indicators())
    return union_all(
        [
            df.select(F.lit(number).alias("refresh_no"), "*")
            for number, df in enumerate(snapshots)
        ]
    )
