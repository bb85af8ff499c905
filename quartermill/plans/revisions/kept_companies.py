"""Incremental maintenance of the company report alongside a materialized project report.

Every company report row includes its company's row count, so one late-arriving link for a large company would change
rows in every bucket. The report is therefore stored as normalized tables that are updated independently: each project's
distinct partner entries with their row counts, those counts summed per company and per project, and the project report.
A late link then adds one entry and adjusts two sums, and a revised amount affects none of those three tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.aggregates import group_by_non_null_key
from quartermill.operators.layout import conform
from quartermill.operators.merging import net_sums
from quartermill.operators.skew import get_shuffle_partitions
from quartermill.plans.entities import Links
from quartermill.plans.reports.basis import (
    PROJECT_ATTRIBUTES,
    UNIT_ATTRIBUTES,
    ReportBasis,
)
from quartermill.plans.reports.quarterly import (
    COMPANY_REPORT,
    ENTRIES_PER_BLOCK,
    PROJECT_REPORT,
    cooperative,
    weighted_links,
)
from quartermill.session import run_concurrently
from quartermill.sinks.key_buckets import (
    KeyLookup,
    adjust_sums,
    key_bucket_layout,
    patch_buckets,
    stage_with_buckets,
)
from quartermill.sinks.table_sets import Draft, TableSetVersion
from quartermill.storage import stage

ENTRIES = "partner_entries"
ENTRY_LOG = "partner_changes"

_PROJECT_KEY = "codigo_projeto"
_COMPANY_ATTRIBUTES = (
    "known_cnpj",
    "empresa",
    "cod_municipio",
    "municipio",
    "cod_uf",
    "cnae_subclasse",
    "nome_subclasse",
)
_ENTRY_COLUMNS = (_PROJECT_KEY, "cnpj", *_COMPANY_ATTRIBUTES)
_PROJECT_COLUMNS = (
    "dt_ref",
    "dt_geracao",
    _PROJECT_KEY,
    *UNIT_ATTRIBUTES,
    *PROJECT_ATTRIBUTES,
    "filings",
)
# Grouping key of each row count table. Each table has the same name as its measure column.
_ROW_COUNT_KEYS = {"company_rows": "cnpj", "project_rows": _PROJECT_KEY}


def partner_entries(basis: ReportBasis) -> DataFrame:
    """Count the identical report rows (``report_rows``) per project, tax ID and set of company attributes."""
    link_counts = (
        weighted_links(basis, basis.contracted)
        .groupBy(_PROJECT_KEY, "cnpj")
        .agg(F.sum("entries").alias("entries"))
    )
    company_counts = (
        basis.companies.withColumn("known_cnpj", F.col("cnpj"))
        .groupBy("cnpj", *_COMPANY_ATTRIBUTES)
        .count()
    )
    joined = basis.links.join_companies(
        link_counts, company_counts, null_safe=True, crowded=basis.crowded_companies
    )
    return joined.select(
        *_ENTRY_COLUMNS, F.expr("entries * coalesce(count, 1)").alias("report_rows")
    )


def _sum_report_rows(entries: DataFrame, name: str) -> DataFrame:
    return group_by_non_null_key(entries, _ROW_COUNT_KEYS[name]).agg(
        F.sum("report_rows").alias(name)
    )


def _to_change_log(refresh_no: int, delta: DataFrame) -> DataFrame:
    return delta.select(
        F.lit(refresh_no).alias("refresh_no"),
        *_ENTRY_COLUMNS,
        F.col("report_rows").alias("rows_gained"),
    )


def has_company_report(state: TableSetVersion) -> bool:
    """Return whether the company report is maintained alongside this project report."""
    return ENTRIES in state


def init_company_report(draft: Draft, basis: ReportBasis) -> None:
    """Write the partner entries and row counts for all projects, and create an empty change log."""
    entries = draft.replace(
        ENTRIES, partner_entries(basis), key_bucket_layout(draft, _PROJECT_KEY)
    )
    run_concurrently(
        draft.spark,
        *[
            partial(
                draft.replace,
                name,
                _sum_report_rows(entries, name),
                key_bucket_layout(draft, key),
            )
            for name, key in _ROW_COUNT_KEYS.items()
        ],
        partial(
            draft.replace, ENTRY_LOG, _to_change_log(0, draft.read(ENTRIES, parts=[]))
        ),
    )


def replace_entries(
    draft: Draft, refresh_no: int, projects: KeyLookup, basis: ReportBasis
) -> None:
    """Replace the stored entries for ``projects`` with those from ``basis``, and log the changes under ``refresh_no``."""
    delta = net_sums(_ENTRY_COLUMNS, partner_entries(basis), projects.rows(ENTRIES))
    staged_delta, buckets = stage_with_buckets(draft, delta, [_PROJECT_KEY])
    if not buckets:
        return
    affected, unaffected = projects.split(draft.read(ENTRIES, buckets))
    updated_entries = net_sums(_ENTRY_COLUMNS, affected.unionByName(staged_delta))
    run_concurrently(
        draft.spark,
        partial(
            patch_buckets,
            draft,
            ENTRIES,
            unaffected,
            updated_entries,
            [_PROJECT_KEY],
            buckets,
        ),
        partial(draft.append, ENTRY_LOG, _to_change_log(refresh_no, staged_delta)),
        *[
            partial(
                adjust_sums, draft, name, [key], _sum_report_rows(staged_delta, name)
            )
            for name, key in _ROW_COUNT_KEYS.items()
        ],
    )


def _split_into_blocks(entries: DataFrame) -> DataFrame:
    """Split entries into blocks of at most ``ENTRIES_PER_BLOCK`` report rows. Only oversized entries are repartitioned."""
    is_oversized = F.col("report_rows") > ENTRIES_PER_BLOCK
    blocks = (
        entries.filter(is_oversized)
        .withColumn(
            "rows_left",
            F.expr(f"explode(sequence(report_rows, 1, -{ENTRIES_PER_BLOCK}))"),
        )
        .repartition(get_shuffle_partitions(entries), *_ENTRY_COLUMNS, "rows_left")
        .select(
            *_ENTRY_COLUMNS,
            F.least("rows_left", F.lit(ENTRIES_PER_BLOCK)).alias("report_rows"),
        )
    )
    return entries.filter(~is_oversized).unionByName(stage(blocks, "entry-blocks"))


def read_company_report(state: TableSetVersion) -> DataFrame:
    """Return the company report in its published schema. No input sheets are read, and wide rows are exploded last."""
    published_names = PROJECT_REPORT.layout.names
    projects = state.read(PROJECT_REPORT.name).select(
        [F.col(published_names[name]).alias(name) for name in _PROJECT_COLUMNS]
    )
    flagged_projects = projects.join(
        state.read("project_rows"), _PROJECT_KEY
    ).withColumn("cooperative", cooperative("project_rows"))
    blocks = Links(_split_into_blocks(state.read(ENTRIES)), weight="report_rows")
    joined = blocks.join_projects(
        blocks.join_companies(blocks.sheet, state.read("company_rows")),
        flagged_projects,
    )
    return conform(
        joined.withColumn("entry", F.expr("explode(sequence(1, report_rows))")),
        COMPANY_REPORT.layout,
    )
