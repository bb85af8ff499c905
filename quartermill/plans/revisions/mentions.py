"""Find the projects affected by a corrected company, unit, location or industry row.

Stored rows are bucketed by project code, so a company's links could be in any bucket. An inverted index therefore maps
each tax ID and unit name to the projects that reference (*mention*) it. Each of these two *kinds* of key is indexed
lazily on first use, and the index is append-only after that: an entry made stale by a revision causes an unnecessary
rebuild, but never an incorrect row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.operators.joins import lookup
from quartermill.operators.merging import diff_row_counts, union_all
from quartermill.plans.reports.dimensions import (
    COMPANY_PLACE_ALIASES,
    PLACE_JOIN_KEYS,
    UNIT_PLACE_ALIASES,
    clean_places,
    build_place_lookup,
)
from quartermill.plans.revisions.arrivals import Arrivals
from quartermill.sinks.key_buckets import (
    KeyLookup,
    key_bucket_layout,
    can_stage_without_shuffle,
)
from quartermill.sinks.table_sets import Draft, TableSetVersion
from quartermill.storage import stage

MENTIONS_TABLE = "mentions"

# Foreign key column from each incremental table to a company or unit.
_REFERENCE_COLUMNS = {
    "projetos_empresas": "cnpj",
    "portfolio": "unidade",
    "portfolio_revisoes": "unidade",
}
_KEY_KINDS = ("cnpj", "unidade")
# Key column and place aliases of each referenced dimension table.
_DIMENSIONS = {
    "informacoes_empresas": ("cnpj", COMPANY_PLACE_ALIASES),
    "info_unidades": ("unidade", UNIT_PLACE_ALIASES),
}


def to_index_keys(df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    """Convert a column of tax IDs or unit names to the index's ``key`` and ``kind`` columns."""
    return df.select(
        F.col(column).alias("key"), F.lit(column).alias("kind"), *extra_columns
    )


def _indexed_kinds(state: TableSetVersion) -> Sequence[str]:
    """Return the indexed key kinds. An index without ``indexed_kinds`` metadata contains all of them."""
    return (
        state.facts.get("indexed_kinds", _KEY_KINDS) if MENTIONS_TABLE in state else ()
    )


def index_mentions(draft: Draft, tables: Arrivals, kinds: Sequence[str] = ()) -> None:
    """Append the references in incremental ``tables`` to the index. ``kinds`` defaults to those already indexed.

    Duplicates are kept: lookups deduplicate them, and doing so here would add another shuffle of all references.
    """
    kinds = kinds or _indexed_kinds(draft)
    references = {
        name: column
        for name, column in _REFERENCE_COLUMNS.items()
        if name in tables and column in kinds
    }
    if index_entries := [
        to_index_keys(tables[name], column, "codigo_projeto")
        for name, column in references.items()
    ]:
        draft.append(
            MENTIONS_TABLE,
            union_all(index_entries),
            key_bucket_layout(draft, "key", "kind"),
        )


def projects_mentioning(
    draft: Draft, keys: DataFrame, kinds: Sequence[str] = _KEY_KINDS
) -> KeyLookup:
    """Return the projects that have ever referenced any of ``keys``, which must be of the given ``kinds``.

    Key matching is null-safe, as in the reports.
    """
    indexed = _indexed_kinds(draft)
    if missing := [kind for kind in kinds if kind not in indexed]:
        index_mentions(
            draft, {name: draft.read(name) for name in _REFERENCE_COLUMNS}, missing
        )
        draft.facts["indexed_kinds"] = [*indexed, *missing]
    return KeyLookup(
        draft, KeyLookup(draft, keys).rows(MENTIONS_TABLE).select("codigo_projeto")
    )


def _diff_dimension(state: TableSetVersion, name: str, sheet: DataFrame) -> DataFrame:
    """Diff a sheet against its stored version. Companies and units are co-bucketed with theirs, so large ones diff per bucket."""
    stored = state.read(name)
    key = _DIMENSIONS[name][0] if name in _DIMENSIONS else None
    diff_per_bucket = key and can_stage_without_shuffle(
        state, stored.unionByName(sheet), key
    )
    return stage(
        diff_row_counts(stored, sheet, key if diff_per_bucket else None), "corrections"
    )


def corrected_keys(
    state: TableSetVersion, sheets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys of companies and units whose attributes may change when ``sheets`` replace the stored versions.

    A key is affected if it has an inserted, deleted or updated row, or joins to such a row in a lookup table. An updated
    lookup row is matched on both its old and new key, since it changes the join result for both.
    """
    diffs = {
        name: _diff_dimension(state, name, sheet) for name, sheet in sheets.items()
    }
    affected_keys = []
    for name, (key, aliases) in _DIMENSIONS.items():
        stored = state.read(name)
        if name in diffs:
            affected_keys.append(to_index_keys(diffs[name], key))
        if "municipios" in diffs:
            cleaned = clean_places(stored, aliases)
            places = build_place_lookup(diffs["municipios"])
            affected_keys.append(
                to_index_keys(
                    lookup(
                        cleaned, places, PLACE_JOIN_KEYS, how="semi", null_safe=True
                    ),
                    key,
                )
            )
        if "cnae" in diffs and "cnae_subclasse" in stored.columns:
            industry_join_keys = {"cnae_subclasse": "subclasse2"}
            affected_keys.append(
                to_index_keys(
                    lookup(
                        stored,
                        diffs["cnae"],
                        industry_join_keys,
                        how="semi",
                        null_safe=True,
                    ),
                    key,
                )
            )
    return union_all(affected_keys)
