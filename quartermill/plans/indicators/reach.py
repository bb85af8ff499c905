"""Exact distinct company counts, updated incrementally each quarter without rescanning earlier links.

Each company gets a stable surrogate key, so a set of companies can be encoded as a bitmap. Bitmaps are stored as one
row per non-zero 64-bit word: a small unit takes a few rows, a hot unit is distributed across tasks, and union and count
are plain aggregates. A quarter's state has five bitmaps per unit: one for each of the last four quarters, and one
covering every quarter before the state's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.dates import quarter_number
from quartermill.operators.aggregates import (
    first_non_null_values,
    group_by_non_null_key,
)
from quartermill.operators.joins import anti_join_aggregate
from quartermill.operators.layout import parse_dates
from quartermill.operators.ordering import with_global_row_number
from quartermill.operators.periods import filter_to_period_end
from quartermill.period import CURRENT_PERIOD, Period, quarter_of
from quartermill.plans.entities import Links
from quartermill.session import literal_table
from quartermill.sinks.table_sets import PartitionLayout, Draft, TableSet
from quartermill.sources.tables import read_tables
from quartermill.storage import output_folder, scratch_folder, stage

# Bitmaps for the state's quarter and the three preceding quarters.
_RECENT_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_BITMAP_COLUMNS = (*_RECENT_BITMAP_COLUMNS, "bits_before")
_BITMAP_WORD_KEYS = ("level", "unidade", "word")
_NUMBERS, _STATES = "company_numbers", "states"
_COUNT_BITMAP_EXPRS = {
    "companies_trim": "bits_0",
    "companies_year": " | ".join(_RECENT_BITMAP_COLUMNS),
    "companies_acum": "bits_0 | bits_before",
    "companies_new": "bits_0 & ~bits_before",
}


def _quarter_to_date(quarter: str) -> date:
    day = date(int(quarter[:-2]), int(quarter[-2:]), 1)
    if quarter_of(day) != quarter:
        raise ValueError(
            f"a quarter is labelled by its year and last month, like 202409, not {quarter}"
        )
    return day


def _quarters_since_contract(quarter: str) -> Column:
    """Return the number of quarters from a row's contract date to ``quarter``."""
    return quarter_number(F.lit(_quarter_to_date(quarter))) - quarter_number(
        "data_contrato"
    )


def partnerships(portfolio: DataFrame, links: DataFrame, period: Period) -> DataFrame:
    """Return ``unidade``, ``cnpj`` and ``data_contrato`` per link, resolving projects as the period's reports do."""
    contracts = filter_to_period_end(
        parse_dates(portfolio, "data_contrato"), "data_contrato", period
    )
    projects = group_by_non_null_key(contracts, "codigo_projeto").agg(
        *first_non_null_values(["unidade", "data_contrato"], ["linha"])
    )
    return Links(links).rows_with(projects).select("unidade", "cnpj", "data_contrato")


def _encode_bitmaps(draft: Draft, partners: DataFrame, quarter: str) -> DataFrame:
    """Encode one bit per partnership and level. New companies get keys in unit order to keep the bitmap words dense."""
    age = F.least(
        _quarters_since_contract(quarter), F.lit(len(_RECENT_BITMAP_COLUMNS))
    ).alias("age")
    distinct_partners = stage(
        partners.filter("cnpj IS NOT NULL").select("unidade", "cnpj", age).distinct(),
        "partnerships",
    )
    new_companies = anti_join_aggregate(
        distinct_partners.groupBy("cnpj").agg(F.min("unidade").alias("unit")),
        draft.read(_NUMBERS),
        ["cnpj"],
    )
    numbered_companies = with_global_row_number(
        stage(new_companies, "new-companies"), ["unit", "cnpj"], "position"
    )
    draft.append(
        _NUMBERS,
        numbered_companies.selectExpr(
            "cnpj", f"position - 1 + {draft.facts['companies']} AS company_no"
        ),
    )
    draft.facts["companies"] += numbered_companies.count()
    bit_mask = "shiftleft(1L, int(company_no % 64))"
    return (
        distinct_partners.join(draft.read(_NUMBERS), "cnpj")
        .selectExpr(
            "*",
            "explode(if(unidade IS NULL, array('all'), array('all', 'unit'))) AS level",
        )
        .selectExpr(
            "level",
            "if(level = 'unit', unidade, NULL) AS unidade",
            "company_no DIV 64 AS word",
            *[
                f"if(age = {age}, {bit_mask}, 0) AS {name}"
                for age, name in enumerate(_RECENT_BITMAP_COLUMNS)
            ],
            f"if(age > 0, {bit_mask}, 0) AS bits_before",
        )
    )


def _state(bitmaps: DataFrame, quarter: str) -> DataFrame:
    """Merge ``bitmaps`` into a quarter's state. A zero sentinel word marks it as stored even if it has no companies."""
    sentinel = literal_table(
        bitmaps.sparkSession,
        [("all", None, 0, *[0] * len(_BITMAP_COLUMNS))],
        bitmaps.schema.toDDL(),
    )
    merged = (
        bitmaps.union(sentinel)
        .groupBy(*_BITMAP_WORD_KEYS)
        .agg(*[F.bit_or(name).alias(name) for name in _BITMAP_COLUMNS])
    )
    return merged.withColumn("dt_ref", F.lit(quarter))


def _roll_state_forward(draft: Draft, quarter_bitmaps: DataFrame, quarter: str) -> None:
    """Write a quarter's state by shifting the previous state one quarter and merging in ``quarter_bitmaps``."""
    shifted_state = draft.read(
        _STATES, [quarter_of(_quarter_to_date(quarter), -1)]
    ).selectExpr(
        *_BITMAP_WORD_KEYS,
        "0L AS bits_0",
        *[
            f"{source} AS {target}"
            for source, target in zip(
                _RECENT_BITMAP_COLUMNS, _RECENT_BITMAP_COLUMNS[1:]
            )
        ],
        "bits_0 | bits_before AS bits_before",
    )
    state = _state(shifted_state.unionByName(quarter_bitmaps), quarter)
    draft.replace_parts(_STATES, state, PartitionLayout(F.lit(quarter)), [quarter])


class CompanyReachStore:
    """Bitmap states for consecutive quarters, stored under ``folder``. Input uses the :func:`partnerships` schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableSet(spark, folder)

    def start(self, partners: DataFrame, quarter: str) -> None:
        """Reset the store and build the initial state from all partnerships up to the end of ``quarter``."""
        with self._tables.change() as draft:
            draft.facts["companies"] = 0
            draft.replace(
                _NUMBERS,
                literal_table(draft.spark, [], "cnpj string, company_no bigint"),
            )
            bitmaps = _encode_bitmaps(
                draft, partners.filter(_quarters_since_contract(quarter) >= 0), quarter
            )
            draft.replace(
                _STATES, _state(bitmaps, quarter), PartitionLayout(F.lit(quarter))
            )

    def add(self, partners: DataFrame, quarter: str) -> None:
        """Write the state for ``quarter`` from the previous state and only that quarter's partnerships.

        Re-adding a quarter overwrites it and recomputes later states from their stored bitmaps.
        """
        stored_quarters = self._tables.current().parts(_STATES)
        previous_quarter = quarter_of(_quarter_to_date(quarter), -1)
        if previous_quarter not in stored_quarters:
            raise ValueError(f"{quarter} cannot be added before {previous_quarter}")
        with self._tables.change() as draft:
            _roll_state_forward(
                draft,
                _encode_bitmaps(
                    draft,
                    partners.filter(_quarters_since_contract(quarter) == 0),
                    quarter,
                ),
                quarter,
            )
            for later_quarter in (
                label for label in stored_quarters if label > quarter
            ):
                quarter_bitmaps = (
                    draft.read(_STATES, [later_quarter])
                    .filter("bits_0 != 0")
                    .drop("dt_ref")
                )
                _roll_state_forward(
                    draft,
                    quarter_bitmaps.withColumns(
                        dict.fromkeys(_BITMAP_COLUMNS[1:], F.lit(0))
                    ),
                    later_quarter,
                )

    def counts(self, quarters: Sequence[str]) -> DataFrame:
        """Return quarterly, trailing-year, cumulative and new company counts, per unit and across ``all`` projects."""
        snapshot = self._tables.current()
        if missing := sorted(set(quarters) - set(snapshot.parts(_STATES))):
            raise ValueError(f"the quarters {missing} have not been added")
        count_exprs = [
            F.expr(f"sum(bit_count({bitmap})) AS {name}")
            for name, bitmap in _COUNT_BITMAP_EXPRS.items()
        ]
        return (
            snapshot.read(_STATES, quarters)
            .groupBy("dt_ref", "level", "unidade")
            .agg(*count_exprs)
        )


def company_reach_roll_forward(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    period: Period = CURRENT_PERIOD,
    num_quarters: int = 3,
) -> DataFrame:
    """Compute exact distinct company counts per unit by incrementally adding the last ``num_quarters`` to stored state.

    The final quarter is added a second time to simulate a rerun of the quarter close.
    """
    initial_quarter, *added_quarters = (
        quarter_of(period.last_day, -offset) for offset in range(num_quarters, -1, -1)
    )
    partners = partnerships(
        *read_tables(spark, data_dir, "portfolio", "projetos_empresas"), period
    )
    with TableSet(
        spark, scratch_folder(spark, "partnerships-by-age")
    ).change() as staged:
        staged.replace(
            "partners",
            partners,
            PartitionLayout(
                F.least(
                    _quarters_since_contract(added_quarters[-1]), F.lit(num_quarters)
                )
            ),
        )
    store = CompanyReachStore(
        spark, f"{output_folder(spark, destination)}/company_reach"
    )
    store.start(staged.read("partners", [num_quarters]), initial_quarter)
    for quarter in [*added_quarters, added_quarters[-1]]:
        store.add(
            staged.read("partners", [added_quarters[::-1].index(quarter)]), quarter
        )
    return store.counts(added_quarters)
