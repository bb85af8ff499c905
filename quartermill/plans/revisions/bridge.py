"""Reconcile each unit's cumulative funding between two published quarters."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.money import TOTAL_TYPE, total
from quartermill.period import CURRENT_PERIOD, PREVIOUS_PERIOD, Period
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.revisions.arrivals import (
    filter_by_arrival_date,
    read_arrivals,
    with_arrivals,
)
from quartermill.session import run_concurrently
from quartermill.sources.tables import read_inputs


def build_funding_bridge(
    old: DataFrame, new: DataFrame, period_start: date
) -> DataFrame:
    """Break down each unit's change in funding between the ``old`` and ``new`` project snapshots.

    A new project counts as ``contracted`` if it is dated on or after ``period_start``, and as ``late`` otherwise.
    A project that changes unit is transferred at its old amount and ``revalued`` in the new unit. For every unit,
    ``closing = opening + contracted + late + revalued + moved_in - moved_out - dropped``.
    """

    def to_struct(projects: DataFrame, alias: str) -> DataFrame:
        funding = (
            F.coalesce("valor_fomento", F.lit(0)).cast(TOTAL_TYPE).alias("funding")
        )
        return projects.select(
            "codigo_projeto", F.struct("unidade", "data_contrato", funding).alias(alias)
        )

    before, after = F.col("old"), F.col("new")
    in_both = before.isNotNull() & after.isNotNull()
    is_in_period = after["data_contrato"] >= period_start
    unit_changed = in_both & ~before["unidade"].eqNullSafe(after["unidade"])
    # Each step maps to (condition, snapshot whose unit the amount is attributed to, amount).
    steps = {
        "opening": (before.isNotNull(), before, before["funding"]),
        "contracted": (before.isNull() & is_in_period, after, after["funding"]),
        "late": (before.isNull() & ~is_in_period, after, after["funding"]),
        "revalued": (in_both, after, after["funding"] - before["funding"]),
        "moved_in": (unit_changed, after, before["funding"]),
        "moved_out": (unit_changed, before, before["funding"]),
        "dropped": (after.isNull(), before, before["funding"]),
        "closing": (after.isNotNull(), after, after["funding"]),
    }
    entries = [
        F.when(
            condition,
            F.struct(
                row["unidade"].alias("unidade"),
                F.lit(step).alias("step"),
                amount.alias("amount"),
            ),
        )
        for step, (condition, row, amount) in steps.items()
    ]
    return (
        to_struct(old, "old")
        .join(to_struct(new, "new"), "codigo_projeto", "full")
        .select(F.inline(F.array_compact(F.array(*entries))))
        .groupBy("unidade")
        .agg(*[total("amount", F.col("step") == step).alias(step) for step in steps])
    )


def funding_bridge(
    spark: SparkSession,
    data_dir: str,
    previous_period: Period = PREVIOUS_PERIOD,
    period: Period = CURRENT_PERIOD,
    previous_cutoff: date | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Explain each unit's change in funding by new contracts, late entries, revisions, transfers and dropped projects.

    Each snapshot includes the rows and revisions that arrived before its cutoff, which defaults to the day after
    the period's report was generated.
    """
    inputs = read_inputs(spark, data_dir)
    tables = read_arrivals(spark, data_dir)

    def build_snapshot(report_period: Period, before: date | None) -> DataFrame:
        arrivals = filter_by_arrival_date(
            tables, before=before or report_period.first_late_day
        )
        return ReportBasis(
            with_arrivals(inputs, arrivals), report_period
        ).reusable_projects("valor_fomento")

    old, new = run_concurrently(
        spark,
        partial(build_snapshot, previous_period, previous_cutoff),
        partial(build_snapshot, period, cutoff),
    )
    return build_funding_bridge(old, new, period.first_day)
