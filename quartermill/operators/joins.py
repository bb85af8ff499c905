"""Equi-joins for enriching fact tables. Spark broadcasts a side only if it estimates it is small, and otherwise shuffles both."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.operators.layout import rename_columns
from quartermill.operators.skew import SALT, HotKeys

_SHARE_COLUMN = "_share"


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    *,
    how: str = "left",
    null_safe: bool = False,
    role: str | None = None,
    hot: HotKeys = HotKeys(),
    crowded: HotKeys = HotKeys(),
) -> DataFrame:
    """Join each row of ``df`` to every matching row of ``dimension``.

    ``on`` lists shared join keys, or maps keys of ``df`` to those of the dimension; a dimension key
    with a different name is kept in the output. With ``null_safe``, null keys match each other. ``role``
    prefixes the dimension's columns, so that one dimension can be joined several times. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``.

    ``hot`` and ``crowded`` are the hot values of the first join key in ``df`` and the dimension, respectively.
    A left join supports ``crowded`` only for a single join key, and each value must exist in the dimension.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if crowded and how != "inner" and (how != "left" or len(on) > 1):
        raise ValueError(
            "only an inner join, or a left join on one key, can split the dimension"
        )
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    left_key, right_key = next(iter(join_keys.items()))
    if hot:
        df, dimension, join_keys[SALT] = (
            hot.deal(df, left_key),
            hot.copy(dimension, right_key),
            SALT,
        )
    if crowded := crowded if null_safe else crowded.without_null():
        df, dimension, join_keys[_SHARE_COLUMN] = (
            crowded.copy(df, left_key, _SHARE_COLUMN),
            crowded.deal(dimension, right_key, _SHARE_COLUMN),
            _SHARE_COLUMN,
        )
    key_aliases = {
        name: f"_key_{name}" for name in join_keys if join_keys[name] == name
    }
    aliases = {
        name: f"{role}_{name}" if role else name for name in dimension.columns
    } | key_aliases
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(name)} {equality_op} {quoted(aliases[join_keys[name]])}"
        for name in join_keys
    )
    joined = df.join(rename_columns(dimension, aliases), F.expr(condition), how)
    if crowded:
        # Drop replicas that hit an empty salt bucket of the dimension; they would wrongly appear as unmatched rows.
        joined = joined.filter(
            F.isnotnull(aliases[_SHARE_COLUMN]) | ~crowded.holds(left_key)
        )
    return joined.drop(*key_aliases.values(), SALT, _SHARE_COLUMN)


def skewed_lookup(
    df: DataFrame, dimension: DataFrame, key: str, **options
) -> DataFrame:
    """Run :func:`lookup` on two materialized tables with one shared join key, detecting hot keys on both sides."""
    return lookup(
        df,
        dimension,
        [key],
        hot=HotKeys.of(df, key),
        crowded=HotKeys.of(dimension, key),
        **options,
    )


def anti_join_aggregate(
    aggregated: DataFrame, excluded_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated`` whose key is not in ``excluded_keys``, which should be distinct.

    Uses a left join because the optimizer would push an anti join below the aggregation, shuffling every row of a hot key.
    """
    flagged_keys = excluded_keys.selectExpr(*map(quoted, on), "true AS _found")
    return (
        aggregated.join(flagged_keys, list(on), "left")
        .filter("_found IS NULL")
        .drop("_found")
    )


def fill_nulls_with_zero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns, preserving their types. Labels and codes stay null."""
    return df.fillna(0, subset=list(measures))


def join_to_spine(
    spine: DataFrame, aggregates: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join ``aggregates``, each with one row per key, to ``spine`` and fill missing measures with 0."""
    joined = reduce(lambda acc, df: acc.join(df, list(on), "left"), aggregates, spine)
    return fill_nulls_with_zero(
        joined, [name for df in aggregates for name in df.columns if name not in on]
    )


def attach_child_count(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    output_col: str,
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Add each parent's child row count, or 0 if it has none. Children are aggregated before the join.

    ``hot`` holds the hot values of the first join key in ``parents``, for cases where that key is not unique.
    """
    return fill_nulls_with_zero(
        lookup(
            parents,
            children.groupBy(*on).agg(F.count("*").alias(output_col)),
            on,
            hot=hot,
        ),
        [output_col],
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    date_col: str,
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Join each event to the latest ``state`` for its key on or before the event date, or null if there is none.

    ``states`` has the columns ``key``, ``date_col`` and ``state``, with at most one row per key and date.
    Event dates are also deduplicated per key, so window partition size is bounded by the number of dates
    rather than the number of events, and each event matches at most one state.
    """
    event_dates = events.select(key, date_col).dropna().distinct()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.col("state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_states = (
        states.dropna(subset=[key, date_col])
        .unionByName(event_dates, allowMissingColumns=True)
        .withColumn("_in_force", F.last("state", ignorenulls=True).over(running_window))
        .filter(F.col("state").isNull() & F.col("_in_force").isNotNull())
        .select(key, date_col, F.col("_in_force").alias("state"))
    )
    return lookup(events, effective_states, [key, date_col], hot=hot)
