"""What changed between two editions of a wide table whose key may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions import quoted
from quartermill.operators.joins import lookup
from quartermill.operators.skew import HotKeys, is_small
from quartermill.storage import stage


def _row_counts() -> list[Column]:
    return [
        F.count_if(F.col("_side") == side).alias(name)
        for name, side in (("rows_old", -1), ("rows_new", 1))
    ]


def edition_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The differences of two stored tables per ``key``, null included, each with its ``rows_old`` and ``rows_new``.

    The ``change_kind`` of a whole key is ``added``, ``removed``, or ``recounted`` if it has another number of rows. For
    a key of both editions, each ``value`` that only one of them has in a column is ``withdrawn`` or ``introduced``.

    Keys are compared by a sum of row digests, so cells are shuffled only for the keys that differ.
    """
    key, columns = list(key), [name for name in old.columns if name not in key]
    both = old.withColumn("_side", F.lit(-1)).unionByName(
        new.withColumn("_side", F.lit(1))
    )
    digest = F.xxhash64(F.to_json(F.struct(*map(quoted, old.columns)))).cast(
        "decimal(20,0)"
    )
    compared = both.groupBy(*map(quoted, key)).agg(
        *_row_counts(), F.sum(digest * F.col("_side")).alias("_balance")
    )
    differing = stage(
        compared.filter("rows_old != rows_new OR _balance != 0").drop("_balance"),
        "differing-keys",
    )
    extent = F.expr(
        "CASE WHEN rows_old = 0 THEN 'added' WHEN rows_new = 0 THEN 'removed' ELSE 'recounted' END"
    )
    whole_keys = differing.filter("rows_old != rows_new").withColumn(
        "change_kind", extent
    )

    lasting = differing.filter("rows_old > 0 AND rows_new > 0").select(
        *map(quoted, key)
    )
    hot = HotKeys() if is_small(lasting) else HotKeys.of(both, key[0])
    texts = F.array(*[F.col(quoted(name)).cast("string") for name in columns]).cast(
        "array<string>"
    )
    cells = F.map_from_arrays(F.lit(columns).cast("array<string>"), texts)
    values = (
        lookup(both, lasting, key, how="semi", null_safe=True, hot=hot)
        .select(
            *map(quoted, key), "_side", F.explode(cells).alias("column_name", "value")
        )
        .groupBy(*map(quoted, key), "column_name", "value")
        .agg(*_row_counts())
        .filter("rows_old = 0 OR rows_new = 0")
        .withColumn(
            "change_kind", F.expr("if(rows_new = 0, 'withdrawn', 'introduced')")
        )
    )
    return whole_keys.unionByName(values, allowMissingColumns=True).select(
        *map(quoted, key), "change_kind", "column_name", "value", "rows_old", "rows_new"
    )
