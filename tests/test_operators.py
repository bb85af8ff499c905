"""Test the generic operators against plain Python, with thresholds low enough to trigger skew handling."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.operators import layout
from quartermill.operators.aggregates import explode_lists, ordered_concat
from quartermill.operators.joins import lookup
from quartermill.operators.ordering import (
    with_group_row_number,
    with_offset_columns,
    with_global_row_number,
)
from quartermill.operators.ranking import get_top_n_rows
from quartermill.operators.skew import HotKeys, broadcast_if_small, salted_join
from quartermill.session import literal_table, setting
from quartermill.storage import stage
from tests.support import bag

# A third of the rows have the key "hot" and a sixth have a null key.
ROWS = [
    (["hot", "hot", None, "a", "b", f"k{value % 50}"][value % 6], value)
    for value in Random(0).sample(range(5000), 600)
]


@pytest.fixture
def skewed(spark):
    """Stage ROWS in several files, with AQE coalescing disabled so that groups span shuffle partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield stage(literal_table(spark, ROWS, "key string, value int").repartition(6))


def sorted_groups():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] or "", row[1]))
    return {
        key: [value for _, value in rows]
        for key, rows in groupby(sorted_rows, key=lambda row: row[0])
    }


def test_global_row_number_is_consecutive_across_partitions(skewed):
    expected = enumerate(sorted((value for _, value in ROWS), reverse=True), start=1)
    assert bag(
        with_global_row_number(skewed, [F.desc("value")], "at"), "at", "value"
    ) == Counter(expected)


@pytest.mark.parametrize("hot_rows", [0, 50, 10_000])
def test_group_row_number_is_independent_of_skew_threshold(skewed, hot_rows):
    expected = [
        (key, value, row_number)
        for key, values in sorted_groups().items()
        for row_number, value in enumerate(values, 1)
    ]
    assert bag(
        with_group_row_number(skewed, ["key"], ["value"], "at", hot_rows)
    ) == Counter(expected)


@pytest.mark.parametrize("offset", [-1, 1])
def test_lag_and_lead_respect_group_boundaries(skewed, offset):
    expected = [
        (key, value, dict(enumerate(values)).get(index + offset))
        for key, values in sorted_groups().items()
        for index, value in enumerate(values)
    ]
    result_df = with_offset_columns(
        skewed, ["key"], ["value"], offset, {"value": "other"}, "at", hot_rows=50
    )
    assert bag(result_df, "key", "value", "other") == Counter(expected)


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_n_rows_per_group(spark, skewed, capsys, threshold):
    expected = [
        (key, value, rank)
        for key, values in sorted_groups().items()
        for rank, value in enumerate(values[:3], 1)
    ]
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", threshold):
        top_df = get_top_n_rows(skewed, ["key"], ["value"], 3, "rank")
        assert bag(top_df) == Counter(expected)
        top_df.explain()
    assert ("3, Partial" in capsys.readouterr().out) == (threshold == "1000")


def test_hot_key_detection_runs_only_on_large_tables(spark, skewed):
    assert not HotKeys.of(skewed, "key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert set(HotKeys.of(skewed, "key").slices) == {"hot", None, "a", "b"}
        assert not HotKeys.of(skewed, "value")
        assert broadcast_if_small(skewed, skewed) is skewed


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(60_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts_df = facts_df.groupBy("key").count()

    def get_max_partition_rows(hot_keys):
        partition_counts_df = (
            salted_join(facts_df, key_counts_df, "key", hot_keys)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"))
        )
        return max(row.rows for row in partition_counts_df.collect())

    with setting(spark, "spark.sql.shuffle.partitions", "16"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        assert get_max_partition_rows(HotKeys()) > 20_000
        assert get_max_partition_rows(HotKeys.of(facts_df, "key")) < 2 * 60_000 / 16


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salting_preserves_lookup_results(spark, skewed, how, null_safe):
    dimension_df = literal_table(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("k5", 4)], "key string, label int"
    )
    unsalted_df, salted_df = (
        lookup(
            skewed,
            dimension_df,
            ["key"],
            how=how,
            null_safe=null_safe,
            role="dim",
            hot=hot_keys,
        )
        for hot_keys in (HotKeys(), HotKeys({"hot": 3, "a": 2, None: 3}))
    )
    assert unsalted_df.columns == salted_df.columns and bag(unsalted_df) == bag(
        salted_df
    )
    if how == "inner":
        assert any(key is None for key, *_ in bag(unsalted_df)) == null_safe


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salting_both_sides_preserves_lookup_results(spark, skewed, how, null_safe):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("k5", 4), ("b", 5)]
    join = partial(
        lookup,
        skewed,
        literal_table(spark, rows, "key string, label int"),
        ["key"],
        how=how,
        role="dim",
    )
    salted_df = join(
        null_safe=null_safe,
        hot=HotKeys({"hot": 3, "a": 2}),
        crowded=HotKeys({"hot": 4, None: 8, "b": 2}),
    )
    assert salted_df.columns == join().columns and bag(salted_df) == bag(
        join(null_safe=null_safe)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.none() | st.text("x ç", max_size=3)),
        min_size=1,
        max_size=40,
    )
)
def test_ordered_concat_and_explode_round_trip_with_chunking(spark, items):
    df = literal_table(
        spark,
        [(index - 9, *item) for index, item in enumerate(items)],
        "at int, key string, item string",
    )
    concatenated_df = ordered_concat(
        df.repartition(3), "key", ["at"], ["item"], HotKeys({"a": 2}), piece_positions=4
    )
    expected = [
        (key, item_no, item)
        for key in "ab"
        for item_no, item in enumerate((item for k, item in items if k == key), 1)
    ]
    assert bag(
        explode_lists(concatenated_df, ["item"]), "key", "item_no", "item"
    ) == Counter(expected)


def test_conform_swaps_column_names_and_preserves_typed_dates(spark):
    df = literal_table(
        spark,
        [(1, "2/3/2024", date(2024, 5, 6), "x")],
        "a int, `b.c` string, d date, e string",
    )
    target_layout = layout.Layout(
        {"d": "d", "b.c": "a", "a": "b.c"},
        keep=["e"],
        dates=["a", "d", "absent"],
        texts=["b.c"],
    )
    assert layout.conform(df, target_layout).first().asDict() == {
        "d": date(2024, 5, 6),
        "a": date(2024, 3, 2),
        "b.c": "1",
    }


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: layout.select_columns(df, ["ID"]),
        lambda df: layout.drop_columns(df, "other"),
        lambda df: layout.rename_columns(df, {"other": "new"}),
        lambda df: layout.conform(df, layout.Layout({"id": "id"}, keep=["other"])),
    ],
)
def test_missing_column_raises(spark, operation):
    with pytest.raises(layout.MissingColumnsError):
        operation(spark.range(1))


@pytest.mark.parametrize("names", [("Ação", "Ao"), ("é", "b")])
def test_sanitize_headers_rejects_duplicate_or_empty_ascii_names(spark, names):
    with pytest.raises(ValueError, match="empty or repeated"):
        layout.sanitize_headers(spark.range(1).select("id", "id").toDF(*names))
