"""Tests for schema evolution across incremental loads. Edge-case cells and files are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from quartermill.cli import main
from quartermill.plans.landing.evolution import (
    EvolvingTables,
    workbook_schema_evolution,
)
from quartermill.sinks.table_sets import Draft
from quartermill.sources.tables import read_table
from tests.support import bag, write_inputs
from tests.test_inference import reference_column_profiles
from tests.workbook_files import make_landing_rows, make_workbook


def test_final_schema_matches_inference_over_all_files(spark, small_dir):
    history_df = workbook_schema_evolution(spark, small_dir)
    actual = bag(
        history_df.filter("load_no = 2"),
        "table_name",
        "column_name",
        "data_type",
        "filled_count",
        "misfit_count",
    )
    assert actual == {
        (*column, *profile[:3]): 1
        for column, profile in reference_column_profiles(small_dir).items()
    }
    assert set(bag(history_df.filter("load_no = 1"), "change_kind")) == {("added",)}


def test_load_retypes_on_majority_change_and_adds_columns_without_rewrite(
    spark, tmp_path
):
    first_batch = [
        ("a.xlsx", make_workbook([["code", "size"], [1, 1], [2, 2], ["x", 3]])),
        ("b.xlsx", make_workbook([["n"], [1]])),
    ]
    second_batch = [
        ("a.xlsx", make_workbook([["size", "code"], [0.5, "y"], ["big", "z"]])),
        ("b.xlsx", make_workbook([["is.new", "n"], [True, 2]])),
        ("cut.xlsx", b"PK"),
    ]
    main(
        [
            "load-workbooks",
            write_inputs(tmp_path / "1", planilhas=make_landing_rows(*first_batch)),
            f"{tmp_path}/out",
            "--number",
            "1",
        ]
    )
    tables = EvolvingTables(spark, f"{tmp_path}/out")
    initial_files = set(tables.table("b").inputFiles())
    renumbered = [
        file | {"planilha_id": 4 - file["planilha_id"]}
        for file in make_landing_rows(*first_batch, *second_batch)
    ]
    all_files_df = read_table(
        spark, write_inputs(tmp_path / "2", planilhas=renumbered), "planilhas"
    )
    with patch.object(Draft, "widen", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        tables.load(2, all_files_df)
    assert bag(tables.table("a"), "code", "size") == {
        (1, 1): 1,
        (2, 2): 1,
        (None, 3): 1,
    }

    tables.load(2, all_files_df)
    tables.load(3, all_files_df)
    expected_rows = [("1", 1.0), ("2", 2.0), ("x", 3.0), ("y", 0.5), ("z", None)]
    assert bag(tables.table("a"), "code", "size") == dict.fromkeys(expected_rows, 1)
    assert bag(tables.table("b"), "`is.new`", "n") == {(None, 1): 1, (True, 2): 1}
    assert initial_files < set(tables.table("b").inputFiles())
    assert bag(tables.misfit_cells(), "column_name", "value") == {("size", "big"): 1}
    assert bag(tables.skipped_files(), "file_name", "load_no") == {("cut.xlsx", 2): 1}
    assert bag(tables.history().filter("load_no > 1")) == {
        (2, "a", "code", "retyped", "bigint", "string", 5, 0): 1,
        (2, "a", "size", "retyped", "bigint", "double", 4, 1): 1,
        (2, "b", "is.new", "added", None, "boolean", 1, 0): 1,
        (2, "b", "n", None, "bigint", "bigint", 2, 0): 1,
    }
    with pytest.raises(FileNotFoundError, match="no workbook called cut"):
        tables.table("cut")
