"""Tests for inferring workbook column types by majority vote. Edge-case cells and files are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime, time, timezone
from decimal import Decimal

import pytest

from quartermill.plans.landing.inference import infer_tables, workbook_schema_inference
from quartermill.sinks.tables import CatalogTables
from quartermill.sources.tables import read_table
from tests.support import bag, write_inputs
from tests.test_workbooks import read_landed_files, typed
from tests.workbook_files import (
    make_landing_rows,
    row_xml,
    make_workbook,
    workbook_from_xml,
)


def reference_column_profile(cells):
    """Return the type, valid and mismatched counts, sum and min/max timestamps of cells from an independent reader."""
    timestamps = [
        datetime.combine(day, time(), timezone.utc)
        for cell in cells
        if (day := typed("data_", cell))
    ]
    booleans, numbers = (
        [cell for cell in cells if isinstance(cell, cell_type)]
        for cell_type in (bool, Decimal)
    )
    if 2 * len(timestamps) > len(cells):
        return (
            "timestamp",
            len(timestamps),
            len(cells) - len(timestamps),
            None,
            min(timestamps),
            max(timestamps),
        )
    if 2 * len(booleans) > len(cells):
        return "boolean", len(booleans), len(cells) - len(booleans), None, None, None
    if 2 * len(numbers) > len(cells):
        data_type = (
            "bigint"
            if all(abs(number) < 2**63 and number % 1 == 0 for number in numbers)
            else "double"
        )
        return (
            data_type,
            len(numbers),
            len(cells) - len(numbers),
            pytest.approx(float(sum(numbers))),
            None,
            None,
        )
    return "string", len(cells), 0, None, None, None


def reference_column_profiles(data_dir):
    cells_by_column = defaultdict(list)
    for file in read_landed_files(data_dir):
        if file["folder_path"] == "origem" and file["table"] and file["header"]:
            for name in file["header"]:
                non_null_cells = [
                    row[name] for row in file["rows"].values() if row[name] is not None
                ]
                cells_by_column[
                    file["table"], re.sub(r"[^\0-~]", "", name)
                ] += non_null_cells
    return {
        column: reference_column_profile(cells)
        for column, cells in cells_by_column.items()
    }


def test_infers_column_types_by_majority_vote(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in workbook_schema_inference(spark, medium_dir).toArrow().to_pylist()
    ]
    assert {row[:2]: row[2:] for row in rows} == reference_column_profiles(medium_dir)


@pytest.mark.parametrize("order", [1, -1])
def test_preserves_all_cells_regardless_of_file_order(spark, tmp_path, order):
    header = ["at", "flag", "whole", "huge", "tied", "Tied", "_sheet_row", "blank.é"]
    first_xml = row_xml(1, header) + row_xml(
        2, ["5/1/2024", True, 2**53 + 1, "1E+19", 7, "007", "own"]
    )
    first_xml = first_xml.replace(
        't="inlineStr"><is><t>1E+19</t></is>', "><v>1E+19</v>"
    )
    first_xml += '<row><c s="1"><v>45296.75</v></c><c t="e"><v>#N/A</v></c><c><v>35.0</v></c></row>'
    second_rows = [
        ["tied", "whole", "flag", "at"],
        [True, "none", False, "31/02/2024"],
        [None, None, 1, date(9999, 12, 31)],
    ]
    files = [
        ("Ação 1.xlsx", workbook_from_xml(first_xml)),
        ("Ação 1.xlsx", make_workbook(second_rows)),
    ]
    files += [("bare.xlsx", make_workbook([["a"]])), ("cut.xlsx", b"PK")]
    data_dir = write_inputs(
        tmp_path / "data", planilhas=make_landing_rows(*files[::order])
    )
    inferred = infer_tables(read_table(spark, data_dir, "planilhas"), str(tmp_path))

    stored_names = dict(
        inferred.columns.select("table_name", "stored_table").distinct().collect()
    )
    df = (
        CatalogTables(spark, f"{tmp_path}/tables")
        .read(stored_names["Ação 1"])
        .drop("_planilha_id")
    )
    assert stored_names["bare"] == "bare" and dict(df.dtypes) == {
        **{
            "at": "timestamp",
            "flag": "boolean",
            "whole": "bigint",
            "huge": "double",
            "_sheet_row": "bigint",
        },
        **dict.fromkeys(["tied", "Tied_2", "_sheet_row_2", "blank."], "string"),
    }
    values_df = df.selectExpr(
        "unix_seconds(at)", "flag", "whole", "huge", "tied", "Tied_2", "_sheet_row"
    )
    assert bag(values_df) == Counter(
        [
            (1_704_412_800, True, 2**53 + 1, 1e19, "7", "007", 2),
            (1_704_477_600, None, 35, None, None, None, 3),
            (None, False, None, None, "TRUE", None, 2),
            (253_402_214_400, None, None, None, None, None, 3),
        ]
    )
    assert bag(
        inferred.misfit_cells, "file_name", "sheet_row", "column_name", "value"
    ) == Counter(
        ("Ação 1.xlsx", *cell)
        for cell in [(2, "whole", "none"), (2, "at", "31/02/2024"), (3, "flag", "1")]
    )
    assert bag(inferred.skipped_files, "file_name") == {("cut.xlsx",): 1}
