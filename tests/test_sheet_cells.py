"""Tests that XLSX reads and writes run expensive conversions only on the cells that need them."""

from __future__ import annotations

from unittest.mock import Mock

from quartermill.sinks import xlsx as writing
from quartermill.sources import xlsx as reading


def test_large_sheet_converts_each_distinct_date_once(monkeypatch):
    row_numbers = range(2, 3_000)
    rows = [
        f'<row r="{n}"><c r="A{n}" s="1"><v>{45_505 + n % 2}</v></c></row>'
        for n in row_numbers
    ]
    monkeypatch.setattr(
        reading, "_date_cell", date_cell_spy := Mock(wraps=reading._date_cell)
    )
    _, *parsed_rows = reading.read_first_sheet(
        writing.serialize_workbook(["day"], rows)
    )
    assert parsed_rows == [
        (n, {0: (reading.DATE, f"2024-08-0{1 + n % 2}")}) for n in row_numbers
    ]
    assert date_cell_spy.call_count == 2


def test_escape_regex_runs_only_on_rows_that_may_need_escaping(monkeypatch):
    texts = ["plain é", "a\rb", "a\x00\x1fb", "_x0041_", "a\uffffb"]
    rows = [f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>' for text in texts]
    monkeypatch.setattr(
        writing, "_NEEDS_ESCAPE", pattern_spy := Mock(wraps=writing._NEEDS_ESCAPE)
    )
    _, *parsed_rows = reading.read_first_sheet(
        writing.serialize_workbook(["text"], rows)
    )
    assert [cells[0][1] for _, cells in parsed_rows] == texts
    assert [call.args[1] for call in pattern_spy.sub.call_args_list] == rows[1:]
