"""Tests for reading and writing workbooks. The corrupt files are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from quartermill.definitions import build_job_sql
from quartermill.period import CURRENT_PERIOD, CURRENT_RUN_TIME
from quartermill.plans.delivery.workbook_close import (
    close_from_workbooks,
    period_close_from_workbooks,
)
from quartermill.plans.landing.table_load import read_loaded_table, workbook_table_load
from quartermill.plans.landing.workbooks import workbook_ingest, workbook_validation
from quartermill.plans.views.transfers import landed_sheet_sizes
from quartermill.session import literal_table
from quartermill.sinks.snapshots import Snapshots
from quartermill.sinks.tables import CatalogTables
from quartermill.sinks.workbooks import MAX_CELL_CHARACTERS, export_workbooks
from quartermill.sources.schemas import (
    AMOUNT_COLUMNS,
    DATE_TEXT_COLUMNS,
    WORKBOOK_SCHEMAS,
)
from quartermill.sources.tables import read_table
from quartermill.sources.workbooks import ingest_workbooks, read_workbooks
from quartermill.streaming.link_ingest import stream_workbook_ingest
from tests.support import assert_matches_sql, bag, get_latest_job_id, write_inputs
from tests.workbook_files import (
    make_landing_rows,
    read_workbook,
    row_xml,
    make_workbook,
    workbook_from_xml,
)

# Cell XML, followed by its expected value when parsed as a string, a date and a decimal amount.
CELLS = [
    ('<c t="s"><v>0</v></c>', " NA ", None, None),
    ('<c t="s"><v>1</v></c>', "rich text", None, None),
    (
        '<c t="inlineStr"><is><t>5/1/2024</t></is></c>',
        "5/1/2024",
        date(2024, 1, 5),
        None,
    ),
    ('<c t="inlineStr"><is><t>12.5</t></is></c>', "12.5", None, None),
    (
        '<c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c>',
        "a\r_x0041_",
        None,
        None,
    ),
    ('<c t="str"><f>A1</f><v>result</v></c>', "result", None, None),
    (
        "<c><v>4.815162900100E+12</v></c>",
        "4815162900100",
        None,
        Decimal("4815162900100"),
    ),
    ("<c><v>35.0</v></c>", "35", None, Decimal(35)),
    (
        "<c><v>1234.5699999999999</v></c>",
        "1234.5699999999999",
        None,
        Decimal("1234.57"),
    ),
    ("<c><v>1E+300</v></c>", "1E+300", None, None),
    ('<c s="1"><v>45296.75</v></c>', "2024-01-05T18:00:00", date(2024, 1, 5), None),
    ('<c s="2"><v>59</v></c>', "1900-02-28", date(1900, 2, 28), None),
    ('<c s="3"><v>45296</v></c>', "45296", None, Decimal(45296)),
    (
        '<c t="d"><v>2024-01-05T10:00:00</v></c>',
        "2024-01-05T10:00:00",
        date(2024, 1, 5),
        None,
    ),
    ('<c t="b"><v>1</v></c>', "TRUE", None, None),
    ('<c t="e"><v>#N/A</v></c>', None, None, None),
    ('<c s="1"/>', None, None, None),
]


def ingest(spark, schema, *contents):
    files_df = literal_table(
        spark, list(enumerate(contents)), "file int, file_content binary"
    )
    return ingest_workbooks(files_df, StructType.fromDDL(schema), ["file"])


def test_ingest_parses_each_cell_type(spark):
    rows = row_xml(1, ["text", "day", "amount"]) + "".join(
        f"<row>{xml * 3}<c><v>0</v></c></row>" for xml, *_ in CELLS
    )
    shared_strings = "<si><t> NA </t></si><si><r><t>rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh></si>"
    df = ingest(
        spark,
        "text string, day date, amount decimal(18,2)",
        workbook_from_xml(rows, shared_strings),
    )
    assert bag(df, "sheet_row", "text", "day", "amount") == Counter(
        (row_num, *cell[1:]) for row_num, cell in enumerate(CELLS, 2)
    )


def test_ingest_handles_irregular_headers_blank_rows_and_corrupt_files(spark):
    valid = make_workbook(
        [
            ["extra", None, "day", "day"],
            [None, None, "1/2/2024", "3/4/2024"],
            [""],
            [None, "stray"],
        ]
    )
    epoch_1904 = workbook_from_xml(
        row_xml(1, ["day"]) + '<row><c s="1"><v>1</v></c></row>',
        "",
        '<workbookPr date1904="1"/>',
    )
    malformed = workbook_from_xml(
        row_xml(1, ["day"]) + row_xml(2, ["1/1/2024"]) + "<row"
    )
    df = ingest(
        spark,
        "day date",
        valid,
        epoch_1904,
        make_workbook([["day"]]),
        make_workbook([[], ["day"]]),
        malformed,
        valid[:-30],
        b"",
    )
    assert bag(
        df.selectExpr("file", "sheet_row", "day", "substring_index(reason, ':', 1)")
    ) == Counter(
        [
            (0, 2, date(2024, 2, 1), None),
            (0, 4, None, None),
            (1, 2, date(1904, 1, 2), None),
            (3, None, None, "missing_columns"),
            *((file_id, None, None, "unreadable") for file_id in (4, 5, 6)),
        ]
    )


def test_row_of_error_cells_is_read_as_nulls(spark):
    rows = (
        row_xml(1, ["a", "extra"])
        + '<row><c t="e"><v>#N/A</v></c></row><row><c/><c t="e"><v>#REF!</v></c></row>'
    )
    df = ingest(spark, "a string", workbook_from_xml(f"{rows}<row><c/></row>"))
    assert bag(df, "sheet_row", "a") == Counter([(2, None), (3, None)])


def test_large_sheet_is_read_in_full_or_rejected_if_truncated(spark):
    rows = row_xml(1, ["a"]) + "".join(
        row_xml(row_num, [row_num]) for row_num in range(2, 5_002)
    )
    df = ingest(
        spark, "a bigint", workbook_from_xml(rows), workbook_from_xml(rows + "<row")
    )
    assert bag(df, "file", "a") == Counter(
        [(1, None), *((0, row_num) for row_num in range(2, 5_002))]
    )


def typed(column, value):
    if column in AMOUNT_COLUMNS:
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if isinstance(value, Decimal) and abs(value) < 1e16
            else None
        )
    if not column.startswith("data_"):
        return None if value is None else str(value)
    if isinstance(value, str) and re.fullmatch(r"\d\d?/\d\d?/\d{4}", value):
        try:
            return datetime.strptime(value, "%d/%m/%Y").date()
        except ValueError:
            return None
    return value if isinstance(value, date) else None


def read_landed_files(data_dir):
    """Yield each landed file with its header, raw rows and typed rows, where available."""
    for file in pq.read_table(f"{data_dir}/planilhas.parquet").to_pylist():
        file["table"] = (
            file["file_name"][:-5] if file["file_name"].endswith(".xlsx") else None
        )
        file["required"] = (
            WORKBOOK_SCHEMAS[file["table"]].names
            if file["table"] in WORKBOOK_SCHEMAS
            else None
        )
        try:
            rows = read_workbook(file["file_content"])
        except Exception:
            yield {**file, "header": None, "typed": {}}
            continue
        header = rows.pop(1, {})
        rows = {
            row_num: {name: row.get(col_ref) for col_ref, name in header.items()}
            for row_num, row in rows.items()
        }
        is_valid = file["required"] and set(file["required"]) <= set(header.values())
        typed_rows = {
            row_num: {name: typed(name, row[name]) for name in file["required"]}
            for row_num, row in rows.items()
            if is_valid
        }
        yield {
            **file,
            "header": list(header.values()),
            "rows": rows,
            "typed": typed_rows,
        }


def expected_input_rows(data_dir):
    """Build the expected rows of the seven input tables from the landed files."""
    files = [
        file
        for file in read_landed_files(data_dir)
        if file["folder_path"] in ("origem", "apoio")
    ]
    files.sort(key=lambda file: file["folder_path"] == "apoio")
    deduplicated_files = {
        (file["remessa_id"], file["file_name"]): file for file in files
    }.values()
    tables = defaultdict(list)
    for file in sorted(deduplicated_files, key=lambda file: file["planilha_id"]):
        for row in file["typed"].values():
            tables[file["table"]].append(
                row
                | {
                    name: f"{row[name]:%d/%m/%Y}"
                    for name in DATE_TEXT_COLUMNS
                    if row.get(name)
                }
            )
    return tables


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_of_landed_portfolios(spark, data_dir):
    files = [
        file for file in read_landed_files(data_dir) if file["table"] == "portfolio"
    ]
    expected = [
        (f["planilha_id"], row_num, *row.values())
        for f in files
        for row_num, row in f["typed"].items()
    ]
    assert expected and bag(workbook_ingest(spark, data_dir)) == Counter(expected)


def test_streaming_ingest_of_landed_links(spark, medium_dir):
    files = [
        file
        for file in read_landed_files(medium_dir)
        if file["table"] == "projetos_empresas"
    ]
    expected = [
        (f["planilha_id"], row_num, f["remessa_id"], *row.values())
        for f in files
        for row_num, row in f["typed"].items()
    ]
    assert bag(stream_workbook_ingest(spark, medium_dir)) == Counter(expected)


def test_validation_of_landed_files(spark, data_dir, tmp_path):
    def validate_file(file):
        if not file["required"] or file["header"] is None:
            return "unreadable" if file["required"] else "ignored", None, None, None
        required = set(file["required"])
        header = set(file["header"])
        missing, extra = (
            "; ".join(sorted(names)) for names in (required - header, header - required)
        )
        return "missing_columns" if missing else "ok", missing, extra, len(file["rows"])

    expected = [
        (file["planilha_id"], file["file_name"], *validate_file(file))
        for file in read_landed_files(data_dir)
    ]
    assert bag(workbook_validation(spark, data_dir, str(tmp_path))) == Counter(expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined_files"))
    assert bag(quarantine_df, "planilha_id") == Counter(
        row[:1] for row in expected if row[2] not in ("ok", "ignored")
    )


def test_table_load_of_landed_files(spark, medium_dir):
    row_counts, non_null_counts = Counter(), Counter()
    for file in read_landed_files(medium_dir):
        if file["folder_path"] == "origem" and file["table"] and file["header"]:
            row_counts[file["table"]] += len(file["rows"])
            for name in file["header"]:
                column = re.sub(r"[^\0-~]", "", name)
                non_null_counts[file["table"], column] += sum(
                    row[name] is not None for row in file["rows"].values()
                )
    expected = [
        (table, column, row_counts[table], count)
        for (table, column), count in non_null_counts.items()
    ]
    assert bag(workbook_table_load(spark, medium_dir)) == Counter(expected)


def test_table_load_appends_evolves_schema_and_skips_invalid_headers(spark, tmp_path):
    def load_sheets(folder, *sheets):
        files = make_landing_rows(
            *[("_a [1]: b*.xlsx", make_workbook(sheet)) for sheet in sheets]
        )
        stats_df = workbook_table_load(
            spark,
            write_inputs(tmp_path / folder, planilhas=files),
            str(tmp_path / "out"),
        )
        return set(bag(stats_df, "column_name", "row_count", "filled_count"))

    assert load_sheets(
        "first", [["Ação", "x.y"], [1, None]], [["é"], [1]], [["Ação", "Ao"], [1, 2]]
    ) == {("Ao", 1, 1), ("x.y", 1, 0)}
    skipped_df = spark.read.parquet(str(tmp_path / "out" / "skipped_files"))
    assert set(bag(skipped_df, "planilha_id", "reason")) == {
        (1, "empty_column_name"),
        (2, "repeated_column_name"),
    }
    assert bag(
        read_loaded_table(spark, str(tmp_path / "out"), "_a [1]: b*")
    ) == Counter([(1, None)])
    assert load_sheets("second", [["ao", "Ao"], ["p", "q"]]) == {
        ("Ao", 2, 2),
        ("x.y", 2, 0),
        ("ao", 2, 1),
    }


def test_table_load_infers_column_types_without_data_loss(spark, tmp_path):
    cells = '<c><v>4.8151629001E+12</v></c><c s="1"><v>45296.75</v></c><c s="1"><v>45296</v></c><c><v>0.5</v></c>'
    sheet = (
        row_xml(1, ["id", "at", "day", "share"])
        + f"<row>{cells}</row>"
        + row_xml(3, ["007", None, None, 2])
    )
    files = make_landing_rows(
        ("t.xlsx", workbook_from_xml(sheet)),
        ("t.xlsx", make_workbook([["id"], [None, "stray"]])),
    )
    workbook_table_load(
        spark, write_inputs(tmp_path / "data", planilhas=files), str(tmp_path)
    )
    assert bag(read_loaded_table(spark, str(tmp_path), "t")) == Counter(
        [
            ("4815162900100", datetime(2024, 1, 5, 18), date(2024, 1, 5), 0.5),
            ("007", None, None, 2.0),
        ]
    )
    assert bag(spark.read.parquet(f"{tmp_path}/skipped_files")) == {
        (1, "t.xlsx", "empty_column_name"): 1
    }


def test_table_load_job_count_does_not_scale_with_table_count(spark, tmp_path):
    def count_spark_jobs(num_tables):
        files = make_landing_rows(
            *[
                (f"t{i}.xlsx", make_workbook([[f"c{i}"], [1]]))
                for i in range(num_tables)
            ]
        )
        data_dir = write_inputs(tmp_path / str(num_tables), planilhas=files)
        last_job_id = get_latest_job_id(spark)
        assert len(workbook_table_load(spark, data_dir).collect()) == num_tables
        return get_latest_job_id(spark) - last_job_id

    assert count_spark_jobs(25) <= count_spark_jobs(2) + 2


def test_close_from_workbooks_publishes_and_backs_up_all_reports(
    spark, medium_dir, tmp_path
):
    expected_inputs = write_inputs(
        tmp_path / "expected", **expected_input_rows(medium_dir)
    )
    args = (
        read_table(spark, medium_dir, "planilhas"),
        str(tmp_path / "out"),
        CURRENT_PERIOD,
        CURRENT_RUN_TIME,
    )
    backups = Snapshots(spark, str(tmp_path / "out" / "workbook_backups"))
    tables = CatalogTables(spark, str(tmp_path / "tables"))
    for name, export in close_from_workbooks(*args, tables).items():
        assert_matches_sql(
            tables.read(f"202409_{name}").union(export.rejects),
            expected_inputs,
            build_job_sql(name),
        )
        assert_matches_sql(
            export.rows().union(export.rejects), expected_inputs, build_job_sql(name)
        )
        published = Counter(
            (path.name, path.read_bytes())
            for path in Path(export.folder).glob("*.xlsx")
        )
        assert (
            bag(
                backups.restore("2024.11.05_13h04m05s", name),
                "relative_path",
                "file_content",
            )
            == published
        )
    with pytest.raises(FileExistsError):
        close_from_workbooks(*args)


def test_close_from_messy_workbooks(spark, messy_dir, tmp_path):
    tables = expected_input_rows(messy_dir)
    assert dict(landed_sheet_sizes(spark, messy_dir).collect()) == {
        name: len(rows) for name, rows in tables.items()
    }
    indicators_df = period_close_from_workbooks(spark, messy_dir)
    assert_matches_sql(
        indicators_df,
        write_inputs(tmp_path, **tables),
        build_job_sql("unit_indicators"),
    )


EXPORT_SCHEMA = "id bigint, series string, text string, day date, amount decimal(28,2)"
EXPORT_ROWS = [
    (1, "a/b", ' <&>"007" \r\n\t', date(2024, 2, 29), Decimal("9999999999999999.99")),
    (2, "a/b", "=1+1", date(1900, 3, 1), Decimal("-0.01")),
    (3, "a/b", "\x00\x1f_x0041_😀", date(9999, 12, 31), None),
    (4, None, "x" * MAX_CELL_CHARACTERS, date(1899, 1, 1), Decimal(0)),
    (5, "(none)", None, None, None),
]


def test_export_respects_size_limits_and_round_trips(spark, tmp_path):
    oversized_row = (6, "a/b", "x" * (MAX_CELL_CHARACTERS + 1), None, None)
    df = literal_table(spark, [oversized_row, *reversed(EXPORT_ROWS)], EXPORT_SCHEMA)
    export = export_workbooks(
        df, str(tmp_path / "sa ída"), "t", ["id"], series="series", rows_per_file=2
    )
    assert bag(export.rejects) == Counter([oversized_row])
    assert bag(read_workbooks(spark, export.folder, df.schema), *df.columns) == Counter(
        EXPORT_ROWS
    )
    sheets = {
        path.name: read_workbook(path.read_bytes())
        for path in Path(export.folder).glob("*.xlsx")
    }
    assert {
        name: [row["A"] for row in sheet.values()] for name, sheet in sheets.items()
    } == {
        "t_a%2Fb_00001.xlsx": ["id", 1, 2],
        "t_a%2Fb_00002.xlsx": ["id", 3],
        "t_(none)_00001.xlsx": ["id", 4],
        "t_%28none%29_00001.xlsx": ["id", 5],
    }
    assert tuple(sheets["t_a%2Fb_00001.xlsx"][2].values()) == EXPORT_ROWS[0]


def test_export_replaces_previous_files_and_is_deterministic(spark, tmp_path):
    def export_rows(rows):
        export_workbooks(
            literal_table(spark, rows, EXPORT_SCHEMA),
            str(tmp_path),
            "t",
            ["id"],
            rows_per_file=3,
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / "t").rglob("t_*.xlsx")
        }

    first_export = export_rows(EXPORT_ROWS)
    (tmp_path / "t" / "notes.xlsx").write_bytes(b"not ours")
    assert len(first_export) == 2 and export_rows(EXPORT_ROWS[::-1]) == first_export
    assert {
        name: list(read_workbook(content)) for name, content in export_rows([]).items()
    } == {"t_00001.xlsx": [1]}
    assert (tmp_path / "t" / "notes.xlsx").read_bytes() == b"not ours"
    assert [path.read_bytes() for path in tmp_path.glob("superseded/*/*")] == [
        first_export["t_00002.xlsx"]
    ]


def test_strict_read_fails_on_corrupt_workbook(spark, tmp_path):
    (tmp_path / "cut.xlsx").write_bytes(b"PK")
    with pytest.raises(Exception, match="cut.xlsx: unreadable"):
        read_workbooks(spark, str(tmp_path), StructType.fromDDL("a string")).collect()
