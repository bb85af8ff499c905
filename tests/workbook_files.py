"""Helpers for building and reading XLSX files in tests, independent of the library under test."""

from __future__ import annotations

import io
import re
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
EXCEL_EPOCH = date(1899, 12, 30)

# Style 1 is the built-in date format, 2 a custom date format, and 3 a number format with a "d" in its text.
STYLES = (
    f'<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>'
)


def workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", properties_xml: str = ""
) -> bytes:
    """Build a two-sheet workbook with ``rows_xml`` in the first sheet, stored after the second in the archive."""
    part_types = {
        "data": "worksheet",
        "notes": "worksheet",
        "styles": "styles",
        "strings": "sharedStrings",
    }
    relationships_xml = "".join(
        f'<Relationship Id="{n}" Type="{RELATIONSHIPS_NAMESPACE}/{t}" Target="/xl/{n}.xml"/>'
        for n, t in part_types.items()
    )
    parts = {
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties_xml}'
        '<sheets><sheet name="Z" r:id="data"/><sheet name="A" r:id="notes"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/notes.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/data.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/styles.xml": STYLES,
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def row_xml(row_number: int, values: Sequence[object]) -> str:
    def cell_xml(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value.replace(chr(1), ""))}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    cells = "".join(
        cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def make_workbook(rows: Sequence[Sequence[object]]) -> bytes:
    return workbook_from_xml(
        "".join(
            row_xml(row_number, row) for row_number, row in enumerate(rows, start=1)
        )
    )


def read_workbook(content: bytes) -> dict[int, dict[str, object]]:
    """Return the first sheet's non-empty cells by row number and column letters, parsing style 1 as dates."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    part_paths = {
        key: "xl/" + relationship.getAttribute("Target").removeprefix("/xl/")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        for key in (relationship.getAttribute("Id"), relationship.getAttribute("Type"))
    }
    strings_part = part_paths.get(f"{RELATIONSHIPS_NAMESPACE}/sharedStrings")
    shared_strings = (
        [get_text(item, "t") for item in find_elements(strings_part, "si")]
        if strings_part
        else []
    )
    rows: dict[int, dict[str, object]] = {}
    for cell in find_elements(
        part_paths[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            )
            value = re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), value
            )
        elif cell_type == "b":
            value = raw_value == "1"
        elif cell_type:
            value = "" if cell_type == "e" else raw_value
        else:
            value = (
                EXCEL_EPOCH + timedelta(int(raw_value))
                if cell.getAttribute("s") == "1"
                else Decimal(raw_value)
            )
        if value != "":
            column_letters, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            rows.setdefault(int(row_number), {})[column_letters] = value
    return rows


def make_landing_rows(*files: tuple[str, bytes]) -> list[dict]:
    """Build one landing table row per ``(name, content)`` pair, each with its own delivery ID, starting at 0."""
    return [
        {
            "planilha_id": index,
            "remessa_id": index,
            "folder_path": "origem",
            "file_name": name,
            "file_content": content,
        }
        for index, (name, content) in enumerate(files)
    ]
