"""Parse the cells of one XLSX file within a task. Header handling, casting and validation are left to Spark."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from functools import cache, lru_cache, partial
from typing import IO
from xml.etree import ElementTree
from zipfile import ZipFile

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"

# IDs of the built-in number formats that display a number as a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MIDNIGHT = "T00:00:00"
_PARSED_BYTES = 8 << 10
_REMEMBERED_DATES = 1 << 14

Cell = tuple[str, str]
EMPTY, ERROR = (TEXT, ""), ("error", "")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        )[1:]
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the plain text or rich text runs of a string item, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    codes = {
        entry.get("numFmtId"): entry.get("formatCode", "")
        for entry in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id in codes:
            return bool(
                re.search("[dy]", _FORMAT_LITERALS.sub("", codes[format_id]).lower())
            )
        return int(format_id) in _DATE_FORMAT_IDS

    format_ids = (
        style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def _date_cell(serial: str, from_1904: bool) -> Cell:
    days = float(serial)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 30 if days >= 61 else 31)
    )
    seconds = round(days * 86_400, 3)
    if not 0 <= seconds < (datetime.max - epoch).total_seconds():
        return NUMBER, serial
    return DATE, (epoch + timedelta(seconds=seconds)).isoformat().removesuffix(
        _MIDNIGHT
    )


def _column_index(letters: str) -> int:
    last_letter_index = ord(letters[-1]) - ord("A")
    return (
        last_letter_index
        if len(letters) == 1
        else (_column_index(letters[:-1]) + 1) * 26 + last_letter_index
    )


def _rows(
    sheet: IO[bytes], data_tag: str, row_tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a sheet's row elements, pruning them from the tree. ``iterparse`` would also emit an event per cell."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("top", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(_PARSED_BYTES):
        parser.feed(chunk)
        if len(root) and (sheet_data := root[0].find(data_tag)) is not None:
            yield from [row for row in sheet_data[:-1] if row.tag == row_tag]
            del sheet_data[:-1]
    parser.close()
    yield from root.iter(row_tag)


def read_first_sheet(
    content: bytes, wanted: Collection[str] | None = None
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row of a workbook's first sheet as ``(row_number, {column_index: (kind, value)})``.

    Empty cells and error cells are omitted. Entirely empty rows are skipped, but rows with an error cell are not.
    If ``wanted`` is given, cells under other header names are skipped once a row is known to be non-empty.
    Raises if the file is corrupt.
    """
    archive = ZipFile(io.BytesIO(content))
    workbook_part = (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in archive.namelist()
        else "xl/workbook.xml"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)

    def read_optional_part(kind: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(parts[kind])
            if parts.get(kind) in archive.namelist()
            else "<none/>"
        )

    shared_strings = [
        _extract_text(item)
        for item in read_optional_part("sharedStrings").iterfind("{*}si")
    ]
    date_styles = _find_date_styles(read_optional_part("styles"))
    from_1904 = any(
        entry.get("date1904") in ("1", "true")
        for entry in workbook.iterfind("{*}workbookPr")
    )
    data_tag, row_tag, cell_tag, value_tag, inline_tag, text_tag = (
        workbook.tag.replace("}workbook", f"}}{tag}")
        for tag in ("sheetData", "row", "c", "v", "is", "t")
    )
    column_index = cache(_column_index)
    date_cell = lru_cache(_REMEMBERED_DATES)(partial(_date_cell, from_1904=from_1904))

    def parse_cell(cell: ElementTree.Element) -> Cell:
        if (inline := cell.find(inline_tag)) is not None:
            plain_text = inline.findtext(text_tag) if len(inline) == 1 else None
            return TEXT, (
                _extract_text(inline)
                if plain_text is None or "_x" in plain_text
                else plain_text
            )
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type == "e" or not value:
            return ERROR if value else EMPTY
        if cell_type == "s":
            return TEXT, shared_strings[int(value)]
        if cell_type == "n":
            return (
                date_cell(value)
                if cell.get("s", "0") in date_styles
                else (NUMBER, value)
            )
        if cell_type == "b":
            return BOOLEAN, "FALSE" if value in ("0", "false") else "TRUE"
        return (
            (DATE, value.removesuffix(_MIDNIGHT)) if cell_type == "d" else (TEXT, value)
        )

    sheet_id = next(
        value
        for key, value in workbook.find("{*}sheets/{*}sheet").items()
        if key.endswith("}id")
    )
    row_number, skipped_columns = 0, set()
    for row in _rows(archive.open(parts[sheet_id]), data_tag, row_tag):
        row_number, index, cells, has_content = (
            int(row.get("r", row_number + 1)),
            -1,
            {},
            False,
        )
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            index = column_index(address.rstrip("0123456789")) if address else index + 1
            if (
                not (has_content and index in skipped_columns)
                and (parsed_cell := parse_cell(cell)) != EMPTY
            ):
                has_content = True
                if parsed_cell is not ERROR:
                    cells[index] = parsed_cell
        if has_content:
            yield row_number, cells
        if row_number == 1 and wanted is not None:
            skipped_columns = {
                index for index, (_, name) in cells.items() if name not in wanted
            }
