"""XLSX serialization: Spark renders each row as XML, and a task zips one sheet's rows into a workbook."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Sequence
from itertools import batched
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from quartermill.functions import quoted

_FORMATS = "http://schemas.openxmlformats.org"
_MAIN = f"{_FORMATS}/spreadsheetml/2006/main"
_RELATION = f"{_FORMATS}/officeDocument/2006/relationships"
_CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Display settings for dates, currency and column width.
DATE_FORMAT = "dd/mm/yyyy"
MONEY_FORMAT = '"R$" #,##0.00'
COLUMN_WIDTH = 20

_FIXED_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_FORMATS}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT}.worksheet+xml"/>'
    f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT}.styles+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_FORMATS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATION}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_FORMATS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATION}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{_RELATION}/styles" Target="styles.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATION}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><numFmts count="2">'
    f"<numFmt numFmtId='164' formatCode='{DATE_FORMAT}'/><numFmt numFmtId='165' formatCode='{MONEY_FORMAT}'/>"
    '</numFmts><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3">'
    '<xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/>'
    "</cellXfs></styleSheet>",
}
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

_TEXT_OPEN = '" t="inlineStr"><is><t xml:space="preserve">'
_TEXT_CLOSE = "</t></is></c>"

# Matches characters that are invalid in XML, and underscores that would be parsed as an XLSX _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)
# The leading UTF-8 bytes of those characters and of the carriage return.
_SUSPECT_BYTES = bytes([*range(0x09), *range(0x0B, 0x20), 0xEF]) + b"_"


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _cell_xml_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression for the XML that follows a cell's reference. It evaluates to null for null values."""
    if isinstance(data_type, StringType):
        escaped = f"replace(replace(replace({column}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
        return f"'{_TEXT_OPEN}' || {escaped} || '{_TEXT_CLOSE}'"
    if isinstance(data_type, DateType):
        # Excel serial dates are only correct from March 1900 onward, so write earlier dates as ISO 8601.
        iso_date = f"""'" t="d"><v>' || string({column})"""
        serial_date = f"""'"><v>' || datediff({column}, DATE '1899-12-30')"""
        return f"""'" s="1' || if({column} < DATE '1900-03-01', {iso_date}, {serial_date}) || '</v></c>'"""
    if isinstance(data_type, NumericType):
        style = 2 if isinstance(data_type, DecimalType) else 0
        return f"""'" s="{style}"><v>' || string({column}) || '</v></c>'"""
    raise TypeError(
        f"cells hold text, dates and numbers, but {column} is a {data_type.simpleString()}"
    )


def row_xml(schema: StructType, row_number: str) -> Column:
    """Render the columns of ``schema`` as worksheet row XML, numbered by the string column ``row_number``.

    Null cells are omitted, and strings are never interpreted as formulas.
    """
    cells = (
        f"""'<c r="{_column_letters(index)}' || {row_number} || {_cell_xml_sql(quoted(field.name), field.dataType)}"""
        for index, field in enumerate(schema)
    )
    return F.expr(
        f"""concat_ws('', '<row r="', {row_number}, '">', {", ".join(cells)}, '</row>')"""
    )


def _encode_xml(xml: str) -> bytes:
    """Escape and encode XML as UTF-8. Few rows need escaping, so a cheap byte check runs before the slower regex."""
    encoded = xml.encode()
    if len(encoded.translate(None, _SUSPECT_BYTES)) == len(encoded):
        return encoded
    return (
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", xml)
        .replace("\r", "&#13;")
        .encode()
    )


def serialize_workbook(header: Sequence[str], rows: Iterable[str]) -> bytes:
    """Serialize a workbook with ``header`` in row 1, then ``rows`` from :func:`row_xml`. Output is deterministic."""
    header_cells = (
        f'<c r="{_column_letters(i)}1{_TEXT_OPEN}{escape(name)}{_TEXT_CLOSE}'
        for i, name in enumerate(header)
    )
    widths = f'<cols><col min="1" max="{len(header)}" width="{COLUMN_WIDTH}" customWidth="1"/></cols>'
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_DECLARATION + xml).encode())
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                _encode_xml(
                    f'{_DECLARATION}<worksheet xmlns="{_MAIN}">{widths}<sheetData>'
                )
            )
            sheet.write(_encode_xml(f'<row r="1">{"".join(header_cells)}</row>'))
            for batch in batched(rows, 500):
                sheet.write(b"".join(map(_encode_xml, batch)))
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()
