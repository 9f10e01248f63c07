"""Synthetic .xlsx files for the tests."""

import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted between the cell reference and the closing tag."""


def build_workbook(rows: list, truncate_sheet_at: int | None = None) -> bytes:
    """Build a workbook with the rows in its first worksheet, which is intentionally not stored as sheet1.xml."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    def render_sheet(sheet_rows: list) -> str:
        body = "".join(
            f'<row r="{row_number}">{"".join(render_cell(f"{ascii_uppercase[col_index]}{row_number}", value) for col_index, value in enumerate(row))}</row>'
            for row_number, row in enumerate(sheet_rows, 1)
            if row
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheets_xml = '<sheet name="Lines" sheetId="2" r:id="r1"/><sheet name="Draft" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([HEADER, ["draft"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows)[:truncate_sheet_at],
    }
    escaped_strings = (escape(text).replace("\r", "&#13;") for text in shared_strings)
    items = "".join(f"<si><t>{text}</t></si>" for text in escaped_strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
