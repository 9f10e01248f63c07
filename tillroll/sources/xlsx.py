"""Read cell values from the first sheet of an .xlsx file. Runs once per workbook inside a Spark task.

Spark has no built-in Excel data source. Only values are read; styles are ignored and formulas return cached results.
"""

import io
import json
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Excel serial dates count days since this epoch.
DAY_ZERO = datetime(1899, 12, 30)
CHUNK_BYTES = 16 * 1024


def read_sheet(
    content: bytes, headers: Sequence[str], date_header: str, with_others: bool = False
) -> tuple[list[str], list[tuple]]:
    """Return the ``headers`` found in row 1, and each row with a value under them as (row number, text per header).

    For duplicate headers, the leftmost column is used. Corruption anywhere in the sheet raises, preventing partial loads.
    ``with_others`` appends each row's values from any extra columns as JSON, or None if there are none.
    """
    columns, column_specs, rows = {}, [], []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for row_no, cells in _iter_first_sheet_rows(archive):
            if row_no == 1:
                columns = {
                    cells[column]: column for column in sorted(cells, reverse=True)
                }
                column_specs = [
                    (
                        columns.get(name),
                        _format_serial_date if name == date_header else _format_number,
                    )
                    for name in headers
                ]
                continue
            values = [
                (
                    formatter(cell)
                    if type(cell := cells.get(index)) is float
                    else cell or None
                )
                for index, formatter in column_specs
            ]
            if any(values):
                extras = (
                    [_extra_cells_to_json(cells, columns, headers)]
                    if with_others
                    else []
                )
                rows.append((row_no, *values, *extras))
    return [header for header in headers if header in columns], rows


def _extra_cells_to_json(
    cells: dict, columns: dict, headers: Sequence[str]
) -> str | None:
    def format_cell(cell: str | float | None) -> str | None:
        return _format_number(cell) if type(cell) is float else cell

    extras = {
        format_cell(name): format_cell(cells.get(index))
        for name, index in columns.items()
        if name not in headers
    }
    non_empty = {name: value for name, value in extras.items() if name and value}
    return (
        json.dumps(non_empty, sort_keys=True, ensure_ascii=False) if non_empty else None
    )


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str | float | None]]]:
    members = archive.namelist()
    workbook_path = (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in members
        else "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    namespace = first_sheet.tag.removesuffix("sheet")
    sheet_path = next(
        relationships[value]
        for name, value in first_sheet.attrib.items()
        if name.endswith("}id")
    )
    sst_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    shared_strings = (
        [
            _extract_text(item, namespace)
            for item in _iter_children(archive, sst_path, "{*}sst")
        ]
        if sst_path in members
        else []
    )

    row_no = 0
    for row in _iter_children(archive, sheet_path, "{*}worksheet/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        if not 0 < row_no < 2**31:
            raise ValueError(f"row number {row_no} is out of range")
        for cell in row.findall(namespace + "c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _cell_value(cell, shared_strings, namespace)
        yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        paths[relationship.get("Id")] = paths[
            posixpath.basename(relationship.get("Type"))
        ] = path
    return paths


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Yield an element's children, parsing incrementally and discarding them to keep memory usage bounded."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                # The last child may be only partially parsed.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").encode():
        number = number * 26 + letter % 32
    return number


def _cell_value(
    cell: Element, shared_strings: list[str], namespace: str
) -> str | float | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        return "".join(
            _extract_text(item, namespace) for item in cell.findall(namespace + "is")
        )
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return (
        float(raw_value)
        if cell_type == "n"
        else shared_strings[int(raw_value)] if cell_type == "s" else raw_value
    )


def _extract_text(item: Element, namespace: str) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        element.findtext(namespace + "t", "")
        for element in [item, *item.findall(namespace + "r")]
    )


def _format_number(number: float) -> str:
    """Format as the shortest plain decimal. Equal numbers must produce identical strings for deduplication to work."""
    text = repr(number + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _format_serial_date(days: float) -> str:
    try:
        return (DAY_ZERO + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return repr(days)
