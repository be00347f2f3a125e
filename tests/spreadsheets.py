"""A minimal, independent XLSX writer and reader, so the library's own are not tested only against each other."""

import io
import re
import zipfile
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

from padron.sources.files import NULL_MARKERS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _links(*relationships):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{entries}</Relationships>"


def _render_rows_xml(rows):
    def render_cell(row_number, column_index, value):
        return (
            f'<c r="{chr(65 + column_index)}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if value
            else ""
        )

    return "".join(
        f'<row r="{number}">{"".join(render_cell(number, *entry) for entry in enumerate(row))}</row>'
        for number, row in enumerate(rows, 1)
    )


def workbook(sheets, shared_strings_xml=""):
    """Build an XLSX workbook and return its bytes.

    Each sheet is a list of rows of strings, or the raw XML for those rows. Worksheet parts are numbered in
    reverse tab order.
    """
    buffer = io.BytesIO()
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", _links(("a", "officeDocument", "xl/workbook.xml"))
        )
        sheets_xml = "".join(
            f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
            for name, n in sheet_ids.items()
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        sheet_rels = [
            (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
            for n in sheet_ids.values()
        ]
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _links(*sheet_rels, ("t", "sharedStrings", "sharedStrings.xml")),
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>"
        )
        for name, rows in sheets.items():
            rows_xml = rows if isinstance(rows, str) else _render_rows_xml(rows)
            archive.writestr(
                f"xl/worksheets/sheet{sheet_ids[name]}.xml",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def _extract_text(node, tag):
    text = "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def read_workbook(file, number=float):
    """Read a workbook from a path or bytes and return a dict of sheet name to rows, in tab order."""
    archive = zipfile.ZipFile(io.BytesIO(file) if isinstance(file, bytes) else file)

    def read_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            _extract_text(item, "t")
            for item in read_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cell_values = {}
        for cell in read_elements(
            "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            position = int(row), sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            value = _extract_text(cell, "v") or _extract_text(cell, "t")
            value = shared_strings[int(value)] if cell_type == "s" else value
            if value:
                cell_values[position] = (
                    None if cell_type == "e" else value if cell_type else number(value)
                )
        num_rows, num_columns = (
            max((position[axis] for position in cell_values), default=0)
            for axis in (0, 1)
        )
        sheets[sheet.getAttribute("name")] = [
            [cell_values.get((r + 1, c + 1)) for c in range(num_columns)]
            for r in range(num_rows)
        ]
    return sheets


def parse_readable_workbooks(files):
    """Parse inbox table rows into sheets of text keyed by workbook path, skipping unreadable workbooks."""
    workbooks = {}
    for file in files:
        if re.fullmatch(r"[^/]+/[^/]*\.xlsx", file["path"]):
            try:
                workbooks[file["path"]] = read_workbook(file["content"], number=str)
            except (zipfile.BadZipFile, KeyError):
                continue
    return workbooks


def expected_scan_rows(path, sheet):
    return [
        {
            "path": path,
            "row_pos": pos,
            "header": sheet[0],
            "cells": [None if cell in NULL_MARKERS else cell for cell in row],
        }
        for pos, row in enumerate(sheet[1:])
    ]


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def local(folder):
    """Return the local filesystem path of a ``Folder``."""
    return Path(folder.uri.removeprefix("file://"))


def list_workbook_names(folder):
    return {path.name for path in folder.glob("*.xlsx")}
