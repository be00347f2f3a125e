"""Decoding of a single .xlsx file inside a Spark task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import repeat
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax import saxutils

import numpy as np
import pyarrow as pa

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_CHUNK_BYTES = 16_384
_VALUES_PER_CHUNK = 65_536
_UP_TO_LAST_ITEM = re.compile(rb".*</(?:\w+:)?(?:row|si)>", re.DOTALL)

# OOXML escape sequence for characters that XML cannot represent. Surrogates are not characters, so they are excluded.
_ESCAPE = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")

# Most sheets use only a few common cell encodings. Up to this size, such sheets are parsed with a single
# regex, which is several times faster than the XML parser. The last group captures any unsupported markup.
_PLAIN_SHEET_BYTES = 4 * 1024 * 1024
_PLAIN_CHARS = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]*+"
_PLAIN_TEXT = rf"{_PLAIN_CHARS}(?:|(?:&(?:amp|lt|gt);{_PLAIN_CHARS})++)"
_FORMULA = rf"(?:<f>{_PLAIN_TEXT}</f>|)"
_PLAIN_CELL = re.compile(
    r'(?:</row><row r="(\d{1,7})"(?: spans="[\d:]*+"|)>|)<c r="([A-Z]{1,3})\d++"(?: s="\d++"|)'
    rf'(?:(?:>| t="(?:n|b|str)">){_FORMULA}<v>({_PLAIN_TEXT})</v></c>| t="s"><v>(\d++)</v></c>'
    rf'| t="inlineStr"><is><t(?: xml:space="preserve"|)>({_PLAIN_TEXT})</t></is></c>'
    rf'| t="(e)">{_FORMULA}<v>{_PLAIN_TEXT}</v></c>|/>)|(.).*',
    re.ASCII | re.DOTALL,
)
_PLAIN_ENVELOPE = re.compile(
    rb'(?:<\?xml version="1\.0" encoding="UTF-8"[^?]*+\?>)?\s*+<worksheet[ >][^!?]*+'
)


@dataclass(frozen=True)
class SheetCells:
    """Sparse cell values of a sheet, with their zero-based row-major offsets in ``places``."""

    values: pa.Array
    places: np.ndarray
    height: int
    width: int

    @classmethod
    def of(
        cls, rows: Sequence[int], columns: Sequence[int], values: pa.Array, sheet: str
    ) -> SheetCells:
        """Build an instance from values and their row and column indices, which need not be sorted."""
        rows = np.array(rows, np.int64)
        columns = np.array(columns, np.int64)
        height = int(rows.max(initial=-1)) + 1
        width = int(columns.max(initial=-1)) + 1
        if (
            height > MAX_ROWS
            or width > MAX_COLUMNS
            or min(rows.min(initial=0), columns.min(initial=0)) < 0
        ):
            raise ValueError(f"sheet {sheet!r} has cells outside the range of a sheet")
        offsets = rows * width + columns
        if (offsets[1:] < offsets[:-1]).any():
            order = np.argsort(offsets, kind="stable")
            values = values.take(order)
            offsets = offsets[order]
        return cls(values, offsets, height, width)

    def header(self) -> list[str | None]:
        """Return the first row, with None for empty cells."""
        header_count = self.places.searchsorted(self.width)
        values_by_column = dict(
            zip(
                self.places[:header_count].tolist(),
                self.values[:header_count].to_pylist(),
            )
        )
        return [values_by_column.get(column) for column in range(self.width)]

    def grid(self, start: int, stop: int) -> pa.Array:
        """Return rows ``start`` to ``stop`` (exclusive) as a dense row-major array."""
        low, high = np.searchsorted(
            self.places, [start * self.width, stop * self.width]
        )
        indices = np.full((stop - start) * self.width, -1)
        indices[self.places[low:high] - start * self.width] = np.arange(low, high)
        cells = self.values.take(pa.array(indices, mask=indices < 0))
        return cells if cells.type == pa.string() else cells.cast(pa.string())


@cache
def _column_index(letters: str) -> int:
    return (
        (_column_index(letters[:-1]) + 1) * 26 + ord(letters[-1].upper()) - ord("A")
        if letters
        else -1
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and its rich text runs."""
    text = item.findtext(f"{namespace}t", "")
    if not text or len(item) > 1:
        text += "".join(
            run.findtext(f"{namespace}t", "") for run in item.findall(f"{namespace}r")
        )
    return _unescape(text)


def _iter_aligned_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield chunks of the stream without splitting a row or a shared string."""
    pending = []
    while chunk := stream.read(_CHUNK_BYTES):
        if match := _UP_TO_LAST_ITEM.match(chunk):
            yield b"".join([*pending, match[0]])
            pending, chunk = [], chunk[match.end() :]
        pending.append(chunk)
    yield b"".join(pending)


# Cached because workbooks in the same folder usually share their index parts and the XML around their rows.
@lru_cache(maxsize=16)
def _is_plain_envelope(frame: bytes) -> bool:
    """Return whether the XML around a sheet's rows is well-formed UTF-8 that cannot affect how they are parsed."""
    if not _PLAIN_ENVELOPE.fullmatch(frame) or frame.count(b"sheetData") != 2:
        return False
    try:
        return ElementTree.fromstring(frame).find("{*}sheetData") is not None
    except ElementTree.ParseError:
        return False


@lru_cache(maxsize=16)
def _parse_relationships(xml: bytes, folder: str) -> dict[str, tuple[str, str]]:
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(xml)
    }


@lru_cache(maxsize=16)
def _parse_sheet_elements(xml: bytes) -> list[ElementTree.Element]:
    return ElementTree.fromstring(xml).findall("{*}sheets/{*}sheet")


class Workbook:
    """A workbook whose sheets are decoded on demand. Any method may raise on a corrupt file."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = (
            part
            for rel_type, part in self._links("").values()
            if rel_type == "officeDocument"
        )
        self._parts = self._links(workbook_part)
        self.sheets: dict[str, str] = {}
        for sheet_element in _parse_sheet_elements(self._archive.read(workbook_part)):
            (rel_id,) = (
                value
                for name, value in sheet_element.attrib.items()
                if name.endswith("}id")
            )
            rel_type, part = self._parts[rel_id]
            if rel_type == "worksheet":
                self.sheets[sheet_element.attrib["name"]] = part
        if not self.sheets:
            raise ValueError("the workbook has no sheet")

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and the archive path of its target."""
        folder, name = posixpath.split(part)
        return _parse_relationships(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels")), folder
        )

    def _stream(
        self, part: str, parent_path: str
    ) -> Iterator[tuple[ElementTree.Element, str]]:
        """Yield each child of ``parent_path`` with its namespace, without holding the full XML tree in memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            for chunk in _iter_aligned_chunks(stream):
                parser.feed(chunk)
                if (parent := document.find(parent_path)) is not None:
                    children = parent[:]
                    del parent[:]
                    yield from zip(
                        children, repeat(parent.tag[: parent.tag.find("}") + 1])
                    )
        parser.close()

    @cached_property
    def _shared_strings(self) -> list[str]:
        parts = [
            part
            for rel_type, part in self._parts.values()
            if rel_type == "sharedStrings"
        ]
        return [
            _parse_rich_text(item, namespace)
            for part in parts
            for item, namespace in self._stream(part, "{*}sst")
        ]

    def _stored_cells(
        self, row: ElementTree.Element, namespace: str
    ) -> dict[int, str | None]:
        """Return a row's non-empty cells by column index. Error cells are included as None."""
        cells, column, value_tag = {}, -1, f"{namespace}v"
        for cell in row.findall(f"{namespace}c"):
            address, cell_type = cell.get("r"), cell.get("t")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            value = cell.findtext(value_tag)
            if (
                cell_type == "inlineStr"
                and (item := cell.find(f"{namespace}is")) is not None
            ):
                value = _parse_rich_text(item, namespace)
            elif value and cell_type == "s":
                value = self._shared_strings[int(value)]
            elif value and cell_type == "str":
                value = _unescape(value)
            if cell_type == "e":
                cells[column] = None
            elif value:
                cells[column] = value
        return cells

    def read(self, sheet: str) -> SheetCells:
        """Return the non-empty cells of a sheet."""
        return self._read_plain(sheet) or self._parse(sheet)

    def _read_plain(self, sheet: str) -> SheetCells | None:
        """Read a sheet with the regex fast path, or return None if it is too large or has unsupported markup."""
        if self._archive.getinfo(self.sheets[sheet]).file_size > _PLAIN_SHEET_BYTES:
            return None
        head, opening, rest = self._archive.read(self.sheets[sheet]).partition(
            b"<sheetData>"
        )
        body, closing, tail = rest.rpartition(b"</row></sheetData>")
        if (
            not closing
            or b"_x" in body
            or not _is_plain_envelope(head + opening + b"</sheetData>" + tail)
        ):
            return None
        try:
            cells = _PLAIN_CELL.findall(f"</row>{body.decode()}")
        except UnicodeDecodeError:
            return None
        if cells[-1][-1]:
            return None
        rows, columns, values, row_index = [], [], [], -1
        for row_ref, letters, value, shared_index, inline_text, error, _ in cells:
            if row_ref:
                row_index = int(row_ref) - 1
            if shared_index:
                value = self._shared_strings[int(shared_index)]
            elif "&" in (value := value or inline_text):
                value = saxutils.unescape(value)
            if value or error:
                rows.append(row_index)
                columns.append(letters)
                values.append(value or None)
        arrow_type = pa.large_string() if b't="s"' in body else pa.string()
        return SheetCells.of(
            rows, list(map(_column_index, columns)), pa.array(values, arrow_type), sheet
        )

    def _parse(self, sheet: str) -> SheetCells:
        """Parse a sheet in one pass, buffering values in compact arrays because its size is known only at the end."""
        rows = array("i")
        columns = array("i")
        chunks = []
        values = []
        row_index = -1
        for row, namespace in self._stream(
            self.sheets[sheet], "{*}worksheet/{*}sheetData"
        ):
            row_ref = row.get("r")
            row_index = row_index + 1 if row_ref is None else int(row_ref) - 1
            cells = self._stored_cells(row, namespace)
            rows.extend(repeat(row_index, len(cells)))
            columns.extend(cells)
            values.extend(cells.values())
            if len(values) >= _VALUES_PER_CHUNK:
                chunks.append(pa.array(values, pa.large_string()))
                values.clear()
        return SheetCells.of(
            rows,
            columns,
            pa.concat_arrays([*chunks, pa.array(values, pa.large_string())]),
            sheet,
        )
