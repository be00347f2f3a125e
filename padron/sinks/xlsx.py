"""Encoding of .xlsx files inside Spark tasks.

Rows are rendered one Arrow batch at a time and compressed in chunks. The chunks can be concatenated without
recompression, so multiple tasks can encode one large sheet in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_XML_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_SPECIAL_CHARS_PATTERN = "[&<>\\x00-\\x08\\x0b-\\x1f\ufffe\uffff]"
_NEEDS_ESCAPE = re.compile(f"{_SPECIAL_CHARS_PATTERN}|_(?=x[0-9a-fA-F]{{4}})")

# The empty block that terminates a deflate stream, and the size above which a zip entry needs a ZIP64 header.
_END_OF_STREAM = b"\x03\x00"
_LARGE_PART_BYTES = 2**31 - 1


class CompressedChunk(NamedTuple):
    """A compressed XML fragment, with the CRC-32 and size of the uncompressed data."""

    data: bytes
    crc: int
    size: int


def compress(xml: bytes) -> CompressedChunk:
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    return CompressedChunk(
        compressor.compress(xml) + compressor.flush(zlib.Z_SYNC_FLUSH),
        zlib.crc32(xml),
        len(xml),
    )


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(
        lambda match: _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_", text
    )


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _flatten_non_null(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices, column indices and values of all non-null elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lengths)
    columns = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[rows]
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    return rows[valid], columns[valid], values.drop_null()


def render_rows(
    row_numbers: np.ndarray, texts: pa.ListArray, numbers: pa.ListArray
) -> pa.StringArray:
    """Render each row as XML, or an empty string if blank. ``texts`` and ``numbers`` hold cells by column position."""
    text_rows, text_columns, text_values = _flatten_non_null(texts)
    number_rows, number_columns, number_values = _flatten_non_null(numbers)
    needs_escape = pc.match_substring_regex(text_values, f"{_SPECIAL_CHARS_PATTERN}|_x")
    escaped = pa.array(
        [_escape(text) for text in text_values.filter(needs_escape).to_pylist()],
        pa.string(),
    )
    text_values = pc.replace_with_mask(text_values, needs_escape, escaped)
    cell_bodies = pa.concat_arrays(
        [
            _concat(
                '" t="inlineStr"><is><t xml:space="preserve">',
                text_values,
                "</t></is></c>",
            ),
            pc.if_else(
                pc.is_finite(number_values),
                _concat('"><v>', number_values.cast(pa.string()), "</v></c>"),
                '" t="e"><v>#NUM!</v></c>',
            ),
        ]
    )

    rows = np.append(text_rows, number_rows)
    columns = np.append(text_columns, number_columns)
    width = columns.max(initial=0) + 1
    order = np.argsort(rows * width + columns, kind="stable")
    row_refs = pa.array(row_numbers).cast(pa.string())
    cell_prefixes = pa.array(
        [f'<c r="{_column_letters(index)}' for index in range(width)]
    )
    cells = _concat(
        cell_prefixes.take(columns[order]),
        row_refs.take(rows[order]),
        cell_bodies.take(order),
    )
    offsets = np.append(
        0, np.cumsum(np.bincount(rows, minlength=len(row_refs)))
    ).astype(np.int32)
    row_xml = _concat(
        '<row r="',
        row_refs,
        '">',
        pc.binary_join(pa.ListArray.from_arrays(offsets, cells), ""),
        "</row>",
    )
    return pc.if_else(np.diff(offsets) > 0, row_xml, "")


def _build_metadata_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content types, relationships and workbook XML parts, keyed by archive path."""
    sheet_ids = range(1, len(sheet_names) + 1)

    def render_relationships(kind: str, targets: Iterable[str]) -> str:
        entries = (
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for n, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(entries)}</Relationships>'

    def render_override(part: str, kind: str) -> str:
        return f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{kind}+xml"/>'

    sheet_paths = [f"worksheets/sheet{n}.xml" for n in sheet_ids]
    sheet_elements = (
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_ids, sheet_names)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
            f'{render_override("workbook.xml", "sheet.main")}{"".join(render_override(part, "worksheet") for part in sheet_paths)}</Types>'
        ),
        "_rels/.rels": render_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships("worksheet", sheet_paths),
    }


def _combine_crcs(chunks: Iterable[CompressedChunk]) -> int:
    """Return the CRC-32 of the concatenated chunks' uncompressed data.

    CRC-32 is linear, so the CRC of A + B is the CRC of A advanced over len(B) zero bytes, XORed with the CRC of B.
    """
    crc, mask = 0, 0xFFFFFFFF
    for chunk in chunks:
        crc = zlib.crc32(bytes(chunk.size), crc ^ mask) ^ mask ^ chunk.crc
    return crc


@lru_cache(maxsize=16)
def _build_workbook_template(
    sheet_names: tuple[str, ...],
) -> tuple[bytes, CompressedChunk, CompressedChunk]:
    """Build the metadata archive and the sheet XML prefix and suffix shared by all workbooks with these sheets."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in _build_metadata_parts(sheet_names).items():
            archive.writestr(
                zipfile.ZipInfo(name), _XML_PROLOG + xml, zipfile.ZIP_DEFLATED
            )
    sheet_prefix = compress(
        f'{_XML_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
    )
    return buffer.getvalue(), sheet_prefix, compress(b"</sheetData></worksheet>")


def pack_workbook(
    sheet_names: Sequence[str], sheets: Iterable[Iterable[CompressedChunk]]
) -> bytes:
    """Assemble an .xlsx file from each sheet's ordered chunks of compressed rows."""
    template, sheet_prefix, sheet_suffix = _build_workbook_template(tuple(sheet_names))
    buffer = io.BytesIO(template)
    with zipfile.ZipFile(buffer, "a") as archive:
        for sheet_id, row_chunks in enumerate(sheets, start=1):
            entry, chunks = zipfile.ZipInfo(f"xl/worksheets/sheet{sheet_id}.xml"), [
                sheet_prefix,
                *row_chunks,
                sheet_suffix,
            ]
            size = sum(chunk.size for chunk in chunks)
            needs_zip64 = size > _LARGE_PART_BYTES
            with archive.open(entry, "w", force_zip64=needs_zip64) as part:
                part.writelines([*(chunk.data for chunk in chunks), _END_OF_STREAM])
            # The precompressed bytes were stored as is, so patch the zip headers to mark the entry as deflated.
            entry.compress_type, entry.CRC, entry.file_size = (
                zipfile.ZIP_DEFLATED,
                _combine_crcs(chunks),
                size,
            )
            buffer.seek(entry.header_offset)
            buffer.write(entry.FileHeader(needs_zip64))
            buffer.seek(0, io.SEEK_END)
    return buffer.getvalue()
