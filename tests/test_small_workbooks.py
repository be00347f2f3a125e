"""Tests that small workbooks have low per-file overhead. The edge-case and corrupt sheets used here are synthetic."""

from unittest import mock
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from padron.folders import Folder
from padron.sinks.pieces import CHUNK_COLUMNS, write_files
from padron.sinks.xlsx import compress
from padron.sources.xlsx import Workbook
from tests.spreadsheets import read_workbook, workbook


def decode_cells(rows_xml, shared_strings=""):
    cells = Workbook(workbook({"s": rows_xml}, shared_strings)).read("s")
    return cells.header(), cells.grid(1, cells.height).to_pylist()


def test_fast_path_reads_common_cells_without_building_xml_tree():
    rows_xml = (
        '<row r="1" spans="1:3"><c r="A1" s="2" t="s"><v>0</v></c>'
        '<c r="C1" t="inlineStr"><is><t xml:space="preserve"> Ñu &amp;lt; &gt;</t></is></c></row>'
        '<row r="3"><c r="B3"><f>1+1</f><v>2</v></c><c r="A3" t="str"><v>x</v></c><c r="D3" t="e"><v>#N/A</v></c></row>'
        '<row r="9"><c r="F9"/></row>'
    )
    with mock.patch.object(Workbook, "_stored_cells", side_effect=AssertionError):
        actual = decode_cells(rows_xml, "<si><t>a &amp;amp; b</t></si>")
    assert actual == (
        ["a &amp; b", None, " Ñu &lt; >", None],
        [None] * 4 + ["x", "2", None, None],
    )


@pytest.mark.parametrize(
    ("cell", "value"),
    [
        ('<c r="B1" t="inlineStr"><is><t>a_x0001_</t></is></c>', "a\x01"),
        ('<c r="B1" t="inlineStr"><is><t>a&#13;\r\nb</t></is></c>', "a\r\nb"),
        ('<c r="B1" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', "ab"),
        ('<!--<c r="C1"><v>3</v></c>--><c><v><![CDATA[2]]></v></c>', "2"),
    ],
)
def test_reads_uncommon_cell_markup(cell, value):
    assert decode_cells(f'<row r="1"><c r="A1"><v>1</v></c>{cell}</row>') == (
        ["1", value],
        [],
    )


@pytest.mark.parametrize(
    "ending",
    ["&</v></c></row>", "\x01</v></c></row>", "</v></row>", "</v></c></row></row>"],
)
def test_malformed_xml_among_common_cells_raises_parse_error(ending):
    with pytest.raises(ElementTree.ParseError):
        decode_cells(f'<row r="1"><c r="A1"><v>1</v></c><c r="B1"><v>2{ending}')


def test_written_files_are_reported_in_batches(tmp_path):
    chunks = [
        (0, 1, *compress(f'<row r="1"><c r="A1"><v>{n}</v></c></row>'.encode()))
        for n in range(50)
    ]
    rows = [
        {"file": f"{n}.xlsx", **dict(zip(CHUNK_COLUMNS, chunk))}
        for n, chunk in enumerate(chunks)
    ]
    batches = list(
        write_files(
            [pa.RecordBatch.from_pylist(rows)],
            Folder(tmp_path.as_uri()),
            ["s"],
            ["file"],
        )
    )
    assert len(batches) <= 2
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"file": row["file"], "bytes": (tmp_path / row["file"]).stat().st_size}
        for row in rows
    ]
    assert all(read_workbook(tmp_path / f"{n}.xlsx") == {"s": [[n]]} for n in range(50))
