"""Test reading and writing workbooks. Corrupt files and edge-case strings are synthetic test data."""

import io
import os
import zipfile
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from padron.folders import Folder
from padron.inbox import queries as inbox
from padron.inbox.layouts import PARCEL_VARIANTS, PERSON_HEADINGS
from padron.operators.tables import create_global_group
from padron.sinks import workbooks
from padron.sinks.workbooks import (
    Grid,
    Sheet,
    SheetOverflowError,
    assign_file_stems,
    write_workbooks,
)
from padron.sources.files import NULL_MARKERS
from padron.sources.tables import FARM_CELLS
from tests.spreadsheets import (
    read_workbook,
    parse_readable_workbooks,
    expected_scan_rows,
    workbook,
    list_workbook_names,
    write_files,
)
from tests.support import (
    assert_same_rows,
    lines,
    read_rows,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

FIRST_STYLE, SECOND_STYLE = (list(variant.values()) for variant in PARCEL_VARIANTS)


@pytest.fixture(scope="module")
def sample_books(sample):
    return parse_readable_workbooks(read_rows(sample, "workbooks"))


def test_scans_first_sheet_of_each_workbook(spark, sample, sample_books):
    expected = [
        row
        for path, sheets in sample_books.items()
        for row in expected_scan_rows(path, next(iter(sheets.values())))
    ]
    assert_same_rows(inbox.workbook_scan(spark, sample), expected)


def test_reads_sheet_by_name(spark, sample, sample_books):
    expected = [
        row
        for path, sheets in sample_books.items()
        for row in expected_scan_rows(path, sheets.get("Revisión", []))
    ]
    assert expected
    assert_same_rows(inbox.workbook_named_sheet(spark, sample), expected)


def test_multi_page_sheets_preserve_blank_rows_and_column_count(spark, tmp_path):
    rows = [["a", "b"], *([f"línea {n}"] if n % 400 < 250 else [] for n in range(1500))]
    rows[1300] = [*[None] * 18, "far"]
    unnumbered_xml = "<row><c><v>1</v></c></row><row/>" * 2000
    files = {
        "farms/ragged.xlsx": workbook({"Datos": rows, "vacía": [], "títulos": [["a"]]}),
        "farms/unnumbered.xlsx": workbook({"Datos": unnumbered_xml}),
        "farms/torn.xlsx": workbook(
            {"Datos": f"{unnumbered_xml}<row><c></row>{unnumbered_xml}"}
        ),
        "farms/noise.xlsx": bytes(50_000),
        "farms/small.xlsx": workbook({"Datos": rows[:3]}),
    }
    write_files(tmp_path, files)
    unnumbered_rows = [["1"], *[[None], ["1"]] * 1999]
    sheets = {
        path: read_workbook(files[path], str)["Datos"]
        for path in ("farms/ragged.xlsx", "farms/small.xlsx")
    }
    expected = [
        row
        for entry in (sheets | {"farms/unnumbered.xlsx": unnumbered_rows}).items()
        for row in expected_scan_rows(*entry)
    ]
    assert_same_rows(inbox.workbook_scan(spark, tmp_path), expected)


def test_reads_all_cell_types(spark, tmp_path):
    shared_strings_xml = """
        <si><t>NA</t></si>
        <si><r><t>Ma</t></r><r><t xml:space="preserve">íz </t></r><rPh><t>x</t></rPh></si>
        <si><t/></si>"""
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
        <row><c><v>1.50</v></c><c t="b"><v>1</v></c><c t="str"><f>A2</f><v>a_x000D_&amp;_x005F_x0041_</v></c></row>
        <row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4" t="inlineStr"><is><t> NA</t></is></c></row>
        <row r="5"><c r="D5" t="e"><v>#DIV/0!</v></c></row>
        <row r="9"><c r="F9" t="s"><v>2</v></c><c r="AB9"/></row>"""
    write_files(
        tmp_path,
        {
            "any/_año 50% [a].xlsx": workbook(
                {"Datos": rows_xml, "Otra": [["x"], ["y"]]}, shared_strings_xml
            )
        },
    )
    scanned = sorted(inbox.workbook_scan(spark, tmp_path).collect())
    assert {(row.path, tuple(row.header)) for row in scanned} == {
        ("any/_año 50% [a].xlsx", ("NA", None, "Maíz ", None))
    }
    assert [(row.row_pos, row.cells) for row in scanned] == [
        (0, ["1.50", "1", "a\r&_x0041_", None]),
        (1, [None] * 4),
        (2, [None, " NA", None, None]),
        (3, [None] * 4),
    ]


@pytest.mark.parametrize(
    "place", ["", "farms", "farms/a.xlsx"], ids=["inbox", "flat folder", "one file"]
)
def test_catalog_lists_first_six_sheets_in_tab_order(spark, tmp_path, place):
    sheets = {
        "4_filtro_tipo_AMP": [["a"], [], ["b"]],
        "vacía": [],
        "títulos": [["a"]],
        **dict.fromkeys("wxyz", [["a"], ["b"]]),
    }
    catalog = inbox.workbook_sheet_catalog(
        spark, write_files(tmp_path, {"farms/a.xlsx": workbook(sheets)}) / place
    )
    default_description = "No description available"
    assert [row[1:] for row in sorted(catalog.collect())] == [
        (0, "4_filtro_tipo_AMP", 2, "Tabla con EAPs con tenencia A, M o P"),
        (1, "vacía", 0, default_description),
        (2, "títulos", 0, default_description),
        *(
            (sheet_index, name, 1, default_description)
            for sheet_index, name in enumerate("wxy", 3)
        ),
    ]


def test_reports_ingest_status_for_every_file(spark, tmp_path):
    valid_workbook = workbook({"Datos": [["a"] * 17, ["b"]]})
    non_xlsx_zip = io.BytesIO()
    with zipfile.ZipFile(non_xlsx_zip, "w") as archive:
        archive.writestr("leeme.txt", "hola")
    cases = {
        "farms/_good.xlsx": (valid_workbook, "ok", 1),
        "farms/no sheet rows.xlsx": (workbook({"Datos": []}), "ok", 0),
        "farms/wide.xlsx": (workbook({"Datos": [["a"], ["b"] * 18]}), "bad_layout", 1),
        "farms/cut.xlsx": (valid_workbook[:200], "unreadable", None),
        "farms/empty.xlsx": (b"", "unreadable", None),
        "farms/foreign.xlsx": (non_xlsx_zip.getvalue(), "unreadable", None),
        "farms/torn.xlsx": (workbook({"Datos": "<row><c>"}), "unreadable", None),
        "farms/upper.XLSX": (valid_workbook, "ignored", None),
        "farms/old/good.xlsx": (valid_workbook, "ignored", None),
        "other/good.xlsx": (valid_workbook, "ignored", None),
        "./good.xlsx": (valid_workbook, "ignored", None),
        "parcels/second.xlsx": (workbook({"Datos": [SECOND_STYLE[::-1]]}), "ok", 0),
        "parcels/no space.xlsx": (
            workbook({"Datos": [["foto", *FIRST_STYLE[1:]]]}),
            "bad_layout",
            0,
        ),
        "population/all.xlsx": (
            workbook({"Datos": [[None, *PERSON_HEADINGS.values()]]}),
            "ok",
            0,
        ),
        "population/few.xlsx": (valid_workbook, "bad_layout", 1),
    }
    write_files(tmp_path / "in", {path: case[0] for path, case in cases.items()})
    status = inbox.workbook_ingest_status(
        spark, tmp_path / "in", tmp_path / "out"
    ).collect()
    assert {row.path: (row.status, row.n_rows) for row in status} == {
        path: case[1:] for path, case in cases.items()
    }
    assert all((row.reason is None) == (row.status == "ok") for row in status)
    rejected = {
        row["path"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    }
    assert rejected == {
        path for path, case in cases.items() if case[1] in ("unreadable", "bad_layout")
    }


def test_header_matching_prefers_first_variant_and_leftmost_column(spark, tmp_path):
    files = {
        "both.xlsx": workbook(
            {"Datos": [[*SECOND_STYLE, *FIRST_STYLE], [], list("abcdefgABCDEFG")]}
        ),
        "second v1.2.xlsx": workbook(
            {"Datos": [["extra", *SECOND_STYLE[::-1]], list("xgfedcba")]}
        ),
        "mixed.xlsx": workbook(
            {"Datos": [[*FIRST_STYLE[:5], *SECOND_STYLE[5:]], list("abcdefg")]}
        ),
    }
    conformed_df = inbox.parcel_header_conformance(
        spark, write_files(tmp_path / "in", files), tmp_path / "out"
    )
    assert sorted(conformed_df.collect()) == [
        ("both", 0, 1, *[None] * 7),
        ("both", 1, 1, *"abcDeFg"),
        ("second v1.2", 0, 2, *"abcdefg"),
    ]
    assert [
        row["path"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    ] == ["parcels/mixed.xlsx"]


@pytest.mark.parametrize("task_rows", [40, 100_000])
def test_export_roundtrip_preserves_cell_values(
    as_if_huge, awkward, tmp_path, task_rows
):
    edge_case_strings = [
        " a ",
        "a\r\nb\r",
        "\t",
        "<b>&amp;]]>\"'",
        "\x00\x0b\x1f\uffff",
        "_x0041_",
        "_x005F_x0041_x0041_",
        "_x0041\x01",
        "é😀",
        "007",
        "n" * 40_000,
    ]
    farm_returns = [
        *read_rows(awkward, "farm_returns"),
        *lines(
            "../" + "ñ" * 200,
            "holder",
            *((text,) for text in edge_case_strings),
            (),
            ("NA",),
            ("",),
            (),
        ),
    ]
    expected = []
    for source in {row["source"] for row in farm_returns}:
        rows = sorted(
            (row for row in farm_returns if row["source"] == source),
            key=lambda row: row["row_pos"],
        )
        while rows and not any(rows[-1].get(cell) for cell in FARM_CELLS):
            rows.pop()
        for line_no, row in enumerate(rows):
            cells = {
                cell: None if row.get(cell) in {"", *NULL_MARKERS} else row.get(cell)
                for cell in FARM_CELLS
            }
            expected.append({"source": source, "line_no": line_no, **cells})

    input_dir = write_tables(tmp_path / "in", farm_returns=farm_returns)
    assert_same_rows(
        inbox.workbook_export_roundtrip(
            as_if_huge(task_rows), input_dir, tmp_path / "out"
        ),
        expected,
    )
    names = list_workbook_names(tmp_path / "out")
    assert len({name.lower() for name in names}) == len(
        {row["source"] for row in farm_returns}
    )
    assert {
        "Ñandú.xlsx",
        "_Oeste [50%].xlsx",
        "En blanco.xlsx",
    } < names and "con.xlsx" not in names


@pytest.fixture(scope="module")
def numbers(spark):
    """Return rows 0 to 24 for workbook 'big' and row 25 for 'small', in a session with an Arrow batch size of 2."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    return session.range(26).selectExpr(
        "if(id < 25, 'big', 'small') AS book",
        "id * 1000 AS n",
        "char(122 - id) AS letter",
    )


def test_source_exceeding_sheet_capacity_is_split_into_part_files(numbers, tmp_path):
    grid = Grid(numbers, ["n"], "n")
    sheets = [Sheet("all", ["n"], grid), Sheet("none", ["n"], grid, col("n") < 0)]
    books = assign_file_stems(numbers.select("book").distinct(), "book")
    manifest = write_workbooks(
        books, ["book"], sheets, Folder.at(numbers.sparkSession, tmp_path), capacity=10
    )
    files = [row.file for row in sorted(manifest.collect())]
    assert files == ["big.xlsx", "big~part2.xlsx", "big~part3.xlsx", "small.xlsx"]
    books = [read_workbook(tmp_path / file) for file in files]
    assert all(
        book["all"][:1] == book["none"] == [["n"]] and 1 < len(book["all"]) <= 11
        for book in books
    )
    assert [row for book in books for row in book["all"][1:]] == [
        [n * 1000] for n in range(26)
    ]
    assert books[-1]["all"][1:] == [[25_000]]


def test_splits_workbook_and_warns_only_on_sheet_overflow(numbers, tmp_path):
    def write_and_count_rows(capacity):
        grid = Grid(numbers, ["letter"], "letter")
        sheets = [
            Sheet("low", ["a"], grid, col("n") < 12_000),
            Sheet("high", ["a"], grid, col("n") >= 12_000),
        ]
        books = create_global_group(numbers.sparkSession).withColumn("stem", lit("r"))
        folder = tmp_path / str(capacity)
        write_workbooks(
            books,
            [],
            sheets,
            Folder.at(numbers.sparkSession, folder),
            capacity=capacity,
        )
        written_books = (
            read_workbook(folder / name) for name in sorted(list_workbook_names(folder))
        )
        return [[len(rows) - 1 for rows in book.values()] for book in written_books]

    with mock.patch.object(workbooks.log, "warning") as mock_warning:
        assert write_and_count_rows(capacity=14) == [[12, 14]]
        assert write_and_count_rows(capacity=13) == [[12, 12], [0, 2]]
    warning_args = [
        call.args[1:]
        for call in mock_warning.call_args_list
        if f"{tmp_path}/" in call.args[1]
    ]
    assert warning_args == [(f"file://{tmp_path}/13", "r~part2.xlsx")]


def test_source_at_exact_sheet_capacity_is_not_split(numbers, tmp_path):
    grid = Grid(numbers, ["n"], "n")
    sheets = [
        Sheet("all", ["n"], grid),
        Sheet("some", ["n"], grid, col("n") % 3000 == 0),
    ]
    books = assign_file_stems(numbers.select("book").distinct(), "book")
    write_workbooks(
        books, ["book"], sheets, Folder.at(numbers.sparkSession, tmp_path), capacity=25
    )
    expected = {
        name: [["n"], *([n] for n in range(0, 25_000, step))]
        for name, step in (("all", 1000), ("some", 3000))
    }
    assert (
        list_workbook_names(tmp_path) == {"big.xlsx", "small.xlsx"}
        and read_workbook(tmp_path / "big.xlsx") == expected
    )


def test_task_retry_after_file_write_is_idempotent(numbers, tmp_path):
    class CrashAfterPublishFolder(Folder):
        def publish(self, name, content):
            super().publish(name, content)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    books = assign_file_stems(numbers.select("book").distinct(), "book")
    sheets = [Sheet("all", ["n"], Grid(numbers, ["n"], "n"))]
    manifest = write_workbooks(
        books, ["book"], sheets, CrashAfterPublishFolder(f"file://{tmp_path}")
    )
    assert sorted(row.file for row in manifest.collect()) == sorted(
        list_workbook_names(tmp_path)
    )
    assert [
        len(read_workbook(tmp_path / name)["all"])
        for name in ("big.xlsx", "small.xlsx")
    ] == [26, 2]


def test_rows_without_matching_workbook_raise_error(numbers, tmp_path):
    books = assign_file_stems(
        numbers.select("book").distinct().filter("book = 'big'"), "book"
    )
    sheets = [Sheet("all", ["n"], Grid(numbers, ["n"], "n"))]
    with pytest.raises(PythonException, match="match no workbook"):
        write_workbooks(
            books, ["book"], sheets, Folder.at(numbers.sparkSession, tmp_path)
        )


def test_single_report_preserves_string_sort_order_across_part_files(numbers, tmp_path):
    session = numbers.sparkSession
    sheet = Sheet("all", ["letter"], Grid(numbers, ["letter"], "letter"))
    write_workbooks(
        create_global_group(session).withColumn("stem", lit("r")),
        [],
        [sheet],
        Folder.at(session, tmp_path),
        capacity=20,
    )
    letters = [
        "".join(row[0] for row in read_workbook(tmp_path / file)["all"][1:])
        for file in ("r.xlsx", "r~part2.xlsx")
    ]
    assert (
        "".join(letters) == "abcdefghijklmnopqrstuvwxyz"
        and max(map(len, letters)) <= 20
    )


def test_unsplittable_source_overflow_raises_before_writing(spark, tmp_path):
    spark.range(1_048_576).selectExpr(
        "'Grande' AS source", "id AS row_pos"
    ).write.parquet(str(tmp_path / "farm_returns.parquet"))
    with pytest.raises(SheetOverflowError, match="Grande.* 1,048,576 rows"):
        inbox.workbook_export_roundtrip(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
