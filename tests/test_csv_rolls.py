"""Tests for reading census rolls from CSV. The malformed files are synthetic."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from padron.plans.queries import family_csv_run, roll_file_run
from padron.rolls.queries import roll_csv_scan
from padron.rolls.sql import FAMILY_REPORT_SQL
from padron.sources import rolls
from padron.sources.files import NULL_MARKERS, RECORD_BYTES_KEY, read_inbox
from padron.sources.rolls import ROLL_HEADINGS
from tests.spreadsheets import write_files
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

HEADER = "Nombre,Sexo,Estado Civil,Edad,Hijos"


def parse_reference_csv(source, content):
    """Parse a file with Python's ``csv`` module to produce the expected rows."""
    try:
        header, *records = filter(
            None,
            csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            ),
        )
        column_indices = {
            name: header.index(heading) for name, heading in ROLL_HEADINGS.items()
        }
    except (ValueError, csv.Error):
        return []
    rows = (
        {
            name: dict(enumerate(record)).get(index) or None
            for name, index in column_indices.items()
        }
        for record in records
    )
    return [
        {
            "source": source,
            "row_pos": pos,
            **{
                name: None if cell in NULL_MARKERS else cell
                for name, cell in row.items()
            },
        }
        for pos, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def joined_parts():
    """Capture the DataFrames of record fragments passed to ``_join_records``, keyed by Spark session."""
    fragments_by_session = defaultdict(list)
    original_join_records = rolls._join_records

    def join_records_spy(fragments_df, by):
        fragments_by_session[fragments_df.sparkSession].append(fragments_df)
        return original_join_records(fragments_df, by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rolls, "_join_records", join_records_spy)
        yield fragments_by_session


def test_sample_scan_and_family_report_match_reference(spark, sample, tmp_path):
    files = [
        file
        for file in read_rows(sample, "roll_files")
        if file["path"].endswith(".csv")
    ]
    expected = [
        row
        for file in files
        for row in parse_reference_csv(
            file["path"][len("rolls/") : -len(".csv")], file["content"]
        )
    ]
    assert_same_rows(roll_csv_scan(spark, sample), expected)
    assert_same_rows(
        family_csv_run(spark, sample),
        run_sql(write_tables(tmp_path, roll_lines=expected), FAMILY_REPORT_SQL),
    )


ESCAPED_QUOTES = '""' * 20_000
VALID_FILES = {
    "_a.b.csv": f'\ufeff\r\n\n{HEADER}\r\n"Paz, ""La""\r\n\r\nAna", F ,"NA","",2,extra\r\n'
    '\r\n\n""\n \nO"Brien,,n/a\n,,,,\nfin'.encode(),
    "turned.csv": f'Hijos,x,"Edad",Nombre,Estado Civil,Sexo,Nombre\n1,2,3,"{ESCAPED_QUOTES}",5,6,7\n\n\n'.encode(),
    "only headings.csv": HEADER.encode(),
}
INVALID_FILES = {
    "latin.csv": (
        f"{HEADER}\n{'Ana,,,,\n' * 50}Peña".encode("latin-1"),
        "not valid UTF-8",
    ),
    "unclosed.csv": (
        f'{HEADER}\nAna\n"Paz,""\n{"Ana,,,,\n" * 50}'.encode(),
        "a quote is never closed",
    ),
    "lower.csv": (
        HEADER.replace("Sexo", "sexo").encode() + b"\nAna" * 50,
        "missing headings: Sexo",
    ),
    "semicolons.csv": (
        HEADER.replace(",", ";").encode(),
        f"missing headings: {HEADER.replace(',', ', ')}",
    ),
    "empty.csv": (b"", f"missing headings: {HEADER.replace(',', ', ')}"),
}
FILES = VALID_FILES | {name: content for name, (content, _) in INVALID_FILES.items()}


@pytest.mark.parametrize("task_rows", [3, 100_000])
@pytest.mark.parametrize("given", ["", *FILES])
def test_edge_cases_are_handled_consistently_in_file_folder_and_chunked_reads(
    as_if_huge, tmp_path, task_rows, given
):
    spark = as_if_huge(task_rows)
    names = [given] if given else FILES
    write_files(
        tmp_path / "in",
        FILES | dict.fromkeys(["upper.CSV", "old/deep.csv"], f"{HEADER}\nAna".encode()),
    )
    expected = [
        row
        for name in names
        for row in parse_reference_csv(name.removesuffix(".csv"), FILES[name])
    ]
    assert given or len(expected) == 7
    assert_same_rows(
        roll_csv_scan(spark, tmp_path / "in" / given, tmp_path / "out"), expected
    )
    rejected = {
        row["path"]: row["reason"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    }
    assert rejected == {
        f"rolls/{name}": INVALID_FILES[name][1]
        for name in names
        if name in INVALID_FILES
    }


def test_preserves_quoted_newlines_across_chunk_boundaries(as_if_huge, tmp_path):
    rng = random.Random(0)
    multiline_fields = [
        '"\n"',
        '"x\r\n""\n,y"',
        '"\n""\n"',
        f'"{"long\n" * 40}"',
        '",\n,"',
    ]
    fields = ["Paz", 'O"Brien', "ñ😀", "", '""', '"a,""b"""', *multiline_fields]
    line_endings = rng.choices(["\n", "\r\n", "\n\n"], k=800)
    records = (
        ",".join(rng.choices(fields, k=rng.randint(1, 5))) + ending
        for ending in line_endings
    )
    content = ("\n" * 150 + f'{HEADER},"{"more\n" * 30}"\n' + "".join(records)).encode()
    write_files(tmp_path, {"Gran año.csv": content})
    expected = parse_reference_csv("Gran año", content)
    assert len(expected) > 750
    assert_same_rows(
        roll_csv_scan(as_if_huge(task_rows=2), tmp_path / "Gran año.csv"), expected
    )


def reference_split_records(text):
    """Parse CSV text character by character. Return the records and whether the last has an unclosed quote."""
    records, state = [], "between"
    for char in re.findall(r"(?s)\r\n|.", text):
        if state != "quoted" and char.endswith("\n"):
            state = "between"
            continue
        if state == "between":
            records.append([""])
        if char == '"' and state in ("between", "start", "quoted"):
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            records[-1].append("")
            state = "start"
        else:
            records[-1][-1] += char
            state = (
                "quoted"
                if state == "quoted" or (state, char) == ("closed", '"')
                else "plain"
            )
    return records, state == "quoted"


@pytest.mark.parametrize("task_rows", [2, 100_000])
def test_fuzzed_quotes_and_line_endings_match_reference_parser(
    as_if_huge, tmp_path, task_rows
):
    spark = as_if_huge(task_rows)
    rng = random.Random(1)
    tokens = ["a", "ñ😀", " ", ",", "\n", "\r", "\r\n", '"']
    files, expected, unclosed_positions = {}, [], {}
    for file_index in range(120):
        text = "".join(
            rng.choices(
                tokens, [8, 2, 1, 6, 2, 1, 1, file_index % 4], k=rng.randrange(400)
            )
        )
        files[f"{file_index}.csv"] = f"{HEADER}\n{text}".encode()
        records, has_unclosed_quote = reference_split_records(text)
        if has_unclosed_quote:
            unclosed_positions[f"rolls/{file_index}.csv"] = len(records) - 1
            continue
        rows = (
            {name: cell or None for name, cell in zip(ROLL_HEADINGS, record + [""] * 4)}
            for record in records
        )
        expected += [
            {"source": str(file_index), "row_pos": pos, **row}
            for pos, row in enumerate(rows)
        ]
    assert len(unclosed_positions) > 10 and len(expected) > 1_000
    assert_same_rows(
        roll_csv_scan(spark, write_files(tmp_path / "in", files), tmp_path / "out"),
        expected,
    )
    assert {
        row["path"]: row["row_pos"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    } == unclosed_positions


def test_records_of_rejected_files_are_not_shuffled(as_if_huge, tmp_path, joined_parts):
    spark = as_if_huge(task_rows=2)
    filler_records = "Ana Paz,Female,Single,30,1\n" * 2_000
    multiline_record = f'"{"long\n" * 60}",Male\n'
    files = {
        "stray.csv": f'{HEADER}\nAna\nEva\n"Paz,{filler_records}'.encode(),
        "stray in header.csv": f'"{HEADER}\n{filler_records}'.encode(),
        "latin.csv": f"{HEADER}\n{multiline_record}{filler_records}Peña".encode(
            "latin-1"
        ),
        "lower.csv": f"{HEADER.lower()}\n{multiline_record}{filler_records}".encode(),
        "good.csv": f"{HEADER}\n{multiline_record}{filler_records}".encode(),
    }
    lines_df = roll_csv_scan(
        spark, write_files(tmp_path / "in", files), tmp_path / "out"
    )
    assert_same_rows(lines_df, parse_reference_csv("good", files["good.csv"]))
    assert {
        row["path"]: row["row_pos"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    } == {
        "rolls/stray.csv": 2,
        "rolls/stray in header.csv": -1,
        "rolls/latin.csv": None,
        "rolls/lower.csv": None,
    }
    header_counts, record_counts = (
        dict(fragments_df.groupBy("path").count().collect())
        for fragments_df in joined_parts[spark]
    )
    assert header_counts == {
        "rolls/good.csv": 1,
        "rolls/lower.csv": 1,
    } and record_counts == {"rolls/good.csv": 6}


@pytest.mark.parametrize(
    ("task_rows", "packed"), [(2, False), (100_000, False), (100_000, True)]
)
def test_rejects_file_with_oversized_record_regardless_of_chunking(
    as_if_huge, tmp_path, task_rows, packed
):
    spark = as_if_huge(task_rows)
    spark.conf.set(RECORD_BYTES_KEY, 500)
    files = {
        "rolls/at the limit.csv": f'{HEADER}\n"{"ña\n" * 124}",M\n{"x" * 500}\n'.encode(),
        "rolls/two strays.csv": f'{HEADER}\n"{"ña\n" * 124}",Ma\nAna\n'.encode(),
        "rolls/no line feeds.csv": f'{HEADER}\r{'"Peña",,,,\r' * 5_000}'.encode(),
    }
    rows = [
        {"path": path, "modified_at": datetime(2024, 3, 1), "content": content}
        for path, content in files.items()
    ]
    inbox = (
        write_tables(tmp_path / "in", roll_files=rows)
        if packed
        else write_files(tmp_path / "in", files)
    )
    lines_df = roll_csv_scan(spark, inbox, tmp_path / "out")
    assert_same_rows(
        lines_df, parse_reference_csv("at the limit", files["rolls/at the limit.csv"])
    )
    rejected = {
        row["path"]: row["reason"]
        for row in read_stored_rows(spark, tmp_path / "out", "rejected_files")
    }
    assert rejected == dict.fromkeys(
        list(files)[1:], f"a record has more than 500 bytes; see {RECORD_BYTES_KEY}"
    )
    if task_rows == 2:
        assert (
            max(
                len(row.content)
                for row in read_inbox(spark, inbox, "roll_files", "rolls").collect()
            )
            < 600
        )


def test_single_file_run_assigns_family_label_to_every_row(as_if_huge, tmp_path):
    spark = as_if_huge(task_rows=2)
    text = f'{HEADER}\n,,,,\nJuan Paz,Male,Married,40\n"Ana\nGil",Female,Married,035,2\nLuis Paz,,,9\nEva Paz,,,NA\n'
    people_df = roll_file_run(
        spark,
        write_files(tmp_path, {"a.csv": text.encode()}) / "a.csv",
        tmp_path / "out",
    )
    assert sorted(people_df.select("line_no", "name", "age", "family").collect()) == [
        (0, None, None, ""),
        (1, "Juan Paz", "40", "Paz"),
        (2, "Ana\nGil", "035", "Paz"),
        (3, "Luis Paz", "9", "Paz"),
        (4, "Eva Paz", None, ""),
    ]
    families = sorted(
        tuple(row.values())
        for row in read_stored_rows(spark, tmp_path / "out", "families")
    )
    assert families == [("a", "", 2, 0, None), ("a", "Paz", 3, 3, 28)]
