"""Test that streaming jobs match batch results despite out-of-order input, restarts and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from padron.farms.sql import FILTER_FUNNEL_SQL
from padron.folders import Folder
from padron.inbox.layouts import PARCEL_VARIANTS, PERSON_HEADINGS
from padron.rolls.sql import FAMILY_LABELS_SQL
from padron.sinks.tables import StoredTable
from padron.sources.tables import FARM_CELLS
from padron.streaming import queries as streaming
from padron.streaming.families import build_context_filter, find_affected_sections
from tests.awkward import roll
from tests.spreadsheets import (
    local,
    parse_readable_workbooks,
    expected_scan_rows,
    workbook,
    write_files,
)
from tests.statements import SQL_BY_JOB
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def feed_in_pieces():
    """Yield a helper that runs a job per batch of rows or files, failing the last batch after its first commit."""
    original_commit = StoredTable._commit
    outputs_to_fail = set()

    def commit_and_crash(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if local(table.output) in outputs_to_fail:
            outputs_to_fail.remove(local(table.output))
            raise OSError("executor lost")

    def run_batches(session, job, table, batches, root):
        inbox = root / "in" / f"{table}.parquet"
        for batch_id, batch in enumerate(batches):
            if table:
                inbox.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    make_arrow_table(table, batch), inbox / f"{batch_id}.parquet"
                )
            else:
                write_files(root / "in", batch)
            if batch is batches[-1]:
                outputs_to_fail.add(root / "out")
                with pytest.raises(StreamingQueryException, match="executor lost"):
                    job(session, root / "in", root / "out")
            result = job(session, root / "in", root / "out")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_and_crash)
        yield run_batches


def shuffle_into_batches(rows, num_batches):
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_delivery_progress, "farm_deliveries"),
        (streaming.stream_current_farm_summary, "farm_deliveries"),
        (streaming.stream_landholding, "parcels"),
        (streaming.stream_minors_profile, "persons"),
        (streaming.stream_family_labels, "roll_lines"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_despite_reordering_and_failures(
    spark, awkward, tmp_path, feed_in_pieces, job, table
):
    result = feed_in_pieces(
        spark, job, table, shuffle_into_batches(read_rows(awkward, table), 3), tmp_path
    )
    assert_same_rows(result, run_sql(awkward, SQL_BY_JOB[job]))


def test_each_workbook_is_ingested_exactly_once(
    spark, sample, tmp_path, feed_in_pieces
):
    files = read_rows(sample, "workbooks")
    result = feed_in_pieces(
        spark,
        streaming.stream_workbook_ingest,
        "workbooks",
        shuffle_into_batches(files, 2),
        tmp_path,
    )

    files = [file for file in files if file["path"].startswith("farms/")]
    sheets = {
        path: next(iter(book.values()))
        for path, book in parse_readable_workbooks(files).items()
    }
    valid_sheets = {
        path: expected_scan_rows(path, sheet)
        for path, sheet in sheets.items()
        if not sheet or len(sheet[0]) <= 17
    }
    farm_returns = [
        {
            "source": path[len("farms/") : -len(".xlsx")],
            "row_pos": row["row_pos"],
            **dict(zip(FARM_CELLS, row["cells"])),
        }
        for path, rows in valid_sheets.items()
        for row in rows
    ]
    funnel = run_sql(
        write_tables(tmp_path / "plain", farm_returns=farm_returns), FILTER_FUNNEL_SQL
    )
    assert_same_rows(read_stored_rows(spark, tmp_path / "out", "farms"), funnel)

    def build_expected_status(path):
        if path not in valid_sheets:
            return (
                path,
                "bad_layout" if path in sheets else "unreadable",
                None,
                None,
                None,
                None,
            )
        steps = [
            farm["last_step"]
            for farm in funnel
            if f"farms/{farm['source']}.xlsx" == path
        ]
        return (
            path,
            "ok",
            len(valid_sheets[path]),
            *(sum(step >= min_step for step in steps) for min_step in (0, 4, 5)),
        )

    paths = [
        file["path"]
        for file in files
        if file["path"].count("/") == 1 and file["path"].endswith(".xlsx")
    ]
    assert sorted(result.collect()) == sorted(map(build_expected_status, paths))


def test_late_lines_update_neighboring_labels(as_if_huge, tmp_path, feed_in_pieces):
    rng = random.Random(0)
    rows = [
        *roll(rng, "norte", 1500, gaps=False),
        *roll(rng, "sur", 500, stay=0.99),
        *roll(rng, "este", 300),
    ]
    rng.shuffle(rows)
    session = as_if_huge(task_rows=20)
    result = feed_in_pieces(
        session,
        streaming.stream_family_labels,
        "roll_lines",
        [rows[40:], rows[:40]],
        tmp_path,
    )
    assert_same_rows(
        result,
        run_sql(write_tables(tmp_path / "all", roll_lines=rows), FAMILY_LABELS_SQL),
    )


def test_late_line_relabels_only_affected_sections(spark):
    lines_df = make_df(
        spark, "roll_lines", roll(random.Random(0), "norte", 20_000, gaps=False)
    )
    positions = [
        row.row_pos
        for row in find_affected_sections(
            lines_df, lines_df.filter("row_pos = 10500")
        ).collect()
    ]
    assert 9_000 < min(positions) < 10_000 and 11_000 <= max(positions) < 12_000
    assert len(positions) == max(positions) - min(positions) + 1


def test_late_line_scans_only_neighboring_pages(spark, tmp_path):
    lines_table = StoredTable(
        spark, Folder.at(spark, tmp_path), "lines", by_source=True
    )
    rows = [
        row
        for source in ("norte", "sur")
        for row in roll(random.Random(0), source, 30_000, gaps=False)
    ]
    lines_table.upsert(make_df(spark, "roll_lines", rows))
    context_df = lines_table.read(
        where=build_context_filter(
            lines_table, make_df(spark, "roll_lines", [rows[10_500]])
        )
    )
    assert len(context_df.collect()) == 3_000
    scan = context_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 5_000


def sheet(*rows):
    return workbook({"Datos": [list(row) for row in rows]})


FARM_SHEET = sheet("abcd", ["1", "Ana", "P", "50"], [], ["1", "Beto", "X", "5"])


def test_all_raw_file_types_are_ingested_exactly_once(spark, tmp_path, feed_in_pieces):
    parcel = ["f", "1", "X", "Paz", "Juan"]
    first_batch = {
        "farms/_año [1] 50%.xlsx": FARM_SHEET,
        "farms/empty.xlsx": b"",
        "farms/old/a.xlsx": FARM_SHEET,
        "rolls/a.csv": b"Nombre,Sexo,Estado Civil,Edad,Hijos\nJuan Paz,Male,Married\nAna Gil,Female,Married,30,0",
    }
    second_batch = {
        "parcels/a.xlsx": sheet(
            PARCEL_VARIANTS[1].values(), [*parcel, "20000"], [*parcel, "10000"]
        ),
        "population/a.xlsx": sheet(
            PERSON_HEADINGS.values(), ["X", "Rural"], [None, "Rural"]
        ),
        "population/none.xlsx": sheet(PERSON_HEADINGS.values()),
        "rolls/b.csv": b"Nombre\nAna",
    }
    result = feed_in_pieces(
        spark, streaming.stream_inbox_watch, None, [first_batch, second_batch], tmp_path
    )
    assert sorted(result.collect()) == [
        ("farms/_año [1] 50%.xlsx", True, 3, 1),
        ("farms/empty.xlsx", False, None, None),
        ("parcels/a.xlsx", True, 2, 1),
        ("population/a.xlsx", True, 2, 1),
        ("population/none.xlsx", True, 0, 0),
        ("rolls/a.csv", True, 2, 1),
        ("rolls/b.csv", False, None, None),
    ]
    tables = ("farm_returns", "parcels", "persons", "roll_lines", "rejected_files")
    assert [
        len(read_stored_rows(spark, tmp_path / "out", name)) for name in tables
    ] == [3, 2, 2, 2, 2]


def test_raw_farm_workbooks_are_ingested_incrementally(spark, tmp_path, feed_in_pieces):
    batches = [{"a.xlsx": FARM_SHEET, "notes.txt": b""}, {"_b.xlsx": b"PK"}]
    result = feed_in_pieces(
        spark, streaming.stream_workbook_ingest, None, batches, tmp_path
    )
    expected = [
        ("farms/_b.xlsx", "unreadable", *[None] * 4),
        ("farms/a.xlsx", "ok", 3, 2, 1, 0),
    ]
    assert sorted(result.collect()) == expected
