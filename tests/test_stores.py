"""Test that jobs return the same rows on every storage backend. Corrupt files are synthetic test data."""

import os
import pickle
import shutil

import pytest

from padron.cli import discover_jobs
from padron.folders import Folder, UnreachableFolderError
from padron.session import CHECKPOINT_DIR_KEY
from padron.sources.files import fetch_contents, list_files
from tests.spreadsheets import read_workbook, workbook, list_workbook_names, write_files
from tests.stores import archived, create_mount_table, mounted, scattered
from tests.support import assert_same_rows, read_rows, collect_dicts, read_stored_rows
from tests.test_csv_rolls import INVALID_FILES, FILES, HEADER, parse_reference_csv

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
EDGE_CASE_FILE_NAMES = (
    "_norte.xlsx",
    ".sur.xlsx",
    "año [1] 50% a+b {c}.xlsx",
    "_viejos/este.xlsx",
    "k=v/oeste.xlsx",
)

parametrize_stores = pytest.mark.parametrize("store", [mounted, scattered, archived])


def make_farm_workbook(*areas):
    return workbook(
        {"Datos": [list("abcd"), *(["1", "Ana", "P", area] for area in areas)]}
    )


@pytest.fixture(scope="module")
def loose(tiny, tmp_path_factory):
    """Write the sample inbox as raw files, adding names that Spark's readers would skip or treat as globs."""
    files = {
        file["path"]: file["content"]
        for table in ("workbooks", "roll_files")
        for file in read_rows(tiny, table)
    }
    files |= {
        f"farms/{name}": make_farm_workbook("50", "700")
        for name in EDGE_CASE_FILE_NAMES
    } | {"farms/vacía.xlsx": b""}
    return write_files(tmp_path_factory.mktemp("inbox") / "loose", files)


@pytest.mark.parametrize(
    "name",
    [
        "farm_normalize",
        "farm_filter_funnel",
        "farm_district_report",
        "farm_regional_report",
        "farm_census_run",
        "legacy_normalize",
        "legacy_district_report",
        "workbook_scan",
        "workbook_named_sheet",
        "workbook_sheet_catalog",
        "workbook_ingest_status",
        "roll_csv_scan",
        "stream_workbook_ingest",
    ],
)
def test_jobs_on_mounted_tables_match_local_results(spark, tiny, name):
    session = spark.newSession()
    assert_same_rows(
        JOBS[name](session, scattered(session, tiny, None)), JOBS[name](spark, tiny)
    )


@parametrize_stores
def test_raw_file_reads_preserve_path_content_and_mtime(spark, loose, tmp_path, store):
    session = spark.newSession()
    folder = Folder.at(session, store(session, loose, tmp_path))
    files = fetch_contents(list_files(session, folder), folder).collect()
    assert sorted(
        (file.path, file.content, int(file.modified_at.timestamp())) for file in files
    ) == sorted(
        (str(path.relative_to(loose)), path.read_bytes(), int(path.stat().st_mtime))
        for path in loose.rglob("*")
        if path.is_file()
    )


@pytest.mark.parametrize(
    ("name", "store"),
    [
        ("workbook_scan", archived),
        ("workbook_named_sheet", mounted),
        ("workbook_sheet_catalog", scattered),
        ("workbook_ingest_status", archived),
        ("farm_census_run", archived),
        ("stream_inbox_watch", scattered),
    ],
)
def test_jobs_on_raw_files_match_local_results(spark, loose, tmp_path, name, store):
    session = spark.newSession()
    assert_same_rows(
        JOBS[name](session, store(session, loose, tmp_path)), JOBS[name](spark, loose)
    )


@pytest.mark.parametrize("store", [mounted, scattered])
def test_oversized_files_are_reported_without_being_read(spark, tmp_path, store):
    session = spark.newSession()
    oversized_paths = ["farms/film.mp4", "farms/film.xlsx", "rolls/all.csv"]
    inbox = write_files(
        tmp_path / "in",
        dict.fromkeys(["farms/a.xlsx", *oversized_paths], make_farm_workbook("5")),
    )
    for path in oversized_paths:
        # This creates a sparse file, so it uses no extra disk space.
        os.truncate(inbox / path, 3 * 2**30)
    status = sorted(
        JOBS["workbook_ingest_status"](
            session, store(session, inbox, tmp_path)
        ).collect()
    )
    assert [row.status for row in status] == ["ok", "ignored", "unreadable", "ignored"]
    assert (
        status[2].reason
        == "not a readable workbook: it has more than 2,000,000,000 bytes"
    )


@parametrize_stores
def test_split_csv_reads_match_reference_parser(as_if_huge, tmp_path, store):
    session = as_if_huge(task_rows=3)
    files = FILES | {"Gran año.csv": (HEADER + '\r\n"a\n\nb",ñ,"c"' * 500).encode()}
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_500)
    inbox = write_files(
        tmp_path / "in", {f"rolls/{name}": content for name, content in files.items()}
    )
    inbox = store(session, inbox, tmp_path)
    expected = [
        row
        for name, content in files.items()
        for row in parse_reference_csv(name.removesuffix(".csv"), content)
    ]
    assert_same_rows(JOBS["roll_csv_scan"](session, inbox, tmp_path / "out"), expected)
    rejected = {
        row["path"]: row["reason"]
        for row in read_stored_rows(session, tmp_path / "out", "rejected_files")
    }
    assert rejected == {
        f"rolls/{name}": reason for name, (_, reason) in INVALID_FILES.items()
    }
    assert JOBS["roll_csv_scan"](session, f"{inbox}/rolls/Gran año.csv").count() == 500


@pytest.mark.parametrize("store", [mounted, archived])
def test_downstream_stage_picks_up_upstream_corrections(spark, tmp_path, store):
    session = spark.newSession()
    upstream_dir = tmp_path / "1"
    JOBS["farm_corrected_rerun"](
        spark,
        write_files(tmp_path / "raw", {"_a.xlsx": make_farm_workbook("5", "50")}),
        upstream_dir,
    )

    def get_farm_counts():
        return [
            row.farms
            for row in JOBS["farm_regional_report"](
                session, store(session, upstream_dir, tmp_path)
            ).take(2)
        ]

    assert get_farm_counts() == [1, 1]
    shutil.copy(upstream_dir / "_a.xlsx", upstream_dir / "b.xlsx")
    assert get_farm_counts() == [2, 2]


def test_output_and_checkpoint_paths_resolve_against_default_mount_table(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", create_mount_table(session, census=tmp_path))
    session._jsparkSession.sessionState().conf().setConfString(
        CHECKPOINT_DIR_KEY, "/census/scratch"
    )
    write_files(tmp_path / "raw", {"a.xlsx": make_farm_workbook("5", "50")})
    report = collect_dicts(
        JOBS["farm_census_run"](session, "/census/raw", "/census/new/out")
    )
    (report_path,) = tmp_path.glob("new/out/*/*/suma_de_partidos.xlsx")
    assert len(read_workbook(report_path)) == 3 and list_workbook_names(
        report_path.parent.parent / "1_normalized"
    ) == {"a.xlsx"}
    assert_same_rows(JOBS["farm_workbook_totals"](session, "/census/new/out"), report)
    assert any(tmp_path.glob("scratch/farm_workbook_totals-*/suma_de_partidos.xlsx"))


def test_read_only_and_missing_folders_raise_clear_errors(spark, tmp_path):
    session = spark.newSession()
    folder = Folder.at(
        session, archived(session, write_files(tmp_path / "in", {"a": b"1"}), tmp_path)
    )
    assert pickle.loads(pickle.dumps(folder)) == folder and folder.read("a") == b"1"
    with pytest.raises(UnreachableFolderError, match="can hold input only"):
        folder.publish("b", b"")
    with pytest.raises(FileNotFoundError, match="There is no folder viewfs:"):
        JOBS["workbook_scan"](
            session, f"{create_mount_table(session, data=tmp_path)}/data/absent"
        )
