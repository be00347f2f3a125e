"""End-to-end pipeline tests, from raw files to output workbooks. The corrupt files used here are synthetic."""

import re

import pytest

from padron.cli import main
from padron.farms.sql import REGIONAL_REPORT_SQL
from padron.farms.workbooks import FarmWorkbookWriter
from padron.inbox.layouts import PARCEL_VARIANTS, PERSON_HEADINGS
from padron.land.sql import LANDHOLDING_SQL
from padron.plans import queries as runs
from padron.plans.editions import get_current_edition
from padron.population.sql import MINORS_PROFILE_SQL
from padron.sources.tables import FARM_CELLS
from tests.spreadsheets import (
    local,
    read_workbook,
    parse_readable_workbooks,
    expected_scan_rows,
    workbook,
    list_workbook_names,
    write_files,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def unpacked(sample, tmp_path_factory):
    """Parse the valid sample workbooks with the reference reader and write them as tables."""
    tables = {"farm_returns": [], "parcels": [], "persons": []}
    for path, sheets in parse_readable_workbooks(
        read_rows(sample, "workbooks")
    ).items():
        folder, source = path.removesuffix(".xlsx").split("/")
        for row in expected_scan_rows(path, next(iter(sheets.values()))):
            row_key, header = {"source": source, "row_pos": row["row_pos"]}, row[
                "header"
            ]
            if folder == "farms" and len(header) <= len(FARM_CELLS):
                tables["farm_returns"].append(
                    row_key | dict(zip(FARM_CELLS, row["cells"]))
                )
            elif folder != "farms":
                table, layouts = (
                    ("parcels", PARCEL_VARIANTS)
                    if folder == "parcels"
                    else ("persons", [PERSON_HEADINGS])
                )
                if layout := next(
                    (
                        layout
                        for layout in layouts
                        if set(layout.values()) <= set(header)
                    ),
                    None,
                ):
                    tables[table].append(
                        row_key
                        | {
                            name: row["cells"][header.index(heading)]
                            for name, heading in layout.items()
                        }
                    )
    return write_tables(tmp_path_factory.mktemp("unpacked"), **tables)


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (runs.farm_census_run, REGIONAL_REPORT_SQL),
        (runs.landholding_workbook_run, LANDHOLDING_SQL),
        (runs.demography_workbook_run, MINORS_PROFILE_SQL),
    ],
    ids=["farms", "land", "population"],
)
def test_run_on_raw_files_matches_sql_report_on_parsed_rows(
    spark, sample, unpacked, run, statement
):
    assert_same_rows(run(spark, sample), run_sql(unpacked, statement))


def sheet(*rows):
    return workbook({"Datos": list(rows)})


def test_farm_census_logs_failure_and_resumes_from_failed_stage(spark, tmp_path):
    files = {
        "norte.xlsx": sheet(list("abcd"), ["1", "Ana", "P", "50"]),
        "sin líneas.xlsx": sheet(list("abcd")),
        "ancha.xlsx": sheet(["a"] * 18, ["1", "Beto", "P", "50"]),
        "rota.xlsx": b"PK",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"

    write_districts = FarmWorkbookWriter.write_districts

    def fail_on_output_write(*args):
        if local(args[-1]).is_relative_to(output_dir):
            raise OSError("disk full")
        return write_districts(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FarmWorkbookWriter, "write_districts", fail_on_output_write)
        runs.farm_census_run(spark, input_dir, output_dir)
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\dT\S+ .*3_districts failed: OSError: disk full\n",
        (output_dir / "failures.log").read_text(),
    )
    assert not (output_dir / "CURRENT").exists()
    mtimes = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*.xlsx")}

    report = runs.farm_census_run(spark, input_dir, output_dir).collect()
    assert [row.farms for row in report] == [0, 1, 0, 0, 0, 0, 0, 0, 0]
    assert len(mtimes) == 4 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    edition = local(get_current_edition(spark, output_dir))
    for stage, suffix in {
        "1_normalized": "",
        "2_filtered": "_tabla_final",
        "3_districts": "_tabla_final_calculos",
    }.items():
        assert list_workbook_names(edition / stage) == {
            f"norte{suffix}.xlsx",
            f"sin líneas{suffix}.xlsx",
        }
    assert list_workbook_names(edition / "4_region") == {"suma_de_partidos.xlsx"}
    rejected = read_stored_rows(spark, edition / "1_normalized", "rejected_files")
    assert {row["path"]: row["status"] for row in rejected} == {
        "farms/ancha.xlsx": "bad_layout",
        "farms/rota.xlsx": "unreadable",
    }


def test_legacy_census_runs_from_raw_workbooks(spark, tmp_path):
    header = [
        "Cuartel",
        "Titular",
        "Explota",
        "Extensión",
        "Medida",
        *"abc",
        "Trigo",
        *"defghijklmno",
    ]
    files = {
        "viejo.xlsx": sheet(
            header,
            ["1", "Ana", "P", "50", "CC", *"000", "10"],
            ["1", "Beto", "P", "50", "H", *"000", "?"],
        )
    }
    report_df = runs.legacy_census_run(
        spark, write_files(tmp_path / "in", files), tmp_path / "out", versions=[2]
    )
    assert report_df.filter("farms > 0").select(
        "version", "class_no", "farms", "area", "wheat"
    ).collect() == [(2, 2, 1, 84, 16.8)]
    assert (
        len(
            list(
                local(get_current_edition(spark, tmp_path / "out")).glob("*/v2/*.xlsx")
            )
        )
        == 4
    )
    write_files(
        tmp_path / "out", {"edition-earlier/viejo_tabla_final_calculos.xlsx": b""}
    )
    assert_same_rows(
        runs.farm_workbook_totals(spark, tmp_path / "out"), report_df.drop("version")
    )


def test_totals_reject_duplicate_or_corrupt_workbooks(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(["v1/a_tabla_final.xlsx", "v2/a_tabla_final.xlsx"], b"PK"),
    )
    with pytest.raises(ValueError, match="counted twice"):
        runs.farm_workbook_totals(spark, tmp_path)
    with pytest.raises(ValueError, match="a_tabla_final.xlsx cannot be read"):
        runs.farm_workbook_totals(spark, tmp_path / "v1")


def test_rerun_replaces_landholding_workbooks(spark, tmp_path):
    headings = list(PARCEL_VARIANTS[0].values())
    parcel = ["f", "1", "X", "Perez", "Juan", "60000", "P"]
    first_dir = write_files(
        tmp_path / "first",
        {"a.xlsx": sheet(headings, parcel), "withdrawn.xlsx": sheet(headings, parcel)},
    )
    second_dir = write_files(
        tmp_path / "second",
        {"a.xlsx": sheet(headings, parcel, parcel), "b.xlsx": sheet(headings)},
    )
    for input_dir in (first_dir, second_dir, second_dir):
        runs.landholding_workbook_run(spark, input_dir, tmp_path / "out")
    edition = local(get_current_edition(spark, tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("edition-*"))) == 2
    assert list_workbook_names(edition) == {"a.xlsx", "b.xlsx"}
    expected = [
        ["extension_h_bins", "Propietarios", "Hectareas"],
        ["11 a 100 hectáreas", 1, 12],
    ]
    assert list(read_workbook(edition / "a.xlsx").values()) == [expected]
    assert list(read_workbook(edition / "b.xlsx").values()) == [expected[:1]]


def test_cli_writes_demography_workbooks(spark, tmp_path, capsys):
    headings = list(PERSON_HEADINGS.values())
    files = {
        "uno.xlsx": sheet(
            headings,
            ["X", "Rural", "Agricultor", "Italia", "40", "Varón", "si"],
            ["X", "Rural", "peón", "Argentina", "13", "Varón", "si", "no"],
            ["X", "Urbana", "agricultor", "España", "10", "Varón", "si", "si"],
            [None, "Rural", "agricultor", "Italia", "20", "Varón", "no"],
        ),
        "dos.xlsx": sheet(
            headings[::-1],
            ["si", "Si", "Mujer", "8", "Argentina", None, "Rural", "X"],
            [None, "si", "Varón", "50", "Italia", "ESTANCIERO", "Rural", "Y/Z"],
        ),
    }
    main(
        [
            "demography_workbook_run",
            str(write_files(tmp_path / "in", files)),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "literate_share" in capsys.readouterr().out

    edition = local(get_current_edition(spark, tmp_path / "out"))
    minors = ["X", 0.5, 0.5, 0.5, 2, 1, 1]
    assert len(list_workbook_names(edition / "districts")) == 2
    assert [
        (name, rows[1:])
        for name, rows in read_workbook(edition / "districts" / "X.xlsx").items()
    ] == [
        ("Menores Info", [minors]),
        ("Profesion Counts", [["agricultor", 1], ["peón", 1]]),
        ("Nacimiento Counts", [["Argentina", 2], ["Italia", 1]]),
        ("Agricultores Profesion", [["Italia", 1]]),
    ]
    assert [
        (name, rows[1:])
        for name, rows in read_workbook(edition / "aggregated_counts.xlsx").items()
    ] == [
        ("Aggregated Menores Info", [minors, ["Y/Z", None, None, None, 0, 0, 0]]),
        (
            "Aggregated Profesion Counts",
            [["agricultor", 1], ["estanciero", 1], ["peón", 1]],
        ),
        ("Aggregated Nacimiento Counts", [["Argentina", 2], ["Italia", 2]]),
        ("Agricultores Profesion", [["Italia", 2]]),
    ]
