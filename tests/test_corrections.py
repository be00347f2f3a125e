"""Tests for manual workbook corrections between farm pipeline stages. The data and its errors are synthetic."""

import shutil

import pytest

from padron.farms import queries as farms
from padron.legacy import queries as legacy
from padron.plans.queries import farm_corrected_rerun, farm_workbook_totals
from tests.spreadsheets import read_workbook, workbook, list_workbook_names, write_files
from tests.support import read_stored_rows

pytestmark = pytest.mark.side_by_side

ANA_ROW = ["1", "Ana", "P", "50", "H", "5"]
RAW_WORKBOOKS = {
    "norte.xlsx": [ANA_ROW, ["1", "Beto", None, "8", "H", "2"], ANA_ROW],
    "sur: 50%.xlsx": [["1", "Cruz", "A", "3000", "H"], ["1", "Dora", "M", "poco", "H"]],
}
FUNNEL = "2/norte_tabla_final.xlsx"
DISTRICT = "3/norte_tabla_final_calculos.xlsx"
SIZES = "titular_sinfiltro_cultivo"
TENURED = "4_filtro_tipo_AMP"


def edit_workbook(path, edit_fn):
    """Apply ``edit_fn`` to a workbook's sheets and rewrite the file, simulating an external editor."""
    sheets = read_workbook(path, number=str)
    edit_fn(sheets)
    path.write_bytes(workbook(sheets))


def edit_cell(path, sheet, row, column, text):
    edit_workbook(path, lambda sheets: sheets[sheet][row].__setitem__(column, text))


def collect_non_empty_classes(report_df, *columns):
    return sorted(report_df.filter("farms > 0").select("class_no", *columns).collect())


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stages")
    write_files(
        root / "0",
        {
            name: workbook({"Datos": [["a"], *rows]})
            for name, rows in RAW_WORKBOOKS.items()
        },
    )
    for index, stage in enumerate(
        (farms.farm_normalize, farms.farm_filter_funnel, farms.farm_district_report)
    ):
        stage(spark, root / str(index), root / str(index + 1))
    return root


def test_stage_1_correction_propagates_to_regional_report(spark, stages, tmp_path):
    shutil.copytree(stages / "1", tmp_path / "1")
    edit_cell(tmp_path / "1/norte.xlsx", "Sheet1", 2, 1, "mediero")
    edit_cell(tmp_path / "1/norte.xlsx", "Sheet1", 2, 2, "7,5")
    write_files(
        tmp_path / "1",
        {"raw.xlsx": workbook({"Datos": [["a"] * 17, ["1", "Paz", "5", "50"]]})},
    )
    funnel_df = farms.farm_filter_funnel(spark, tmp_path / "1", tmp_path / "2")
    assert [
        row["path"] for row in read_stored_rows(spark, tmp_path / "2", "rejected_files")
    ] == ["raw.xlsx"]
    unparsed_df = funnel_df.filter("area IS NULL").select(
        "source", "area_text", "last_step"
    )
    assert unparsed_df.collect() == [("sur: 50%", "poco", 4)]
    report_df = farms.farm_regional_report(spark, tmp_path / "2")
    assert collect_non_empty_classes(report_df, "farms", "area", "area_m") == [
        (1, 1, 7.5, 7.5),
        (2, 2, 100, 0),
        (9, 1, 3000, 0),
    ]


def test_downstream_stages_read_sheets_as_is_and_skip_invalid_workbooks(
    spark, stages, tmp_path
):
    funnel_dir = shutil.copytree(
        stages / "2", tmp_path / "work/2", ignore=shutil.ignore_patterns("tables")
    )
    edit_workbook(
        funnel_dir / "norte_tabla_final.xlsx", lambda sheets: sheets[TENURED].pop()
    )
    invalid_files = {
        "rota_tabla_final.xlsx": b"PK",
        "corta_tabla_final.xlsx": workbook({TENURED: [["a"]]}),
    }
    write_files(funnel_dir, {**invalid_files, "~$norte_tabla_final.xlsx": b""})
    farm_corrected_rerun(spark, funnel_dir, tmp_path / "work/3", stage=3)
    assert {
        row["path"]
        for row in read_stored_rows(spark, tmp_path / "work/3", "rejected_files")
    } == set(invalid_files)
    audit_rows = read_workbook(tmp_path / "work/3/norte_tabla_final_calculos.xlsx")[
        "resultados_tablas"
    ]
    assert [row[2] for row in audit_rows[1:]] == [3, 3, 3, 3, 1, 2]
    report_df = farm_corrected_rerun(spark, tmp_path / "work", tmp_path / "4", stage=4)
    actual = collect_non_empty_classes(
        report_df, "farms", "farms_p", "cultivated_farms", "mean_share_pct"
    )
    assert actual == [(2, 1, 1, 2, 50), (9, 1, 0, 0, 50)]
    assert {
        row["path"] for row in read_stored_rows(spark, tmp_path / "4", "rejected_files")
    } == {f"2/{name}" for name in invalid_files}


def test_totals_normalize_manual_entries_and_report_count_mismatches(
    spark, stages, tmp_path
):
    work_dir = shutil.copytree(stages, tmp_path / "work")
    edit_cell(work_dir / "2/norte_tabla_final.xlsx", TENURED, 1, 1, "p")
    edit_cell(work_dir / "2/norte_tabla_final.xlsx", TENURED, 2, 2, "7,5")
    edit_cell(next(work_dir.glob("3/sur*")), SIZES, 9, 0, "Mas de 2500 hectareas ")
    report_df = farm_workbook_totals(spark, work_dir, tmp_path / "out").select(
        "class_no", "farms", "area_p", "area_a"
    )
    assert [row for row in report_df.collect() if any(row[1:])] == [
        (1, 0, 7.5, 0),
        (2, 2, 50, 0),
        (9, 1, 0, 3000),
    ]
    mismatches = sorted(
        tuple(row.values())
        for row in read_stored_rows(spark, tmp_path / "out", "disagreements")
    )
    assert mismatches == [("norte", 1, 0, 1), ("norte", 2, 2, 1)]


@pytest.mark.parametrize(
    ("file", "change", "reason"),
    [
        (FUNNEL, lambda sheets: sheets.pop(TENURED), f"has no sheet {TENURED}"),
        (
            FUNNEL,
            lambda sheets: sheets[TENURED].append(["Eva", "X", "5"]),
            "has an unknown tenure in row 4",
        ),
        (
            DISTRICT,
            lambda sheets: sheets[SIZES].append(["Total", "2"]),
            "has an unknown size class",
        ),
        (
            DISTRICT,
            lambda sheets: sheets[SIZES][2].insert(2, "cien"),
            "has a figure that is no number",
        ),
    ],
    ids=["renamed tab", "tenure", "label", "figure"],
)
def test_totals_raise_on_invalid_edits(spark, stages, tmp_path, file, change, reason):
    work_dir = shutil.copytree(stages, tmp_path / "work")
    edit_workbook(work_dir / file, change)
    with pytest.raises(ValueError, match=f"{file} {reason}"):
        farm_workbook_totals(spark, work_dir)


def test_aggregating_district_workbooks_requires_funnel_workbooks(
    spark, stages, tmp_path
):
    with pytest.raises(ValueError, match="has no _tabla_final workbook"):
        farm_workbook_totals(spark, stages / "3")
    edit_cell(
        shutil.copytree(stages / "3", tmp_path / "3")
        / "norte_tabla_final_calculos.xlsx",
        SIZES,
        2,
        1,
        "1",
    )
    with pytest.raises(ValueError, match="not as stage 3 wrote them"):
        farms.farm_regional_report(spark, tmp_path / "3")


def test_removed_district_is_excluded_from_totals(spark, stages, tmp_path):
    work_dir = shutil.copytree(stages, tmp_path / "work")
    shutil.copytree(
        stages / "1", tmp_path / "fewer", ignore=shutil.ignore_patterns("sur*")
    )
    farms.farm_filter_funnel(spark, tmp_path / "fewer", work_dir / "2")
    farms.farm_district_report(spark, work_dir / "2", work_dir / "3")
    assert len(list_workbook_names(work_dir / "3")) == 2
    assert collect_non_empty_classes(
        farm_workbook_totals(spark, work_dir), "farms", "farms_p"
    ) == [(2, 2, 2)]


def test_legacy_report_applies_corrections_and_raises_on_missing_version(
    spark, tmp_path
):
    header = ["Titular", "Explota", "Extensión", "Medida", *"abc", "Trigo"]
    write_files(
        tmp_path / "0",
        {
            "viejo.xlsx": workbook(
                {"Datos": [header, ["Ana", "?", "50", "H", *"000", "10"]]}
            )
        },
    )
    legacy.legacy_normalize(spark, tmp_path / "0", tmp_path / "1", versions=[2])
    with pytest.raises(ValueError, match="holds version 2, but not 1"):
        legacy.legacy_regional_report(spark, tmp_path / "1")
    edit_cell(tmp_path / "1/v2/viejo.xlsx", "Sheet1", 1, 1, "a")
    report_df = legacy.legacy_regional_report(spark, tmp_path / "1", versions=[2])
    assert collect_non_empty_classes(report_df, "version", "farms_a", "wheat") == [
        (2, 2, 1, 10)
    ]
