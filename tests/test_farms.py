"""Tests for the farm stages against hand-computed results, and for farm jobs that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest

from padron.farms import queries as farms
from padron.farms import sql
from padron.farms.deliveries import ReturnsTable, SummariesTable
from padron.farms.funnel import apply_funnel
from padron.farms.normalize import normalize_farms
from padron.farms.rules import FUNNEL_SHEETS, PUBLISHED_RULES
from padron.farms.workbooks import FARM_HEADINGS
from padron.folders import Folder
from padron.functions.sizes import FARM_SIZES
from padron.functions.sql import size_class
from padron.functions.units import Unit
from padron.legacy import queries as legacy
from padron.plans.queries import farm_workbook_totals
from tests.spreadsheets import read_workbook, list_workbook_names
from tests.support import (
    assert_same_rows,
    make_df,
    lines,
    read_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

COLUMNS = "holder tenure area unit wheat maize flax barley alfalfa"
FARM_RETURNS = [
    *lines(
        "norte",
        COLUMNS,
        ("Ana", "propietario", "10", "H", "5"),
        ("Beto", "arrendatario", "100", "CC", "50"),
        ("Cruz", "mediero", "2,5", "CC", None, None, None, None, "2"),
        ("Dora", "P", "50000", "MC", None, "20000"),
        (),
        ("Eloy", "P", "?", "H"),
        (None, "P", "20", "H"),
        ("Fina", "A", None, "CC", "10"),
        ("Gil", None, "30", "H"),
        ("Hugo", "a", "10 CC", "M", None, None, None, "9000"),
    ),
    *lines(
        "sur",
        COLUMNS,
        ("Ines", "P", "3000", "H", None, None, None, "10"),
        ("Juan", "A", "900", "cc", None, None, "1"),
        ("Lia", "M", "100", None, "1 1/2"),
        ("Mora", "M", "poco, nada"),
    ),
    *lines("ilegible", COLUMNS, ("Nora", "P", "?")),
]
HEADINGS = list(FARM_HEADINGS.values())


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the four stages separately, each on the previous stage's stored output, and return the root directory."""
    root = tmp_path_factory.mktemp("stages")
    write_tables(root / "0", farm_returns=FARM_RETURNS[::-1])
    for index, stage in enumerate(
        (
            farms.farm_normalize,
            farms.farm_filter_funnel,
            farms.farm_district_report,
            farms.farm_regional_report,
        )
    ):
        stage(spark, root / str(index), root / str(index + 1))
    return root


def test_normalized_workbooks_have_typed_cells_in_row_order(stages):
    assert list_workbook_names(stages / "1") == {
        "norte.xlsx",
        "sur.xlsx",
        "ilegible.xlsx",
    }
    assert list(read_workbook(stages / "1" / "ilegible.xlsx").values()) == [[HEADINGS]]
    (north,), (south,) = (
        read_workbook(stages / "1" / name).values()
        for name in ("norte.xlsx", "sur.xlsx")
    )
    assert [row[:6] for row in north[1:] + south[1:]] == [
        ["Ana", "P", 10, "H", 5, None],
        ["Beto", "A", 168, "H", 84, None],
        ["Cruz", "M", 4.2, "H", None, None],
        ["Dora", "P", 5, "H", None, 2],
        [None, "P", 20, "H", None, None],
        ["Fina", "A", None, "CC", 10, None],
        ["Gil", "N", 30, "H", None, None],
        ["Hugo", "A", 16.8, "H", None, None],
        ["Ines", "P", 3000, "H", None, None],
        ["Juan", "A", 900, "H", None, None],
        ["Lia", "M", 100, None, 0.5, None],
        ["Mora", "M", "poco. nada", None, None, None],
    ]


def test_funnel_workbooks_contain_rows_remaining_after_each_filter(spark, stages):
    north = read_workbook(stages / "2" / "norte_tabla_final.xlsx")
    assert [(name, len(rows) - 1) for name, rows in north.items()] == list(
        zip(FUNNEL_SHEETS, (8, 7, 6, 6, 5, 3))
    )
    assert [row[0] for row in north["5_filtro_cultivo_(_1)"]] == [
        "Titular",
        "Ana",
        "Beto",
        "Dora",
    ]
    assert read_workbook(stages / "2" / "ilegible_tabla_final.xlsx") == dict.fromkeys(
        FUNNEL_SHEETS, [HEADINGS]
    )
    counts = {
        row["step"]: row["n_rows"]
        for row in read_stored_rows(spark, stages / "2", "population_counts")
        if row["source"] == "sur"
    }
    assert counts == dict(enumerate((4, 4, 4, 4, 4, 2)))


def test_district_workbooks_have_five_sheets(stages):
    north = read_workbook(stages / "3" / "norte_tabla_final_calculos.xlsx")
    assert list(north) == [
        "resultados_tablas",
        "titular_filtro_cultivo",
        "titular_filtro_tenencia",
        "titular_sinfiltro_cultivo",
        "titular_sinfiltro_tenencia",
    ]
    assert north["resultados_tablas"][1:] == [
        [*step, n] for step, n in zip(FUNNEL_SHEETS.items(), (8, 7, 6, 6, 5, 3))
    ]
    assert [row[0] for row in north["titular_sinfiltro_cultivo"]] == [
        "extension_h_bins",
        *FARM_SIZES.labels,
    ]
    assert north["titular_sinfiltro_cultivo"][1][1:] == pytest.approx(
        [3, 19.2, 5, 2, 0, 0, 3.36, *[0] * 7]
    )
    assert north["titular_filtro_tenencia"] == [
        ["extension_h_bins", "A", "M", "P", FARM_HEADINGS["area"]],
        ["Hasta 10 hectáreas", 0, 0, 2, 15],
        ["101 a 200 hectáreas", 1, 0, 0, 168],
    ]


def test_regional_workbook_averages_district_shares(stages):
    workbook = read_workbook(stages / "4" / "suma_de_partidos.xlsx")
    assert [(name, len(rows[0])) for name, rows in workbook.items()] == [
        ("Cuadro inicial", 4),
        ("Cuadro con cultivos", 9),
        ("Cuadro por tenencia", 7),
    ]
    expected = {
        1: (3, 19.2, 4.705882, 0, 0, 1, 4.2, 2, 15),
        2: (2, 116.8, 5.367647, 1, 16.8, 1, 100, 0, 0),
        3: (1, 168, 41.176471, 1, 168, 0, 0, 0, 0),
        6: (1, 900, 11.25, 1, 900, 0, 0, 0, 0),
        9: (1, 3000, 37.5, 0, 0, 0, 0, 1, 3000),
    }
    for class_no in FARM_SIZES.numbers:
        actual = (
            workbook["Cuadro inicial"][class_no][1:]
            + workbook["Cuadro por tenencia"][class_no][1:]
        )
        assert actual == pytest.approx(expected.get(class_no, [0] * 9))


def test_workbook_totals_match_stored_report(spark, stages):
    assert_same_rows(
        farm_workbook_totals(spark, stages),
        read_stored_rows(spark, stages / "4", "report"),
    )


def test_rejected_returns_are_quarantined_with_their_raw_cells(spark, stages, tmp_path):
    farms.farm_rejected_rows(spark, stages / "0", tmp_path)
    assert {
        (row["holder"], row["area"]): row["reason"]
        for row in read_stored_rows(spark, tmp_path, "quarantine")
    } == {
        (None, None): "blank",
        ("Eloy", "?"): "illegible",
        ("Nora", "?"): "illegible",
        (None, "20"): "no_holder",
        ("Fina", None): "no_area",
        ("Gil", "30"): "other_tenure",
        ("Mora", "poco, nada"): "unparsed_area",
    }


def test_custom_rules_override_published_rules(spark):
    rules = replace(
        PUBLISHED_RULES,
        row_units=(Unit("CC", times=2),),
        crop_thresholds=(("alfalfa", 1),),
    )
    funnel = apply_funnel(
        normalize_farms(make_df(spark, "farm_returns", FARM_RETURNS), rules), rules
    )
    assert funnel.filter("last_step = 5").select("holder", "area").collect() == [
        ("Cruz", 5)
    ]


def test_legacy_sheets_preserve_headings_in_each_version(spark, tmp_path):
    header = [
        "Titular",
        "Cuartel",
        "Explota",
        "Extensión",
        "Medida",
        "Rastrillos",
        "Arados",
        "Frutales",
        "Trigo ",
        "Huerta de consumo",
    ]
    rows = lines(
        "viejo",
        "cells",
        (["Ana", "1", "p", "2,5", "CC", "2,5", "2 H", None, "10", "10 CC"],),
        (["Beto", "1", "a", "10 CC", "leguas"],),
        (["Cruz", "1", "p", "5000", "M", None, None, None, "?"],),
    )
    write_tables(
        tmp_path / "0",
        legacy_headers=[
            {"source": name, "header": header} for name in ("viejo", "vacío")
        ],
        legacy_rows=rows,
    )
    for index, stage in enumerate(
        (
            legacy.legacy_normalize,
            legacy.legacy_filter_funnel,
            legacy.legacy_district_report,
        )
    ):
        stage(spark, tmp_path / str(index), tmp_path / str(index + 1))
    legacy.legacy_regional_report(spark, tmp_path / "3", tmp_path / "4", versions=[1])

    headings = [heading.lower() for heading in header if heading != "Cuartel"]
    common_rows = [
        headings,
        ["Ana", "P", 2.5, "H", None, 2, None, 16.8, 16.8],
        ["Beto", "A", None, "leguas", *[None] * 5],
    ]
    assert list(read_workbook(tmp_path / "1/v2/viejo.xlsx").values()) == [common_rows]
    assert list(read_workbook(tmp_path / "1/v1/viejo.xlsx").values()) == [
        [*common_rows, ["Cruz", "P", 5, "H", *[None] * 5]]
    ]
    assert read_workbook(tmp_path / "2/v1/vacío_tabla_final.xlsx") == dict.fromkeys(
        FUNNEL_SHEETS, [headings]
    )
    district = read_workbook(tmp_path / "3/v1/viejo_tabla_final_calculos.xlsx")
    assert district["titular_sinfiltro_cultivo"][:2] == [
        ["extension_h_bins", "titular", "extensión", *headings[4:]],
        ["Hasta 10 hectáreas", 2, 7.5, 0, 2, 0, 16.8, 16.8],
    ]
    assert district["titular_filtro_tenencia"][1:] == [
        ["Hasta 10 hectáreas", 0, 0, 1, 2.5]
    ]
    assert [path.parent.name for path in (tmp_path / "4").rglob("*.xlsx")] == ["v1"]
    regional = read_workbook(tmp_path / "4/v1/suma_de_partidos.xlsx")
    assert regional["Cuadro con cultivos"][1] == [
        "Hasta 10 hectáreas",
        2,
        7.5,
        16.8,
        0,
        0,
        0,
        0,
        100,
    ]


def test_merge_handles_partial_and_duplicate_deliveries(spark, awkward, tmp_path):
    deliveries = read_rows(awkward, "farm_deliveries")
    folder = Folder.at(spark, tmp_path)
    returns = ReturnsTable(spark, folder)
    summaries = SummariesTable(spark, folder)
    by_saved_at = sorted(deliveries[::2], key=lambda row: row["saved_at"])
    for table in (returns, summaries):
        table.start(make_df(spark, "farm_returns", read_rows(awkward, "farm_returns")))
        for batch in (deliveries[1::2] + by_saved_at[20:], by_saved_at[:40]):
            table.merge(make_df(spark, "farm_deliveries", batch))
    assert_same_rows(returns.table.read(), run_sql(awkward, sql.UPDATED_RETURNS_SQL))
    assert_same_rows(summaries.report(), run_sql(awkward, sql.REFRESHED_REPORT_SQL))
    rewritten_sources = {row.source for row in summaries.table.written_in(2).collect()}
    current_delivery_ids = {
        row["delivery_id"] for row in run_sql(awkward, sql.UPDATED_RETURNS_SQL)
    }
    new_rows = [
        row
        for row in by_saved_at[:20]
        if row not in deliveries[1::2] + by_saved_at[20:]
    ]
    assert rewritten_sources == {
        row["source"] for row in new_rows if row["delivery_id"] in current_delivery_ids
    }
    files_before = set(tmp_path.rglob("*"))
    returns.merge(make_df(spark, "farm_deliveries", deliveries))
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_quantile_rank_error_is_within_one_percentage_point(
    spark, sample, awkward, tables
):
    folder = sample if tables == "sample" else awkward
    areas = defaultdict(list)
    for farm in run_sql(folder, sql.COUNTED_FARMS_SQL):
        areas[farm["source"]].append(farm["area"])
        areas[None].append(farm["area"])
    rows = farms.farm_area_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        product(areas, (10, 25, 50, 75, 90, 99))
    )
    for source, percent, n, area in rows:
        assert n == len(areas[source]) and area in areas[source]
        assert (
            sum(other < area for other in areas[source]) <= n * (percent + 1) / 100 + 1
        )
        assert (
            sum(other <= area for other in areas[source]) >= n * (percent - 1) / 100 - 1
        )


def test_incomplete_farm_allocation_matches_python_reference(spark, awkward):
    observed_counts = defaultdict(Counter)
    classified_sql = f"SELECT *, {size_class('area')} AS class_no FROM ({sql.NORMALIZED_FARMS_SQL}) WHERE holder IS NOT NULL"
    for farm in run_sql(awkward, classified_sql):
        tenure = farm["tenure"] if farm["tenure"] in ("A", "M", "P") else None
        if farm["class_no"] or tenure:
            observed_counts[farm["source"]][farm["class_no"], tenure] += 1

    cells = list(product(range(1, 10), "AMP"))
    expected = []
    for source, counts in observed_counts.items():
        estimates = dict.fromkeys(cells, 1.0)
        for _ in range(50):
            next_estimates = dict.fromkeys(cells, 0.0)
            for (class_no, tenure), count in counts.items():
                matching_cells = [
                    cell
                    for cell in cells
                    if class_no in (None, cell[0]) and tenure in (None, cell[1])
                ]
                for cell in matching_cells:
                    next_estimates[cell] += (
                        count
                        * estimates[cell]
                        / sum(map(estimates.get, matching_cells))
                    )
            estimates = next_estimates
        expected += [
            {
                "source": source,
                "class_no": cell[0],
                "tenure": cell[1],
                "observed": counts[cell],
                "estimate": estimates[cell],
            }
            for cell in cells
        ]
    assert_same_rows(farms.farm_incomplete_allocation(spark, awkward), expected)
