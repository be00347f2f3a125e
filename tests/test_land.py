"""Tests for the land jobs on parcels with hand-computed results."""

import pytest

from padron.land import queries as land
from tests.spreadsheets import read_workbook, list_workbook_names
from tests.support import lines, write_tables

pytestmark = pytest.mark.side_by_side

COLUMNS = "last_name first_name surface_m2 prop"
PARCELS = [
    *lines(
        "norte",
        COLUMNS,
        ("Perez", "Juan", "60000", "P"),
        ("Perez", "Juan", "60000", None),
        ("Diaz", "Ana", "10040", "P"),
        ("Luna", "Eva", "9000000", "E"),
        (None, None, "20000", "P"),
        (None, None, "30000", "P"),
        ("Ruiz", None, "50000000", "P"),
        ("Sosa", "Leo", "s/d", "P"),
        ("Vega", "Lia", "10150", "P"),
    ),
    *lines("sin tierra", COLUMNS, ("Luna", "Eva", "9000000", "E")),
]


def test_report_classifies_owners_by_rounded_total_area(spark, tmp_path):
    report = land.landholding_report(
        spark, write_tables(tmp_path / "in", parcels=PARCELS), tmp_path / "out"
    )
    assert sorted(row.class_no for row in report.collect()) == [1, 2, 7]
    assert list_workbook_names(tmp_path / "out") == {"norte.xlsx", "sin tierra.xlsx"}
    (sheet,) = read_workbook(tmp_path / "out" / "norte.xlsx").values()
    assert sheet == [
        ["extension_h_bins", "Propietarios", "Hectareas"],
        ["Hasta 10 hectáreas", 2, 6.01],
        ["11 a 100 hectáreas", 1, 12],
        ["2501 a 4999 hectáreas", 1, 5000],
    ]


def test_total_on_class_boundary_stays_in_lower_class(spark, tmp_path):
    # Summing 1.6 hectares 625 times as doubles gives slightly over 1,000 due to floating-point error.
    write_tables(
        tmp_path, parcels=lines("norte", COLUMNS, *[("Paz", "Ana", "16000")] * 625)
    )
    assert land.owner_totals(spark, tmp_path).collect() == [
        ("norte", "Paz Ana", 625, 1000.0, 5)
    ]


def test_inequality_metrics_exclude_unnamed_owner(spark, tmp_path):
    holdings = [
        ("A", "x", "20000"),
        ("B", "x", "20000"),
        ("C", "x", "40000"),
        ("D", "x", "120000"),
    ]
    write_tables(
        tmp_path, parcels=lines("norte", COLUMNS, *holdings, (None, None, "200000"))
    )
    assert land.land_concentration(spark, tmp_path).collect() == [
        ("norte", 4, 20, 0.4, 0.6, 3)
    ]
    curve = {
        row.percent: row[1:]
        for row in land.land_lorenz_curve(spark, tmp_path).collect()
    }
    assert (curve[25], curve[26], curve[100]) == (
        (1, 2, 2, 0.1),
        (2, 4, 2, 0.2),
        (4, 20, 12, 1),
    )
    top_owners = sorted(land.top_landowners(spark, tmp_path, places=3).collect())
    assert [(row.owner, row.land_share) for row in top_owners] == [
        ("D x", 0.3),
        ("C x", 0.1),
        ("A x", 0.05),
    ]
