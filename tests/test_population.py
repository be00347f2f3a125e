"""Tests for the population jobs against hand-computed results."""

import pytest

from padron.population import queries as population
from padron.sources.tables import PERSON_CELLS
from tests.spreadsheets import read_workbook
from tests.support import lines, write_tables

pytestmark = pytest.mark.side_by_side

PERSONS = lines(
    "tomo 1",
    " ".join(PERSON_CELLS),
    ("X", "Rural", "Agricultor", "Italia", "40", "Varón", "si"),
    ("X", "Rural", "CHACARERO", "Italia", "30", "Varón", "no"),
    ("X", "Rural", "peón", "Argentina", "13", "Varón", "si", "no"),
    ("X", "Rural", None, "Argentina", "8", "Mujer", None, "si"),
    ("X", "Rural", None, None, "5", "Mujer", "Si"),
    ("X", "Rural", None, "Argentina", "14", "Mujer", "si", "si"),
    ("X", "Urbana", "agricultor", "España", "10", "Varón", "si", "si"),
    ("x", "Rural", "estanciero", "Italia", "51", "Varón", "si"),
    (None, "Rural", "agricultor", "Italia", "20", "Varón", "no"),
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("persons"), persons=PERSONS)


def test_shares_use_total_minors_as_denominator_and_are_null_without_minors(
    spark, tables
):
    assert sorted(population.rural_minors_profile(spark, tables).collect()) == [
        ("X", 1 / 3, 1 / 3, 1 / 3, 3, 2, 1),
        ("x", None, None, None, 0, 0, 0),
    ]


def test_overall_counts_exclude_null_districts(spark, tables):
    assert sorted(population.demography_overall_report(spark, tables).collect()) == [
        ("birthplace", "Argentina", 3),
        ("birthplace", "Italia", 3),
        ("farmer_birthplace", "Italia", 3),
        *(
            ("profession", name, 1)
            for name in ("agricultor", "chacarero", "estanciero", "peón")
        ),
    ]


def test_districts_differing_only_by_case_get_separate_files(spark, tables, tmp_path):
    population.demography_district_report(spark, tables, tmp_path)
    district_by_file = {
        path.name.lower(): read_workbook(path)["Menores Info"][1][0]
        for path in tmp_path.glob("*.xlsx")
    }
    assert sorted(district_by_file.values()) == ["X", "x"]


def test_age_heaping_index_is_500_when_all_ages_are_rounded(spark, tables):
    assert sorted(population.age_heaping(spark, tables).collect()) == [
        ("X", "no", 1, 1, 500),
        ("X", "si", 1, 1, 500),
        ("x", "si", 1, 0, 0),
    ]
