"""Tests for population microdata coding, the codebook and the review list. The misspelled values are synthetic."""

from collections import Counter

import pytest

from padron.population.queries import population_microdata_run
from padron.sources.tables import PERSON_CELLS
from tests.spreadsheets import read_workbook, list_workbook_names
from tests.support import (
    assert_same_rows,
    lines,
    read_rows,
    read_stored_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

VALID_AGES = {
    "0": 0,
    " 110 ": 110,
    "007": 7,
    "2,5": 2.5,
    "1.5 AÑOS": 1.5,
    "1año": 1,
    "3 meses": 0.25,
    "6m": 0.5,
    "1\xa0 mes": 1 / 12,
    "1320 m": 110,
    "73 días": 0.2,
    "1 dia": 1 / 365,
}
INVALID_AGES = [
    "110.1",
    "999",
    "-1",
    ".5",
    "5.",
    "1e1",
    "+3",
    "٣",
    "3 semanas",
    "meses",
    "1 1/2",
    "12?",
    "9" * 400,
]


def test_parses_ages_in_years_months_and_days(spark, tmp_path):
    missing_ages = [None, "", " ", " ? ", "-"]
    persons = lines("a", "age", *zip([*VALID_AGES, *INVALID_AGES, *missing_ages]))
    coded_rows = sorted(
        population_microdata_run(
            spark, write_tables(tmp_path, persons=persons)
        ).collect()
    )
    assert [(row.age, row.unreadable) for row in coded_rows] == [
        *((age, []) for age in VALID_AGES.values()),
        *[(None, ["age"])] * 13,
        *[(None, [])] * 5,
    ]


def test_writes_microdata_codebook_and_review_workbooks(spark, tmp_path):
    raw_rows = [
        (" Ñandú  Sur", "RURAL ", "Peom", "España", "30", "V", "Sí", "NO"),
        ("-", "campo", "?", "", "viejo", "F", "algo", "x"),
        *[("Norte", "Urbana", "peón", None, "9", "Mujer", "no", None)] * 10,
    ]
    persons = lines("Tomo 1", " ".join(PERSON_CELLS), *raw_rows) + lines(
        "Tomo 2", "sex", ["m"]
    )
    coded_df = population_microdata_run(
        spark, write_tables(tmp_path / "in", persons=persons), tmp_path
    )
    assert [row[2:] for row in sorted(coded_df.collect())[:3]] == [
        ("nandu sur", "rural", "peon", "espana", 30, "varon", True, False, []),
        (*[None] * 8, ["setting", "age", "sex", "literate", "in_school"]),
        ("norte", "urbana", "peon", None, 9, "mujer", False, None, []),
    ]
    assert_same_rows(read_stored_rows(spark, tmp_path, "microdata"), coded_df)
    assert read_workbook(tmp_path / "libro_de_codigos.xlsx")["Profesión"] == [
        ["Valor", "Código", "Estado", "Filas"],
        [None, None, "missing", 1],
        ["?", None, "missing", 1],
        ["Peom", "peon", "coded", 1],
        ["peón", "peon", "coded", 10],
    ]
    assert list_workbook_names(tmp_path / "review") == {"Tomo 1.xlsx"}
    assert read_workbook(tmp_path / "review/Tomo 1.xlsx")["Revisión"][1:] == [
        [
            1,
            "Condición, Edad, Sexo, Lee y escribe, Va a la escuela",
            "-",
            "campo",
            "?",
            None,
            "viejo",
            "F",
            "algo",
            "x",
        ]
    ]


def test_codebook_and_review_list_reconcile_with_input(spark, sample, tmp_path):
    coded_by_key = {
        row[:2]: row
        for row in population_microdata_run(spark, sample, tmp_path).collect()
    }
    expected_counts, expected_review = Counter(), []
    for person in read_rows(sample, "persons"):
        row = coded_by_key[person["source"], person["row_pos"]]
        expected_review += (
            [person | {"unreadable": row.unreadable}] if row.unreadable else []
        )
        for name in PERSON_CELLS:
            status = (
                "unreadable"
                if name in row.unreadable
                else "missing" if row[name] is None else "coded"
            )
            expected_counts[
                name,
                person[name],
                None if row[name] is None else str(row[name]).lower(),
                status,
            ] += 1
    assert Counter(
        tuple(entry.values()) for entry in read_stored_rows(spark, tmp_path, "codebook")
    ) == Counter((*entry, row_count) for entry, row_count in expected_counts.items())
    assert expected_review
    assert_same_rows(read_stored_rows(spark, tmp_path, "review"), expected_review)
