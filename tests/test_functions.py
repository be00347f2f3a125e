"""Tests for column expressions against hand-computed cases and Python reference implementations on random text."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, struct

from padron.functions.names import with_normalized_name
from padron.functions.numbers import coerce_numeric, replace_decimal_commas
from padron.functions.sizes import (
    FARM_SIZES,
    HOLDING_SIZES,
    SizeScheme,
    common_size_scheme,
)
from padron.functions.text import fold, given_name, surname, tenure_code
from padron.functions.units import (
    CELL_UNITS,
    ares_to_hectares,
    halves_as_decimals,
    parse_quantity,
    extract_unit_token,
    sqm_to_ares,
)
from padron.rolls.kinship import lenient_age
from tests.support import normalize_text

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        cells = spark.range(1, numPartitions=1).select(
            explode(lit(list(values)).cast(f"array<{data_type}>")).alias("cell")
        )
        return dict(cells.select("cell", expression(col("cell"))).collect())

    return evaluate


def random_texts(tokens, count=2000):
    rng = random.Random(0)
    return {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)}


def test_parse_quantity_matches_published_tables(apply):
    cases = {
        "5 H": 5,
        "5 has": 5,
        "-5 H": 5,
        "2,5 CC": 4.2,
        "10cc": 16.8,
        "500 MC": 0.5,
        "500 METROS": 0.5,
        "500 mt": 0.5,
        "1 1/2": 0.5,
        "3 1/2": 0.5,
        "1/2 H": 2,
        "1/2 CC": 3.36,
        "2 CC 3 H": 3,
        "1.234,5 H": 234.5,
        "1/2": None,
        "3 cuadras": None,
        None: None,
    }
    assert (
        apply(lambda cell: parse_quantity(replace_decimal_commas(cell)), cases) == cases
    )


def test_combined_unit_regex_matches_sequential_search(apply):
    def parse_sequentially(text):
        for unit in CELL_UNITS:
            if match := re.search(rf"(\d+\.?\d*)\s*{unit.label}", text, re.ASCII):
                return unit.label, unit.fixed or float(match[1]) * unit.times / unit.per
        return None, None

    texts = random_texts([*"1237..  \n/x", *(unit.label for unit in CELL_UNITS)])
    actual = apply(
        lambda cell: struct(extract_unit_token(cell), parse_quantity(cell)), texts
    )
    assert actual == {text: parse_sequentially(text) for text in texts}


def test_parse_quantity_finds_unit_at_end_of_long_text(apply):
    note = "9" * 5000 + " y " * 5000 + "7 H"
    assert apply(parse_quantity, [note]) == {note: 7}


def test_coerce_numeric_accepts_only_finite_decimal_literals(apply):
    def parse_number(text):
        match = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if match and math.isfinite(float(text)) else None

    texts = random_texts(
        [*"0199..eE+- \t\x0b\n,d_", "\u00a0", "\u2028", "\x85", "٣"]
    ) | {"inf", "NaN", "1e999", "5f", "0x10"}
    assert apply(coerce_numeric, texts) == {text: parse_number(text) for text in texts}


def test_fold_matches_python_unicode_normalization(apply):
    texts = random_texts(
        [
            *"aAñÑáÜçßİΣςǅŁøﬁ½ \t\n한が😀",
            "\u0301",
            "\u20dd",
            "\u00a0",
            "\u2003",
            "\u200b",
            "\x1f",
        ]
    )
    assert apply(fold, [*texts, None]) == {
        None: None,
        **{text: normalize_text(text) for text in texts},
    }


def test_given_name_precedes_last_space_and_surname_is_last_word(apply):
    texts = random_texts(["Ana", "é", " ", " ", "\t", "\n", "\u00a0", "\u2028"])
    expected = {
        text: (text.rsplit(" ", 1)[0], (text.split() or [None])[-1]) for text in texts
    }
    assert (
        apply(lambda name: struct(given_name(name), surname(name)), texts) == expected
    )


def test_name_normalization_strips_notes_and_titles_and_puts_surname_last(spark):
    cases = {
        "José PÉREZ": "jose perez",
        "Pérez, José María": "jose maria perez",
        " Ana Paz [ver dorso, roto]": "ana paz",
        "Juan Godoy y Hnos.": "juan godoy",
        "Juan Godoy Hnos.": "juan godoy",
        "Juan García & Cía.": "juan garcia",
        "Viuda de Luis Sosa": "luis sosa",
        'J. Luna "el chico"': "j luna",
        "?": "",
        None: None,
    }
    names = spark.range(1).select(explode(lit(list(cases))).alias("name"))
    assert dict(with_normalized_name(names, "words", col("name")).collect()) == cases


def test_tenure_code_is_uppercased_first_character(apply):
    cases = {"propietario": "P", "a": "A", " P": " ", "ámbos": "Á", "": "N", None: "N"}
    assert apply(tenure_code, cases) == cases


def test_halves_are_converted_to_decimals(apply):
    cases = {"3  1/2 CC": "3.5 CC", "1/2 H": "0.5 H", "x 1/2": "x 0.5"}
    assert apply(halves_as_decimals, cases) == cases


def test_ages_are_parsed_leniently(apply):
    cases = {
        "6 meses": 0.5,
        "73 días": 0.2,
        "40 años": 40,
        "7,5": 7.5,
        " 4": 4,
        "23d": 23,
        "999": None,
        "-1": None,
        "?": None,
    }
    assert apply(lenient_age, cases) == cases


def test_hectares_are_scaled_and_then_rounded_half_to_even(apply):
    areas_sqm = np.arange(0, 100_000, 50.0)
    actual = apply(
        lambda area: ares_to_hectares(sqm_to_ares(area)), areas_sqm.tolist(), "double"
    )
    assert actual == dict(zip(areas_sqm, np.round(areas_sqm / 10000, 2)))
    assert (actual[10050], actual[10150]) == (1.0, 1.01)


def test_size_class_upper_bounds_are_inclusive(apply):
    farm_cases = {
        -1.0: None,
        None: None,
        0.0: 1,
        10.0: 1,
        10.5: 2,
        100.0: 2,
        1250.0: 7,
        2500.0: 8,
        2500.01: 9,
    }
    assert apply(FARM_SIZES.classify, farm_cases, "double") == farm_cases
    assert apply(HOLDING_SIZES.classify, [5000.0, 5000.01], "double") == {
        5000.0: 7,
        5000.01: 8,
    }


def test_size_schemes_are_validated_and_can_be_merged():
    assert common_size_scheme(FARM_SIZES, HOLDING_SIZES).edges == (
        10,
        100,
        200,
        500,
        1000,
        2500,
    )
    with pytest.raises(ValueError, match="rising edges"):
        SizeScheme((10, 5), ("a", "b", "c"))
