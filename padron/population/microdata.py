"""Encode the manually transcribed population as microdata, with a codebook and a list of rows to review.

The published reports match values exactly, so they miss 'Sí' or an age of '3 meses'. Here every value is normalised
first. A value that is then empty, '?' or '-' is *missing*, and any other value without a code is *unreadable*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from padron.folders import Folder
from padron.functions.numbers import replace_decimal_commas
from padron.functions.text import fold
from padron.inbox.layouts import PERSON_HEADINGS
from padron.operators.joins import join_lookup
from padron.population.analysis import OLDEST_AGE, build_profession_spelling_map
from padron.session import settle
from padron.sinks.tables import store
from padron.sinks.workbooks import Grid, Sheet, write_report, write_report_by
from padron.sources.tables import PERSON_CELLS, get_distinct_sources

# Normalised cell values and the codes they map to.
MISSING_MARKERS = ("", "?", "-")
SETTINGS = {"rural": "rural", "urbana": "urbana", "fluvial": "fluvial"}
SEXES = {"mujer": "mujer", "m": "mujer", "varon": "varon", "v": "varon"}
ANSWERS = {"si": True, "no": False}
UNITS_PER_YEAR = {
    "": 1,
    "ano": 1,
    "anos": 1,
    "m": 12,
    "mes": 12,
    "meses": 12,
    "dia": 365,
    "dias": 365,
}

CODEBOOK_FILE = "libro_de_codigos"
CODEBOOK_HEADINGS = ("Valor", "Código", "Estado", "Filas")
REVIEW_SHEET = "Revisión"
REVIEW_HEADINGS = ("Fila", "Ilegible", *PERSON_HEADINGS.values())

_AGE_PATTERN = r"\A(\d++(?:[.,]\d++)?) ?([a-z]*+)\z"


def _lookup_code(codes: Mapping[str, object], text: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(codes)), lit(list(codes.values()))), text
    )


def _parse_age_years(text: Column) -> Column:
    amount, unit = (regexp_extract(text, _AGE_PATTERN, group) for group in (1, 2))
    years = replace_decimal_commas(amount).try_cast("double") / _lookup_code(
        UNITS_PER_YEAR, unit
    )
    return when(years <= OLDEST_AGE, years)


# Encoders for the columns that can be unreadable, in table order. Other columns use the normalised text as the code.
_ENCODERS: dict[str, Callable[[Column], Column]] = {
    "setting": partial(_lookup_code, SETTINGS),
    "age": _parse_age_years,
    "sex": partial(_lookup_code, SEXES),
    "literate": partial(_lookup_code, ANSWERS),
    "in_school": partial(_lookup_code, ANSWERS),
}


def _normalize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalise the text in the given columns, and replace missing-value markers with null."""
    df = df.withColumns({name: fold(col(name)) for name in columns})
    return df.withColumns(
        {name: when(~col(name).isin(*MISSING_MARKERS), col(name)) for name in columns}
    )


def _list_unreadable_columns() -> Column:
    """Return an array naming the columns whose normalised value is non-null but cannot be encoded."""
    failed = (
        when(col(name).isNotNull() & encoder(col(name)).isNull(), name)
        for name, encoder in _ENCODERS.items()
    )
    return array_compact(array(*failed))


def find_profession_corrections(persons: DataFrame) -> DataFrame:
    """Return each misspelt normalised ``profession`` with its ``standard`` spelling."""
    misspelt = build_profession_spelling_map(persons).filter("spelling != standard")
    return settle(misspelt.selectExpr("spelling AS profession", "standard"))


def encode_persons(persons: DataFrame, corrections: DataFrame) -> DataFrame:
    """Encode every row and list its ``unreadable`` columns. Unreadable and missing values become null."""
    normalized = _normalize_columns(persons, PERSON_CELLS).withColumn(
        "profession", coalesce("profession", lit(""))
    )
    codes = {name: encoder(col(name)) for name, encoder in _ENCODERS.items()}
    # Most people have no profession, which skews the join key. An empty string can be salted, unlike a null.
    encoded = join_lookup(normalized, corrections, ["profession"], "left").withColumns(
        {
            **codes,
            "profession": coalesce("standard", nullif("profession", lit(""))),
            "unreadable": _list_unreadable_columns(),
        }
    )
    return encoded.select("source", "row_pos", *PERSON_CELLS, "unreadable")


def codebook(persons: DataFrame, corrections: DataFrame) -> DataFrame:
    """List each ``column``'s raw (``typed``) values, including null, with their string ``code``, ``status`` and count of ``rows``."""
    value_counts = (
        persons.unpivot([], list(PERSON_CELLS), "column", "typed")
        .groupBy("column", "typed")
        .count()
    )
    column, text = col("column"), col("text")
    spelling_lookup = corrections.selectExpr(
        "'profession' AS column", "profession AS text", "standard"
    )
    value_counts = _normalize_columns(
        value_counts.withColumn("text", col("typed")), ["text"]
    ).join(spelling_lookup, ["column", "text"], "left")
    code = when(~column.isin(*_ENCODERS), coalesce("standard", text))
    for name, encoder in _ENCODERS.items():
        code = code.when(column == name, encoder(text).cast("string"))
    status = (
        when(text.isNull(), "missing")
        .when(col("code").isNull(), "unreadable")
        .otherwise("coded")
    )
    encoded = value_counts.withColumn("code", code)
    return encoded.select(
        "column", "typed", "code", status.alias("status"), col("count").alias("rows")
    )


def build_review_list(persons: DataFrame) -> DataFrame:
    """Return the raw rows that contain unreadable values, with the names of the affected columns."""
    normalized = _normalize_columns(
        persons.withColumn("typed", struct(*PERSON_CELLS)), _ENCODERS
    )
    rows = normalized.select(
        "source", "row_pos", "typed.*", _list_unreadable_columns().alias("unreadable")
    )
    return rows.filter("size(unreadable) > 0")


def _write_codebook(entries: DataFrame, folder: Folder) -> None:
    rows = entries.withColumn("label", coalesce(concat(lit(" "), "typed"), lit("")))
    grid = Grid(rows, ["typed", "code", "status", "rows"], "label")
    sheets = [
        Sheet(title, CODEBOOK_HEADINGS, grid, col("column") == name)
        for name, title in PERSON_HEADINGS.items()
    ]
    write_report(CODEBOOK_FILE, sheets, folder)


def _write_review(review: DataFrame, folder: Folder) -> None:
    headings = array_join(
        transform("unreadable", lambda name: _lookup_code(PERSON_HEADINGS, name)), ", "
    )
    grid = Grid(
        review.withColumn("unreadable", headings),
        ["row_pos", "unreadable", *PERSON_CELLS],
        "row_pos",
    )
    write_report_by(
        get_distinct_sources(review),
        "source",
        [Sheet(REVIEW_SHEET, REVIEW_HEADINGS, grid)],
        folder,
    )


def publish_microdata(persons: DataFrame, folder: Folder) -> DataFrame:
    """Store the ``microdata``, ``codebook`` and ``review`` tables, and return ``microdata``.

    The codebook is also written as a workbook with one sheet per column, and the review list as one workbook per source.
    """
    corrections = find_profession_corrections(persons)
    _write_codebook(store(codebook(persons, corrections), folder, "codebook"), folder)
    _write_review(
        store(build_review_list(persons), folder, "review"), folder / "review"
    )
    return store(encode_persons(persons, corrections), folder, "microdata")
