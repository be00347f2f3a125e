"""Demographic tables for the rural population and their Excel reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, try_divide, when

from padron.folders import Folder
from padron.functions.numbers import coerce_numeric
from padron.session import settle
from padron.sinks.workbooks import Grid, Sheet, write_report, write_report_by

# Raw values from the census forms. Matching is exact, so 'Si' and 'sí' do not count as yes.
RURAL = "Rural"
YES, NO = "si", "no"
WOMAN, MAN = "Mujer", "Varón"
FARMING_PROFESSIONS = ("chacarero", "agricultor", "estanciero")
ADULT_AGE = 14

# Column headers, sheet names and file name for the published workbooks.
MINORS_HEADINGS = {
    "district": "Partido",
    "literate_share": "Proporción Lee y Escribe",
    "school_share": "Proporción Va a la Escuela",
    "working_share": "Proporción con Profesión",
    "minors": "Total de menores",
    "girls": "Total Mujer",
    "boys": "Total Varon",
}
CATEGORY_HEADINGS = {
    "profession": "Profesión",
    "birthplace": "Lugar de nacimiento",
    "farmer_birthplace": "Lugar de nacimiento",
}
COUNT_HEADING = "Count"
DISTRICT_SHEETS = (
    "Menores Info",
    "Profesion Counts",
    "Nacimiento Counts",
    "Agricultores Profesion",
)
OVERALL_SHEETS = (
    "Aggregated Menores Info",
    "Aggregated Profesion Counts",
    "Aggregated Nacimiento Counts",
    "Agricultores Profesion",
)
OVERALL_FILE = "aggregated_counts"


def parse_persons(persons: DataFrame) -> DataFrame:
    """Convert age to a number and lowercase the profession."""
    return persons.withColumns(
        {"age": coerce_numeric(col("age")), "profession": lower("profession")}
    )


def rural_people(persons: DataFrame) -> DataFrame:
    """Return parsed records for rural persons with a non-null district."""
    return parse_persons(
        persons.filter((col("setting") == RURAL) & col("district").isNotNull())
    )


def is_farmer() -> Column:
    return col("profession").isin(*FARMING_PROFESSIONS)


def is_minor() -> Column:
    return col("age") < ADULT_AGE


def _build_minor_predicates() -> dict[str, Column]:
    """Return a predicate for each minors profile metric. Requires a boolean ``minor`` column."""
    minor = col("minor")
    return {
        "literate": minor & (col("literate") == YES),
        "school": minor & (col("in_school") == YES),
        "working": minor & col("profession").isNotNull(),
        "minors": minor,
        "girls": minor & (col("sex") == WOMAN),
        "boys": minor & (col("sex") == MAN),
    }


def _counts_to_profile(counts: DataFrame) -> DataFrame:
    shares = (
        try_divide(metric, "minors").alias(f"{metric}_share")
        for metric in ("literate", "school", "working")
    )
    return counts.select("district", *shares, "minors", "girls", "boys")


def build_minors_profile(rural_persons: DataFrame) -> DataFrame:
    """Count minors per district and compute the shares who are literate, in school and working.

    The denominator is all minors, including those with missing values. Also supports streaming DataFrames.
    """
    count_exprs = (
        count_if(predicate).alias(metric)
        for metric, predicate in _build_minor_predicates().items()
    )
    return _counts_to_profile(
        rural_persons.withColumn("minor", is_minor())
        .groupBy("district")
        .agg(*count_exprs)
    )


def build_district_tables(rural_persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the :func:`build_minors_profile` result and the frequency tables in a single pass.

    The tables count ``people`` per district by profession, by birthplace, and by birthplace for farmers only.
    """
    predicates = _build_minor_predicates()
    counts = settle(
        rural_persons.withColumn("minor", is_minor())
        .withColumns(
            {**predicates, "farmer_birthplace": when(is_farmer(), col("birthplace"))}
        )
        .unpivot(
            ["district", *predicates], list(CATEGORY_HEADINGS), "report", "category"
        )
        .groupBy("district", "report", "category")
        .agg(
            count("*").alias("people"),
            *(count_if(metric).alias(metric) for metric in predicates),
        )
    )
    # Any single report counts each person exactly once, provided its null category is included.
    profession_counts = counts.filter(col("report") == "profession")
    minor_counts = profession_counts.groupBy("district").agg(
        *(F.sum(metric).alias(metric) for metric in predicates)
    )
    return _counts_to_profile(minor_counts), counts.filter("category IS NOT NULL").drop(
        *predicates
    )


def roll_up_frequencies(district_counts: DataFrame) -> DataFrame:
    """Sum the frequency tables across districts."""
    return district_counts.groupBy("report", "category").agg(
        F.sum("people").alias("people")
    )


def _sheets(
    sheet_names: tuple[str, ...], minors_grid: Grid, counts: DataFrame
) -> list[Sheet]:
    counts_grid = Grid(counts, ["category", "people"], "category")
    return [
        Sheet(sheet_names[0], list(MINORS_HEADINGS.values()), minors_grid),
        *(
            Sheet(name, [heading, COUNT_HEADING], counts_grid, col("report") == report)
            for name, (report, heading) in zip(
                sheet_names[1:], CATEGORY_HEADINGS.items()
            )
        ),
    ]


def write_district_workbooks(
    minors_profile: DataFrame, district_counts: DataFrame, folder: Folder
) -> DataFrame:
    """Write ``<district>.xlsx`` for each district with a rural population."""
    minors_grid = Grid(minors_profile, list(MINORS_HEADINGS), "district", small=True)
    sheets = _sheets(DISTRICT_SHEETS, minors_grid, district_counts)
    return write_report_by(
        minors_profile.select("district"), "district", sheets, folder
    )


def write_overall_workbook(
    minors_profile: DataFrame, overall_counts: DataFrame, folder: Folder
) -> DataFrame:
    """Write the combined workbook. The minors sheet keeps one row per district instead of aggregating them."""
    minors_grid = Grid(minors_profile, list(MINORS_HEADINGS), "district")
    return write_report(
        OVERALL_FILE, _sheets(OVERALL_SHEETS, minors_grid, overall_counts), folder
    )
