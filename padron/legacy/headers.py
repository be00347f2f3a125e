"""Header resolution for legacy sheets. Headers vary by source, so column indices are resolved per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, struct

from padron.farms.workbooks import AREA_FRAGMENT, TENURE_FRAGMENT
from padron.operators.headings import (
    lower_headings,
    find_missing_headings,
    find_heading_index_containing,
    find_heading_index,
    find_indices_excluding,
    take_at_indices,
    trim_headings,
)
from padron.sources.tables import CROPS

# Zero-based column indices after dropping the ward column. All columns from FIRST_MEASURE on are numeric.
HOLDER, TENURE, AREA, UNIT, FIRST_MEASURE = range(5)

# Lowercase headings of the ward column and the named measures.
WARD_HEADING = "cuartel"
MEASURE_HEADINGS = {
    "wheat": "trigo",
    "maize": "maíz",
    "flax": "lino",
    "barley": "cebada",
    "alfalfa": "alfalfa",
    "ploughs": "arados",
    "potatoes": "papas",
}


def infer_sheet_layouts(headers: DataFrame) -> DataFrame:
    """Infer each source's layout once to avoid a heading lookup on every row.

    ``kept`` holds the indices of the non-ward columns, and ``headings`` their lowercase headings.
    ``places`` holds each named measure's index in the measures array. A ward heading with a stray
    space is not recognised and shifts the subsequent columns, consistent with the earlier results.
    """
    lowercase_headings = lower_headings(col("header"))
    measure_headings = trim_headings(slice_measures(col("headings")))
    measure_indices = (
        find_heading_index(measure_headings, heading).alias(name)
        for name, heading in MEASURE_HEADINGS.items()
    )
    return (
        headers.withColumn(
            "kept", find_indices_excluding(lowercase_headings, WARD_HEADING)
        )
        .withColumns(
            {
                "headings": take_at_indices(lowercase_headings, col("kept")),
                "had_ward": size("kept") < size("header"),
            }
        )
        .withColumn("places", struct(*measure_indices))
        .drop("header")
    )


def slice_measures(array_col: Column) -> Column:
    """Slice a row or header array from the first measure to the end."""
    return F.slice(array_col, FIRST_MEASURE + 1, size(array_col))


def extract_measures(names: Sequence[str]) -> dict[str, Column]:
    """Map each name to its element of ``measures``, which is null if the sheet lacks that heading."""
    return {name: get("measures", col("places")[name]) for name in names}


def resolve_headers(layouts: DataFrame) -> DataFrame:
    """Return each source's trimmed headings, area and tenure column indices, and missing crop headings."""
    names = col("names")
    return layouts.withColumn("names", trim_headings(col("headings"))).select(
        "source",
        "had_ward",
        "names",
        find_heading_index_containing(names, AREA_FRAGMENT).alias("area_column"),
        find_heading_index_containing(names, TENURE_FRAGMENT).alias("tenure_column"),
        find_missing_headings(names, [MEASURE_HEADINGS[crop] for crop in CROPS]).alias(
            "missing_crops"
        ),
    )
