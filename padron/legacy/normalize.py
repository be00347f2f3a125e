"""Parsing and normalisation of legacy sheet rows.

Rule versions 1 and 2 parse cells identically. Version 2 drops rows with an illegible area, while
version 1 keeps them with a null for that value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)

from padron.farms.funnel import funnel_conditions, has_tenure
from padron.farms.normalize import parse_area_cell
from padron.functions.numbers import coerce_numeric, replace_decimal_commas
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.functions.text import tenure_code
from padron.functions.units import (
    CELL_UNITS,
    HECTARES,
    Unit,
    parse_quantity,
    to_hectares,
)
from padron.legacy.headers import (
    AREA,
    FIRST_MEASURE,
    HOLDER,
    TENURE,
    UNIT,
    slice_measures,
)
from padron.operators.filters import (
    add_filter_funnel,
    is_illegible,
    meets_any_threshold,
)
from padron.operators.headings import take_at_indices
from padron.operators.joins import join_lookup
from padron.operators.tables import expand_domains

VERSIONS = (1, 2)


@dataclass(frozen=True)
class LegacyRules:
    """Parsing rules for legacy sheets. Columns are identified by index, regardless of their headings.

    ``area_columns`` are scaled by the row's unit, and ``quantity_columns`` may specify their own unit.
    """

    area_columns: tuple[int, ...] = (AREA, *range(7, 18))
    quantity_columns: tuple[int, ...] = tuple(range(5, 19))
    row_units: tuple[Unit, ...] = (
        Unit("CC", times=1.68),
        Unit("M", per=1000),
        Unit("MC", per=10000),
    )
    cell_units: tuple[Unit, ...] = CELL_UNITS
    crop_thresholds: tuple[tuple[int, float], ...] = ((6, 10), (7, 1), (8, 1), (9, 1))
    sizes: SizeScheme = FARM_SIZES


LEGACY_RULES = LegacyRules()


def align_cells(raw_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each row to its source's layout, with exactly one cell per heading. Drop sources without a header."""
    return join_lookup(raw_rows, layouts, ["source"]).withColumn(
        "cells", take_at_indices(col("cells"), col("kept"))
    )


def _parse_numeric_cell(cell: Column, column_no: Column, rules: LegacyRules) -> Column:
    """Parse a cell as a number. Decimal commas are replaced only after scaling, so '2,5' is 2.5 in any unit."""
    is_area = column_no.isin(*rules.area_columns)
    cleaned_cell = replace_decimal_commas(cell)
    return coalesce(
        to_hectares(
            coerce_numeric(cell), when(is_area, get("cells", UNIT)), rules.row_units
        ),
        when(
            column_no.isin(*rules.quantity_columns),
            parse_quantity(cleaned_cell, rules.cell_units),
        ),
        when(is_area, coerce_numeric(cleaned_cell)),
    )


@cache
def _normalized_columns(rules: LegacyRules) -> dict[str, Column]:
    cells, unit = col("cells"), get("cells", UNIT)

    def parse_measure(cell: Column, index: Column) -> Column:
        return when(
            cell.isNotNull(), _parse_numeric_cell(cell, index + FIRST_MEASURE, rules)
        )

    return {
        "holder": get(cells, HOLDER),
        "tenure": tenure_code(get(cells, TENURE)),
        "area": _parse_numeric_cell(get(cells, AREA), lit(AREA), rules),
        "unit": when(
            unit.isin(*(row_unit.label for row_unit in rules.row_units)), HECTARES
        ).otherwise(unit),
        "measures": transform(slice_measures(cells), parse_measure),
        "illegible": is_illegible(
            get(cells, column_no) for column_no in rules.area_columns
        ),
    }


def normalize_lines(
    aligned_rows: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Add typed holder, tenure, area, unit and ``measures`` columns, and the ``illegible`` flag."""
    return aligned_rows.withColumns(_normalized_columns(rules))


def explode_versions(farms: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Emit each normalised row once for every requested ``version`` that retains it."""
    if (
        not versions
        or len(set(versions)) < len(versions)
        or not set(versions) <= set(VERSIONS)
    ):
        raise ValueError(
            f"Choose one or more different versions among {VERSIONS}, not {versions}"
        )
    return expand_domains(farms, version=versions).filter(
        "version = 1 OR NOT illegible"
    )


def apply_legacy_funnel(
    farms: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Add ``last_step``. The legacy rules treat an unparseable area as missing, so it fails step 2."""
    crop_thresholds = (
        (get("measures", column_no - FIRST_MEASURE), threshold)
        for column_no, threshold in rules.crop_thresholds
    )
    return add_filter_funnel(
        farms,
        funnel_conditions(
            col("area").isNotNull(), meets_any_threshold(crop_thresholds)
        ),
    )


def find_parse_errors(
    aligned_rows: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Return the area cells whose raw value is not numeric, with their headings."""
    cells = aligned_rows.select(
        "source",
        "row_pos",
        "headings",
        posexplode_outer("cells").alias("column_no", "raw"),
    )
    column_no, raw = col("column_no"), col("raw")
    invalid_cells = cells.filter(
        column_no.isin(*rules.area_columns)
        & raw.isNotNull()
        & coerce_numeric(raw).isNull()
    )
    return invalid_cells.select(
        "source", "row_pos", column_no, get("headings", column_no).alias("heading"), raw
    )


def compare_versions(
    farms: DataFrame, size_scheme: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Count normalised rows by size class under versions 1 and 2 and the current rules; class 0 means excluded."""
    is_eligible = col("holder").isNotNull() & has_tenure()
    is_eligible_and_legible = is_eligible & ~col("illegible")

    def classify_area(area_col: str, condition: Column) -> Column:
        return coalesce(when(condition, size_scheme.classify(col(area_col))), lit(0))

    return (
        farms.withColumn(
            "current_area", parse_area_cell(get("cells", AREA), get("cells", UNIT))
        )
        .groupBy(
            classify_area("area", is_eligible).alias("class_v1"),
            classify_area("area", is_eligible_and_legible).alias("class_v2"),
            classify_area("current_area", is_eligible_and_legible).alias("class_v3"),
        )
        .agg(count("*").alias("n_rows"))
    )
