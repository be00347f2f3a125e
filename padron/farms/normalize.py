"""Normalise raw farm returns into records with a tenure code and areas in hectares."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from padron.farms.rules import MEASURES, PUBLISHED_RULES, FarmRules
from padron.functions.numbers import (
    coerce_numeric,
    isolate_codegen,
    replace_decimal_commas,
)
from padron.functions.text import tenure_code
from padron.functions.units import HECTARES, parse_quantity, to_hectares
from padron.operators.filters import drop_blank_rows, drop_illegible_rows
from padron.sources.tables import CROPS, FARM_CELLS, MACHINES


def parse_area_cell(
    cell: Column, row_unit: Column, rules: FarmRules = PUBLISHED_RULES
) -> Column:
    """Parse an area cell into hectares. Plain numbers use the row's unit; other text may specify its own."""
    text = replace_decimal_commas(cell)
    hectares = to_hectares(coerce_numeric(text), row_unit, rules.row_units)
    return coalesce(hectares, parse_quantity(text, rules.cell_units))


@cache
def _normalized_columns(rules: FarmRules) -> tuple[Column, ...]:
    area_cell, unit = col("area"), col("unit")
    # Rows with a null area skip unit conversion and keep their original crop values and unit.
    row_unit = when(area_cell.isNotNull(), unit)
    area = parse_area_cell(area_cell, unit, rules)
    return (
        col("holder"),
        tenure_code(col("tenure")).alias("tenure"),
        area.alias("area"),
        when(area.isNull(), replace_decimal_commas(area_cell)).alias("area_text"),
        when(row_unit.isNotNull(), HECTARES).otherwise(unit).alias("unit"),
        *(
            isolate_codegen(parse_area_cell(col(crop), row_unit, rules)).alias(crop)
            for crop in CROPS
        ),
        *(
            isolate_codegen(coerce_numeric(col(machine))).alias(machine)
            for machine in MACHINES
        ),
    )


def convert_cells(returns: DataFrame, rules: FarmRules = PUBLISHED_RULES) -> DataFrame:
    """Replace the 17 raw columns with typed values and drop the ward. Other columns pass through.

    An unparseable area becomes null, and its text is kept in ``area_text``.
    """
    return returns.select(
        *(name for name in returns.columns if name not in FARM_CELLS),
        *_normalized_columns(rules),
    )


def filter_legible_returns(returns: DataFrame) -> DataFrame:
    """Drop returns that are blank or have a measure marked illegible."""
    return drop_illegible_rows(drop_blank_rows(returns, FARM_CELLS), MEASURES)


def normalize_farms(
    returns: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Filter to legible returns and convert their cells to typed values. Requires no shuffle."""
    return convert_cells(filter_legible_returns(returns), rules)


def with_raw_columns(returns: DataFrame, *columns: str) -> DataFrame:
    """Copy each column to ``raw_<column>`` to preserve the raw value alongside the normalised one."""
    return returns.withColumns({f"raw_{column}": col(column) for column in columns})
