"""Numeric parsing for manually entered cells, and arithmetic helpers shared by the reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    least,
    lit,
    nanvl,
    replace,
    when,
)

# Valid numeric strings. A plain cast would also accept '5d', 'NaN' and 'inf'.
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def coerce_numeric(cell: Column) -> Column:
    """Parse the cell as a finite double, returning null if it is not a valid number."""
    # Modulo infinity preserves finite values and turns overflows into NaN, so the text is parsed only once.
    return when(
        cell.rlike(NUMBER_PATTERN), nanvl(cell.try_cast("double") % math.inf, lit(None))
    )


def replace_decimal_commas(cell: Column) -> Column:
    """Replace every comma with a decimal point. Thousands separators are not supported."""
    return replace(cell, lit(","), lit("."))


def isolate_codegen(value: Column) -> Column:
    """Return an equivalent expression that Spark compiles into its own method, as a common subexpression.

    Several long expressions in one method would make it too large for the JVM to optimise, and three times as slow.
    """
    return least(value, value)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def round_down(value: Column, step: int) -> Column:
    """Round the value down to a multiple of ``step``."""
    return (floor(value / step) * step).cast("int")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full range of a long."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)
