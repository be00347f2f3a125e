"""Land unit conversions, and parsing of cells that contain an amount and a unit."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    try_element_at,
    when,
)

HECTARES = "H"


@dataclass(frozen=True)
class Unit:
    """A unit label and its conversion to hectares: ``amount * times / per``, or the constant ``fixed`` if set."""

    label: str
    times: float = 1.0
    per: float = 1.0
    fixed: float | None = None


# Units that can appear in a cell, in order of precedence. 'MC' and '1/2' are converted as in the published
# tables, although a square metre is a tenth of that value and '3 1/2' is more than a half.
CELL_UNITS = (
    Unit("MC", per=1000),
    Unit("H"),
    Unit("h"),
    Unit("1/2", fixed=0.5),
    Unit("CC", times=1.68),
    Unit("cc", times=1.68),
    Unit("METROS", per=1000),
    Unit("M", per=1000),
    Unit("m", per=1000),
)


def _lookup_by_label(label: Column, values: Mapping[str, float]) -> Column:
    entries = [
        lit(item) for name, value in values.items() for item in (name, float(value))
    ]
    return try_element_at(create_map(*entries), label)


def to_hectares(amount: Column, label: Column, units: Sequence[Unit]) -> Column:
    """Convert the amount to hectares, leaving it unchanged if the label is null or not in ``units``."""
    if multipliers := {unit.label: unit.times for unit in units if unit.times != 1}:
        amount = amount * coalesce(_lookup_by_label(label, multipliers), lit(1.0))
    if divisors := {unit.label: unit.per for unit in units if unit.per != 1}:
        amount = amount / coalesce(_lookup_by_label(label, divisors), lit(1.0))
    if fixed_values := {
        unit.label: unit.fixed for unit in units if unit.fixed is not None
    }:
        amount = coalesce(_lookup_by_label(label, fixed_values), amount)
    return amount


def _quantity_pattern(units: Sequence[Unit]) -> str:
    """Build a regex for an amount and its unit that matches only if no higher-precedence quantity follows."""
    labels = [re.escape(unit.label) for unit in units]
    alternatives = [
        rf"(?!.*\d\.?\s*+(?:{'|'.join(labels[:rank])})){label}" if rank else label
        for rank, label in enumerate(labels)
    ]
    any_label = "|".join(labels)
    return rf"(?s)(?<!\d)(\d+(?:\.\d*)?)\s*+(?={any_label})({'|'.join(alternatives)})"


def extract_unit_token(text: Column, units: Sequence[Unit] = CELL_UNITS) -> Column:
    """Return the highest-precedence unit label that follows an amount anywhere in the text, or null."""
    return nullif(regexp_extract(text, _quantity_pattern(units), 2), lit(""))


def parse_quantity(text: Column, units: Sequence[Unit] = CELL_UNITS) -> Column:
    """Parse text such as '10 CC' to hectares, using the leftmost amount with the unit from :func:`extract_unit_token`.

    Signs and surrounding text are ignored, so '-5 has' is 5. With the default units, fractions are
    parsed incorrectly: '3 1/2' is 0.5, '1/2 H' is 2 and '1/2' alone is null.
    """
    pattern = _quantity_pattern(units)
    amount = regexp_extract(text, pattern, 1).try_cast("double")
    return when(
        text.rlike(pattern),
        to_hectares(amount, regexp_extract(text, pattern, 2), units),
    )


def halves_as_decimals(text: Column) -> Column:
    """Rewrite '3 1/2' as '3.5', and any other '1/2' as '0.5'."""
    return replace(regexp_replace(text, r"(?<=\d) +1/2", ".5"), lit("1/2"), lit("0.5"))


def sqm_to_ares(square_metres: Column) -> Column:
    """Convert square metres to whole ares (hundredths of a hectare), rounding half to even after scaling in doubles.

    Sums of whole numbers are exact and order-independent, so a total on a bin edge is classified deterministically.
    The result stays a double to avoid overflow on implausibly large areas.
    """
    return rint(square_metres / 10000 * 100)


def ares_to_hectares(ares: Column) -> Column:
    return ares / 100
