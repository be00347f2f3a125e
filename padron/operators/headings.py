"""Map the cells of scanned sheets to named columns.

Headings vary by file, so they are stored as data: a ``header`` array alongside each row's ``cells`` array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    element_at,
    get,
    lit,
    lower,
    nullif,
    size,
    transform,
    trim,
    when,
)

# Maps each output column name to its exact heading in the source sheet.
HeadingSet = Mapping[str, str]


def lower_headings(header: Column) -> Column:
    return transform(header, lambda heading: lower(heading))


def trim_headings(header: Column) -> Column:
    return transform(header, lambda heading: trim(heading))


def find_heading_index(header: Column, heading: Column | str | bool) -> Column:
    """Return the 0-based index of the first entry equal to ``heading``, or null if there is none."""
    return nullif(array_position(header, heading), lit(0)).cast("int") - 1


def find_heading_index_containing(header: Column, substring: str) -> Column:
    """Return the 0-based index of the first heading containing ``substring``, or null if there is none."""
    return find_heading_index(
        transform(header, lambda heading: heading.contains(substring)), True
    )


def find_indices_excluding(header: Column, heading: str) -> Column:
    """Return the 0-based indices of all columns whose heading is not ``heading``."""
    return array_compact(
        transform(header, lambda entry, index: when(~entry.eqNullSafe(heading), index))
    )


def take_at_indices(values: Column, indices: Column) -> Column:
    """Return the array elements at the given indices, with null for any index out of bounds."""
    return transform(indices, lambda index: get(values, index))


def find_missing_headings(header: Column, required: Sequence[str]) -> Column:
    """Return the ``required`` headings missing from the header, preserving their order."""
    return array_except(lit(list(required)), header)


def find_matching_variant(header: Column, variants: Sequence[HeadingSet]) -> Column:
    """Return the 1-based number of the first variant whose headings are all present, or null if there is none."""
    return coalesce(
        *(
            when(
                size(find_missing_headings(header, list(variant.values()))) == 0, number
            )
            for number, variant in enumerate(variants, start=1)
        )
    )


def resolve_variant_indices(
    sheets: DataFrame, variants: Sequence[HeadingSet]
) -> DataFrame:
    """Filter to sheets that match a variant, adding its number (``variant``) and column indices (``places``)."""
    header = col("header")
    indices = array(
        *(
            array(*(find_heading_index(header, variant[name]) for name in variants[0]))
            for variant in variants
        )
    )
    return (
        sheets.withColumn("variant", find_matching_variant(header, variants))
        .filter(col("variant").isNotNull())
        .withColumn("places", element_at(indices, col("variant")))
    )


def assign_columns(
    cells: Column, names: Sequence[str], indices: Column | None = None
) -> list[Column]:
    """Extract cells as named columns, by position or through ``indices``. Missing cells become null."""
    return [
        get(cells, index if indices is None else get(indices, index)).alias(name)
        for index, name in enumerate(names)
    ]
