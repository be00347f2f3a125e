"""The five-step filter funnel that selects farms for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from padron.farms.rules import (
    FUNNEL_SHEETS,
    NO_DESCRIPTION,
    PUBLISHED_RULES,
    TENURES,
    FarmRules,
)
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.operators.filters import (
    add_filter_funnel,
    add_pushdown_barrier,
    meets_any_threshold,
)


def has_tenure() -> Column:
    return col("tenure").isin(*TENURES)


def funnel_conditions(has_area: Column, is_cultivated: Column) -> list[Column]:
    """Return the funnel predicates in order: has a holder, an area, a non-null tenure, a known tenure, and crops."""
    return [
        col("holder").isNotNull(),
        has_area,
        col("tenure").isNotNull(),
        has_tenure(),
        is_cultivated,
    ]


def apply_funnel(farms: DataFrame, rules: FarmRules = PUBLISHED_RULES) -> DataFrame:
    """Add ``last_step`` to normalised farms. An area that is present but unparseable passes step 2."""
    has_area = col("area").isNotNull() | col("area_text").isNotNull()
    is_cultivated = meets_any_threshold(
        (col(crop), threshold) for crop, threshold in rules.crop_thresholds
    )
    return add_filter_funnel(farms, funnel_conditions(has_area, is_cultivated))


def is_reportable() -> Column:
    """Return a predicate matching normalised farms with a holder, a known tenure and a non-negative area."""
    return col("holder").isNotNull() & has_tenure() & (col("area") >= 0)


def filter_reportable_farms(
    farms: DataFrame, sizes: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Filter normalised farms to those included in the reports and add their size class as ``class_no``."""
    return (
        add_pushdown_barrier(farms, "area")
        .filter(is_reportable())
        .withColumn("class_no", sizes.classify(col("area")))
    )


def describe_sheet(sheet_name: Column) -> Column:
    """Look up a funnel sheet's description by name, for use in the audit sheet."""
    lookup = map_from_arrays(
        lit(list(FUNNEL_SHEETS)), lit(list(FUNNEL_SHEETS.values()))
    )
    return coalesce(try_element_at(lookup, sheet_name), lit(NO_DESCRIPTION))
