"""Data quality checks on the transcribed returns and the output of the parsing rules."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    trim,
    upper,
    when,
)

from padron.farms.funnel import filter_reportable_farms, has_tenure
from padron.farms.normalize import (
    parse_area_cell,
    convert_cells,
    with_raw_columns,
    filter_legible_returns,
    normalize_farms,
)
from padron.farms.rules import (
    AREAS,
    CORRECTED_RULES,
    MEASURES,
    PUBLISHED_RULES,
    TENURES,
    FarmRules,
)
from padron.functions.numbers import (
    coerce_numeric,
    replace_decimal_commas,
    ceil_div,
    total,
)
from padron.functions.text import tenure_code
from padron.functions.units import (
    HECTARES,
    halves_as_decimals,
    parse_quantity,
    extract_unit_token,
)
from padron.operators.filters import ILLEGIBLE, holds, is_blank, add_pushdown_barrier
from padron.operators.joins import join_lookup
from padron.operators.ordered import contains_rank, rank_values
from padron.sources.tables import CROPS, FARM_CELLS

# Rounding tolerance, in hectares, by which total crop area may exceed the farm area.
AREA_TOLERANCE = 0.000001


def audit_non_numeric_cells(
    returns: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Return each non-numeric area or crop cell with its unit token and parsed value in hectares."""
    text = replace_decimal_commas(col("raw"))
    cells = returns.unpivot(["source", "row_pos"], list(AREAS), "field", "raw")
    return cells.filter(
        col("raw").isNotNull() & coerce_numeric(text).isNull()
    ).withColumns(
        {
            "token": extract_unit_token(text, rules.cell_units),
            "hectares": parse_quantity(text, rules.cell_units),
        }
    )


def find_rejected_returns(
    returns: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Find returns excluded from the reports, with the first rejection ``reason`` and any illegible ``field``."""
    annotated = returns.withColumns(
        {
            "field": coalesce(
                *(when(col(name) == ILLEGIBLE, name) for name in MEASURES)
            ),
            "hectares": parse_area_cell(col("area"), col("unit"), rules),
        }
    )
    reason = (
        when(is_blank(FARM_CELLS), "blank")
        .when(col("field").isNotNull(), "illegible")
        .when(col("holder").isNull(), "no_holder")
        .when(col("area").isNull(), "no_area")
        .when(~tenure_code(col("tenure")).isin(*TENURES), "other_tenure")
        .when(col("hectares").isNull(), "unparsed_area")
        .when(col("hectares") < 0, "negative_area")
    )
    with_reason = annotated.select(
        "source", "row_pos", reason.alias("reason"), "field", *FARM_CELLS
    )
    return add_pushdown_barrier(with_reason, "reason").filter("reason IS NOT NULL")


def audit_units(returns: DataFrame, rules: FarmRules = PUBLISHED_RULES) -> DataFrame:
    """Compare raw and converted area totals by source and raw unit. Unknown units are treated as hectares."""
    farms = normalize_farms(with_raw_columns(returns, "area", "unit"), rules)
    numeric_area = col("written")
    unit = col("raw_unit")
    return (
        farms.withColumn(
            "written", coerce_numeric(replace_decimal_commas(col("raw_area")))
        )
        .groupBy("source", unit)
        .agg(
            holds(
                unit.isin(HECTARES, *(row_unit.label for row_unit in rules.row_units))
            ).alias("known"),
            count("*").alias("n_rows"),
            count(numeric_area).alias("numeric_areas"),
            total(numeric_area).alias("written_area"),
            count_if(numeric_area.isNull() & col("area").isNotNull()).alias(
                "own_unit_areas"
            ),
            total("area").alias("hectares"),
        )
        .withColumnRenamed("raw_unit", "unit")
    )


def find_consistency_issues(
    returns: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Emit one row per legible return and ``issue``. For duplicates, ``first_pos`` points to the first occurrence."""
    entries = filter_legible_returns(returns).withColumn("entry", array(*FARM_CELLS))
    duplicates = (
        entries.filter("holder IS NOT NULL")
        .groupBy("source", "entry")
        .agg(F.min("row_pos").alias("first_pos"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    farms = convert_cells(
        join_lookup(entries, duplicates, ["source", "entry"], "left"), rules
    )
    area = col("area")
    cropland = reduce(add, (coalesce(crop, lit(0.0)) for crop in CROPS))
    issues = array(
        when((area >= 0) & (cropland > area + AREA_TOLERANCE), "crops_exceed_area"),
        when(least(*MEASURES) < 0, "negative_value"),
        when(col("first_pos") < col("row_pos"), "repeated_entry"),
    )
    return (
        farms.select("source", "row_pos", explode(issues).alias("issue"), "first_pos")
        .filter("issue IS NOT NULL")
        .withColumn(
            "first_pos", when(col("issue") == "repeated_entry", col("first_pos"))
        )
    )


def find_area_outliers(
    returns: DataFrame, factor: float = 100, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Find reportable farms over ``factor`` times larger or smaller than their district's exact lower median."""
    farms = filter_reportable_farms(
        normalize_farms(with_raw_columns(returns, "area", "unit"), rules)
    ).filter("area > 0")
    medians = (
        rank_values(farms, "area", ["source"])
        .filter(contains_rank(ceil_div(col("n_all"), 2)))
        .select("source", col("area").alias("median_area"))
    )
    area, median = col("area"), col("median_area")
    side = when(area > median * factor, "high").when(area * factor < median, "low")
    return (
        join_lookup(farms, medians, ["source"])
        .select(
            "source",
            "row_pos",
            "raw_area",
            "raw_unit",
            "area",
            "median_area",
            side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def corrected_units_impact(returns: DataFrame) -> DataFrame:
    """Compare farms and area by size class before and after correcting unit casing, square metres and halves."""
    farms = normalize_farms(with_raw_columns(returns, "area", "unit"))
    tenured = farms.filter(
        col("holder").isNotNull() & col("raw_area").isNotNull() & has_tenure()
    )
    corrected = parse_area_cell(
        halves_as_decimals(col("raw_area")), upper(trim("raw_unit")), CORRECTED_RULES
    )
    area_pairs = tenured.select(col("area").alias("old"), corrected.alias("new"))

    def classify_area(col_name: str) -> Column:
        return coalesce(PUBLISHED_RULES.sizes.classify(col(col_name)), lit(0)).alias(
            f"{col_name}_class"
        )

    def sum_area(col_name: str) -> Column:
        return total(when(col(col_name) >= 0, col(col_name))).alias(f"{col_name}_area")

    return area_pairs.groupBy(classify_area("old"), classify_area("new")).agg(
        count("*").alias("farms"), sum_area("old"), sum_area("new")
    )
