"""District summaries for legacy sheets, where the number of measures varies by sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from padron.farms.reports import (
    explode_populations,
    split_by_tenure,
    grouping_keys,
    tenure_column_names,
)
from padron.farms.rules import POPULATIONS
from padron.functions.numbers import sum_columns
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.legacy.headers import AREA, FIRST_MEASURE, slice_measures
from padron.operators.tables import expand_domains

BY_SHEET = ("version", "source")


def aggregate_columns(
    funnel: DataFrame, size_scheme: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Sum each column by sheet, last step, size class and tenure. The area row also holds the ``farms`` count."""
    values = concat(array("area", lit(None).cast("double")), "measures")
    is_area = col("column_no") == AREA
    return (
        funnel.select(*BY_SHEET, *grouping_keys(size_scheme), "area", "measures")
        .select("*", posexplode(values).alias("place", "figure"))
        .withColumn("column_no", col("place") + AREA)
        .filter(is_area | col("figure").isNotNull())
        .groupBy(*BY_SHEET, "last_step", "class_no", "tenure", "column_no")
        .agg(count_if(is_area).alias("farms"), F.sum("figure").alias("total"))
    )


def legacy_summary(
    column_totals: DataFrame, sheets: DataFrame, size_scheme: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Sum farms and area (overall and by tenure) and all ``measures`` per sheet, reported population and size class."""
    group_keys = [*BY_SHEET, "population", "class_no"]
    metric_cols = ["farms", "area", *tenure_column_names("farms", "area")]
    class_totals = (
        explode_populations(column_totals)
        .withColumn("area", when(col("column_no") == AREA, col("total")))
        .withColumns(split_by_tenure("farms", "area"))
        .repartition(*group_keys)
        .groupBy(*group_keys, "column_no")
        .agg(*sum_columns("total", *metric_cols))
        .groupBy(*group_keys)
        .agg(
            *sum_columns(*metric_cols),
            map_from_entries(collect_list(struct("column_no", "total"))).alias(
                "by_column"
            ),
        )
    )
    measures = transform(
        slice_measures(col("headings")),
        lambda _, index: coalesce(
            try_element_at("by_column", index + FIRST_MEASURE), lit(0.0)
        ),
    )
    return (
        expand_domains(sheets, population=POPULATIONS, class_no=size_scheme.numbers)
        .join(class_totals, group_keys, "left")
        .fillna(0, metric_cols)
        .withColumns(
            {"size_class": size_scheme.label(col("class_no")), "measures": measures}
        )
        .drop("by_column")
    )


def by_column(summary: DataFrame) -> DataFrame:
    """Unpivot a summary to one row per summed column, since the columns differ between sheets."""
    column_no = col("column_no")
    total = when(column_no == AREA, col("area")).otherwise(
        get("measures", column_no - FIRST_MEASURE)
    )
    return (
        summary.select("*", posexplode("headings").alias("column_no", "measure"))
        .filter((column_no == AREA) | (column_no >= FIRST_MEASURE))
        .select(
            *BY_SHEET,
            "population",
            "class_no",
            "column_no",
            "measure",
            "farms",
            total.alias("total"),
        )
    )
