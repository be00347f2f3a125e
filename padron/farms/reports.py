"""District and regional tables of farms by size class and tenure.

Farms are scanned once and pre-aggregated to a few dozen rows per district. Every table derives from that
aggregate, so data skew across districts only affects a map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from padron.farms.funnel import describe_sheet, has_tenure
from padron.farms.rules import (
    AREAS,
    FUNNEL_SHEETS,
    MEASURES,
    POPULATIONS,
    TENURED,
    TENURES,
)
from padron.functions.numbers import total, sum_columns
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.operators.joins import join_lookup
from padron.operators.tables import (
    densify,
    create_global_group,
    expand_domains,
    union_tables,
)
from padron.session import materialize_with_metrics

BY_SOURCE = ("source",)


def tenure_column_names(*measures: str) -> list[str]:
    """Return column names such as ``farms_a``, ordered by tenure and then by measure."""
    return [f"{measure}_{tenure.lower()}" for tenure in TENURES for measure in measures]


def split_by_tenure(*measures: str) -> dict[str, Column]:
    """Build a column per tenure and measure for conditional sums, null where the row's tenure does not match."""
    exprs = (
        when(col("tenure") == tenure, col(measure))
        for tenure in TENURES
        for measure in measures
    )
    return dict(zip(tenure_column_names(*measures), exprs))


def grouping_keys(sizes: SizeScheme = FARM_SIZES) -> list[Column]:
    """Return the grouping keys used within a district: last funnel step, size class and tenure."""
    return [
        col("last_step"),
        sizes.classify(col("area")).alias("class_no"),
        when(has_tenure(), col("tenure")).alias("tenure"),
    ]


def aggregate_farms(
    funnel_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    sizes: SizeScheme = FARM_SIZES,
) -> DataFrame:
    """Count ``farms`` and sum the measures per source, last step, size class and tenure."""
    return funnel_df.groupBy("source", *grouping_keys(sizes)).agg(
        count("*").alias("farms"), *sum_columns(*measures)
    )


def count_by_last_step(
    funnel_df: DataFrame, by: Sequence[str] = BY_SOURCE
) -> DataFrame:
    """Count farms per group and last step, the minimal aggregate that :func:`funnel_report` needs."""
    return funnel_df.groupBy(*by, "last_step").agg(count("*").alias("farms"))


def _first_step(agg_df: DataFrame) -> Column:
    """Return the first funnel step that a row belongs to: ``first_step`` if the column exists, otherwise 0."""
    return col("first_step") if "first_step" in agg_df.columns else lit(0)


def funnel_report(agg_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Build the audit sheet: the remaining row count per source and step, with the sheet name and description."""
    steps = explode(sequence(_first_step(agg_df), "last_step"))
    step_counts_df = agg_df.select(
        *sources_df.columns, steps.alias("step"), col("farms").alias("n_rows")
    )
    sheet = get(lit(list(FUNNEL_SHEETS)), col("step"))
    return densify(step_counts_df, sources_df, step=range(len(FUNNEL_SHEETS))).select(
        *sources_df.columns,
        "step",
        sheet.alias("sheet"),
        describe_sheet(sheet).alias("description"),
        "n_rows",
    )


def explode_populations(agg_df: DataFrame) -> DataFrame:
    """Explode each aggregate row that has a size class into one row per reported ``population`` it belongs to."""
    is_reportable = col("class_no").isNotNull() & (col("last_step") >= TENURED)
    populations = when(
        is_reportable,
        sequence(greatest(_first_step(agg_df), lit(TENURED)), "last_step"),
    )
    return agg_df.withColumn("population", explode(populations)).drop(
        "first_step", "last_step"
    )


def size_class_summary(
    agg_df: DataFrame, sources_df: DataFrame, sizes: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Sum the measures for every source, reported population and size class, with farms and area by tenure."""
    by_tenure_df = (
        explode_populations(agg_df)
        .withColumns(split_by_tenure("farms", "area"))
        .drop("tenure")
    )
    dense_df = densify(
        by_tenure_df, sources_df, population=POPULATIONS, class_no=sizes.numbers
    )
    return dense_df.withColumn("size_class", sizes.label(col("class_no")))


def tenure_table(summary_df: DataFrame) -> DataFrame:
    """Return farm counts by tenure and the total area for each non-empty size class."""
    non_empty_df = summary_df.filter("farms > 0")
    return non_empty_df.select(
        "source",
        "population",
        "class_no",
        "size_class",
        *tenure_column_names("farms"),
        "area",
    )


def district_totals(summary_df: DataFrame, by: Sequence[str] = BY_SOURCE) -> DataFrame:
    """Filter the summary to farms with a known tenure and add each class's percentage of its district's area.

    The percentage is null if the district's area is zero. Each window partition has one row per size class.
    """
    district_area = F.sum("area").over(Window.partitionBy(*by))
    tenured_df = summary_df.filter(col("population") == TENURED)
    return tenured_df.withColumn(
        "share_pct", try_divide(col("area") * 100, district_area)
    )


def regional_report(
    summary_df: DataFrame,
    regions_df: DataFrame | None = None,
    sizes: SizeScheme = FARM_SIZES,
) -> DataFrame:
    """Roll up the district summaries by size class, and also by region if ``regions_df`` is given.

    ``mean_share_pct`` is the unweighted mean of the district percentages, matching the published tables.
    It is not the share of the total area: small and large districts have equal weight.
    """
    regions_df = (
        create_global_group(summary_df.sparkSession)
        if regions_df is None
        else regions_df
    )
    classes_df = expand_domains(regions_df, class_no=sizes.numbers)
    districts_df = district_totals(summary_df, [*regions_df.columns, "source"])
    return (
        union_tables(districts_df, classes_df)
        .groupBy(*classes_df.columns)
        .agg(
            sizes.label(col("class_no")).alias("size_class"),
            *sum_columns("farms", *AREAS),
            avg("share_pct").alias("mean_share_pct"),
            *sum_columns(*tenure_column_names("farms", "area")),
        )
    )


def area_shares(summary_df: DataFrame, sizes: SizeScheme = FARM_SIZES) -> DataFrame:
    """Return each size class's percentage of its district's area and of the overall area."""
    columns = ("source", "class_no", "farms", *AREAS, "share_pct")
    area_aggs = {
        f"class_{n}": total(when(col("class_no") == n, col("area")))
        for n in sizes.numbers
    }
    districts_df, pooled_areas = materialize_with_metrics(
        district_totals(summary_df).select(*columns), **area_aggs
    )
    class_area = element_at(
        lit([pooled_areas[name] for name in area_aggs]), col("class_no")
    )
    return districts_df.withColumn(
        "pooled_share_pct",
        try_divide(class_area * 100, lit(sum(pooled_areas.values()))),
    )


def tenure_pivot(reportable_df: DataFrame) -> DataFrame:
    """Pivot farm counts and area by tenure, with one row per non-empty size class."""
    by_tenure_df = reportable_df.withColumn("farms", lit(1)).withColumns(
        split_by_tenure("farms", "area")
    )
    return by_tenure_df.groupBy("class_no").agg(
        *sum_columns(*tenure_column_names("farms", "area"))
    )


def attach_class_counts(
    reportable_df: DataFrame, sizes: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Enrich each reportable farm with its size class label and the tenure counts for that class in its district."""
    join_keys = ["source", "class_no"]
    count_columns = tenure_column_names("farms")
    counts_df = reportable_df.groupBy(*join_keys).agg(
        *(
            count_if(col("tenure") == tenure).alias(name)
            for tenure, name in zip(TENURES, count_columns)
        )
    )
    return join_lookup(reportable_df, counts_df, join_keys, "left").select(
        "source",
        "row_pos",
        "tenure",
        "area",
        "class_no",
        sizes.label(col("class_no")).alias("size_class"),
        *count_columns,
    )
