"""Parse farms and district summaries from workbooks, which may be externally generated or manually edited."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    lit,
    min_by,
    transform,
    when,
)

from padron.farms.reports import split_by_tenure, tenure_column_names
from padron.farms.rules import AREAS, FUNNEL_SHEETS, MEASURES, TENURED, TENURES
from padron.farms.workbooks import (
    AREA_FRAGMENT,
    DISTRICT_SHEETS,
    DISTRICT_SUFFIX,
    FARM_HEADINGS,
    FUNNEL_SUFFIX,
    TENURE_FRAGMENT,
)
from padron.functions.numbers import coerce_numeric, replace_decimal_commas
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.functions.text import fold, tenure_code
from padron.operators.headings import (
    assign_columns,
    find_heading_index_containing,
    find_heading_index,
)
from padron.operators.tables import densify, create_global_group, union_tables
from padron.session import settle
from padron.sources.finished import WorkbookCatalog
from padron.sources.tables import CROPS
from padron.sources.workbooks import explode_pages

_METRIC_COLUMNS = ("farms", *AREAS)


def typed_number(cell: Column) -> Column:
    """Parse a manually entered number, accepting a comma or a point as the decimal separator."""
    return coerce_numeric(replace_decimal_commas(cell))


def normalize_tenure(cell: Column) -> Column:
    """Normalise a recognised tenure to its code, leaving other values unchanged."""
    return when(tenure_code(cell).isin(*TENURES), tenure_code(cell)).otherwise(cell)


def farms_from_cells(rows_df: DataFrame) -> DataFrame:
    """Parse normalised farms from the ``cells`` of workbook rows, without reapplying unit conversions."""
    extracted_df = rows_df.select(
        "*", *assign_columns(col("cells"), list(FARM_HEADINGS))
    )
    area, *other_measures = (typed_number(col(name)).alias(name) for name in MEASURES)
    return extracted_df.select(
        *rows_df.drop("cells").columns,
        "holder",
        normalize_tenure(col("tenure")).alias("tenure"),
        area,
        when(typed_number(col("area")).isNull(), col("area")).alias("area_text"),
        "unit",
        *other_measures,
    )


def _with_normalized_headings(pages_df: DataFrame) -> DataFrame:
    return pages_df.withColumn(
        "headings", transform("header", lambda heading: fold(heading))
    )


def _extract_columns(
    pages_df: DataFrame, column_indices: dict[str, Column | int]
) -> DataFrame:
    """Extract named columns by index, dropping all-null rows. Indices may reference the normalised ``headings``."""
    indexed_df = _with_normalized_headings(pages_df).withColumn(
        "places", array(*map(lit, column_indices.values()))
    )
    rows_df = explode_pages(indexed_df, "path", "source", "sheet", "places")
    columns = assign_columns(col("cells"), list(column_indices), col("places"))
    return rows_df.select("path", "source", "sheet", "row_pos", *columns).dropna(
        how="all", subset=list(column_indices)
    )


def _first_error_per_workbook(rows_df: DataFrame, error: Column) -> DataFrame:
    reason = format_string("has %s in row %d of %s", error, col("row_pos") + 2, "sheet")
    return (
        rows_df.filter(error.isNotNull())
        .groupBy("path", "source")
        .agg(min_by(reason, "row_pos").alias("reason"))
    )


def _parse_size_sheets(
    pages_df: DataFrame, sizes: SizeScheme
) -> tuple[DataFrame, DataFrame]:
    """Parse the district size sheets, returning the metrics per size class and the parse errors per workbook."""
    # Normalise the literals once: Spark does not constant-fold this expression and would evaluate it for every row.
    normalized_literals = (
        transform(lit(list(texts)), fold)
        for texts in (map(FARM_HEADINGS.get, CROPS), sizes.labels)
    )
    headings, labels = (
        create_global_group(pages_df.sparkSession).select(*normalized_literals).first()
    )
    crop_indices = {
        crop: find_heading_index(col("headings"), lit(heading))
        for crop, heading in zip(CROPS, headings)
    }
    rows_df = _extract_columns(
        pages_df, {"size_class": 0, "farms": 1, "area": 2, **crop_indices}
    )
    non_numeric_flags = (
        col(name).isNotNull() & col(f"_{name}").isNull() for name in _METRIC_COLUMNS
    )
    rows_df = settle(
        rows_df.withColumns(
            {f"_{name}": typed_number(col(name)) for name in _METRIC_COLUMNS}
        ).select(
            *("path", "source", "sheet", "row_pos"),
            (find_heading_index(lit(labels), fold(col("size_class"))) + 1).alias(
                "class_no"
            ),
            reduce(or_, non_numeric_flags).alias("unparsed"),
            *(col(f"_{name}").alias(name) for name in _METRIC_COLUMNS),
        )
    )
    is_unparsed = col("unparsed")
    error = when(col("class_no").isNull(), "an unknown size class").when(
        is_unparsed, "a figure that is no number"
    )
    population = coalesce(
        *(
            when(col("sheet") == names[0], step)
            for step, names in DISTRICT_SHEETS.items()
        )
    )
    classes_df = rows_df.select(
        "source",
        population.alias("population"),
        "class_no",
        col("farms").try_cast("long").alias("farms"),
        *AREAS,
    )
    return classes_df, _first_error_per_workbook(rows_df, error)


def _parse_tenure_sheets(
    pages_df: DataFrame, sizes: SizeScheme
) -> tuple[DataFrame, DataFrame]:
    """Parse the funnel sheets, returning each farm's size class and tenure columns, and the errors per workbook."""
    tenure_index, area_index = (
        find_heading_index_containing(col("headings"), fragment)
        for fragment in (TENURE_FRAGMENT, AREA_FRAGMENT)
    )
    missing_headings_df = (
        _with_normalized_headings(pages_df)
        .filter(tenure_index.isNull() | area_index.isNull())
        .select(
            "path",
            "source",
            lit("has no heading for the tenure or the area").alias("reason"),
        )
    )
    parsed_columns = {
        "tenure": normalize_tenure(col("tenure")),
        "area": typed_number(col("area")),
        "farms": lit(1),
    }
    farms_df = (
        _extract_columns(pages_df, {"tenure": tenure_index, "area": area_index})
        .withColumns(parsed_columns)
        .filter("area >= 0")
    )
    tenure_error = when(
        col("tenure").isNull() | ~col("tenure").isin(*TENURES), "an unknown tenure"
    )
    by_tenure_df = farms_df.withColumns(split_by_tenure("farms", "area")).select(
        "source",
        lit(TENURED).alias("population"),
        sizes.classify(col("area")).alias("class_no"),
        *tenure_column_names("farms", "area"),
    )
    return by_tenure_df, missing_headings_df.distinct().union(
        _first_error_per_workbook(farms_df, tenure_error)
    )


def summary_from_workbooks(
    catalog: WorkbookCatalog,
    populations: Sequence[int] = (TENURED,),
    sizes: SizeScheme = FARM_SIZES,
) -> tuple[DataFrame, DataFrame]:
    """Return the district summaries from workbooks of either layout, and the ``reason`` for each rejected ``path``.

    Farm counts, area and crops come from the district workbook. It has no area breakdown by tenure, so that is
    derived from the farms in the funnel workbook. A district is included only if both workbooks are valid.
    """
    districts_df = catalog.workbooks(DISTRICT_SUFFIX)
    funnels_df = catalog.workbooks(FUNNEL_SUFFIX)
    workbooks_df = union_tables(
        districts_df.withColumn("district", lit(True)), funnels_df
    )
    counts_df = workbooks_df.groupBy("district", "source", "volume").agg(
        F.min("path").alias("path"), count("*").alias("n")
    )
    if duplicate := counts_df.filter("n > 1").first():
        raise ValueError(
            f"{duplicate['path']} lies more than once below {catalog.folder.uri}, and would be counted twice"
        )

    district_pages_df, unreadable_districts_df = catalog.open(
        districts_df, [DISTRICT_SHEETS[step][0] for step in populations]
    )
    funnel_pages_df, unreadable_funnels_df = catalog.open(
        funnels_df, [list(FUNNEL_SHEETS)[TENURED]]
    )
    classes_df, invalid_districts_df = _parse_size_sheets(district_pages_df, sizes)
    tenures_df, invalid_funnels_df = _parse_tenure_sheets(funnel_pages_df, sizes)
    unmatched_dfs = (
        left_df.join(right_df, "source", "left_anti").withColumn(
            "reason", lit(f"has no {suffix} workbook to go with it")
        )
        for left_df, right_df, suffix in (
            (districts_df, funnels_df, FUNNEL_SUFFIX),
            (funnels_df, districts_df, DISTRICT_SUFFIX),
        )
    )
    errors_df = union_tables(
        unreadable_districts_df,
        unreadable_funnels_df,
        invalid_districts_df,
        invalid_funnels_df,
        *unmatched_dfs,
    )
    errors_df = settle(errors_df.select("path", "source", "reason"))
    summary_df = densify(
        union_tables(classes_df, tenures_df),
        districts_df.select("source"),
        population=populations,
        class_no=sizes.numbers,
    )
    return settle(summary_df.join(errors_df, "source", "left_anti")), errors_df.drop(
        "source"
    )


def disagreements(summary_df: DataFrame) -> DataFrame:
    """Return the size classes whose farm counts differ between the district and funnel workbooks."""
    farms_by_tenure = sum(map(col, tenure_column_names("farms")))
    mismatched_df = summary_df.filter(
        (col("population") == TENURED) & (col("farms") != farms_by_tenure)
    )
    return mismatched_df.select(
        "source", "class_no", "farms", farms_by_tenure.alias("farms_by_tenure")
    )
