"""Jobs for legacy farm sheets, and jobs that combine the legacy and current layouts.

Each job reads its tables from ``data_dir``. Any output is written to ``output_dir``, which defaults to a
new scratch directory. ``versions`` selects from the two legacy rule sets. A stage's ``data_dir`` may also
be an earlier stage's output or just its workbooks; stage 1 also accepts a directory of raw workbooks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from padron.farms.funnel import filter_reportable_farms
from padron.farms.normalize import normalize_farms
from padron.farms.reports import tenure_pivot
from padron.folders import Location
from padron.functions.sizes import FARM_SIZES
from padron.legacy.headers import MEASURE_HEADINGS, extract_measures, resolve_headers
from padron.legacy.normalize import (
    VERSIONS,
    align_cells,
    compare_versions,
    normalize_lines,
    find_parse_errors,
    explode_versions,
)
from padron.legacy.reports import by_column
from padron.operators.tables import densify, create_global_group, union_tables
from padron.plans.legacy_stages import LegacyCensus
from padron.session import resolve_output_folder
from padron.sources.tables import CROPS, read_table


def _aligned(spark: SparkSession, data_dir: Location) -> DataFrame:
    raw = LegacyCensus().read_raw(spark, data_dir)
    return align_cells(raw.rows, raw.sources)


def _load_both_layouts(
    spark: SparkSession, data_dir: Location
) -> tuple[DataFrame, DataFrame]:
    """Load the normalised current-layout farms, and the legacy farms under the latest legacy rule set."""
    current_farms = normalize_farms(read_table(spark, data_dir, "farm_returns"))
    return current_farms, explode_versions(
        normalize_lines(_aligned(spark, data_dir)), VERSIONS[-1:]
    )


def legacy_header_resolution(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each legacy sheet's cleaned headings, area and tenure column indices, and missing crop headings."""
    return resolve_headers(LegacyCensus().read_raw(spark, data_dir).sources)


def legacy_parse_errors(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the non-numeric area cells in the legacy sheets for transcribers to review."""
    return find_parse_errors(_aligned(spark, data_dir))


def legacy_normalize(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    versions: Sequence[int] = VERSIONS,
) -> DataFrame:
    """Run legacy stage 1: parse rows into typed farm records and write them with each sheet's own headings."""
    census = LegacyCensus(tuple(versions))
    folder = resolve_output_folder(spark, output_dir, "legacy_normalize")
    return census.normalize_stage(census.raw_in(spark, data_dir, folder), folder)


def legacy_filter_funnel(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    versions: Sequence[int] = VERSIONS,
) -> DataFrame:
    """Run legacy stage 2: write the six populations and return their row counts."""
    census = LegacyCensus(tuple(versions))
    folder = resolve_output_folder(spark, output_dir, "legacy_filter_funnel")
    _, counts = census.filter_stage(census.farms_in(spark, data_dir, folder), folder)
    return counts.select("version", "source", "step", "n_rows")


def legacy_district_report(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    versions: Sequence[int] = VERSIONS,
) -> DataFrame:
    """Run legacy stage 3: sum every measure in each district's sheet by size class."""
    census = LegacyCensus(tuple(versions))
    folder = resolve_output_folder(spark, output_dir, "legacy_district_report")
    return by_column(
        census.district_stage(census.funnel_in(spark, data_dir, folder), folder)
    )


def legacy_regional_report(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    versions: Sequence[int] = VERSIONS,
) -> DataFrame:
    """Run all four legacy stages as a single plan, writing only each version's regional workbook."""
    census = LegacyCensus(tuple(versions))
    folder = resolve_output_folder(spark, output_dir, "legacy_regional_report")
    return census.regional_stage(census.summary_in(spark, data_dir, folder), folder)


def farm_version_comparison(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare how the three rule sets count and classify the same rows."""
    return compare_versions(normalize_lines(_aligned(spark, data_dir)))


def farm_layouts_stacked(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Union the normalised farms of both layouts by column name."""
    current_farms, legacy_farms = _load_both_layouts(spark, data_dir)
    legacy_with_measures = legacy_farms.withColumns(extract_measures(MEASURE_HEADINGS))
    shared_cols = ("source", "row_pos", "holder", "tenure", "area", *CROPS, "ploughs")
    return union_tables(
        current_farms.select(
            lit("current").alias("layout"), *shared_cols, "steam_threshers"
        ),
        legacy_with_measures.select(
            lit("legacy").alias("layout"), *shared_cols, "potatoes"
        ),
    )


def farm_tenure_tables_added(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sum the tenure tables of both layouts element-wise into one table for the whole census."""
    tenure_tables = (
        tenure_pivot(filter_reportable_farms(farms))
        for farms in _load_both_layouts(spark, data_dir)
    )
    return densify(
        union_tables(*tenure_tables),
        create_global_group(spark),
        class_no=FARM_SIZES.numbers,
    )
