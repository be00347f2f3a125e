"""Jobs for the 1895 population census.

Each job reads the ``persons`` table in ``data_dir``. Any output is written to ``output_dir``, which defaults
to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.folders import Location
from padron.population import analysis, microdata, models, reports
from padron.session import resolve_output_folder, settle
from padron.sources.tables import read_table


def _read_persons(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def _read_rural_people(spark: SparkSession, data_dir: Location) -> DataFrame:
    return reports.rural_people(_read_persons(spark, data_dir))


def rural_minors_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the literacy, school attendance and employment rates of rural children per district."""
    return reports.build_minors_profile(_read_rural_people(spark, data_dir))


def demography_district_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Count each district's rural people by profession and birthplace and its farmers by birthplace, and write its workbook."""
    minors, counts = reports.build_district_tables(_read_rural_people(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "demography_district_report")
    reports.write_district_workbooks(settle(minors), counts, folder)
    return counts


def demography_overall_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Roll up the profession and birthplace counts across districts, and write the overall workbook."""
    minors, district_counts = reports.build_district_tables(
        _read_rural_people(spark, data_dir)
    )
    counts = settle(reports.roll_up_frequencies(district_counts))
    folder = resolve_output_folder(spark, output_dir, "demography_overall_report")
    reports.write_overall_workbook(settle(minors), counts, folder)
    return counts


def population_microdata_run(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Publish the population as one encoded table, with a codebook and a list of rows that need manual review."""
    return microdata.publish_microdata(
        _read_persons(spark, data_dir),
        resolve_output_folder(spark, output_dir, "microdata"),
    )


def rural_age_pyramid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the age and sex distribution of the rural population, per district and overall."""
    return analysis.age_pyramid(_read_rural_people(spark, data_dir))


def age_heaping(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Measure how often ages were rounded to multiples of five, a standard test of census quality and numeracy."""
    return analysis.age_heaping(reports.parse_persons(_read_persons(spark, data_dir)))


def literacy_by_birthplace(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute rural adults' literacy and farming rates by birthplace, plus the literacy expected from district and age."""
    return analysis.literacy_by_birthplace(_read_rural_people(spark, data_dir))


def profession_spelling_map(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Map misspelt professions to their standard spelling, so that typos do not split the counts."""
    return analysis.build_profession_spelling_map(_read_persons(spark, data_dir))


def minor_literacy_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit a logistic regression of child literacy on age, schooling, sex and rural residence."""
    return models.fit_literacy_model(
        reports.parse_persons(_read_persons(spark, data_dir))
    )
