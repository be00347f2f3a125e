"""Jobs that join the tables in ``data_dir`` across subjects and across the two censuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.farms.funnel import filter_reportable_farms
from padron.farms.normalize import normalize_farms
from padron.folders import Location
from padron.land.holdings import filter_valid_parcels
from padron.linkage import districts, names, people
from padron.population.reports import rural_people
from padron.rolls.queries import household_reconstruction
from padron.sources.tables import read_table


def _load_reportable_farms(spark: SparkSession, data_dir: Location) -> DataFrame:
    return filter_reportable_farms(
        normalize_farms(read_table(spark, data_dir, "farm_returns"))
    )


def _load_valid_parcels(spark: SparkSession, data_dir: Location) -> DataFrame:
    return filter_valid_parcels(read_table(spark, data_dir, "parcels"))


def census_size_shift(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare each district's 1895 farm sizes with its 1914 holdings, using the size classes common to both censuses."""
    return districts.compare_size_distributions(
        _load_reportable_farms(spark, data_dir), _load_valid_parcels(spark, data_dir)
    )


def district_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize farming, landholding and rural population by district."""
    rural_population = rural_people(read_table(spark, data_dir, "persons"))
    return districts.build_district_profile(
        _load_reportable_farms(spark, data_dir),
        _load_valid_parcels(spark, data_dir),
        rural_population,
    )


def holder_owner_links(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Link 1895 farm holders to 1914 owners by name and district to identify tenants who bought land."""
    return names.link_holders_to_owners(
        _load_reportable_farms(spark, data_dir), _load_valid_parcels(spark, data_dir)
    )


def farm_holder_households(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Link farm holders to their households on the rolls to compare household size by farm size and tenure."""
    return names.summarize_holder_households(
        _load_reportable_farms(spark, data_dir),
        household_reconstruction(spark, data_dir),
    )


def census_record_linkage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Link people from 1895 to 1914 owners with match probabilities, allowing for typos, initials, shared names and moves."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("roll_lines", "farm_returns", "parcels")
    )
    return people.link_owners(*tables)
