"""Jobs for the 1914 land register.

Each job reads the ``parcels`` table from ``data_dir``. Any output is written to ``output_dir``, which
defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.folders import Location
from padron.land import audits, holdings, inequality, owners
from padron.land.holdings import hectares
from padron.session import resolve_output_folder
from padron.sources.tables import read_table, get_distinct_sources


def _load_valid_parcels(spark: SparkSession, data_dir: Location) -> DataFrame:
    return holdings.filter_valid_parcels(read_table(spark, data_dir, "parcels"))


def _load_owner_totals(spark: SparkSession, data_dir: Location) -> DataFrame:
    return holdings.owner_totals(_load_valid_parcels(spark, data_dir))


def parcel_cleaning(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every parcel with its owner, hectares and a flag for inclusion in the landholding report."""
    cleaned_parcels = holdings.clean_parcels(read_table(spark, data_dir, "parcels"))
    return cleaned_parcels.select(
        "source", "row_pos", "photo", "owner", "hectares", "kept"
    )


def owner_totals(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate parcels by owner within each register file."""
    return _load_owner_totals(spark, data_dir).select(
        "source", "owner", "parcels", "hectares", "class_no"
    )


def landholding_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Report owners and hectares by total holding size, and write one workbook per register file."""
    parcels = read_table(spark, data_dir, "parcels")
    folder = resolve_output_folder(spark, output_dir, "landholding_report")
    return holdings.publish_landholding(parcels, get_distinct_sources(parcels), folder)


def landholding_by_district(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Classify owners by holding size, grouping parcels by district instead of by source file."""
    return holdings.district_distribution(_load_valid_parcels(spark, data_dir))


def land_concentration(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the Gini coefficient and the land share of the top decile of owners per register file."""
    return inequality.compute_concentration(_load_owner_totals(spark, data_dir))


def land_lorenz_curve(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the exact Lorenz curve of landholding across all register files."""
    return inequality.lorenz_curve(_load_owner_totals(spark, data_dir))


def top_landowners(
    spark: SparkSession, data_dir: Location, places: int = 10
) -> DataFrame:
    """Return the top ``places`` landowners by area in each register file."""
    return inequality.get_top_owners(_load_valid_parcels(spark, data_dir), places)


def owners_across_files(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find owners with land in multiple register files, whose holdings the per-file report understates."""
    return owners.find_multi_source_owners(_load_valid_parcels(spark, data_dir))


def distinct_owners_estimate(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the distinct owner count per register file and for the whole register."""
    return owners.estimate_distinct_owners(_load_valid_parcels(spark, data_dir))


def owner_spelling_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Cluster spelling variants of owner names within each file and sum the area of each cluster."""
    return owners.cluster_name_variants(_load_valid_parcels(spark, data_dir)).select(
        "source",
        "name",
        hectares().alias("hectares"),
        "cluster_name",
        "spellings",
        hectares("cluster_ares").alias("cluster_hectares"),
    )


def parcel_register_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Audit each register file for record number gaps and duplicate rows, and measure the impact on the report."""
    return audits.audit_register(read_table(spark, data_dir, "parcels"))
