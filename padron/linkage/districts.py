"""District-level comparison of the censuses. District names are normalised because their spelling varies by table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from padron.functions.sizes import FARM_SIZES, HOLDING_SIZES, common_size_scheme
from padron.functions.text import fold
from padron.land.holdings import district_owner_totals, hectares, owner_distribution
from padron.operators.tables import sum_tables, densify, union_tables
from padron.population.reports import YES, is_minor
from padron.session import settle

SHARED_SIZES = common_size_scheme(FARM_SIZES, HOLDING_SIZES)

# Tenure codes for holders who do not own their farm.
TENANCIES = ("A", "M")


def _normalize_district_key(totals: DataFrame, key_col: str) -> DataFrame:
    """Normalise an aggregated table's key as ``district``, which is cheaper than normalising every input row."""
    return totals.select(
        fold(col(key_col)).alias("district"),
        *(name for name in totals.columns if name != key_col),
    )


def compare_size_distributions(
    reportable_farms: DataFrame, valid_parcels: DataFrame
) -> DataFrame:
    """Compare 1895 farms with 1914 holdings per district, using the size bands common to both censuses."""
    farm_totals = reportable_farms.groupBy(
        "source", SHARED_SIZES.classify(col("area")).alias("band")
    ).agg(count("*").alias("farms"), F.sum("area").alias("area"))
    holding_totals = owner_distribution(
        district_owner_totals(valid_parcels, SHARED_SIZES), "district"
    ).withColumnRenamed("class_no", "band")
    combined_totals = settle(
        union_tables(_normalize_district_key(farm_totals, "source"), holding_totals)
    )

    def compute_district_share(area_col: str) -> Column:
        return try_divide(
            area_col, F.sum(area_col).over(Window.partitionBy("district"))
        )

    return densify(
        combined_totals, combined_totals.select("district"), band=SHARED_SIZES.numbers
    ).select(
        "district",
        "band",
        col("farms").alias("farms_1895"),
        col("area").alias("area_1895"),
        compute_district_share("area").alias("share_1895"),
        col("owners").alias("owners_1914"),
        hectares().alias("area_1914"),
        compute_district_share("ares").alias("share_1914"),
    )


def build_district_profile(
    reportable_farms: DataFrame, valid_parcels: DataFrame, rural_population: DataFrame
) -> DataFrame:
    """Compute farming, landholding and rural population metrics for every district in any of the three inputs."""
    farm_totals = reportable_farms.groupBy("source").agg(
        count("*").alias("farms"),
        F.sum("area").alias("farm_area"),
        count_if(col("tenure").isin(*TENANCIES)).alias("tenants"),
    )
    holding_totals = (
        district_owner_totals(valid_parcels)
        .groupBy("district")
        .agg(count("*").alias("owners"), F.sum("ares").alias("ares"))
    )
    population_totals = rural_population.groupBy("district").agg(
        count("*").alias("rural_people"),
        count_if(is_minor()).alias("minors"),
        count_if(is_minor() & (col("in_school") == YES)).alias("pupils"),
    )
    return sum_tables(
        _normalize_district_key(farm_totals, "source"),
        holding_totals,
        _normalize_district_key(population_totals, "district"),
        keys=["district"],
    ).select(
        "district",
        "farms",
        "farm_area",
        try_divide("tenants", "farms").alias("tenant_share"),
        "owners",
        hectares().alias("owned_hectares"),
        "rural_people",
        "minors",
        try_divide("pupils", "minors").alias("school_share"),
    )
