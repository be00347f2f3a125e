"""Record linkage by exact match on normalised names.

Both sides are aggregated by name before joining, so common names cause neither row fan-out nor join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, every, try_divide, when

from padron.functions.numbers import total, sum_columns
from padron.functions.text import fold
from padron.functions.units import ares_to_hectares
from padron.linkage.districts import TENANCIES


def link_holders_to_owners(
    reportable_farms: DataFrame, valid_parcels: DataFrame
) -> DataFrame:
    """Join 1895 farm holders to 1914 parcel owners on district and name. People with the same name are merged."""
    join_keys = ["district", "name"]
    holders = (
        reportable_farms.groupBy("source", "holder")
        .agg(
            count("*").alias("farms"),
            *sum_columns("area"),
            every(col("tenure").isin(*TENANCIES)).alias("tenant"),
        )
        .groupBy(
            fold(col("source")).alias("district"), fold(col("holder")).alias("name")
        )
        .agg(
            total("farms").alias("farms_1895"),
            total("area").alias("area_1895"),
            every("tenant").alias("tenant"),
        )
        .withColumnRenamed("tenant", "became_owner")
        .filter("name != ''")
    )
    owners = (
        valid_parcels.dropna(subset=["district", "first_name", "last_name"])
        .groupBy("district", concat_ws(" ", "first_name", "last_name").alias("name"))
        .agg(count("*").alias("parcels"), *sum_columns("ares"))
        .groupBy(*(fold(col(key)).alias(key) for key in join_keys))
        .agg(
            F.sum("parcels").alias("parcels_1914"),
            ares_to_hectares(F.sum("ares")).alias("hectares_1914"),
        )
    )
    return holders.join(owners, join_keys).select(
        *join_keys,
        "farms_1895",
        "area_1895",
        "parcels_1914",
        "hectares_1914",
        "became_owner",
    )


def summarize_holder_households(
    reportable_farms: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute mean household size by size class and tenure, for farms whose holder matches exactly one household head."""
    join_keys = ["source", "name"]
    holders = (
        reportable_farms.withColumn("name", fold(col("holder")))
        .groupBy(*join_keys, "class_no", "tenure")
        .count()
    )
    household_heads = (
        households.withColumn("name", fold(col("head_name")))
        .filter("name != ''")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("households"),
            F.max("people").alias("people"),
            F.max("minors").alias("minors"),
        )
    )
    linked_farm_count = when(col("households") == 1, col("count"))

    def compute_weighted_mean(size_col: str) -> Column:
        return try_divide(
            F.sum(linked_farm_count.cast("double") * col(size_col)),
            F.sum(linked_farm_count),
        ).alias(f"mean_{size_col}")

    return (
        holders.join(household_heads, join_keys, "left")
        .groupBy("class_no", "tenure")
        .agg(
            total("count").alias("farms"),
            total(linked_farm_count).alias("linked"),
            total(when(col("households") > 1, col("count"))).alias("ambiguous"),
            compute_weighted_mean("people"),
            compute_weighted_mean("minors"),
        )
    )
