"""Owner identity: name matching across sources, distinct counts and clustering of spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from padron.functions.sizes import HOLDING_SIZES, SizeScheme
from padron.functions.text import fold
from padron.land.holdings import UNKNOWN_OWNER, hectares
from padron.operators.graphs import connected_components
from padron.operators.joins import join_lookup
from padron.operators.spelling import explode_one_edit_patterns
from padron.session import settle

# A sketch retains 2 ** 14 hashes. Counts are exact up to that many owners, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14


def name_totals(valid_parcels: DataFrame) -> DataFrame:
    """Aggregate parcel count and area per source and normalised ``name``, for owners with a first and last name."""
    named_parcels = valid_parcels.filter(
        "last_name IS NOT NULL AND first_name IS NOT NULL"
    ).withColumn("name", fold(col("owner")))
    return named_parcels.groupBy("source", "name").agg(
        count("*").alias("parcels"), F.sum("ares").alias("ares")
    )


def find_multi_source_owners(
    valid_parcels: DataFrame, size_scheme: SizeScheme = HOLDING_SIZES
) -> DataFrame:
    """Return names with land in multiple sources, with their combined and largest single-source holdings."""
    combined_totals = (
        name_totals(valid_parcels)
        .groupBy("name")
        .agg(
            count("*").alias("files"),
            F.sum("parcels").alias("parcels"),
            F.sum("ares").alias("pooled"),
            F.max("ares").alias("largest"),
            F.min(struct(-col("ares"), "source"))["source"].alias("main_source"),
        )
    )
    return combined_totals.filter("files > 1").select(
        "name",
        "files",
        "parcels",
        hectares("pooled").alias("hectares"),
        hectares("largest").alias("largest_file_hectares"),
        "main_source",
        size_scheme.classify(hectares("pooled")).alias("pooled_class"),
        size_scheme.classify(hectares("largest")).alias("file_class"),
    )


def estimate_distinct_owners(valid_parcels: DataFrame) -> DataFrame:
    """Estimate the distinct owner count per source and overall (null source) using mergeable sketches.

    A theta sketch depends only on the set of owners, so duplicates and row order do not affect the estimate.
    """
    sketches = (
        valid_parcels.filter(col("owner") != UNKNOWN_OWNER)
        .groupBy("source")
        .agg(
            count("*").alias("parcels"),
            theta_sketch_agg("owner", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    return sketches.rollup("source").agg(
        F.sum("parcels").alias("parcels"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)).alias(
            "owners_estimate"
        ),
    )


def cluster_name_variants(valid_parcels: DataFrame) -> DataFrame:
    """Cluster the names in each source into connected components linked by single-character edits.

    Each name gets its cluster's lexicographically smallest name, number of ``spellings`` and ``cluster_ares``.
    """
    names = settle(name_totals(valid_parcels).select("source", "name", "ares"))
    # Linking each name to the minimum name of its pattern gives the same components as linking all pairs.
    edges = (
        explode_one_edit_patterns(names, "name", ["source"])
        .select(
            "source",
            col("name").alias("src"),
            F.min("name").over(Window.partitionBy("pattern")).alias("dst"),
        )
        .filter("src != dst")
    )
    components = connected_components(edges, ["source"]).withColumnRenamed(
        "node", "name"
    )
    members = settle(names.join(components, ["source", "name"], "left"))
    clusters = (
        members.filter("component IS NOT NULL")
        .groupBy("source", "component")
        .agg(
            F.min("name").alias("cluster_name"),
            count("*").alias("spellings"),
            F.sum("ares").alias("cluster_ares"),
        )
    )
    keyed_members = members.withColumn("component", coalesce("component", "name"))
    return join_lookup(
        keyed_members, clusters, ["source", "component"], "left", spread_by=["name"]
    ).select(
        "source",
        "name",
        "ares",
        coalesce("cluster_name", "name").alias("cluster_name"),
        coalesce("spellings", lit(1)).alias("spellings"),
        coalesce("cluster_ares", "ares").alias("cluster_ares"),
    )
