"""Aggregation of parcels into holdings by owner, and of holdings into size classes.

Areas are summed in whole ``ares``, so every total is exact in hundredths of a hectare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from padron.farms.workbooks import CLASS_HEADING, DATA_SHEET
from padron.folders import Folder
from padron.functions.numbers import coerce_numeric
from padron.functions.sizes import HOLDING_SIZES, SizeScheme
from padron.functions.text import MISSING_NAME, fold, owner_key
from padron.functions.units import ares_to_hectares, sqm_to_ares
from padron.operators.filters import holds, add_pushdown_barrier
from padron.sinks.tables import store
from padron.sinks.workbooks import Grid, Sheet, write_report_by

UNKNOWN_OWNER = f"{MISSING_NAME} {MISSING_NAME}"

# The headings of the published landholding table.
LANDHOLDING_HEADINGS = {
    "size_class": CLASS_HEADING,
    "owners": "Propietarios",
    "hectares": "Hectareas",
}


def hectares(ares_col: str = "ares") -> Column:
    return ares_to_hectares(col(ares_col))


def clean_parcels(
    parcels: DataFrame, min_hectares: float = 1, excluded_class: str = "E"
) -> DataFrame:
    """Add each parcel's ``owner`` key, rounded ``ares`` and ``hectares``, and the ``kept`` validity flag.

    Areas are rounded before the threshold check, so 10,040 square metres is one hectare and is excluded.
    A null property class does not exclude a parcel.
    """
    parsed = parcels.fillna(MISSING_NAME, ["photo"]).withColumns(
        {
            "owner": owner_key(col("last_name"), col("first_name")),
            "ares": sqm_to_ares(coerce_numeric(col("surface_m2"))),
        }
    )
    return add_pushdown_barrier(parsed, "ares").withColumns(
        {
            "hectares": hectares(),
            "kept": ~col("prop").eqNullSafe(excluded_class)
            & holds(hectares() > min_hectares),
        }
    )


def filter_valid_parcels(parcels: DataFrame) -> DataFrame:
    return clean_parcels(parcels).filter("kept")


def owner_totals(
    valid_parcels: DataFrame,
    group_col: str = "source",
    scheme: SizeScheme = HOLDING_SIZES,
) -> DataFrame:
    """Return each owner's parcel count, total area and size class. Map-side aggregation handles skewed owners."""
    totals = valid_parcels.groupBy(group_col, "owner").agg(
        count("*").alias("parcels"), F.sum("ares").alias("ares")
    )
    return totals.withColumns(
        {"hectares": hectares(), "class_no": scheme.classify(hectares())}
    )


def district_owner_totals(
    valid_parcels: DataFrame, scheme: SizeScheme = HOLDING_SIZES
) -> DataFrame:
    """Return owner totals by the parcels' normalized district name, across all source files."""
    raw_totals = (
        valid_parcels.filter("district IS NOT NULL")
        .groupBy("district", "owner")
        .agg(F.sum("ares").alias("ares"))
    )
    return owner_totals(
        raw_totals.withColumn("district", fold(col("district"))), "district", scheme
    ).drop("parcels")


def owner_distribution(totals: DataFrame, group_col: str = "source") -> DataFrame:
    """Count the ``owners`` and sum the ``ares`` of each non-empty size class."""
    return totals.groupBy(group_col, "class_no").agg(
        count("*").alias("owners"), F.sum("ares").alias("ares")
    )


def label_classes(
    distribution: DataFrame, scheme: SizeScheme = HOLDING_SIZES
) -> DataFrame:
    """Format an owner distribution as the landholding table, with class labels and areas in hectares."""
    label = scheme.label(col("class_no"))
    return distribution.select(
        "source",
        "class_no",
        label.alias("size_class"),
        "owners",
        hectares().alias("hectares"),
    )


def publish_landholding(
    parcels: DataFrame, sources: DataFrame, folder: Folder
) -> DataFrame:
    """Write the landholding table, and export each source's rows to ``<source>.xlsx``."""
    report = store(
        label_classes(owner_distribution(owner_totals(filter_valid_parcels(parcels)))),
        folder,
        "landholding",
    )
    grid = Grid(report, list(LANDHOLDING_HEADINGS), "class_no", small=True)
    write_report_by(
        sources,
        "source",
        [Sheet(DATA_SHEET, list(LANDHOLDING_HEADINGS.values()), grid)],
        folder,
    )
    return report


def district_distribution(valid_parcels: DataFrame) -> DataFrame:
    """Return owner count, area and land share by district and size class. The window has one row per class."""
    share = col("ares") / F.sum("ares").over(Window.partitionBy("district"))
    return owner_distribution(district_owner_totals(valid_parcels), "district").select(
        "district",
        "class_no",
        "owners",
        hectares().alias("hectares"),
        share.alias("land_share"),
    )
