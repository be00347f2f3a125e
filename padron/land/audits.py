"""Data quality checks for the transcribed land register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, shiftright, when

from padron.functions.numbers import total
from padron.functions.sizes import HOLDING_SIZES, SizeScheme
from padron.land.holdings import clean_parcels, hectares
from padron.operators.ordered import MAX, accumulate
from padron.operators.tables import sum_tables
from padron.session import settle, stash
from padron.sources.tables import PARCEL_CELLS

# Bucket record numbers in two levels of 2 ** 16 each, so that no single task sorts a whole register file.
_BUCKET_FUNCTIONS = [lambda number: shiftright(number, 16)] * 2


def _record_number_gaps(records: DataFrame) -> DataFrame:
    """Return the count of missing record numbers and the longest gap for each source."""
    record_numbers = settle(records.select("source", "number").dropna().distinct())
    gap = col("number") - col("number_before") - 1
    return (
        accumulate(
            record_numbers, ["number"], ["source"], ["number"], _BUCKET_FUNCTIONS, MAX
        )
        .groupBy("source")
        .agg(F.sum(gap).alias("missing_numbers"), F.max(gap).alias("longest_gap"))
    )


def audit_register(parcels: DataFrame, scheme: SizeScheme = HOLDING_SIZES) -> DataFrame:
    """Report each register file's record number gaps, duplicate rows, and the duplicates' effect on the totals.

    A valid record number has 1 to 18 digits. ``owners_reclassed`` counts the owners who would fall into
    a lower size class after deduplication.
    """
    record_no = when(
        col("record_no").rlike(r"\A[0-9]{1,18}\z"), col("record_no").try_cast("long")
    )
    deduplicated = clean_parcels(
        parcels.groupBy("source", *PARCEL_CELLS).agg(count("*").alias("typed"))
    )
    records = stash(
        deduplicated.select(
            "source", "owner", "ares", "kept", "typed", record_no.alias("number")
        )
    )
    counts = records.groupBy("source").agg(
        F.sum("typed").alias("n_rows"),
        total(when(col("number").isNull(), col("typed"))).alias("unnumbered"),
        F.sum(col("typed") - 1).alias("repeats"),
    )
    owner_areas = (
        records.filter("kept")
        .groupBy("source", "owner")
        .agg(
            F.sum("ares").alias("once"),
            F.sum(col("ares") * col("typed")).alias("reported"),
        )
    )
    duplicate_impact = owner_areas.groupBy("source").agg(
        F.sum(col("reported") - col("once")).alias("ares"),
        count_if(
            scheme.classify(hectares("once")) < scheme.classify(hectares("reported"))
        ).alias("owners_reclassed"),
    )
    return sum_tables(
        counts, _record_number_gaps(records), duplicate_impact, keys=["source"]
    ).select(
        *(
            "source",
            "n_rows",
            "unnumbered",
            "missing_numbers",
            "longest_gap",
            "repeats",
        ),
        hectares().alias("repeated_hectares"),
        "owners_reclassed",
    )
