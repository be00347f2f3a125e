"""Exact land inequality metrics. ``UNKNOWN_OWNER`` is a placeholder, so it is excluded from all rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from padron.functions.numbers import int_div, ceil_div
from padron.functions.units import ares_to_hectares
from padron.land.holdings import UNKNOWN_OWNER, hectares, owner_totals
from padron.operators.ordered import contains_rank, rank_values


def _filter_named_owners(totals: DataFrame) -> DataFrame:
    return totals.filter(col("owner") != UNKNOWN_OWNER)


def compute_concentration(totals: DataFrame) -> DataFrame:
    """Compute the Gini coefficient, top-decile land share and median holding for each source.

    The Gini calculation weights each holding by the number of owners below it minus the number above it,
    which avoids pairwise comparisons.
    """
    ares, n, n_below, n_owners = map(col, ("ares", "n", "n_before", "n_all"))
    n_above = n_owners - n_below - n
    total_ares = F.sum("amount")
    n_top_decile = greatest(least(ceil_div(n_owners, 10) - n_above, n), lit(0))

    def get_ares_at_rank(rank: Column) -> Column:
        return F.max(when(contains_rank(rank), ares))

    median = (
        get_ares_at_rank(ceil_div(n_owners, 2))
        + get_ares_at_rank(int_div(n_owners, 2) + 1)
    ) / 2
    return (
        rank_values(_filter_named_owners(totals), "ares", ["source"])
        .groupBy("source")
        .agg(
            F.sum(n).alias("owners"),
            ares_to_hectares(total_ares).alias("hectares"),
            (
                F.sum(col("amount") * (n_below - n_above)) / (F.sum(n) * total_ares)
            ).alias("gini"),
            (F.sum(ares * n_top_decile) / total_ares).alias("top_tenth_share"),
            ares_to_hectares(median).alias("median_hectares"),
        )
    )


def lorenz_curve(totals: DataFrame) -> DataFrame:
    """Compute the cumulative area at each owner percentile from 1 to 100, in ascending order of holding size."""
    n_below = col("n_before")
    n_owners = col("n_all")
    percent = col("percent")
    first_pct = int_div(n_below * 100, n_owners) + 1
    last_pct = int_div((n_below + col("n")) * 100, n_owners)
    cumulative_owners = ceil_div(n_owners * percent, 100)
    cumulative_ares = col("amount_before") + (cumulative_owners - n_below) * col("ares")
    return (
        rank_values(_filter_named_owners(totals), "ares")
        .withColumn(
            "percent",
            explode(when(first_pct <= last_pct, sequence(first_pct, last_pct))),
        )
        .select(
            percent.cast("int"),
            cumulative_owners.alias("owners"),
            ares_to_hectares(cumulative_ares).alias("hectares"),
            hectares().alias("largest_holding"),
            (cumulative_ares / col("amount_all")).alias("land_share"),
        )
    )


def get_top_owners(valid_parcels: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each source's ``top_n`` owners by area, with their share of its total area (including unknown owners).

    Spark applies the top-N limit to each partition before the shuffle, so no single task ranks a whole source.
    """
    window = Window.partitionBy("source").orderBy(desc("ares"), "owner")
    ranked = _filter_named_owners(owner_totals(valid_parcels)).withColumn(
        "place", row_number().over(window)
    )
    top_owners = ranked.filter(col("place") <= top_n)
    source_totals = valid_parcels.groupBy("source").agg(
        F.sum("ares").alias("source_ares")
    )
    return top_owners.join(source_totals, "source").select(
        "source",
        "place",
        "owner",
        "parcels",
        "hectares",
        (col("ares") / col("source_ares")).alias("land_share"),
    )
