"""Age structure, census quality and literacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from padron.functions.numbers import round_down, sum_columns
from padron.functions.text import fold
from padron.operators.filters import add_pushdown_barrier
from padron.operators.joins import join_lookup
from padron.operators.spelling import standardize_spellings
from padron.population.reports import ADULT_AGE, MAN, NO, WOMAN, YES, is_farmer
from padron.session import settle

OLDEST_AGE = 110

# The age range over which Whipple's index is defined: eight full five-year intervals.
WHIPPLE_AGE_RANGE = (23, 62)


def age_pyramid(rural: DataFrame, last_band_start: int = 80) -> DataFrame:
    """Count women and men in five-year age bands, per district and overall. Overall rows have a null district."""
    bands = (
        add_pushdown_barrier(rural, "age")
        .filter(col("age").between(0, OLDEST_AGE))
        .groupBy(
            "district",
            least(round_down(col("age"), 5), lit(last_band_start)).alias("age_from"),
        )
        .agg(
            count("*").alias("people"),
            count_if(col("sex") == WOMAN).alias("women"),
            count_if(col("sex") == MAN).alias("men"),
        )
    )
    grouped = bands.groupingSets(
        [["district", "age_from"], ["age_from"]], "district", "age_from"
    )
    return grouped.agg(*sum_columns("people", "women", "men")).withColumns(
        {
            "men_per_100_women": try_divide(col("men") * 100, "women"),
            "share": col("people")
            / F.sum("people").over(Window.partitionBy("district")),
        }
    )


def age_heaping(parsed_persons: DataFrame) -> DataFrame:
    """Compute Whipple's index per district and literacy: 100 if no age is rounded to a multiple of five, 500 if all are."""
    age, literate = col("age"), col("literate")
    return (
        add_pushdown_barrier(parsed_persons, "age")
        .filter(
            col("district").isNotNull()
            & age.between(*WHIPPLE_AGE_RANGE)
            & (age == rint(age))
        )
        .groupBy(
            "district",
            when(literate.isin(YES, NO), literate).otherwise("other").alias("literacy"),
        )
        .agg(count("*").alias("people"), count_if(age % 5 == 0).alias("heaped"))
        .withColumn("whipple_index", col("heaped") * 500 / col("people"))
    )


def literacy_by_birthplace(rural: DataFrame) -> DataFrame:
    """Compute adult literacy and farming rates by birthplace, plus the literacy expected from district and ten-year age band."""
    peer_keys = ["district", "decade"]
    counts = settle(
        add_pushdown_barrier(rural, "age")
        .filter(
            col("birthplace").isNotNull() & col("age").between(ADULT_AGE, OLDEST_AGE)
        )
        .groupBy("district", round_down(col("age"), 10).alias("decade"), "birthplace")
        .agg(
            count("*").alias("people"),
            count_if(col("literate") == YES).alias("readers"),
            count_if(is_farmer()).alias("farmers"),
        )
    )
    adult_count = F.sum("people")
    peer_rates = counts.groupBy(*peer_keys).agg(
        (F.sum("readers") / adult_count).alias("peer_share")
    )
    return (
        join_lookup(counts, peer_rates, peer_keys, spread_by=["birthplace"])
        .groupBy("birthplace")
        .agg(
            adult_count.alias("adults"),
            (F.sum("readers") / adult_count).alias("literate_share"),
            (F.sum(col("peer_share") * col("people")) / adult_count).alias(
                "expected_share"
            ),
            (F.sum("farmers") / adult_count).alias("farmer_share"),
        )
    )


def build_profession_spelling_map(persons: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Map each normalised profession to a spelling at edit distance 1 that is ``min_ratio`` times as frequent, if any."""
    raw_counts = persons.filter("profession IS NOT NULL").groupBy("profession").count()
    counts = settle(
        raw_counts.withColumn("spelling", fold(col("profession")))
        .filter("spelling != ''")
        .groupBy("spelling")
        .agg(F.sum("count").alias("people"))
    )
    # Only spellings within one edit map to a standard spelling, which bounds the window partition size.
    mapped = standardize_spellings(counts, "spelling", "people", min_ratio)
    return mapped.withColumn(
        "standard_people", F.sum("people").over(Window.partitionBy("standard"))
    )
