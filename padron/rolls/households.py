"""Reconstruct individual households, which the family report merges when they share a surname."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    min_by,
    shiftright,
    when,
    xxhash64,
)

from padron.functions.numbers import ceil_div
from padron.operators.joins import join_lookup
from padron.operators.ordered import accumulate, at
from padron.population.reports import is_minor
from padron.rolls.families import UNLABELLED, Rolls, label_families
from padron.session import stash

_HOUSEHOLD_KEYS = ["source", "first_pos"]


def assign_households(rolls: Rolls) -> DataFrame:
    """Return the labelled lines, each with the ``first_pos`` of its household.

    A new household starts when the family label changes, or at a married man directly before a mother.
    """
    blocks, family = rolls.blocks, col("family")
    labelled = label_families(rolls, "name", "age", "before_wife")
    is_start = col("before_wife") | ~family.eqNullSafe(at("family", -1))
    with_starts = blocks.with_neighbours(labelled, ["family"], [-1]).select(
        *blocks.keys,
        "row_pos",
        "line_no",
        "family",
        "name",
        "age",
        when(is_start, col("row_pos")).alias("first_pos"),
    )
    return blocks.carry_forward(with_starts.filter(family != UNLABELLED), "first_pos")


def households(rolls: Rolls) -> DataFrame:
    """Return one row per household with its position range, family, head, size and age statistics."""
    return (
        assign_households(rolls)
        .groupBy(*_HOUSEHOLD_KEYS)
        .agg(
            F.max("row_pos").alias("last_pos"),
            F.max("family").alias("family"),
            min_by("name", "row_pos").alias("head_name"),
            count("*").alias("people"),
            count_if(is_minor()).alias("minors"),
            avg("age").alias("mean_age"),
        )
    )


def sample_households(rolls: Rolls, one_in_n: int = 20, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in_n`` households per source, rounded up, and return their lines with a ``weight``.

    Households with the lowest seeded hashes are selected, so the sample is independent of input order and
    partitioning. Hashes are uniform, so their leading bits split a large source into evenly sized buckets.
    """
    blocks = rolls.blocks
    members = stash(
        assign_households(rolls).select(
            "source", "row_pos", "first_pos", "family", "name"
        )
    )
    heads = members.filter("row_pos = first_pos").select(
        *_HOUSEHOLD_KEYS,
        xxhash64(lit(seed), *_HOUSEHOLD_KEYS).alias("draw"),
        lit(1).alias("households"),
    )
    bucket_bits = (blocks.longest // blocks.size).bit_length()
    bucket_fns = (
        []
        if blocks.single
        else [lambda hash_value: shiftright(hash_value, 64 - bucket_bits)]
    )
    sample_size = ceil_div(col("households_all"), one_in_n)
    sampled = (
        accumulate(heads, ["households"], ["source"], ["draw", "first_pos"], bucket_fns)
        .filter(col("households_before") < sample_size)
        .select(*_HOUSEHOLD_KEYS, (col("households_all") / sample_size).alias("weight"))
    )
    return join_lookup(members, sampled, _HOUSEHOLD_KEYS).select(
        *members.columns, "weight"
    )
