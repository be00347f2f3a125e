"""Fuzzy matching of strings at Levenshtein distance 1, without pairwise comparison.

Two strings are one edit apart exactly when they match the same single-wildcard pattern, where the wildcard
is empty for the shorter string. All strings matching a pattern are one edit from each other, and their
number is bounded by the alphabet size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    left,
    lit,
    md5,
    sequence,
    sqrt,
    struct,
    substr,
    unhex,
)

from padron.operators.joins import join_lookup
from padron.session import repartition_scan


def _digest(*parts: Column | str) -> Column:
    return unhex(md5(concat_ws("\x00", *parts)))


def explode_one_edit_patterns(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode distinct strings into one row per ``pattern`` they may share with another string in their group.

    For a pattern of length n, the wildcard is first narrowed to a segment of about sqrt(n) characters. Most
    strings are unique outside that segment and are pruned at this stage, and even very long ones are never
    expanded once per character. ``df`` is read more than once, so it should be stored or materialized.
    """
    text, length, start, width, padding = map(
        col, (column, "_length", "_start", "_width", "_short")
    )
    n_chars = least(width, length - start) - padding
    segments = (
        repartition_scan(df)
        .withColumn("_short", explode(lit([0, 1])))
        .withColumn("_length", F.length(text) + padding)
        .filter(length > 0)
        .withColumn("_width", ceil(sqrt(length)).cast("int"))
        .withColumn("_start", explode(sequence(lit(0), length - 1, width)))
        .select(
            *df.columns,
            padding,
            substr(text, start + 1, n_chars).alias("_inside"),
            _digest(
                *by, length, start, left(text, start), substr(text, start + n_chars + 1)
            ).alias("_outside"),
        )
    )
    shared_keys = (
        segments.groupBy("_outside").count().filter("count > 1").select("_outside")
    )
    segment = col("_inside")
    wildcard_index = col("_place")
    around_wildcard = (
        left(segment, wildcard_index),
        substr(segment, wildcard_index + 2 - padding),
    )
    return (
        join_lookup(
            segments, shared_keys, ["_outside"], "left_semi", spread_by=["_inside"]
        )
        .withColumn(
            "_place", explode(sequence(lit(0), F.length(segment) + padding - 1))
        )
        .select(
            *df.columns,
            _digest(F.hex("_outside"), wildcard_index, *around_wildcard).alias(
                "pattern"
            ),
        )
    )


def standardize_spellings(
    counts: DataFrame,
    column: str,
    weight_col: str,
    min_ratio: int,
    by: Sequence[str] = (),
    rare: int = 0,
) -> DataFrame:
    """Add ``standard``, the highest-weighted qualifying spelling one edit away, or else the original string.

    A spelling qualifies if it has at least ``min_ratio`` times the original's weight. The ratio is waived when
    all strings in a pattern have a weight of ``rare`` or less. ``counts`` must have one row per string and is
    read several times. Ties go to the first string in code point order.
    """
    best_match = F.min(struct((-col(weight_col)).alias("minus"), column)).over(
        Window.partitionBy("pattern")
    )
    corrections = (
        explode_one_edit_patterns(counts, column, by)
        .withColumn("_best", best_match)
        .filter(
            (-col("_best.minus") >= col(weight_col) * min_ratio)
            | (-col("_best.minus") <= rare)
        )
        .groupBy(*by, column)
        .agg(F.min("_best")[column].alias("standard"))
    )
    return counts.join(corrections, [*by, column], "left").withColumn(
        "standard", coalesce("standard", column)
    )
