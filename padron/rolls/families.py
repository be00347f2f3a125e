"""Infer families from the line order of a census roll.

A mother is a married or single woman with a non-null ``children`` value, on any line but the first. Her
family name is the surname on the preceding line. Her children are the consecutive lines after hers with
that surname and a lower age. If she has a child, the family name labels her, her children and the preceding
line. A married man directly before her is labelled regardless. A later mother's label overwrites an earlier one.

No rule depends on a label assigned by another. A line's label therefore depends only on its two nearest
neighbours and on whether it falls in a mother's run of children, so rolls of any length can be processed in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from padron.functions.numbers import coerce_numeric, round_down
from padron.functions.text import given_name, surname
from padron.operators.filters import holds
from padron.operators.ordered import Blocks, at
from padron.operators.runs import find_run_ends, mark_runs
from padron.sources.tables import ROLL_CELLS

# Raw values as they appear in the rolls.
FEMALE, MALE = "Female", "Male"
MARRIED, SINGLE = "Married", "Single"

UNLABELLED = ""

_RUN_COLUMNS = ("row_pos", "line_no", "level", "limit")

# Plausible ranges for a mother's age and declared number of children.
MOTHER_AGE_RANGE = (15, 110)
DECLARED_CHILDREN_RANGE = (0, 30)


@dataclass(frozen=True, eq=False)
class Rolls:
    """Roll lines and the block partitioning of their sources."""

    lines: DataFrame
    blocks: Blocks

    @classmethod
    def of(cls, lines: DataFrame, by: Sequence[str] = ("source",)) -> Rolls:
        return cls(lines, Blocks.measure(lines, by))

    def numbered(self, *columns: Column | str) -> DataFrame:
        """Select the key columns and ``columns``, and add ``line_no``."""
        return self.blocks.number(
            self.lines.select(*self.blocks.by, "row_pos", *columns)
        )


def split_names(lines: DataFrame) -> DataFrame:
    """Extract the given name, surname and numeric age from each line."""
    name = col("name")
    return lines.select(
        "source",
        "row_pos",
        given_name(name).alias("given_name"),
        surname(name).alias("surname"),
        coerce_numeric(col("age")).alias("age"),
    )


def is_married(sex: str) -> Column:
    return holds((col("sex") == sex) & (col("marital_status") == MARRIED))


def is_candidate_mother() -> Column:
    """Check whether a line qualifies as a mother, ignoring position. Any ``children`` entry counts, even '0'."""
    is_eligible_woman = (col("sex") == FEMALE) & col("marital_status").isin(
        MARRIED, SINGLE
    )
    return holds(is_eligible_woman & col("children").isNotNull())


def _infer_relationships(rolls: Rolls, *extra_columns: str) -> DataFrame:
    """Derive columns from neighbouring lines, including the ``level`` and ``limit`` that delimit runs of children.

    A run ends when the next line has a different surname, a null age, or an age at or above the mother's.
    ``level`` is therefore the next line's age if the surname matches, and infinity otherwise.
    """
    people = rolls.numbered(
        surname(col("name")).alias("surname"),
        coerce_numeric(col("age")).alias("age"),
        is_candidate_mother().alias("maternal"),
        is_married(MALE).alias("husband"),
        *extra_columns,
    )

    def child_follows(offset: int) -> Column:
        return (at("surname", offset + 1) == at("surname", offset - 1)) & (
            at("age", offset + 1) < at("age", offset)
        )

    has_child = at("maternal", 0) & child_follows(0)
    is_family_head = at("maternal", 1) & (at("husband", 0) | child_follows(1))
    return rolls.blocks.with_neighbours(
        people, ["surname", "age", "maternal"], (-1, 1, 2)
    ).withColumns(
        {
            "family_name": at("surname", -1),
            "near_label": coalesce(
                when(is_family_head, at("surname", 0)),
                when(has_child, at("surname", -1)),
            ),
            "before_wife": holds(at("husband", 0) & at("maternal", 1)),
            "level": coalesce(
                when(at("surname", 1) == at("surname", 0), at("age", 1)), lit(math.inf)
            ),
            "limit": when(has_child, at("age", 0)),
        }
    )


def label_families(rolls: Rolls, *extra_columns: str) -> DataFrame:
    """Label each line's ``family``, keeping ``extra_columns`` (input columns or 'before_wife'; 'age' is numeric)."""
    blocks = rolls.blocks
    raw_columns = [
        name for name in extra_columns if name in rolls.lines.columns and name != "age"
    ]
    relationships = _infer_relationships(rolls, *raw_columns).select(
        *blocks.keys, *_RUN_COLUMNS, "surname", "near_label", *extra_columns
    )
    family = coalesce(
        "near_label", when(col("in_run"), col("surname")), lit(UNLABELLED)
    )
    return mark_runs(relationships, blocks).select(
        *blocks.by, "row_pos", "line_no", family.alias("family"), *extra_columns
    )


def label_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``family`` to each line, preserving its raw values."""
    labelled = label_families(
        Rolls.of(lines.withColumn("cells", struct(*ROLL_CELLS))), "cells"
    )
    return labelled.select("source", "row_pos", "line_no", "cells.*", "family")


def find_child_spans(rolls: Rolls) -> DataFrame:
    """Return each mother with her ``family`` name, the span of children after her, and her ``declared`` count."""
    relationships = _infer_relationships(rolls, "children").select(
        *rolls.blocks.keys,
        *_RUN_COLUMNS,
        expr("maternal AND line_no > 0").alias("mother"),
        col("family_name").alias("family"),
        "age",
        coerce_numeric(col("children")).alias("declared"),
    )
    return find_run_ends(relationships, rolls.blocks, wanted="mother").select(
        *rolls.blocks.by,
        "row_pos",
        "family",
        "age",
        "declared",
        coalesce(col("end_line") - col("line_no"), lit(0)).alias("children_found"),
        col("end_pos").alias("last_child_pos"),
    )


def aggregate_by_label(labelled: DataFrame) -> DataFrame:
    """Count people and average the numeric ``age`` per source and label. Unrelated families sharing a surname merge."""
    return labelled.groupBy("source", "family").agg(
        count("*").alias("people"),
        count("age").alias("ages_counted"),
        avg("age").alias("mean_age"),
    )


def compute_family_sizes(rolls: Rolls) -> DataFrame:
    return aggregate_by_label(label_families(rolls, "age"))


def summarize_fertility(rolls: Rolls, max_age_band: int = 50) -> DataFrame:
    """Compare declared and inferred child counts by source and the mother's five-year age band."""
    is_plausible = col("age").between(*MOTHER_AGE_RANGE) & col("declared").between(
        *DECLARED_CHILDREN_RANGE
    )
    mothers = find_child_spans(rolls).filter(is_plausible)
    return mothers.groupBy(
        "source", least(round_down(col("age"), 5), lit(max_age_band)).alias("age_from")
    ).agg(
        count("*").alias("mothers"),
        avg("declared").alias("mean_declared"),
        avg("children_found").alias("mean_found"),
        count_if(col("children_found") > col("declared")).alias("over_declared"),
    )
