"""Row filters for manually transcribed sheets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

# Placeholder that transcribers enter for an unreadable cell.
ILLEGIBLE = "?"


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_blank(columns: Sequence[str]) -> Column:
    return coalesce(*columns).isNull()


def is_illegible(columns: Iterable[Column], marker: str = ILLEGIBLE) -> Column:
    """Check whether any column equals the marker exactly. Uncertain values such as '12?' do not match."""
    return holds(lit(marker).isin(*columns))


def meets_any_threshold(thresholds: Iterable[tuple[Column, float]]) -> Column:
    """Check whether any value is at least its threshold. Nulls never meet a threshold."""
    return holds(reduce(or_, (value >= threshold for value, threshold in thresholds)))


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so a derived column is evaluated once instead of inlined into every filter."""
    return df.withColumn(column, explode(array(column)))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(~is_blank(columns))


def drop_illegible_rows(
    df: DataFrame, columns: Sequence[str], marker: str = ILLEGIBLE
) -> DataFrame:
    return df.filter(~is_illegible(map(col, columns), marker))


def add_filter_funnel(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Add ``last_step``, the number of conditions a row passes, in order, before its first failure.

    The rows remaining after step k have ``last_step >= k``, so one column encodes every stage of the funnel.
    """
    last_step = when(~holds(conditions[0]), 0)
    for n_passed, condition in enumerate(conditions[1:], start=1):
        last_step = last_step.when(~holds(condition), n_passed)
    return df.withColumn("last_step", last_step.otherwise(len(conditions)))
