"""Shared helpers for the imputation models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Hold out every fifth row from training, so that each result can report its accuracy.
HOLDOUT_MODULUS = 5


def role(label: Column) -> Column:
    """Assign each row to the 'train' or 'test' split, or to 'unknown' if it is unlabelled."""
    is_holdout = col("row_pos") % HOLDOUT_MODULUS == 0
    return when(label.isNull(), "unknown").when(is_holdout, "test").otherwise("train")


def linear_score(
    intercept: float, weights: Iterable[float], features: Iterable[str]
) -> Column:
    """Score a fitted linear model as a column expression, without assembling feature vectors."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
