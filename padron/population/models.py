"""Logistic regression model of child literacy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, lit, map_from_arrays

from padron.functions.numbers import total
from padron.operators.filters import add_pushdown_barrier
from padron.operators.tables import create_global_group
from padron.population.reports import MAN, NO, RURAL, WOMAN, YES, is_minor
from padron.session import materialize_with_metrics

SCHOOL_AGE = 6

_FLAGS = ("in_school", "girl", "rural")
_TERMS = ("age", *_FLAGS)


def has_unique_fit(design: np.ndarray, labels: np.ndarray) -> bool:
    """Check whether logistic regression on a small design matrix has a unique, finite maximum likelihood estimate.

    It does not if the terms are collinear, or if a hyperplane separates the two classes. A separating
    hyperplane can always be rotated until it passes through enough points to determine it, so only
    those hyperplanes are tested.
    """
    n_terms = design.shape[1]
    if len(design) <= n_terms or np.linalg.matrix_rank(design) < n_terms:
        return False
    signed_design = design * np.where(labels > 0, 1, -1)[:, None]
    point_subsets = signed_design[
        list(combinations(range(len(signed_design)), n_terms - 1))
    ]
    cofactors = [
        (-1) ** term * np.linalg.det(np.delete(point_subsets, term, axis=2))
        for term in range(n_terms)
    ]
    margins = signed_design @ np.array(cofactors)
    return not ((margins > 1e-9).any(axis=0) ^ (margins < -1e-9).any(axis=0)).any()


def fit_literacy_model(parsed_persons: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression of school-age literacy on age, schooling, sex and rural residence.

    Identical observations are aggregated into one weighted row, so the solver iterates only over the grouped counts.
    Coefficients are null if the data has no unique finite fit.
    """
    has_valid_answers = (
        col("literate").isin(YES, NO)
        & col("in_school").isin(YES, NO)
        & col("sex").isin(WOMAN, MAN)
    )
    indicators = {
        "label": col("literate") == YES,
        "in_school": col("in_school") == YES,
        "girl": col("sex") == WOMAN,
        "rural": col("setting").eqNullSafe(RURAL),
    }
    counts, metrics = materialize_with_metrics(
        add_pushdown_barrier(parsed_persons, "age")
        .filter(has_valid_answers & (col("age") >= SCHOOL_AGE) & is_minor())
        .groupBy(
            "age",
            *(
                condition.cast("double").alias(name)
                for name, condition in indicators.items()
            ),
        )
        .count(),
        children=total("count"),
    )
    # The unique-fit check needs only the minimum and maximum age per label and flag combination: at most 32 points.
    age_ranges = counts.groupBy("label", *_FLAGS).agg(
        array(F.min("age"), F.max("age")).alias("ages")
    )
    extreme_points = age_ranges.select("label", lit(1.0), explode("ages"), *_FLAGS)
    points = np.array(extreme_points.collect()).reshape(-1, len(extreme_points.columns))

    coefficients = [None] * (len(_TERMS) + 1)
    if has_unique_fit(points[:, 1:], points[:, 0]):
        training_data = VectorAssembler(
            inputCols=list(_TERMS), outputCol="features"
        ).transform(counts)
        # Normalise the weights: the solver's initial estimate grows with them, and large counts make it diverge.
        weighted = training_data.withColumn(
            "weight", col("count") / metrics["children"]
        )
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", tol=1e-8, maxIter=50
        ).fit(weighted)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    coefficients_by_term = map_from_arrays(
        lit(["intercept", *_TERMS]), lit(coefficients).cast("array<double>")
    )
    return (
        create_global_group(parsed_persons.sparkSession)
        .select(explode(coefficients_by_term).alias("term", "coefficient"))
        .withColumns(
            {
                "odds_ratio": exp("coefficient"),
                "children": lit(metrics["children"]).cast("long"),
            }
        )
    )
