"""Full-batch positive-unlabelled (PU) learning of a linear classifier, with no labelled negatives.

The unlabelled set contains positives at a known rate, the class prior. Its loss when treated as negative, minus the
prior times the same loss on the positives, estimates the loss on true negatives. Training keeps this estimate
non-negative, since a negative value indicates overfitting (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled
learning with non-negative risk estimator", 2017).

The examples stay on the executors. At each step the driver sends out the weights and collects the gradients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each example has sparse features in ``entries`` and normalized sample weights for the positive and unlabelled sets.
ENTRIES_TYPE = "array<struct<column long, value double>>"
SHARE_COLUMNS = ("positive", "unlabelled")

# Sums use fixed-point arithmetic at this resolution, so they do not depend on summation order.
_RESOLUTION = 2.0**-56

_COLUMNS_PER_TASK = 100_000


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class Risk:
    """One term of the risk under the sigmoid loss, with its gradient."""

    value: float
    gradient: np.ndarray


def _sum_scores(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums for each set: mean score at the last ``column`` index, gradient at the rest."""
    sums = np.zeros((len(SHARE_COLUMNS), len(weights) + 1), np.int64)
    for batch in batches:
        rows = batch["entries"].value_parent_indices().to_numpy()
        columns, values = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        scores = sigmoid(np.bincount(rows, weights[columns] * values, len(batch)))
        for name, acc in zip(SHARE_COLUMNS, sums):
            weighted = batch[name].to_numpy() / _RESOLUTION * scores
            np.add.at(
                acc,
                columns,
                np.rint((weighted * (1 - scores))[rows] * values).astype(np.int64),
            )
            acc[-1] += np.rint(weighted).astype(np.int64).sum()
    nonzero_columns = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero_columns, *sums[:, nonzero_columns]], ["column", *SHARE_COLUMNS]
    )


def estimate_risks(
    examples: DataFrame, weights: np.ndarray, prior: float
) -> tuple[Risk, Risk]:
    """Compute the positive-class risk and the estimated negative-class risk in one pass over the examples."""
    partial_sums = examples.mapInArrow(
        lambda batches: _sum_scores(batches, weights),
        "column long, positive long, unlabelled long",
    )
    sums = partial_sums.groupBy("column").agg(
        *(F.sum(name).alias(name) for name in SHARE_COLUMNS)
    )
    sums = sums.coalesce(len(weights) // _COLUMNS_PER_TASK + 1).toArrow()
    positive, unlabelled = means = np.zeros((len(SHARE_COLUMNS), len(weights) + 1))
    means[:, sums["column"].to_numpy()] = [
        sums[name].to_numpy() * _RESOLUTION for name in SHARE_COLUMNS
    ]
    negative = unlabelled - prior * positive
    return Risk(prior * (1 - positive[-1]), -prior * positive[:-1]), Risk(
        negative[-1], negative[:-1]
    )


def minimise_risk(
    examples: DataFrame,
    prior: float,
    initial_weights: np.ndarray,
    lower_bounds: np.ndarray,
    steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the weights with Adam, clipping at ``lower_bounds``. The last weight is the bias and is not regularized."""
    weights, (first_moment, second_moment) = initial_weights, np.zeros(
        (2, len(initial_weights))
    )
    for step in range(1, steps + 1):
        positive, negative = estimate_risks(examples, weights, prior)
        gradient = (
            -negative.gradient
            if negative.value < 0
            else negative.gradient + positive.gradient
        )
        gradient[:-1] += l2_penalty * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / (steps + 1)) * direction, lower_bounds
        )
    return weights
