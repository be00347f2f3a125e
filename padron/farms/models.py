"""Models that impute missing values in the returns and cluster farms into types.

Each model trains on sums or a bounded aggregate computed in one pass, and scores with native column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    rint,
    try_divide,
    when,
)

from padron.farms.funnel import has_tenure
from padron.farms.normalize import (
    convert_cells,
    with_raw_columns,
    filter_legible_returns,
)
from padron.farms.rules import PUBLISHED_RULES, TENURES, FarmRules
from padron.functions.learning import linear_score, role
from padron.operators.filters import add_pushdown_barrier
from padron.session import materialize_with_metrics, stash
from padron.sources.tables import CROPS, MACHINES

# A small L2 penalty keeps coefficients finite when a feature is constant or perfectly separates the labels.
_RIDGE_PENALTY = 1e-4

# Bounds on ln(area) that keep the area a finite, positive double.
_LOG_AREA_RANGE = (-700.0, 700.0)

# Crop shares are binned in steps of 1/20, giving fewer than 40,000 distinct mixes.
_SHARE_STEPS = 20


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, mapping null to ``low``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def _non_negative(name: str) -> Column:
    return greatest(name, lit(0.0))


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def impute_tenure(farms: DataFrame) -> DataFrame:
    """Predict tenure for every normalised farm with a holder and an area, using multinomial logistic regression.

    Features are low-cardinality: log2 area bucket, crop indicators, and machine counts capped at two.
    Training therefore iterates over a weighted aggregate of bounded size.
    """
    size_bucket = floor(_clamp(log2("area"), 0, 12)).cast("double")
    features = {
        "size": size_bucket,
        "size_squared": size_bucket * size_bucket,
        **{crop: _indicator(col(crop) > 0) for crop in CROPS},
        **{machine: rint(_clamp(col(machine), 0, 2)) for machine in MACHINES},
    }
    tenure = when(has_tenure(), col("tenure"))
    features_df = stash(
        add_pushdown_barrier(farms, "area")
        .filter("holder IS NOT NULL AND area >= 0")
        .select(
            "source",
            "row_pos",
            role(tenure).alias("role"),
            tenure.alias("tenure"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    train_counts, metrics = materialize_with_metrics(
        features_df.filter("role = 'train'").groupBy("tenure", *features).count(),
        tenures=collect_set("tenure"),
    )
    labels = sorted(metrics["tenures"])
    if len(labels) < 2:
        scores = dict.fromkeys(labels or TENURES, lit(0.0))
    else:
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_counts)
        model = LogisticRegression(
            family="multinomial", weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(
            examples.withColumn("label", array_position(lit(labels), col("tenure")) - 1)
        )
        class_params = zip(
            labels, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
        scores = {
            label: linear_score(intercept, weights, features)
            for label, intercept, weights in class_params
        }

    odds_cols = [f"odds_{label}" for label in scores]
    max_odds = array_max(array(*odds_cols))
    return features_df.withColumns(
        {name: exp(score) for name, score in zip(odds_cols, scores.values())}
    ).select(
        "source",
        "row_pos",
        "role",
        "tenure",
        coalesce(
            *(
                when(col(name) == max_odds, label)
                for name, label in zip(odds_cols, scores)
            )
        ).alias("predicted"),
        (max_odds / reduce(add, map(col, odds_cols))).alias("probability"),
    )


def impute_area(returns: DataFrame, rules: FarmRules = PUBLISHED_RULES) -> DataFrame:
    """Predict the area of every return with a holder and a crop, as a multiple of its cropland.

    The log ratio of area to cropland is regressed on crops, machines, tenure and unit.
    """
    # Fill missing areas with an empty string so unit conversion still applies to those rows' crops.
    farms = convert_cells(
        with_raw_columns(filter_legible_returns(returns), "unit").fillna("", ["area"]),
        rules,
    )
    cropland = reduce(add, map(_non_negative, CROPS))
    area = when(col("area") > 0, col("area"))
    features = {
        **{crop: _indicator(col(crop) > 0) for crop in CROPS},
        **{machine: log1p(_clamp(col(machine), 0, 100)) for machine in MACHINES},
        **{f"tenure_{code}": _indicator(col("tenure") == code) for code in TENURES},
        **{
            f"unit_{n}": _indicator(col("raw_unit") == unit.label)
            for n, unit in enumerate(rules.row_units)
        },
    }
    features_df = stash(
        farms.filter("holder IS NOT NULL").select(
            "source",
            "row_pos",
            role(area).alias("role"),
            area.alias("area"),
            cropland.alias("cropped"),
            *(value.alias(name) for name, value in features.items()),
        )
    ).filter("cropped > 0")

    log_area, log_cropland = (
        _clamp(log(name), *_LOG_AREA_RANGE) for name in ("area", "cropped")
    )
    train_df = features_df.filter("role = 'train'").withColumn(
        "label", log_area - log_cropland
    )
    log_ratio = lit(0.0)
    if not train_df.isEmpty():
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
        log_ratio = linear_score(
            model.intercept, model.coefficients.toArray(), features
        )
    predicted = exp(_clamp(log_cropland + log_ratio, *_LOG_AREA_RANGE))
    return features_df.select(
        "source", "row_pos", "role", "area", predicted.alias("predicted_area")
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means once with k-means++ initialisation, returning the inertia and up to ``k`` centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centroids)).min(axis=0)
    ) < cost * (1 - 1e-5):
        cost, labels = new_cost, distances.argmin(axis=0)
        centroids = [
            np.average(points[labels == n], axis=0, weights=weights[labels == n])
            for n in np.unique(labels)
        ]
    return new_cost, sorted((centroid.tolist() for centroid in centroids), reverse=True)


def cluster_by_crop_mix(
    reportable_farms: DataFrame, n_clusters: int = 5, restarts: int = 10, seed: int = 0
) -> DataFrame:
    """Compute crop shares for each reportable farm with crops and assign it a ``farm_type`` using k-means.

    Spark aggregates farms to a mean and weight per binned crop mix. That aggregate is bounded, so k-means can
    be restarted many times on the driver and the best fit kept. Types are numbered by descending wheat share.
    """
    share_cols = [f"{crop}_share" for crop in CROPS]
    crop_areas = stash(
        reportable_farms.select(
            "source", "row_pos", *(_non_negative(crop).alias(crop) for crop in CROPS)
        )
    )
    cropland = reduce(add, map(col, CROPS))
    farms = crop_areas.filter(cropland > 0).select(
        "source",
        "row_pos",
        *(
            try_divide(crop, cropland).alias(share)
            for crop, share in zip(CROPS, share_cols)
        ),
    )
    binned_mixes = (
        farms.dropna(subset=share_cols)
        .groupBy(*(floor(col(share) * _SHARE_STEPS) for share in share_cols))
        .agg(count("*"), *map(avg, share_cols))
    )
    bins = np.array(sorted(binned_mixes.collect()), dtype=float)
    if not len(bins):
        return farms.withColumn("farm_type", lit(1))
    weights = bins[:, len(share_cols)]
    points = bins[:, len(share_cols) + 1 :]
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _fit_weighted_kmeans(points, weights, n_clusters, rng) for _ in range(restarts)
    )
    # The nearest centroid c maximises x.c - c.c / 2.
    scores = array(
        *(
            linear_score(-np.dot(centroid, centroid) / 2, centroid, share_cols)
            for centroid in centroids
        )
    )
    cluster_id = array_position("closeness", array_max("closeness")).cast("int")
    return farms.withColumn("closeness", scores).select(
        *farms.columns, cluster_id.alias("farm_type")
    )
