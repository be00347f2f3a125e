"""Analyses of reportable farms that supplement the published tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from padron.farms.rules import TENURES
from padron.functions.numbers import total, sum_columns
from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.operators.tables import create_global_group, expand_domains, union_tables
from padron.session import materialize_with_metrics
from padron.sources.tables import CROPS, MACHINES

PERCENTILES = (10, 25, 50, 75, 90, 99)


def _highest_threshold_met(value: Column, thresholds: Sequence[int]) -> Column:
    return coalesce(
        *(
            when(value >= threshold, threshold)
            for threshold in sorted(thresholds, reverse=True)
        )
    )


def threshold_sensitivity(
    reportable_farms: DataFrame,
    grain_mins: Sequence[int] = (1, 2, 5),
    barley_mins: Sequence[int] = (1, 10),
) -> DataFrame:
    """Summarise cultivated farms by tenure for every combination of crop filter parameters.

    Farms are pre-aggregated by the thresholds they meet, so the parameter grid expands only the aggregated rows.
    """
    threshold_totals = reportable_farms.groupBy(
        "tenure",
        _highest_threshold_met(greatest("wheat", "maize", "flax"), grain_mins).alias(
            "grain"
        ),
        _highest_threshold_met(col("barley"), barley_mins).alias("barley"),
        _highest_threshold_met(col("alfalfa"), grain_mins).alias("alfalfa"),
    ).agg(count("*").alias("farms"), *sum_columns("area"))
    all_tenures = expand_domains(
        create_global_group(reportable_farms.sparkSession), tenure=TENURES
    )
    param_grid = {
        "grain_min": grain_mins,
        "barley_min": barley_mins,
        "with_alfalfa": (False, True),
    }
    is_cultivated = expr(
        "grain >= grain_min OR barley >= barley_min OR (with_alfalfa AND alfalfa >= grain_min)"
    )
    farm_count = total(when(is_cultivated, col("farms")))
    return (
        expand_domains(union_tables(threshold_totals, all_tenures), **param_grid)
        .groupBy(*param_grid, "tenure")
        .agg(
            farm_count.alias("farms"),
            total(when(is_cultivated, col("area"))).alias("area"),
            try_divide(farm_count, F.sum("farms")).alias("share"),
        )
    )


def mechanization_cube(reportable_farms: DataFrame) -> DataFrame:
    """Cube machine counts by district, size class and tenure, pre-aggregating to limit row expansion."""
    keys = ("source", "class_no", "tenure")
    base_totals = reportable_farms.groupBy(*keys).agg(
        count("*").alias("farms"),
        *sum_columns("area", *MACHINES),
        count_if(greatest("steam_threshers", "steam_engines") > 0).alias("steam_farms"),
    )
    cube = base_totals.cube(*keys).agg(
        *sum_columns("farms", "area", *MACHINES, "steam_farms")
    )
    return cube.withColumn(
        "ploughs_per_100_ha", try_divide(col("ploughs") * 100, "area")
    )


def crop_specialization(reportable_farms: DataFrame) -> DataFrame:
    """Compute each district's crop mix and location quotients (district share divided by overall share)."""
    crop_areas = {crop: when(col(crop) > 0, col(crop)) for crop in CROPS}
    district_totals, global_totals = materialize_with_metrics(
        reportable_farms.groupBy("source").agg(
            *(
                count(area).alias(f"{crop}_growers")
                for crop, area in crop_areas.items()
            ),
            *(total(area).alias(crop) for crop, area in crop_areas.items()),
        ),
        **{crop: total(crop) for crop in CROPS},
    )
    cropland = reduce(add, map(col, CROPS))
    global_cropland = lit(sum(global_totals.values()))

    def build_crop_struct(crop: str) -> Column:
        share = try_divide(crop, cropland)
        return struct(
            lit(crop).alias("crop"),
            col(f"{crop}_growers").alias("growers"),
            col(crop).alias("hectares"),
            share.alias("share"),
            try_divide(
                share, try_divide(lit(global_totals[crop]), global_cropland)
            ).alias("location_quotient"),
        )

    return district_totals.select(
        "source", inline(array(*map(build_crop_struct, CROPS)))
    )


def area_quantiles(
    reportable_farms: DataFrame,
    percents: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of farm area per district and overall (null ``source``).

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = reportable_farms.rollup("source").agg(
        count("*").alias("farms"),
        percentile_approx(
            "area", [percent / 100 for percent in percents], accuracy
        ).alias("areas"),
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "areas")).alias(
        "percent", "area"
    )
    return quantiles.select("source", "farms", by_percent).select(
        "source", "percent", "farms", "area"
    )


def _contingency_counts(farms: DataFrame, sizes: SizeScheme) -> DataFrame:
    """Build each district's ``counts`` matrix by size class and tenure. Row 0 and column 0 count unknowns."""
    classified = farms.filter("holder IS NOT NULL").select(
        "source",
        coalesce(sizes.classify(col("area")), lit(0)).alias("class_no"),
        array_position(lit(list(TENURES)), col("tenure")).alias("tenure_no"),
    )
    zero_row = array_repeat(lit(0), len(TENURES) + 1)
    matrix = transform(
        lit([0, *sizes.numbers]),
        lambda n: coalesce(try_element_at("rows", n), zero_row),
    )
    return (
        classified.groupBy("source", "class_no")
        .agg(
            array(
                *(count_if(col("tenure_no") == n) for n in range(len(TENURES) + 1))
            ).alias("row")
        )
        .filter("class_no > 0 OR array_max(slice(row, 2, size(row))) > 0")
        .repartition(farms.sparkSession.sparkContext.defaultParallelism, "source")
        .groupBy("source")
        .agg(map_from_entries(collect_list(struct("class_no", "row"))).alias("rows"))
        .select("source", matrix.alias("counts"))
    )


def _em_step(estimates: Column, counts: Column, n_classes: int) -> Column:
    """Run one EM iteration, allocating partially classified farms in proportion to the current estimates."""
    tenure_indices = range(len(TENURES))

    def allocation_factor(
        partial_count: Column, cell_estimates: Iterable[Column]
    ) -> Column:
        return when(
            partial_count > 0, partial_count / reduce(add, cell_estimates)
        ).otherwise(0.0)

    def tenure_factor(_: Column, j: Column) -> Column:
        return allocation_factor(
            counts[0][j + 1], (estimates[i][j] for i in range(n_classes))
        )

    def update_row(row: Column, observed: Column, tenure_factors: Column) -> Column:
        class_factor = allocation_factor(observed[0], (row[j] for j in tenure_indices))
        return array(
            *(
                observed[j + 1] + row[j] * (class_factor + tenure_factors[j])
                for j in tenure_indices
            )
        )

    def update_estimates(tenure_factors: Column) -> Column:
        return transform(
            estimates, lambda row, i: update_row(row, counts[i + 1], tenure_factors)
        )

    # Wrap the tenure factors in a single-element array so they are evaluated once rather than per size class.
    return transform(array(transform(estimates[0], tenure_factor)), update_estimates)[0]


def allocate_partially_classified(
    farms: DataFrame, iterations: int = 50, sizes: SizeScheme = FARM_SIZES
) -> DataFrame:
    """Estimate each district's farm counts by size class and tenure, including farms missing one of the two.

    Uses expectation-maximisation (EM) on a partially classified contingency table. Each district has only a
    few dozen counts, so all iterations run within one row per district, after a single pass over the farms.
    """
    counts = col("counts")
    uniform = array_repeat(array_repeat(lit(1.0), len(TENURES)), len(sizes.numbers))
    steps = array_repeat(lit(0), iterations)
    fitted = aggregate(
        steps,
        uniform,
        lambda estimates, _: _em_step(estimates, counts, len(sizes.numbers)),
    )
    class_no = col("i") + 1
    tenure_no = col("j") + 1
    return (
        _contingency_counts(farms, sizes)
        .select("source", "counts", posexplode(fitted).alias("i", "row"))
        .select("source", "counts", "i", posexplode("row").alias("j", "estimate"))
        .select(
            "source",
            class_no.alias("class_no"),
            element_at(lit(list(TENURES)), tenure_no).alias("tenure"),
            counts[class_no][tenure_no].alias("observed"),
            "estimate",
        )
    )
