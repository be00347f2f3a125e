"""Union, sum and densify summary tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from padron.functions.numbers import sum_columns


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def sum_tables(*tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum tables element-wise, aligned on keys and column names. Missing rows and columns count as 0."""
    unioned = union_tables(*tables)
    return unioned.groupBy(*keys).agg(
        *sum_columns(*(name for name in unioned.columns if name not in keys))
    )


def create_global_group(spark: SparkSession) -> DataFrame:
    """Return a single row with no columns, representing the only group of an ungrouped report."""
    return spark.range(1, numPartitions=1).select()


def expand_domains(groups: DataFrame, **domains: Iterable) -> DataFrame:
    """Return the Cartesian product of ``groups`` and the values of each fixed domain."""
    for name, values in domains.items():
        groups = groups.withColumn(name, explode(lit(list(values))))
    return groups


def densify(table: DataFrame, groups: DataFrame, **domains: Iterable) -> DataFrame:
    """Sum ``table`` into one row per combination of group and domain values, zero-filling missing combinations.

    Derive ``groups`` from the unfiltered data, or groups with no remaining rows will be missing from the report.
    """
    grid = expand_domains(groups, **domains)
    return sum_tables(table, grid, keys=grid.columns)
