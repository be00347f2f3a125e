"""Distributed running totals using range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from padron.session import settle


def add_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each column, add ``<column>_before`` (sum of the group's preceding rows) and ``<column>_all`` (group total).

    Rows are range-partitioned, so a large group spans many partitions, and only one subtotal per partition and
    group goes through the group-level window. A checkpoint pins the range boundaries, which Spark samples randomly.
    Range partitioning evaluates ``df`` twice, so it should be cheap to compute. Null keys form their own group.
    """
    partitioned = settle(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_cell", struct("_range", *by))
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in by))
    preceding_partitions = group_window.orderBy("_cell._range").rowsBetween(
        *preceding_frame
    )
    preceding_rows = (
        Window.partitionBy("_cell").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    partition_offsets = (
        partitioned.groupBy("_cell")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_cell",
            *(
                zeroifnull(F.sum(name).over(preceding_partitions)).alias(
                    f"{name}_before"
                )
                for name in columns
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_all") for name in columns),
        )
    )
    return (
        partitioned.join(partition_offsets, "_cell")
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before")
                + zeroifnull(F.sum(name).over(preceding_rows))
                for name in columns
            }
        )
        .drop("_cell", "_range")
    )
