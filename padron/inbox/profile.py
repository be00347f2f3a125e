"""Column profiling of the raw transcribed data, before any cleaning rules are applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from padron.functions.numbers import coerce_numeric, total
from padron.operators.filters import ILLEGIBLE
from padron.operators.tables import union_tables

TRANSCRIBED_TABLES = ("farm_returns", "parcels", "persons", "roll_lines")
CELL_KINDS = ("missing", "blank", "illegible", "numbers", "texts")


def profile_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute cell counts by kind, the numeric range and the mode for each table, source and field.

    Duplicate values are aggregated before the shuffle, and each distinct value is then classified once.
    """
    keys = ["table_name", "source", "field"]
    cell = col("cell")
    cells = union_tables(
        *(
            df.drop("row_pos")
            .unpivot("source", None, "field", "cell")
            .withColumn("table_name", lit(name))
            for name, df in tables.items()
        )
    )
    conditions = (
        cell.isNull(),
        cell.rlike(r"(?U)\A\s*+\z"),
        cell == ILLEGIBLE,
        col("number").isNotNull(),
        lit(True),
    )
    value_counts = (
        cells.groupBy(*keys, "cell")
        .count()
        .withColumn("number", coerce_numeric(cell))
        .withColumn(
            "kind",
            coalesce(
                *(
                    when(condition, kind)
                    for condition, kind in zip(conditions, CELL_KINDS)
                )
            ),
        )
    )
    mode = F.min(when(cell.isNotNull(), struct((-col("count")).alias("minus"), "cell")))
    return value_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        *(
            total(when(col("kind") == kind, col("count"))).alias(kind)
            for kind in CELL_KINDS
        ),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
        count(cell).alias("distinct_values"),
        mode["cell"].alias("commonest"),
        zeroifnull(-mode["minus"]).alias("commonest_count"),
    )
