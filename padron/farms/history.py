"""SCD Type 2 history of the farm returns, used to reconstruct the input to an earlier report.

Version 0 of a source is its initial transcription; later versions are its deliveries, ordered by save time.
Each version replaces the whole sheet. A *state* is a run of consecutive versions in which a line is unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, lit, row_number, when

from padron.operators.filters import holds
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import settle
from padron.sources.tables import FARM_CELLS

HISTORY = "history"


def build_sheet_versions(feed: DataFrame) -> DataFrame:
    """Assign each delivery a 1-based ``version_no`` within its source, plus ``valid_from`` and ``valid_to``.

    A delivery's save time is the latest ``saved_at`` of its lines. Ties are broken by id; arrival order is ignored.
    """
    window = Window.partitionBy("source").orderBy("valid_from", "delivery_id")
    deliveries = feed.groupBy("source", "delivery_id").agg(
        F.max("saved_at").alias("valid_from")
    )
    return deliveries.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def build_line_history(returns: DataFrame, feed: DataFrame) -> DataFrame:
    """Build one history row per line and state, with its first version, cell values and validity interval.

    A line that is deleted and later re-added starts a new state. Version 0 has null ``delivery_id`` and
    ``valid_from``; current states have null ``valid_to``. Lines are shuffled once, by source and position, which
    avoids skew from large sources. An exact duplicate continues the existing state.
    """
    versions = settle(build_sheet_versions(feed))
    initial_valid_to = versions.filter("version_no = 1").selectExpr(
        "source", "valid_from AS valid_to"
    )
    lines = union_tables(
        join_lookup(returns, initial_valid_to, ["source"], "left").withColumn(
            "version_no", lit(0)
        ),
        join_lookup(feed, versions, ["source", "delivery_id"]),
    )
    window = Window.partitionBy("source", "row_pos").orderBy("version_no")

    def is_same_state(offset: int) -> Column:
        cells = array(*FARM_CELLS)
        version = col("version_no")
        is_adjacent = F.abs(lead(version, offset).over(window) - version) <= 1
        return holds(is_adjacent & (lead(cells, offset).over(window) == cells))

    boundaries = lines.withColumns(
        {"begins": ~is_same_state(-1), "ends": ~is_same_state(1)}
    ).filter("begins OR ends")
    valid_to = when(col("ends"), col("valid_to")).otherwise(
        lead("valid_to").over(window)
    )
    states = boundaries.withColumn("valid_to", valid_to).filter("begins")
    return states.select(
        "source",
        "row_pos",
        "version_no",
        "delivery_id",
        "valid_from",
        "valid_to",
        *FARM_CELLS,
    )


def returns_as_of(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Get a point-in-time snapshot of the returns, or the latest snapshot if ``as_of`` is None.

    Naive datetimes are treated as UTC. A version is valid from its save time, inclusive.
    """
    is_active = col("valid_to").isNull()
    if as_of is not None:
        as_of = as_of.replace(tzinfo=as_of.tzinfo or timezone.utc)
        is_active = (is_active | (col("valid_to") > as_of)) & (
            col("valid_from").isNull() | (col("valid_from") <= as_of)
        )
    return history.filter(is_active).select("source", "row_pos", *FARM_CELLS)
