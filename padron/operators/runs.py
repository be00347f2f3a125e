"""Detect runs of lines that follow a start marker and end when a threshold is reached.

Each line has a non-null ``level``, which is infinite on the last line of a group. A line with a non-null
``limit`` opens a run: the following lines, up to and including the first with ``level >= limit``.
Runs may overlap and have any length, so joining each opening line to the lines after it would be quadratic.

Instead, lines are grouped into small chunks, each reduced to a compact summary. Summaries of adjacent
segments can be merged, so a prefix scan over them gives each chunk the state it needs from the rest of
the group.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from padron.functions.numbers import int_div
from padron.operators.filters import holds
from padron.operators.ordered import Accumulation, Blocks
from padron.session import settle

_CHUNK_LINES = 256

# Nearly all runs end within this many lines, so they are searched first.
_LOOKAHEAD_LINES = 12

_STOPS_TYPE = "array<struct<level: double, line_no: long, position: long>>"


def _chunk_lines(lines: DataFrame, blocks: Blocks) -> DataFrame:
    """Collect each chunk into a sorted ``lines`` array. Input is partitioned by block, so no shuffle is needed."""
    fields = [
        "line_no",
        *(name for name in lines.columns if name not in (*blocks.keys, "line_no")),
    ]
    chunk = int_div(col("line_no"), min(_CHUNK_LINES, blocks.size)).alias("chunk")
    return lines.groupBy(*blocks.keys, chunk).agg(
        sort_array(collect_list(struct(*fields))).alias("lines")
    )


def _scan(
    chunks: DataFrame,
    blocks: Blocks,
    summary: Column,
    merge: Callable[[Column, Column], Column],
    identity: Column,
    step: int,
) -> DataFrame:
    """Add ``carried``, the merged summary of the group's preceding chunks (following chunks if ``step=-1``)."""

    def combine(left: Column, right: Column) -> Column:
        return struct(
            right["place"].alias("place"),
            merge(left["value"], right["value"]).alias("value"),
        )

    initial = struct(lit(None).cast("long").alias("place"), identity.alias("value"))
    agg = Accumulation(
        collect_list,
        combine,
        lambda entries: aggregate(sort_array(entries), initial, combine),
    )
    entry = struct("place", summary.alias("value"))
    indexed = chunks.withColumn("place", col("chunk") * step).withColumn("entry", entry)
    scanned = blocks.scan(indexed, "entry", "place", agg, step, keep=settle)
    return scanned.withColumn("carried", col("entry_before.value"))


def _merge_open_run_limits(left: Column, right: Column) -> Column:
    """Return the highest limit of any run still open after two segments, each given as a level and a limit."""
    return greatest(
        right["limit"], when(left["limit"] > right["level"], left["limit"])
    ).alias("limit")


def mark_runs(lines: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``in_run``, which flags lines inside a run opened by an earlier line.

    The open run with the highest limit ends last, so a segment can be summarized as a single line with
    the segment's maximum level and the highest limit it leaves open.
    """

    def update_state(state: Column, line: Column) -> Column:
        flag = when(state["limit"].isNotNull(), lit(b"+")).otherwise(lit(b"-"))
        return struct(
            _merge_open_run_limits(state, line),
            concat(state["marks"], flag).alias("marks"),
        )

    def merge_summaries(left: Column, right: Column) -> Column:
        return struct(
            greatest(left["level"], right["level"]).alias("level"),
            _merge_open_run_limits(left, right),
        )

    null_limit = lit(None).cast("double")
    initial_state = struct(null_limit.alias("limit"), lit(b"").alias("marks"))
    chunks = _chunk_lines(lines, blocks).withColumn(
        "walked", aggregate("lines", initial_state, update_state)
    )
    summary = struct(array_max("lines.level").alias("level"), "walked.limit")
    empty_summary = struct(lit(-math.inf).alias("level"), null_limit.alias("limit"))
    scanned = _scan(chunks, blocks, summary, merge_summaries, empty_summary, step=1)

    carried_limit = col("carried.limit")
    reaches_limit = array_append(
        transform("lines.level", lambda level: level >= carried_limit), True
    )
    n_covered = when(carried_limit.isNotNull(), array_position(reaches_limit, True))
    offset = col("offset")
    in_run = holds(offset < col("covered")) | (
        substring("marks", offset + 1, 1) == lit(b"+")
    )
    return (
        scanned.select(*blocks.by, "lines", "walked.marks", n_covered.alias("covered"))
        .select(
            *blocks.by,
            "marks",
            "covered",
            posexplode_outer("lines").alias("offset", "line"),
        )
        .select(*blocks.by, "line.*", in_run.alias("in_run"))
    )


def find_run_ends(lines: DataFrame, blocks: Blocks, wanted: str) -> DataFrame:
    """Return lines where the ``wanted`` column is true, with the ``end_line`` and ``end_pos`` of any run they open.

    A run opened before a segment can only end on a line that sets a new maximum level within that segment.
    These candidate end lines ("stops") form the segment's summary, with at most one per distinct level.
    """

    def to_stop(line: Column) -> Column:
        return struct(
            line["level"].alias("level"),
            line["line_no"].alias("line_no"),
            line[blocks.position].alias("position"),
        )

    def is_new_max(line: Column, stops: Column) -> Column:
        return ~holds(line["level"] <= try_element_at(stops, lit(-1))["level"])

    def update_stops(stops: Column, line: Column) -> Column:
        return when(
            is_new_max(line, stops), array_append(stops, to_stop(line))
        ).otherwise(stops)

    def merge_stops(later: Column, earlier: Column) -> Column:
        return concat(earlier, F.filter(later, lambda line: is_new_max(line, earlier)))

    def add_run_end(line: Column, offset: Column) -> Column:
        def find_first_end(candidates: Column | str) -> Column:
            return F.slice(
                F.filter(
                    candidates, lambda candidate: candidate["level"] >= line["limit"]
                ),
                1,
                1,
            )

        lookaheads = (
            F.slice("lines", offset + 2, length)
            for length in (_LOOKAHEAD_LINES, _CHUNK_LINES)
        )
        matches = [
            *(transform(find_first_end(part), to_stop) for part in lookaheads),
            find_first_end("carried"),
        ]
        end = coalesce(*(get(match, 0) for match in matches))
        return when(
            line[wanted],
            struct(
                line.alias("line"), when(line["limit"].isNotNull(), end).alias("end")
            ),
        )

    empty_stops = array().cast(_STOPS_TYPE)
    through_first_inf = F.slice(
        "lines", 1, array_position(array_append("lines.level", math.inf), math.inf)
    )
    summary = aggregate(through_first_inf, empty_stops, update_stops)
    scanned = _scan(
        _chunk_lines(lines, blocks), blocks, summary, merge_stops, empty_stops, step=-1
    )
    return scanned.select(
        *blocks.by, inline(array_compact(transform("lines", add_run_end)))
    ).select(
        *blocks.by,
        "line.*",
        col("end.line_no").alias("end_line"),
        col("end.position").alias("end_pos"),
    )
