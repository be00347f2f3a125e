"""Incremental family labelling for roll lines that may arrive out of order.

A boundary lies between two adjacent lines with different surnames, neither of which is a candidate mother.
Labels never depend on lines across a boundary, and most households are separated by one. Each batch
therefore relabels only the sections between the boundaries around its lines, rather than the entire roll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from padron.functions.numbers import int_div
from padron.functions.text import surname
from padron.operators.filters import holds
from padron.operators.joins import join_lookup
from padron.operators.ordered import MAX, accumulate
from padron.operators.tables import expand_domains
from padron.rolls.families import Rolls, label_families, is_candidate_mother
from padron.session import settle, stash, task_rows
from padron.sinks.tables import StoredTable, build_source_pruning_filter
from padron.streaming.upkeep import BatchHandler

_PAGE_KEYS = ["source", "page"]
_PAGE_LINES = 1_000
_START_OF_ROLL, _END_OF_ROLL = -(2**63), 2**63 - 1


def _find_first_boundaries(paged_lines: DataFrame) -> DataFrame:
    """Return the position of the line after each page's first boundary as ``cut``, omitting pages without one."""
    window = Window.partitionBy(*_PAGE_KEYS).orderBy("row_pos")
    last_name = col("surname")
    is_maternal = col("maternal")
    follows_boundary = (
        ~is_maternal
        & ~lag(is_maternal).over(window)
        & ~holds(last_name == lag(last_name).over(window))
    )
    people = paged_lines.withColumns(
        {"surname": surname(col("name")), "maternal": is_candidate_mother()}
    )
    boundaries = people.withColumn("after_cut", follows_boundary).filter("after_cut")
    return boundaries.groupBy(*_PAGE_KEYS).agg(F.min("row_pos").alias("cut"))


def _get_page_size(lines: DataFrame) -> int:
    return min(_PAGE_LINES, task_rows(lines.sparkSession))


def build_context_filter(lines_table: StoredTable, new_lines: DataFrame) -> Column:
    """Build a predicate that selects stored lines from the page before ``new_lines`` to the page after them.

    If either adjacent page has no boundary, the range extends to that end of the roll.
    """
    page_size = _get_page_size(new_lines)
    page = int_div(col("row_pos"), page_size)
    sides = array(
        struct((F.min(page) - 1).alias("page"), lit(_START_OF_ROLL).alias("end")),
        struct((F.max(page) + 1).alias("page"), lit(_END_OF_ROLL).alias("end")),
    )
    adjacent_pages = settle(
        new_lines.groupBy("source")
        .agg(sides.alias("sides"))
        .select("source", inline("sides"))
    )
    page_range = array(col("page") * page_size, (col("page") + 1) * page_size - 1)
    context_lines = lines_table.read(
        where=build_source_pruning_filter(
            adjacent_pages.withColumn("row_pos", explode(page_range)), "row_pos"
        )
    )
    boundaries = _find_first_boundaries(
        join_lookup(
            context_lines.withColumn("page", page),
            adjacent_pages.select(*_PAGE_KEYS),
            _PAGE_KEYS,
            "left_semi",
        )
    )
    scan_range = when(col("cut").isNotNull(), page_range).otherwise(array("end"))
    return build_source_pruning_filter(
        adjacent_pages.join(boundaries, _PAGE_KEYS, "left").withColumn(
            "row_pos", explode(scan_range)
        ),
        "row_pos",
    )


def find_affected_sections(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the ``lines`` whose labels may be affected by ``new_lines``, with a ``section`` column added.

    Only pages with new lines and their adjacent pages are searched for boundaries. If none is found,
    the section extends further.
    """
    page_size = _get_page_size(lines)
    page = int_div(col("row_pos"), page_size).alias("page")
    updated_pages = settle(new_lines.select("source", page).distinct())
    paged_lines = lines.select("*", page)
    context_pages = expand_domains(updated_pages, step=(-1, 0, 1)).select(
        "source", (col("page") + col("step")).alias("page")
    )
    boundaries = _find_first_boundaries(
        join_lookup(paged_lines, context_pages.distinct(), _PAGE_KEYS, "left_semi")
    )

    # Sections are keyed by their starting boundary. Each page continues the previous section and may start a new one.
    pages = (
        paged_lines.select(*_PAGE_KEYS).distinct().join(boundaries, _PAGE_KEYS, "left")
    )
    with_previous_boundary = accumulate(
        settle(pages),
        ["cut"],
        ["source"],
        ["page"],
        [lambda key: int_div(key, page_size)],
        MAX,
    )
    section_ids = array_compact(
        array(coalesce("cut_before", lit(_START_OF_ROLL)), "cut")
    )
    sections = settle(
        with_previous_boundary.select(
            *_PAGE_KEYS, "cut", explode(section_ids).alias("section")
        )
    )
    affected_keys = (
        sections.join(updated_pages, _PAGE_KEYS, "left_semi")
        .select("source", "section")
        .distinct()
    )
    affected_sections = join_lookup(
        sections, affected_keys, ["source", "section"], "left_semi", spread_by=["page"]
    )
    affected_pages = affected_sections.groupBy(*_PAGE_KEYS, "cut").agg(
        F.max(when(~col("section").eqNullSafe(col("cut")), col("section"))).alias(
            "ending"
        ),
        F.max(when(col("section") == col("cut"), col("section"))).alias("starting"),
    )
    section = when(col("row_pos") >= col("cut"), col("starting")).otherwise(
        col("ending")
    )
    return (
        join_lookup(paged_lines, affected_pages, _PAGE_KEYS)
        .select(*lines.columns, section.alias("section"))
        .filter("section IS NOT NULL")
    )


def make_labels_handler(labels: StoredTable, lines_table: StoredTable) -> BatchHandler:
    """Return a batch handler that appends new lines and upserts the labels of the affected sections."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_table.upsert(batch_df, batch_id)
        if lines_table.versions(before=batch_id):
            new_lines = lines_table.written_in(batch_id)
            sections = find_affected_sections(
                lines_table.read(where=build_context_filter(lines_table, new_lines)),
                new_lines,
            )
            rolls = Rolls.of(stash(sections), ["source", "section"])
        else:
            rolls = Rolls.of(lines_table.read())
        labels.upsert(
            label_families(rolls).select("source", "row_pos", "family"), batch_id
        )

    return process_batch
