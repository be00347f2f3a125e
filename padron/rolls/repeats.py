"""Detect roll pages that were transcribed twice, which double-count their families in every report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    md5,
    to_json,
    unhex,
    xxhash64,
)

from padron.operators.joins import join_lookup
from padron.operators.ordered import Blocks, at
from padron.rolls.families import Rolls
from padron.session import stash
from padron.sources.tables import ROLL_CELLS


def find_repeated_pages(rolls: Rolls, min_lines: int = 5) -> DataFrame:
    """Find ranges of at least ``min_lines`` lines that exactly duplicate an earlier range in the same roll.

    Each sliding window of ``min_lines`` lines is matched to its first occurrence. Consecutive windows at the
    same offset from their originals merge into one range, ``first_pos`` to ``last_pos``, that first occurs at
    ``original_pos``. However many copies of a page exist, each is joined only to the original.
    """
    if min_lines < 2:
        raise ValueError("A repeated page has at least two lines")
    line_hashes = rolls.numbered(xxhash64(to_json(array(*ROLL_CELLS))).alias("cells"))
    with_leads = rolls.blocks.with_neighbours(
        line_hashes, ["cells", "row_pos"], range(1, min_lines)
    )
    digest = unhex(
        md5(concat_ws(" ", *(at("cells", offset) for offset in range(min_lines))))
    )
    last_pos = at("row_pos", min_lines - 1)
    windows = stash(
        with_leads.filter(last_pos.isNotNull()).select(
            "source",
            "row_pos",
            "line_no",
            last_pos.alias("last_pos"),
            digest.alias("window"),
        )
    )
    originals = (
        windows.groupBy("source", "window")
        .agg(
            F.min("line_no").alias("original_line"),
            F.min("row_pos").alias("original_pos"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    duplicates = stash(
        join_lookup(windows, originals, ["source", "window"])
        .withColumn("back", col("line_no") - col("original_line"))
        .filter(col("back") >= min_lines)
        .select(
            "source",
            "back",
            col("line_no").alias("place"),
            "row_pos",
            "last_pos",
            "original_pos",
        )
    )
    # Gaps and islands: for consecutive duplicates at the same offset, position minus row number is constant.
    numbered = Blocks.measure(duplicates, ["source", "back"], "place").number(
        duplicates
    )
    return (
        numbered.groupBy(
            "source", "back", (col("place") - col("line_no")).alias("stretch")
        )
        .agg(
            F.min("row_pos").alias("first_pos"),
            F.max("last_pos").alias("last_pos"),
            F.min("original_pos").alias("original_pos"),
            (count("*") + (min_lines - 1)).alias("n_lines"),
        )
        .drop("back", "stretch")
    )
