"""Skew-safe joins for tables where a row (same id and text) may have more duplicates than fit in one task.

Exact duplicates have no column to salt by, so they are either joined with a broadcast or numbered first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from padron.llm.corpus import annotate, get_shuffle_partitions
from padron.llm.totals import add_running_totals
from padron.session import settle, stash, task_rows


@dataclass(frozen=True)
class DuplicateRows:
    """Duplicate statistics: ``counts`` holds the row count (``repeats``) per ``key``; ``most`` is the maximum."""

    counts: DataFrame
    most: int

    @property
    def _capacity(self) -> int:
        return task_rows(self.counts.sparkSession)

    def each(self) -> DataFrame:
        """Explode the counts into one row per zero-based ``repeat`` index, spreading hot keys across tasks."""
        chunk_starts = sequence(lit(0), col("repeats") - 1, lit(self._capacity))
        chunks = self.counts.withColumn("repeat", explode(chunk_starts))
        if self.most > self._capacity:
            chunks = chunks.repartition(
                get_shuffle_partitions(chunks.sparkSession), "key", "repeat"
            )
        chunk_end = least(col("repeat") + self._capacity, "repeats") - 1
        return chunks.withColumn("repeat", explode(sequence("repeat", chunk_end))).drop(
            "repeats"
        )

    def once(self, docs: DataFrame, key: str) -> DataFrame:
        """Deduplicate on the column ``key``. Duplicates are combined map-side, before the shuffle."""
        return docs.dropDuplicates([key]) if self.most > 1 else docs

    def number(self, docs: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``, a deterministic zero-based row number within each ``key``."""
        if self.most <= 1:
            return docs.withColumn(output_col, lit(0))
        docs = docs.withColumn(output_col, xxhash64(struct("*").cast("string")))
        if self.most <= self._capacity:
            return docs.withColumn(
                output_col,
                row_number().over(Window.partitionBy(key).orderBy(output_col)) - 1,
            )
        rows = docs.select(
            struct("*").alias("row"),
            col(key).alias("key"),
            col(output_col).alias("content"),
        )
        rows = stash(
            rows.withColumns({"serial": monotonically_increasing_id(), "n": lit(1)})
        )
        numbered = add_running_totals(rows, ["n"], ["content", "serial"], ["key"])
        return numbered.select(
            col("row").withField(output_col, col("n_before")).alias("row")
        ).select("row.*")

    def annotate(
        self, docs: DataFrame, lookup: DataFrame, key: Column | None = None
    ) -> DataFrame:
        """Left join via :func:`~padron.llm.corpus.annotate`, broadcasting the lookup rows for hot keys."""
        if self.most <= self._capacity:
            return annotate(docs, lookup, key=key)
        lookup = settle(lookup)
        hot_keys = self.counts.filter(col("repeats") > self._capacity).select("key")
        hot_docs, other_docs = (
            annotate(docs, hot_keys, how, key, sparse=True) for how in ("semi", "anti")
        )
        hot_annotated = annotate(
            hot_docs, lookup.join(hot_keys, "key", "semi"), key=key, sparse=True
        )
        return hot_annotated.union(annotate(other_docs, lookup, key=key))
