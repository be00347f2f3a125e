"""Running totals, ranks and lead/lag values over groups of any size.

A standard window processes a whole group in one task. These operators split each group into bands (range
buckets) of consecutive rows, process each band independently and combine only one summary row per band.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from padron.functions.numbers import int_div
from padron.operators.joins import join_lookup
from padron.session import settle, stash, task_rows

# Maps a sort key to its band. Must be monotonically non-decreasing.
Banding = Callable[[Column], Column]

_BANDS_PER_DOUBLING = 64
_BLOCKS_PER_BAND = 256


@dataclass(frozen=True)
class Accumulation:
    """An aggregate function, a function to merge two partial results, and a finalizer for the raw aggregate."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]

    def total(self, column: str) -> Column:
        return self.finish(self.aggregate(column))


SUM = Accumulation(
    F.sum, lambda left, right: left + right, lambda value: coalesce(value, lit(0))
)
MAX = Accumulation(F.max, greatest, lambda value: value)


def accumulate(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    order_by: Sequence[str],
    bandings: Sequence[Banding],
    agg: Accumulation = SUM,
) -> DataFrame:
    """Aggregate each column over the group's preceding rows (``<column>_before``) and all its rows (``<column>_all``).

    The first banding buckets the leading sort key; each subsequent one buckets the previous level's bands.
    """
    if not bandings:
        window = Window.partitionBy(*by).orderBy(*order_by)
        frames = {
            "before": window.rowsBetween(Window.unboundedPreceding, -1),
            "all": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return df.withColumns(
            {
                f"{name}_{suffix}": agg.finish(agg.aggregate(name).over(frame))
                for name in columns
                for suffix, frame in frames.items()
            }
        )

    band_col = f"_band{len(bandings)}"
    banded = df.withColumn(band_col, bandings[0](col(order_by[0])))
    band_totals = banded.groupBy(*by, band_col).agg(
        *(agg.total(name).alias(f"_{name}") for name in columns)
    )
    running_totals = accumulate(
        band_totals, [f"_{name}" for name in columns], by, [band_col], bandings[1:], agg
    )
    within_band = accumulate(
        banded.join(running_totals, [*by, band_col]),
        columns,
        [*by, band_col],
        order_by,
        (),
        agg,
    )
    return within_band.select(
        *df.columns,
        *(
            agg.merge(col(f"_{name}_before"), col(f"{name}_before")).alias(
                f"{name}_before"
            )
            for name in columns
        ),
        *(col(f"_{name}_all").alias(f"{name}_all") for name in columns),
    )


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact distribution of a positive column, with one row per group and distinct value.

    ``n`` counts the rows with that value and ``amount`` sums them. Both also get a ``_before`` total over
    smaller values and an ``_all`` total over the group. Equal values are aggregated before the shuffle, and
    each window partition holds only distinct values within about one percent of each other.
    """
    counts = settle(df.groupBy(*by, column).agg(count("*").alias("n")))
    totals = counts.withColumn("amount", col(column) * col("n"))
    return accumulate(
        totals,
        ["n", "amount"],
        by,
        [column],
        [lambda key: floor(log2(key) * _BANDS_PER_DOUBLING)],
    )


def contains_rank(rank: Column) -> Column:
    """Check whether a row from :func:`rank_values` covers the given 1-based rank in ascending order."""
    return (col("n_before") < rank) & (rank <= col("n_before") + col("n"))


def _offset_column_name(offset: int) -> str:
    return f"_ahead{offset}" if offset > 0 else f"_back{-offset}"


def at(column: str, offset: int) -> Column:
    """Return the lead/lag value at ``offset``, or null outside the group. Requires :meth:`Blocks.with_neighbours`."""
    return col(f"{_offset_column_name(offset)}.{column}" if offset else column)


@dataclass(frozen=True)
class Blocks:
    """A partitioning of each group's ordered lines into blocks of at most ``size`` lines.

    It is based on statistics from the data, so small or gap-free groups can skip unnecessary steps.
    Positions must be unique within a group.
    """

    by: tuple[str, ...]
    position: str
    size: int
    longest: int
    span: int
    gap_free: bool

    @classmethod
    def measure(
        cls,
        lines: DataFrame,
        by: Sequence[str] = ("source",),
        position: str = "row_pos",
    ) -> Blocks:
        """Collect group size and position statistics in one pass over the key columns."""
        group_stats = lines.groupBy(*by).agg(
            count("*").alias("n"),
            F.min(position).alias("low"),
            F.max(position).alias("high"),
        )
        longest, min_pos, max_pos, gap_free = group_stats.agg(
            F.max("n"),
            F.min("low"),
            F.max("high"),
            every(expr("low = 0 AND high = n - 1")),
        ).first()
        span = max_pos - min_pos + 1 if longest else 0
        return cls(
            tuple(by),
            position,
            task_rows(lines.sparkSession),
            longest or 0,
            span,
            gap_free is not False,
        )

    @property
    def single(self) -> bool:
        """Whether every group fits in one block."""
        return self.longest <= self.size

    @property
    def keys(self) -> tuple[str, ...]:
        """The partition keys that identify a block after :meth:`with_neighbours`."""
        return self.by if self.single else (*self.by, "block")

    def _bandings(self, span: int, width: int) -> list[Banding]:
        """Build enough banding levels to cover ``span`` integers with at most ``width`` members per band."""
        levels = []
        while not self.single and span > width:
            levels.append(lambda key: int_div(key, width))
            span = -(-span // width)
        return levels

    def number(self, lines: DataFrame) -> DataFrame:
        """Add ``line_no``, a consecutive 0-based row number within each group."""
        if self.gap_free:
            return lines.withColumn("line_no", col(self.position))
        unit_counts = lines.withColumn("lines", lit(1))
        counted = accumulate(
            unit_counts,
            ["lines"],
            self.by,
            [self.position],
            self._bandings(self.span, self.size),
        )
        return counted.select(*lines.columns, col("lines_before").alias("line_no"))

    def with_neighbours(
        self, numbered: DataFrame, columns: Sequence[str], offsets: Sequence[int]
    ) -> DataFrame:
        """Partition the lines by block and add lead/lag values at the given offsets, for use with :func:`at`.

        Lines near a block boundary are temporarily replicated to adjacent blocks so offsets work across it.
        """
        window = Window.partitionBy(*self.keys).orderBy("line_no")
        neighbours = {
            _offset_column_name(offset): lead("_line", offset).over(window)
            for offset in offsets
        }
        line_no = col("line_no")
        max_offset = max(map(abs, offsets))
        if not self.single:
            block_ids = sequence(
                int_div(line_no - max_offset, self.size),
                int_div(line_no + max_offset, self.size),
            )
            numbered = numbered.withColumn("block", explode(block_ids))
        windowed = (
            numbered.withColumn("_line", struct(*columns))
            .withColumns(neighbours)
            .drop("_line")
        )
        return (
            windowed
            if self.single
            else windowed.filter(col("block") == int_div(line_no, self.size))
        )

    def scan(
        self,
        df: DataFrame,
        column: str,
        order_by: str,
        agg: Accumulation,
        step: int = 1,
        keep: Callable[[DataFrame], DataFrame] = stash,
    ) -> DataFrame:
        """Add ``<column>_before``, a prefix scan over the group, without reshuffling rows partitioned by block.

        Each block is scanned locally, materialized with ``keep`` and merged with the aggregate of the preceding
        blocks. To scan in reverse, pass ``step=-1`` and an ``order_by`` column whose values decrease.
        """
        before_col = f"{column}_before"
        local = accumulate(df, [column], self.keys, [order_by], (), agg).select(
            *df.columns, before_col
        )
        if self.single:
            return local
        local = keep(local)
        sort_key = (col("block") * step).alias("_place")
        block_totals = settle(
            local.groupBy(*self.keys).agg(sort_key, agg.total(column).alias("_blocks"))
        )
        bandings = self._bandings(
            self.longest // self.size + 1, min(_BLOCKS_PER_BAND, self.size)
        )
        running_totals = accumulate(
            block_totals, ["_blocks"], self.by, ["_place"], bandings, agg
        )
        joined = join_lookup(
            local,
            running_totals.select(*self.keys, "_blocks_before"),
            self.keys,
            spread_by=[order_by],
        )
        return joined.withColumn(
            before_col, agg.merge(col("_blocks_before"), col(before_col))
        ).select(*local.columns)

    def carry_forward(self, numbered: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls with the column's last non-null value in the group, with no limit on distance."""
        fill_value = when(col(column).isNotNull(), struct("line_no", column))
        marked = numbered.withColumn("_mark", fill_value).drop(column)
        if not self.single and "block" not in marked.columns:
            marked = marked.withColumn("block", int_div(col("line_no"), self.size))
        scanned = self.scan(marked, "_mark", "line_no", MAX)
        return scanned.withColumn(
            column, coalesce("_mark", "_mark_before")[column]
        ).select(*numbered.columns)
