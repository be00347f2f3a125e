"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents, traversed once per epoch. A document's virtual finish time is
the source's cumulative word count through that document, divided by the source's target. When sorted by finish
time, every prefix of the mix has the target source proportions, so the mix is simply truncated at the budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import total
from padron.llm.corpus import (
    WORD_PATTERN,
    annotate,
    doc_key,
    temp_column_name,
    text_or_empty,
)
from padron.llm.repeated_rows import DuplicateRows
from padron.llm.totals import add_running_totals
from padron.operators.joins import join_lookup
from padron.session import settle, materialize_with_metrics, stash


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the budget as a multiple of the corpus word count, maximum uses per document and shuffle seed."""

    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "A mix needs at least one epoch, and a budget that is not negative"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order and nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"unnamed": col("source").isNull(), "n": lit(1)})
    )
    cycle_index = (col("n_before") % len(weight_cycle)).cast("int")
    weight = get(lit([float(value) for value in weight_cycle]), cycle_index)
    return add_running_totals(sources, ["n"], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _compute_source_targets(
    queued_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return the ``source_size`` and ``target`` of each ``queue``, and the total word budget.

    Targets are allocated by water-filling: a common level times the weight, limited by the source's cap. Sources
    saturate in order of cap / weight. Capping each prefix of that order gives a level for the remaining sources,
    and the maximum of these levels is used.
    """
    source_weights = weights.groupBy(array("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        queued_docs.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    sources = sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0)
    sources = sources.withColumns({"cap": cap, "full_at": try_divide(cap, "weight")})
    sources, corpus_metrics = materialize_with_metrics(
        sources, words=total("source_size")
    )
    budget = corpus_metrics["words"] * config.budget_share
    level = try_divide(
        budget - col("cap_before"), col("weight_all") - col("weight_before")
    )
    running_totals = add_running_totals(
        sources, ["cap", "weight"], ["full_at", "queue"]
    )
    source_totals, level_metrics = materialize_with_metrics(
        running_totals, level=F.max(level)
    )
    target = least(
        col("cap").cast("double"), col("weight") * (level_metrics["level"] or 0.0)
    )
    return source_totals.select("queue", "source_size", target.alias("target")), budget


def _deduplicate_docs(docs: DataFrame) -> DuplicateRows:
    """Return each distinct document with its ``queue``, ``size`` in words and occurrence count."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in an array to make the join key null-safe.
    rows = docs.select(
        doc_key("source").alias("key"),
        "doc_id",
        array("source").alias("queue"),
        word_count.alias("size"),
    )
    counts = stash(rows.groupBy(*rows.columns).agg(count("*").alias("repeats")))
    return DuplicateRows(counts, counts.agg(F.max("repeats")).first()[0] or 0)


def _row_key(key_col: str, occurrence_col: str) -> Column:
    return concat(key_col, col(occurrence_col).cast("string").cast("binary"))


def _plan_mix(
    distinct_docs: DuplicateRows, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows joined to their source targets, and the (row, epoch) samples that fit the budget."""
    queued_docs = (
        distinct_docs.each().withColumn("key", _row_key("key", "repeat")).drop("repeat")
    )
    targets, budget = _compute_source_targets(queued_docs, weights, config)

    shuffled = queued_docs.withColumn("draw", xxhash64("key", lit(config.seed)))
    with_queue_offsets = add_running_totals(
        shuffled, ["size"], ["draw", "key"], ["queue"]
    )
    with_targets = settle(
        join_lookup(with_queue_offsets, targets, ["queue"], spread_by=["key"])
    )
    cumulative_words = (
        col("epoch") * col("source_size") + col("size_before") + col("size")
    )
    candidates = (
        with_targets.filter(col("target") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .select(
            "key", "epoch", "size", (cumulative_words / col("target")).alias("finish")
        )
    )
    with_mix_offsets = add_running_totals(
        candidates, ["size"], ["finish", "epoch", "key"]
    )
    selected = with_mix_offsets.filter(col("size_before") + col("size") <= budget)
    return with_targets, selected.select(
        "key", "epoch", col("size_before").alias("position")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per use of a document. ``numbers`` can add its ``epoch`` and ``position`` (word offset).

    ``weights`` has ``source`` and ``weight`` columns. If a source cannot fill its share within the epoch limit,
    the shortfall is redistributed to the others by weight. Null is treated as a regular source. Sources with no
    words or no positive weight are excluded. Null and empty texts use no budget and are selected in queue order.
    Duplicate rows are scheduled independently, and finish-time ties are broken by epoch and digest, so the
    result is deterministic.
    """
    distinct_docs = _deduplicate_docs(docs)
    key_col = temp_column_name()
    occurrence_col = temp_column_name()
    _, selected = _plan_mix(distinct_docs, weights, config)
    numbered = distinct_docs.number(
        docs.withColumn(key_col, doc_key("source")), key_col, occurrence_col
    )
    return annotate(
        numbered,
        selected.select("key", *numbers),
        "inner",
        _row_key(key_col, occurrence_col),
    ).drop(key_col, occurrence_col)


def compute_mix_usage(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target`` and count of ``uses`` in the mix."""
    with_targets, selected = _plan_mix(_deduplicate_docs(docs), weights, config)
    usage = with_targets.join(
        selected.groupBy("key").agg(count("*").alias("uses")), "key", "left"
    )
    return usage.select(
        "doc_id", "size", "source_size", "target", zeroifnull("uses").alias("uses")
    )
