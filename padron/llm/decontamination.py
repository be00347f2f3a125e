"""Find approximate matches of benchmark passages in a single document scan, regardless of benchmark size.

1. Executors split the benchmark into blocks, extract each block's q-grams, and add them to a size-bounded filter.
2. Documents are scanned against the filter, and only candidate regions are kept; see :mod:`.gram_filter`.
3. Candidates are joined to blocks on shared q-grams. Each task takes a tile (a block and a bounded subset of its
   candidates), counts q-grams in diagonal bands and runs the alignment; see :mod:`.passages`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import int_div, ceil_div
from padron.llm.corpus import annotate, doc_key
from padron.llm.gram_filter import GramFilter
from padron.llm.passages import MatchRules, PassageIndex
from padron.llm.totals import add_running_totals
from padron.operators.joins import join_lookup
from padron.session import (
    settle,
    materialize_with_metrics,
    ship_package,
    stash,
    choose_num_partitions,
)

log = logging.getLogger(__name__)

BLOCK_CHARS = 250_000
FILTER_BYTES = 256 * 1024 * 1024

# Budget of q-gram hits for one task searching a block's candidates.
_MAX_HITS_PER_TILE = 100_000

_LEAK_SCHEMA = (
    "key binary, item_id long, start long, end long, edits long, passages long"
)


def unsearchable_items(
    benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the items skipped because their normalized text is shorter than a q-gram, such as 'yes' or null."""
    normalized = trim(regexp_replace("text", r"[^\p{L}\p{N}]+", " "))
    return benchmark.filter(zeroifnull(length(normalized)) < rules.q)


def _assign_blocks(benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Deduplicate items and assign each a ``block``. Sorting by text keeps a shared prefix within few blocks."""
    items = (
        benchmark.filter(length("text") > 0)
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    with_offsets = add_running_totals(
        items.withColumn("chars", length("text")), ["chars"], ["text", "item_id"]
    )
    return settle(
        with_offsets.select(
            "item_id", "text", int_div(col("chars_before"), block_chars).alias("block")
        )
    )


def _build_gram_index(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Build an inverted index from ``gram`` to ``holders``: its blocks, with its ``bound`` and ``share`` in each."""

    def extract_grams(block: pa.Table) -> pa.Table:
        index = PassageIndex(block["text"].combine_chunks(), rules)
        block_ids, (bounds, shares) = (
            np.full(len(index.grams), block["block"][0].as_py()),
            index.gram_bounds(),
        )
        return pa.table(
            {
                "gram": index.grams.view(np.int64),
                "block": block_ids,
                "bound": bounds,
                "share": shares,
            }
        )

    grams = items.groupBy("block").applyInArrow(
        extract_grams, "gram long, block long, bound long, share double"
    )
    return grams.groupBy("gram").agg(
        collect_list(struct("block", "bound", "share")).alias("holders")
    )


def _find_candidates(docs: DataFrame, gram_filter: GramFilter) -> DataFrame:
    """Return the ``key``, masked ``text`` and matched ``grams`` of each document with regions that pass the filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(gram_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, grams = broadcast_filter.value.screen(batch["text"])
            if rows:
                hits = [hashes.view(np.int64) for hashes in grams]
                yield pa.record_batch(
                    {"key": batch["key"].take(rows), "text": texts, "grams": hits}
                )

    texts = docs.select(doc_key().alias("key"), "text")
    return texts.mapInArrow(
        filter_batches, "key binary, text string, grams array<long>"
    ).dropDuplicates(["key"])


def _route_to_blocks(candidates: DataFrame, gram_index: DataFrame) -> DataFrame:
    """Pair each candidate with every ``block`` that shares enough q-grams with it for a match."""
    hits = join_lookup(
        candidates.select("key", explode("grams").alias("gram")),
        gram_index,
        ["gram"],
        spread_by=["key"],
    )
    shares = (
        hits.select("key", inline("holders"))
        .groupBy("key", "block")
        .agg(F.sum("share").alias("share"))
    )
    return candidates.join(
        stash(shares.filter(F.round("share", 6) >= 1).drop("share")), "key"
    )


def _search_blocks(routed: DataFrame, items: DataFrame, rules: MatchRules) -> DataFrame:
    def search_tile(candidates: pa.Table, block: pa.Table) -> pa.Table:
        index = PassageIndex(block["text"].combine_chunks(), rules)
        doc_rows, item_rows, match_cols = index.search(
            candidates["text"].combine_chunks()
        )
        return pa.table(
            {
                "key": candidates["key"].take(doc_rows),
                "item_id": block["item_id"].take(item_rows),
                **match_cols,
            }
        )

    cost = size("grams").cast("long") + int_div(length("text"), 100)
    tile_counts = routed.groupBy("block").agg(
        ceil_div(F.sum(cost), _MAX_HITS_PER_TILE).alias("tiles")
    )
    tile_counts, metrics = materialize_with_metrics(tile_counts, tiles=F.sum("tiles"))
    candidates = join_lookup(
        routed.drop("grams"), tile_counts, ["block"], spread_by=["key"]
    )
    candidates = candidates.withColumn("tile", pmod(xxhash64("key"), "tiles"))
    blocks = items.join(tile_counts, "block").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = choose_num_partitions(items.sparkSession, metrics["tiles"] or 0)
    tile_keys = ["block", "tile"]
    candidates, blocks = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (candidates, blocks)
    )
    return candidates.cogroup(blocks).applyInArrow(search_tile, _LEAK_SCHEMA)


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules,
    block_chars: int,
    filter_bytes: int,
) -> DataFrame:
    ship_package(docs.sparkSession)
    if n_skipped := unsearchable_items(benchmark, rules).count():
        log.warning(
            "%d benchmark items are too short to be searched for; see unsearchable_items",
            n_skipped,
        )
    items = _assign_blocks(benchmark, block_chars)
    gram_index, metrics = materialize_with_metrics(
        _build_gram_index(items, rules),
        grams=count("*"),
        last_block=F.max(array_max("holders.block")),
    )
    bounds = gram_index.select("gram", array_min("holders.bound").alias("bound"))
    candidates = _find_candidates(
        docs, GramFilter.build(bounds, metrics["grams"], filter_bytes, rules)
    )
    if metrics["last_block"]:
        return _search_blocks(
            _route_to_blocks(stash(candidates), gram_index), items, rules
        )
    return _search_blocks(
        stash(candidates.withColumn("block", lit(0).cast("long"))), items, rules
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per benchmark item (``item_id``, ``text``) that has a passage in the text.

    Each entry holds the minimum ``edits`` of any passage, the number of matched ``passages``, and the ``start`` and
    ``end`` code point offsets spanning their best occurrences. Ties go to the first occurrence.

    Only the filter is broadcast. It uses 32 to 64 bytes per benchmark character, capped at ``filter_bytes``.
    Below about 4 bytes per character, false positives cause a large shuffle, but the result is unchanged.

    Null and empty texts never match, and benchmark items are deduplicated. A warning reports the number of
    :func:`unsearchable_items`. Results depend only on each row's text, so null ids and duplicate rows do not affect them.
    """
    leaks = _match_benchmark(docs, benchmark, rules, block_chars, filter_bytes)
    entries = sort_array(collect_set(struct(*leaks.columns[1:]))).alias("leaks")
    annotated = annotate(docs, leaks.groupBy("key").agg(entries), sparse=True)
    return annotated.withColumn("leaks", coalesce("leaks", array()))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` detects a benchmark passage."""
    contaminated_keys = (
        _match_benchmark(docs, benchmark, rules, block_chars, filter_bytes)
        .select("key")
        .distinct()
    )
    return annotate(docs, contaminated_keys, "anti", sparse=True)
