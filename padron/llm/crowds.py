"""Exact prefix filtering for oversized buckets of texts that share a template.

Shingles are sorted by ascending document frequency. Near-duplicates overlap enough to share a shingle in both of
their prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
A text is an *outlier* if its common shingles alone are too few to match any text of equal or greater size. Two
outliers can therefore match only if they share a rare shingle, so template shingles need not generate candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from padron.llm.batches import batch_by_bytes
from padron.llm.minhash import ROUNDING_TOLERANCE, Similarity
from padron.operators.joins import join_lookup
from padron.session import stash

_BATCH_BYTES = 1024 * 1024


def _build_shingle_profiles(
    texts: DataFrame, similarity: Similarity, max_rare_freq: int
) -> DataFrame:
    """Return each ``node`` with its shingle set ``size``, ``common`` shingle count and shared ``rare`` shingles."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in batch_by_bytes(batch["text"], _BATCH_BYTES):
                shingles, text_indices = similarity.shingle_sets(text_batch)
                shingles = shingles[np.argsort(text_indices)].view(np.int64)
                text_indices = np.sort(text_indices)
                nodes = batch["node"][rows].take(text_indices)
                sizes = np.bincount(text_indices)[text_indices]
                yield pa.record_batch(
                    {"node": nodes, "size": sizes, "shingle": shingles}
                )

    shingles_df = stash(
        texts.mapInArrow(extract_shingles, "node long, size long, shingle long")
    )
    doc_freq = col("count")
    with_freq = join_lookup(
        shingles_df,
        shingles_df.groupBy("shingle").count().filter(doc_freq > 1),
        ["shingle"],
        "left",
        spread_by=["node"],
    )
    rare = sort_array(
        collect_list(when(doc_freq <= max_rare_freq, struct(doc_freq, "shingle")))
    )["shingle"]
    return with_freq.groupBy("node", "size").agg(
        count_if(doc_freq > max_rare_freq).alias("common"), rare.alias("rare")
    )


def group_outlier_candidates(
    texts: DataFrame, similarity: Similarity, max_rare_freq: int
) -> tuple[DataFrame, DataFrame]:
    """Return the outlier ``node`` ids and small candidate groups that cover every near-duplicate pair of outliers.

    A shingle is rare if it occurs in at most ``max_rare_freq`` texts, which caps the size of a ``group``. Two nodes
    that are both flagged ``aloof`` within a group need not be compared in that group.
    """

    def meets_overlap(n_shingles: Column, min_ratio: float) -> Column:
        return n_shingles >= col("size") * (min_ratio - ROUNDING_TOLERANCE)

    min_ratio_any = similarity.threshold
    min_ratio_larger = 2 * similarity.threshold / (1 + similarity.threshold)
    outliers = stash(
        _build_shingle_profiles(texts, similarity, max_rare_freq).filter(
            ~meets_overlap(col("common"), min_ratio_larger)
        )
    )
    ranked = outliers.withColumn("shared", size("rare") + col("common"))
    ranked = ranked.select(
        "node", "size", "shared", posexplode("rare").alias("rank", "shingle")
    )
    n_remaining = col("shared") - col("rank")
    member = struct(
        "node", (~meets_overlap(n_remaining, min_ratio_larger)).alias("aloof")
    )
    groups = (
        ranked.filter(meets_overlap(n_remaining, min_ratio_any))
        .groupBy("shingle")
        .agg(collect_list(member).alias("members"))
    )
    groups = groups.filter("size(members) > 1 AND array_contains(members.aloof, false)")
    distinct_groups = groups.select(sort_array("members").alias("members")).distinct()
    return outliers.select("node"), distinct_groups.select(
        xxhash64("members").alias("group"), inline("members")
    )
