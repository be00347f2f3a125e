"""Exact substring deduplication: remove byte sequences that already occur in an earlier document.

1. Exact duplicate texts are reduced to their first occurrence. The merge in step 3 decides all other removals.
2. Candidate segments are shuffled by a partition key (``home``) that co-locates identical windows; see
   :mod:`padron.llm.anchors`.
3. The segments for a batch of keys are split into shards, whose Burrows-Wheeler transforms are merged. Intervals of
   the merged order that share a full window are duplicates, and each is kept only in its first document.
4. A key with too much data for one merge is salted into sub-partitions (*lanes*). Windows that remain after
   deduplication within each lane go through step 3 again, keyed by their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import ceil_div, total
from padron.llm import bwt
from padron.llm.anchors import AnchorSearch
from padron.llm.batches import (
    slice_by_budget,
    concat_ranges,
    run_start_mask,
    to_utf8_buffer,
    word_spans,
)
from padron.llm.corpus import (
    annotate,
    digest,
    doc_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from padron.operators.filters import holds
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import (
    materialize_with_metrics,
    ship_package,
    stash,
    choose_num_partitions,
)

# Lanes are sized as a fraction of the bytes a task scans at once. Small key groups are merged _MERGE_BYTES at a time.
_LANES_PER_SCAN = 8
_LANES_PER_BUCKET = 4
_MIN_LANE_WINDOWS = 32
_MERGE_BYTES = 256 * 1024
_SHARDS_PER_MERGE = 4

_SEGMENT_SCHEMA = "key binary, doc_id long, start long, home long, data binary"
_RESULT_SCHEMA = "key binary, doc_id long, start long, end long, data binary"
_SPANS_TYPE = "array<struct<start long, end long>>"


def _find_segment_duplicates(segments: pa.Table, length: int) -> pa.Table:
    """Return duplicate spans among the segments, plus spans (with ``data``) that still need a cross-lane check.

    Adjacent segments are likely duplicates, so they are sharded round-robin to avoid long ties when sorting a shard.
    """
    shard_indices = [
        np.arange(shard, len(segments), _SHARDS_PER_MERGE)
        for shard in range(_SHARDS_PER_MERGE)
    ]
    segments = segments.take(np.concatenate(shard_indices))
    data, offsets = to_utf8_buffer(segments["data"].combine_chunks())
    shards = np.split(data, offsets[np.cumsum(list(map(len, shard_indices)))])
    merged = bwt.merge(
        [bwt.transform(shard, length) for shard in shards if len(shard)], length
    )

    sizes = np.diff(offsets)
    is_window = concat_ranges(-sizes, sizes) <= -length
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), sizes)
    first_doc_ids = bwt.min_over_repeats(
        merged, np.where(is_window, doc_ids, np.iinfo(np.int64).max), length
    )
    duplicate_spans = word_spans(is_window & (first_doc_ids < doc_ids), offsets)
    is_salted = np.repeat(segments["lanes"].to_numpy() > 1, sizes)
    pending_spans = word_spans(
        is_window & is_salted & (first_doc_ids == doc_ids), offsets
    )
    spans = np.concatenate([duplicate_spans, pending_spans], axis=1) + [
        [0],
        [length - 1],
    ]
    contents = [None] * len(duplicate_spans[0]) + [
        data[start:end].tobytes() for start, end in spans.T[len(duplicate_spans[0]) :]
    ]
    rows = np.searchsorted(offsets, spans[0], "right") - 1
    start, end = spans - offsets[rows] + segments["start"].to_numpy()[rows]
    id_columns = {name: segments[name].take(rows) for name in ("key", "doc_id")}
    return pa.table(
        {
            **id_columns,
            "start": start,
            "end": end,
            "data": pa.array(contents, pa.binary()),
        }
    )


def _find_bucket_duplicates(segments: pa.Table, length: int) -> pa.Table:
    segments = segments.sort_by([("home", "ascending"), ("data", "ascending")])
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(segments["home"].to_numpy())), len(segments)
    )
    batches = slice_by_budget(
        np.diff(to_utf8_buffer(segments["data"].combine_chunks())[1][group_offsets]),
        _MERGE_BYTES,
    )
    return pa.concat_tables(
        _find_segment_duplicates(
            segments[group_offsets[batch.start] : group_offsets[batch.stop]], length
        )
        for batch in batches
    )


def _find_duplicates_across_lanes(
    segments: DataFrame, length: int, lane_bytes: int
) -> DataFrame:
    """Return the ``key``, ``doc_id``, ``start`` and ``end`` of duplicate spans, both within and across lanes."""
    spark = segments.sparkSession
    segments = stash(segments)
    groups = segments.groupBy("home").agg(
        total(octet_length("data")).alias("size"),
        (F.min("doc_id") < F.max("doc_id")).alias("contested"),
    )
    groups = groups.filter("contested").withColumn(
        "lanes", ceil_div(col("size"), lane_bytes)
    )
    groups, metrics = materialize_with_metrics(
        groups, size=total("size"), lanes=zeroifnull(F.max("lanes"))
    )
    num_buckets = max(
        metrics["size"] // (_LANES_PER_BUCKET * lane_bytes),
        choose_num_partitions(spark, 0),
    )
    salt = pmod(xxhash64("key", "doc_id", "start", lit(metrics["size"])), "lanes")
    salted = join_lookup(
        segments,
        groups.select("home", "lanes"),
        ["home"],
        spread_by=["doc_id", "start"],
    )
    salted = salted.withColumn("home", xxhash64("home", salt))
    salted = salted.withColumn("bucket", pmod("home", lit(num_buckets)).cast("int"))
    by_bucket = salted.repartitionById(
        choose_num_partitions(spark, num_buckets), "bucket"
    ).groupBy("bucket")
    lane_results = by_bucket.applyInArrow(
        lambda bucket: _find_bucket_duplicates(bucket, length), _RESULT_SCHEMA
    )
    if metrics["lanes"] <= 1:
        return lane_results.drop("data")

    lane_results = stash(lane_results)
    window_offset = explode(sequence(lit(0), octet_length("data") - length))
    windows = lane_results.withColumn("place", window_offset).selectExpr(
        "key",
        "doc_id",
        "start + place AS start",
        f"start + place + {length} AS end",
        f"substring(data, place + 1, {length}) AS data",
    )
    # Deduplicate windows per document, so that only one copy of each window remains per lane.
    distinct_windows = windows.select("data", "doc_id").distinct()
    window_segments = distinct_windows.selectExpr(
        "*", "data AS key", "0 AS start", "xxhash64(data) AS home"
    )
    duplicate_windows = _find_duplicates_across_lanes(
        window_segments, length, lane_bytes
    )
    cross_lane_spans = join_lookup(
        windows,
        duplicate_windows.selectExpr("key AS data", "doc_id"),
        ["data", "doc_id"],
        "semi",
        ["start"],
    )
    return (
        lane_results.filter("data IS NULL").unionByName(cross_lane_spans).drop("data")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the bytes that remain outside them."""
    results = []
    for text, text_spans in zip(texts, spans):
        if not text_spans.is_valid:
            results.append(None)
            continue
        starts, ends = (
            np.sort(column.to_numpy()) for column in text_spans.values.flatten()
        )
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        data = memoryview(text.as_buffer())
        kept_bytes = b"".join(
            data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])
        )
        results.append((list(zip(starts, ends)), kept_bytes))
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(
        results, pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of all spans to remove. Spans may overlap."""
    text = text_or_empty()
    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length(text) >= length)
    )
    metadata = stash(
        eligible_docs.select(
            doc_key().alias("key"),
            col("doc_id").cast("long"),
            digest(text).alias("digest"),
            xxhash64(text).alias("hash"),
            octet_length(text).cast("long").alias("size"),
        )
    )
    duplicate_digests = (
        metadata.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    with_first_id = join_lookup(
        metadata, duplicate_digests.drop("n"), ["digest"], "left", spread_by=["key"]
    )
    metadata = stash(
        with_first_id.select(
            "key", "hash", "size", holds(expr("doc_id > first")).alias("copy")
        ).distinct()
    )
    anchors = AnchorSearch.for_corpus(
        docs.sparkSession, metadata.agg(total("size")).first()[0], length
    )

    partition_keys = anchors.homes(
        eligible_docs.select(xxhash64(text).alias("hash"), "text")
    )
    candidates = (
        metadata.filter(~col("copy"))
        .join(partition_keys, "hash")
        .select("key", "homes")
    )
    texts = eligible_docs.select(
        col("doc_id").cast("long"), "text", doc_key().alias("key")
    ).dropDuplicates(["key"])
    segments = texts.join(candidates, "key").mapInArrow(
        anchors.stretches, _SEGMENT_SCHEMA
    )
    full_text_spans = metadata.filter("copy").selectExpr(
        "key", "0L AS start", "size AS end"
    )
    lane_bytes = max(anchors.scan_bytes // _LANES_PER_SCAN, _MIN_LANE_WINDOWS * length)
    return union_tables(
        full_text_spans,
        _find_duplicates_across_lanes(segments, length, lane_bytes).drop("doc_id"),
    )


def remove_duplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, removing ``length``-byte substrings found in an earlier document.

    Earlier means a lower ``doc_id``. Substrings are matched against the original input, and spans are maximal
    runs of UTF-8 bytes with an exclusive ``end``. A span may end mid-character, so decode ``kept_bytes`` with
    ``make_valid_utf8``. Duplicates within a document or between rows with the same id are kept. Rows with a
    null id are left intact and cause no removals elsewhere. Null and empty texts yield empty ``kept_bytes``. A
    long text is searched and merged in overlapping chunks, and needs a few times its size in memory.
    """
    if length < 2:
        raise ValueError(f"A repeat has at least 2 bytes, not {length}")
    ship_package(docs.sparkSession)
    spans_col = temp_column_name()
    spans = (
        _find_repeated_spans(docs, length)
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias(spans_col))
    )
    affected_text = when(col(spans_col).isNotNull(), col("text"))
    deduplicated = arrow_udf(
        _remove_spans, f"struct<spans {_SPANS_TYPE}, kept binary>"
    )(affected_text, spans_col)
    result = struct(
        coalesce(deduplicated["spans"], array()).alias("removed_spans"),
        coalesce(deduplicated["kept"], text_or_empty().cast("binary")).alias(
            "kept_bytes"
        ),
    )
    return with_struct_fields(annotate(docs, spans), result).drop(spans_col)
