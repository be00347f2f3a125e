"""Pack documents into fixed-length training sequences using multiway differencing.

Documents are tokenized once, chunked if they exceed the context window, and hash-partitioned into *pools* of a few
hundred windows each. Each pool is a bin-packing problem solved by one task. Its chunks are balanced across windows by
the largest differencing method (Karmarkar and Karp, "The differencing method of set partitioning", 1982),
starting from the minimum possible number of windows and adding one whenever a window overflows.

Token ids are shuffled only once. No step depends on how the input is partitioned.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import total
from padron.llm.batches import concat_ranges, to_utf8_buffer
from padron.llm.corpus import get_shuffle_partitions, text_or_empty
from padron.llm.repeated_rows import DuplicateRows
from padron.llm.tokens import TOKEN_ID_DTYPE, iter_token_ids
from padron.llm.vocabularies import resolve_vocabulary_path
from padron.session import ship_package

# Per-document overhead added to the text size, so that empty documents cannot overload a pool.
_DOCUMENT_BYTES = 64

# Maximum duplicates of a row that may share a key, and so a pool. Above this, keys are salted to avoid skew.
_REPEATS_PER_GROUP = 64

# Token ids are shuffled as two 16-bit halves. For most vocabularies the high halves are all 0 and compress away.
_HALF_ID_DTYPE = np.dtype("<u2")

_CHUNK_SCHEMA = (
    "key long, doc_id long, start long, doc_tokens long, low binary, high binary"
)
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{' long, '.join(_PIECE_FIELDS)} long>>"


@dataclass(frozen=True)
class Packing:
    """Packing configuration: tokens per window, the end-of-document and padding token ids, and the padding limit.

    A document that fits in a window is not split unless its pool's padding fraction would exceed ``max_padding``;
    at 1 it is never split. ``pool_bytes`` is the amount of text packed together, which bounds memory per task.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    max_padding: float = 0.03
    pool_bytes: int = 4 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "Packing needs a positive capacity and pool size, and a padding share from 0 to 1"
            )

    def padded(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the padded sequence lengths. A sequence whose length is a power of two needs no padding."""
        return np.where(n_tokens & (n_tokens - 1), self.capacity, n_tokens)


def partition_by_differencing(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Assign each item a zero-based window index so that the window loads are nearly equal.

    Each item starts as its own partial partition. The two partitions with the largest difference between their
    maximum and minimum loads are merged, pairing the fullest windows of one with the emptiest of the other, until
    one remains. A partition is stored as a heap of its non-empty windows, so merge cost scales with the smaller one.
    """
    partitions = [
        (-length, item, length, [(length, item)])
        for item, length in enumerate(lengths.tolist())
    ]
    heapify(partitions)
    parents = list(range(len(lengths)))
    while len(partitions) > 1:
        (_, tiebreaker, max_load, loads), (_, _, other_max_load, other_loads) = heappop(
            partitions
        ), heappop(partitions)
        if len(loads) < len(other_loads):
            loads, other_loads = other_loads, loads
        other_loads.sort()
        max_load = max(max_load, other_max_load)
        n_overlapping = max(len(loads) + len(other_loads) - n_windows, 0)
        for i in reversed(range(n_overlapping)):
            (load, item), (other_load, other_item) = heappop(loads), other_loads[i]
            other_loads[i], parents[other_item] = (load + other_load, item), item
            max_load = max(max_load, load + other_load)
        for window in other_loads:
            heappush(loads, window)
        min_load = loads[0][0] if len(loads) == n_windows else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, loads))
    roots = np.array(parents, np.int64)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def _assign_windows(lengths: np.ndarray, packing: Packing) -> np.ndarray:
    """Assign each chunk to a window. Windows overflow only if adding another would exceed the padding limit."""
    is_partial = lengths < packing.capacity
    n_tokens = lengths.sum()
    n_full = len(lengths) - is_partial.sum()
    windows = np.cumsum(~is_partial) - 1
    n_windows = math.ceil(n_tokens / packing.capacity)
    while True:
        windows[is_partial] = n_full + partition_by_differencing(
            lengths[is_partial], n_windows - n_full
        )
        n_windows += 1
        fits = np.bincount(windows, lengths).max() <= packing.capacity
        if fits or n_tokens < (1 - packing.max_padding) * n_windows * packing.capacity:
            return windows


def plan_windows(lengths: np.ndarray, packing: Packing) -> np.ndarray:
    """Return the packing plan as a matrix with one column per piece, sorted by window and offset.

    The rows are window, offset in the window, chunk index, start in the chunk and length. A window's overflow is
    split off the end of its longest chunks and moved into the free space of other windows.
    """
    windows = _assign_windows(lengths, packing)
    loads = np.bincount(windows, lengths).astype(np.int64)
    chunk_indices = np.lexsort((lengths, windows))
    windows = windows[chunk_indices]
    lengths = lengths[chunk_indices]
    offsets = np.cumsum(lengths) - lengths - (np.cumsum(loads) - loads)[windows]
    clipped_lengths = np.clip(packing.capacity - offsets, 0, lengths)
    retained_pieces = np.array(
        [
            windows,
            offsets,
            chunk_indices,
            np.zeros_like(clipped_lengths),
            clipped_lengths,
        ]
    )

    windows_by_load = np.argsort(loads, kind="stable")
    cum_overflow = np.cumsum(lengths - clipped_lengths)
    cum_free = np.cumsum(np.maximum(packing.capacity - loads[windows_by_load], 0))
    bounds = np.unique([0, *cum_overflow, *cum_free[cum_free < cum_overflow[-1]]])
    source, target = (
        np.searchsorted(ends, bounds[:-1], "right") for ends in (cum_overflow, cum_free)
    )
    overflow_pieces = np.array(
        [
            windows_by_load[target],
            packing.capacity - (cum_free[target] - bounds[:-1]),
            chunk_indices[source],
            lengths[source] - (cum_overflow[source] - bounds[:-1]),
            np.diff(bounds),
        ]
    )
    pieces = np.concatenate(
        [retained_pieces[:, clipped_lengths > 0], overflow_pieces], axis=1
    )
    return pieces[:, np.lexsort(pieces[1::-1])]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], vocabulary_path: str, packing: Packing
) -> Iterator[pa.RecordBatch]:
    """Tokenize the documents and split each into window-sized chunks plus a remainder."""
    for batch in batches:
        for rows, ids, bounds in iter_token_ids(batch["text"], vocabulary_path):
            ids = np.insert(ids, bounds[1:], packing.end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // packing.capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * packing.capacity
            chunk_offsets = np.append(
                bounds[doc_indices] + doc_indices + starts, len(ids)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(doc_indices),
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "doc_tokens": doc_lengths[doc_indices],
                    "low": _to_binary_array(ids.astype(_HALF_ID_DTYPE), chunk_offsets),
                    "high": _to_binary_array(
                        (ids >> 16).astype(_HALF_ID_DTYPE), chunk_offsets
                    ),
                }
            )


def _pack_pool(pool: pa.Table, n_pools: int, packing: Packing) -> pa.Table:
    pool = (
        pool.sort_by([("key", "ascending"), ("start", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    (low, bounds), (high, _) = to_utf8_buffer(pool["low"]), to_utf8_buffer(pool["high"])
    ids = high.view(_HALF_ID_DTYPE).astype(TOKEN_ID_DTYPE) << 16 | low.view(
        _HALF_ID_DTYPE
    )
    bounds = bounds // _HALF_ID_DTYPE.itemsize
    windows, offsets, chunk_indices, starts_in_chunk, lengths = plan_windows(
        np.diff(bounds), packing
    )
    n_tokens = np.bincount(windows, lengths).astype(np.int64)
    sequences = np.full(
        (len(n_tokens), packing.capacity), packing.pad_id, TOKEN_ID_DTYPE
    )
    for window, offset, start, length in np.array(
        [windows, offsets, bounds[chunk_indices] + starts_in_chunk, lengths]
    ).T.tolist():
        sequences[window, offset : offset + length] = ids[start : start + length]
    starts_in_doc = pool["start"].to_numpy()[chunk_indices] + starts_in_chunk
    pieces = pa.StructArray.from_arrays(
        [
            pool["doc_id"].take(chunk_indices),
            starts_in_doc,
            lengths,
            pool["doc_tokens"].take(chunk_indices),
            offsets,
        ],
        _PIECE_FIELDS,
    )
    return pa.table(
        {
            "sequence_id": np.arange(len(n_tokens)) * n_pools + pool["pool"][0].as_py(),
            "n_tokens": n_tokens,
            "ids": pa.array(
                [
                    row[:size].tobytes()
                    for row, size in zip(sequences, packing.padded(n_tokens))
                ],
                pa.binary(),
            ),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(windows, np.arange(len(n_tokens) + 1)), pieces
            ),
        }
    )


def pack_sequences(
    docs: DataFrame, vocabulary: str | os.PathLike, packing: Packing = Packing()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, unpadded ``n_tokens``, padded ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. A piece covers ``length`` of the ``doc_tokens`` tokens in
    document ``doc_id``, beginning at ``start``, and is placed at ``offset`` in the sequence. Every token of every row
    is in exactly one piece. Sequence ids are interleaved across pools, so the highest ids have gaps.

    A null or empty text yields only the end-of-document token, and a long text fills whole windows first. Duplicate
    rows are all packed, a null ``doc_id`` stays null, and other columns are ignored. Ties are broken by hash, so the
    output is deterministic. Empty input produces no sequences. Tokenizing a text uses about 10 times its size in memory.
    """
    spark = docs.sparkSession
    vocabulary_path = resolve_vocabulary_path(vocabulary)
    rows = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = rows.withColumn("key", xxhash64("doc_id", "text"))
    counts = rows.groupBy("key").agg(
        count("*").alias("repeats"),
        F.sum(octet_length("text").cast("long") + _DOCUMENT_BYTES).alias("size"),
    )
    total_bytes, max_repeats = counts.agg(
        total("size"), zeroifnull(F.max("repeats"))
    ).first()
    if max_repeats > _REPEATS_PER_GROUP:
        rows = DuplicateRows(counts, max_repeats).number(rows, "key", "repeat")
        rows = rows.withColumn("key", xxhash64("key", "repeat"))

    ship_package(spark)
    n_pools = max(round(total_bytes / packing.pool_bytes), 1)
    chunks = rows.mapInArrow(
        lambda batches: _tokenize_and_chunk(batches, vocabulary_path, packing),
        _CHUNK_SCHEMA,
    )
    pooled = chunks.withColumn(
        "pool", pmod(xxhash64("key", "start"), lit(n_pools)).cast("int")
    )
    grouped = pooled.repartitionById(
        min(n_pools, get_shuffle_partitions(spark)), "pool"
    ).groupBy("pool")
    return grouped.applyInArrow(
        lambda pool: _pack_pool(pool, n_pools, packing), _SEQUENCE_SCHEMA
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, byte_length = (
        (col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, byte_length))
