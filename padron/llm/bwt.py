"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi
and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), it also computes the longest common
prefix (LCP) array and skips resolved blocks. Suffixes wrap around the end of their shard and are sorted by their
first ``depth`` bytes only, which is enough to find repeats of that length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from padron.llm.batches import run_start_mask

_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT with its suffix array (``places``) and LCP array (``common``), all in sorted suffix order."""

    bwt: np.ndarray
    places: np.ndarray
    common: np.ndarray


def _bytes_after_common_prefix(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each given row, count the key bytes that follow its common prefix with the previous key."""
    return np.searchsorted(_BYTE_STEPS, keys[rows] ^ keys[rows - 1], "right")


def transform(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Build the BWT of one shard, sorting tied suffixes by a few more bytes in each pass.

    Each 64-bit sort key packs the suffix's tie group id with as many of its next bytes as fit.
    """
    size = len(shard)
    words = np.ndarray(
        size + depth, ">u8", np.resize(shard, size + depth + 8), strides=(1,)
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    lcp = np.full(size, depth, np.int32)
    lcp[:1] = 0
    rows = np.arange(size)
    group_ids = np.zeros(size, np.uint64)
    prefix_len = 0
    while prefix_len < depth and len(rows):
        tied_suffixes = suffix_array[rows]
        width = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = (group_ids << 8 * width) | (
            words[tied_suffixes + prefix_len] >> 64 - 8 * width
        )
        order = np.argsort(keys)
        suffix_array[rows], keys, prefix_len = (
            tied_suffixes[order],
            keys[order],
            prefix_len + width,
        )
        is_start = run_start_mask(keys)
        splits = np.flatnonzero(is_start & ~run_start_mask(group_ids))
        lcp[rows[splits]] = np.minimum(
            prefix_len - _bytes_after_common_prefix(keys, splits), depth
        )
        still_tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        rows = rows[still_tied]
        group_ids = np.cumsum(is_start[still_tied], dtype=np.uint64)
    return BurrowsWheelerTransform(shard[suffix_array - 1], suffix_array, lcp)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge per-shard BWTs into the BWT of the concatenated shards without comparing suffixes again.

    The interleave maps each position in the merged order to a shard row. Each pass applies the last-to-first
    (LF) mapping several times in stable order, extending the sorted prefix by one byte per application.
    Each row propagates the last bytes of its sorted prefix, its *tail*. Adjacent rows are split in the pass where
    their tails differ, which determines their LCP. A block whose rows all come from one shard is already sorted
    and is skipped in later passes.
    """
    sizes = [len(shard.bwt) for shard in shards]
    offsets = np.cumsum([0, *sizes])
    size = int(offsets[-1])
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    bwt = np.concatenate([shard.bwt for shard in shards])
    lf_mapping = np.empty(size, np.intp)
    for shard, offset in zip(shards, offsets):
        lf_mapping[np.argsort(shard.bwt, kind="stable") + offset] = np.arange(
            offset, offset + len(shard.bwt)
        )
    # Each pass processes as many bytes as fit in a 64-bit key alongside a row index.
    index_bits = size.bit_length()
    width = (64 - index_bits) // 8
    multi_step_lf = np.arange(size)
    preceding_bytes = np.zeros(size, np.uint64)
    for step in range(width):
        preceding_bytes |= (
            bwt.take(multi_step_lf).astype(np.uint64) << index_bits + 8 * step
        )
        multi_step_lf = lf_mapping.take(multi_step_lf)

    interleave = np.arange(size)
    lcp = np.full(size, depth, np.int32)
    is_active = np.ones(size, bool)
    slots = np.arange(size)
    rows = np.arange(size)
    tails = None
    was_start = np.arange(size) == 0
    lcp[:1] = 0
    for prefix_len in range(width, depth + width, width):
        if not len(slots):
            break
        mapped_rows = multi_step_lf.take(rows)
        active_indices = np.flatnonzero(is_active.take(mapped_rows))
        sorted_keys = np.sort(
            preceding_bytes.take(rows.take(active_indices))
            | active_indices.view(np.uint64)
        )
        active_indices = (sorted_keys & (1 << index_bits) - 1).view(np.intp)
        interleave[slots] = rows = mapped_rows.take(active_indices)
        tails = (
            sorted_keys >> index_bits if tails is None else tails.take(active_indices)
        )
        is_start = run_start_mask(tails) | was_start
        splits = np.flatnonzero(is_start & ~was_start)
        lcp[slots.take(splits)] = np.minimum(
            prefix_len - _bytes_after_common_prefix(tails, splits), depth
        )

        block_ids = np.cumsum(is_start)
        is_mixed = np.zeros(block_ids[-1] + 1, bool)
        is_mixed[
            block_ids.take(
                np.flatnonzero(run_start_mask(shard_ids.take(rows)) & ~is_start)
            )
        ] = True
        is_mixed = is_mixed.take(block_ids)
        is_active[rows.compress(~is_mixed)] = False
        remaining = np.flatnonzero(is_mixed)
        slots = slots.take(remaining)
        was_start = is_start.take(remaining)

    shard_lcp = np.concatenate([shard.common for shard in shards]).take(interleave)
    suffix_positions = np.concatenate(
        [shard.places + offset for shard, offset in zip(shards, offsets)]
    )
    lcp = np.where(run_start_mask(shard_ids.take(interleave)), lcp, shard_lcp)
    return BurrowsWheelerTransform(
        bwt.take(interleave), suffix_positions.take(interleave), lcp
    )


def min_over_repeats(
    index: BurrowsWheelerTransform, values: np.ndarray, depth: int
) -> np.ndarray:
    """For each position, return the minimum value over all positions that start with the same ``depth`` bytes."""
    interval_starts = np.flatnonzero(index.common < depth)
    interval_mins = np.minimum.reduceat(values[index.places], interval_starts)
    result = np.empty_like(values)
    result[index.places] = np.repeat(
        interval_mins, np.diff(interval_starts, append=len(values))
    )
    return result
