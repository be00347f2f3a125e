"""Word shingling, MinHash signatures, candidate pair pruning and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from padron.llm.batches import (
    SPACE,
    SpanHasher,
    batch_by_bytes,
    iter_text_chunks,
    concat_ranges,
    run_start_mask,
    mix64,
    to_utf8_buffer,
    word_spans,
)
from padron.llm.corpus import WORD_PATTERN

# Signature values compared per pruning round, and shingles per batch when computing exact overlaps.
_VALUES_PER_ROUND = 32
_SHINGLE_BATCH_SIZE = 2048

# Margin that exact bounds allow for floating-point error in a threshold.
ROUNDING_TOLERANCE = 1e-9


def as_matrix(signatures: pa.Array) -> np.ndarray:
    return to_utf8_buffer(signatures)[0].reshape(len(signatures), -1)


@dataclass(frozen=True)
class Similarity:
    """Detects near-duplicates: texts whose lowercase word shingle sets have Jaccard similarity >= ``threshold``.

    A signature has ``bands`` bands of ``band_values`` one-byte MinHash values. With the defaults, a pair exactly
    at the threshold shares no band with probability 3e-6. A candidate pair is pruned as soon as its
    probability of reaching the threshold falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def shingles(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, shingle counts and 64-bit hashes per chunk. Texts with too few words form one shingle."""
        for rows, _, chunk in iter_text_chunks(
            texts, WORD_PATTERN, self.shingle_words - 1
        ):
            data, offsets = to_utf8_buffer(pc.utf8_lower(chunk))
            starts, ends = word_spans(
                (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
            )
            word_hashes = mix64(SpanHasher(data).spans(starts, ends))
            bounds = np.searchsorted(starts, offsets)
            counts = np.maximum(np.diff(bounds) - self.shingle_words + 1, 1)
            shingle_starts = concat_ranges(bounds[:-1], counts)
            shingle_ends = np.minimum(
                shingle_starts + self.shingle_words, np.repeat(bounds[1:], counts)
            )
            yield rows, counts, mix64(
                SpanHasher(word_hashes).spans(shingle_starts, shingle_ends)
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, row index) pairs as two arrays, sorted by hash."""
        rows, counts, shingles = map(np.concatenate, zip(*self.shingles(texts)))
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        row_ids = np.repeat(rows, counts)[order]
        distinct_mask = run_start_mask(shingles, row_ids)
        return shingles[distinct_mask], row_ids[distinct_mask]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the MinHash signature of each text as bytes."""
        multipliers = (
            mix64(np.arange(1, self.values + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.full(
            (len(texts), self.values), np.iinfo(np.uint32).max, np.uint32
        )
        signature_matrix = np.empty(min_hashes.shape, np.uint8)
        for rows, counts, shingles in self.shingles(texts):
            shingles, starts = (
                shingles.astype(np.uint32) | 1,
                np.cumsum(counts) - counts,
            )
            chunk_mins = np.array(
                [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            min_hashes[rows] = np.minimum(min_hashes[rows], chunk_mins.T)
            signature_matrix[rows] = mix64(min_hashes[rows].astype(np.uint64)).astype(
                np.uint8
            )
        return pa.array([row.tobytes() for row in signature_matrix], pa.binary())

    def chance_of_link(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability, under a uniform prior, that a pair's similarity reaches the threshold."""
        rate = self.threshold + (1 - self.threshold) / 256
        trials = n_compared + 1
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(n_matches + 1)
        )

    @cached_property
    def _looks(self) -> list[tuple[slice, int]]:
        """The signature slice for each pruning round, with the minimum cumulative matches needed to keep a pair."""
        rounds = []
        for start in range(0, self.values, _VALUES_PER_ROUND):
            stop = min(start + _VALUES_PER_ROUND, self.values)
            min_matches = next(
                (
                    n
                    for n in range(stop)
                    if self.chance_of_link(n, stop) >= self.tolerance
                ),
                stop,
            )
            rounds.append((slice(start, stop), min_matches))
        return rounds

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop unlikely candidate pairs (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012)."""
        match_counts = np.zeros(len(left), np.int64)
        for segment, min_matches in self._looks:
            match_counts += (
                signatures[left, segment] == signatures[right, segment]
            ).sum(axis=1, dtype=np.uint8)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right

    def verify(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose exact Jaccard similarity over full shingle sets reaches the threshold."""
        shingles, row_ids = self.shingle_sets(texts)
        is_run_start = run_start_mask(shingles)
        sizes = np.bincount(row_ids, minlength=len(texts))

        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        row_ids = row_ids[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        overlaps = np.zeros(len(left), np.int64)
        for batch_start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
            low, high = np.searchsorted(
                columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
            )
            incidence_matrix = np.zeros(
                (len(texts), columns[high - 1] - batch_start + 1), np.float32
            )
            incidence_matrix[row_ids[low:high], columns[low:high] - batch_start] = 1
            overlaps += (incidence_matrix @ incidence_matrix.T)[left, right].astype(
                np.int64
            )
        is_similar = (
            overlaps / (sizes[left] + sizes[right] - overlaps) >= self.threshold
        )
        return left[is_similar], right[is_similar]

    def usual_signature(self, signatures: pa.Array) -> bytes:
        """Return the consensus signature: the most frequent value at each position."""
        return bytes(
            int(np.bincount(values).argmax()) for values in as_matrix(signatures).T
        )

    def agree_with(self, signatures: pa.Array, consensus: bytes) -> np.ndarray:
        """Flag signatures that match a :meth:`usual_signature` in at least a ``threshold`` fraction of positions."""
        return (as_matrix(signatures) == np.frombuffer(consensus, np.uint8)).mean(
            axis=1
        ) >= self.threshold

    def usual_shingles(self, texts: pa.Array) -> bytes:
        """Return the consensus shingles: those that occur in more than half of the texts."""
        shingles, doc_freqs = np.unique(self.shingle_sets(texts)[0], return_counts=True)
        return shingles[2 * doc_freqs > len(texts)].tobytes()

    def close_to(self, texts: pa.Array, consensus: bytes) -> np.ndarray:
        """Flag texts close enough to the :meth:`usual_shingles` that any two are guaranteed to be near-duplicates.

        If two texts lack m and m' of the c consensus shingles and have e and e' extra ones, their intersection is
        at least c - m - m' and their union at most c + e + e'. The ratio reaches the threshold t if
        m + te <= (1 - t)c / 2 for each text.
        """
        consensus = np.frombuffer(consensus, np.uint64)
        is_close = np.zeros(len(texts), bool)
        for rows, batch in batch_by_bytes(texts):
            shingles, row_ids = self.shingle_sets(batch)
            overlaps = np.bincount(
                row_ids,
                np.searchsorted(consensus, shingles, "right")
                - np.searchsorted(consensus, shingles),
            )
            distance = (
                len(consensus)
                - overlaps
                + self.threshold * (np.bincount(row_ids) - overlaps)
            )
            is_close[rows] = 2 * distance < (
                1 - self.threshold - ROUNDING_TOLERANCE
            ) * len(consensus)
        return is_close
