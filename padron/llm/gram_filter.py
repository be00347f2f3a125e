"""Compact filter over all benchmark q-grams, used to find text regions that may contain a passage.

It applies the q-gram lemma without diagonals. Each q-gram is weighted by its fraction of the hits a match requires,
so a match lies in a short window whose weights sum to at least 1. Each q-gram hashes to two slots and takes the lower
weight. Hash collisions can only increase weights, so a saturated filter has more false positives but no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, shiftleft, shiftrightunsigned

from padron.functions.numbers import int_div
from padron.llm.batches import (
    ALNUM_WORD_PATTERN,
    NormalizedTexts,
    SpanHasher,
    iter_text_chunks,
)
from padron.llm.passages import MatchRules

_FULL_SHARE = 255
_SLOTS_PER_GRAM = 32
_SEGMENT_SLOTS = 1 << 20

# Sentinel letter not used in any language. A long run of it prevents matches from spanning separate regions.
_SEPARATOR = "ƻ"


@dataclass(frozen=True)
class GramFilter:
    """Table of 2 ** ``bits`` one-byte weights, indexed by the leading bits of each half of a q-gram's hash."""

    weights: np.ndarray
    bits: int
    rules: MatchRules

    @classmethod
    def build(
        cls, grams: DataFrame, n_grams: int, max_bytes: int, rules: MatchRules
    ) -> GramFilter:
        """Build the filter from each ``gram`` and its match ``bound``. Executors fill the table in segments."""

        def build_segment(slots: pa.Table) -> pa.Table:
            segment = np.zeros(min(1 << bits, _SEGMENT_SLOTS), np.uint8)
            weights = (-(-_FULL_SHARE // slots["bound"].to_numpy())).astype(np.uint8)
            np.maximum.at(segment, slots["slot"].to_numpy() % _SEGMENT_SLOTS, weights)
            return pa.table(
                {"segment": slots["segment"][:1], "weights": [segment.tobytes()]}
            )

        bits = max(
            min(
                (_SLOTS_PER_GRAM * n_grams).bit_length(), max_bytes.bit_length() - 1, 32
            ),
            1,
        )
        slot_pair = array(
            *(
                shiftrightunsigned(shiftleft("gram", shift), 64 - bits)
                for shift in (0, 32)
            )
        )
        slots = grams.select(explode(slot_pair).alias("slot"), "bound")
        segments = slots.withColumn(
            "segment", int_div(col("slot"), _SEGMENT_SLOTS)
        ).groupBy("segment")
        table = np.zeros(1 << bits, np.uint8)
        for segment_id, segment_bytes in segments.applyInArrow(
            build_segment, "segment long, weights binary"
        ).collect():
            table[segment_id * _SEGMENT_SLOTS :][: len(segment_bytes)] = np.frombuffer(
                segment_bytes, np.uint8
            )
        return cls(table, bits, rules)

    def _hits(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the q-grams in any window whose weights reach ``_FULL_SHARE``."""
        grams = SpanHasher(normalized.points).grams(self.rules.q)
        shift = 64 - self.bits
        first_weights = self.weights.take((grams >> shift).view(np.int64))
        positions = np.flatnonzero(first_weights > 0)
        weights = np.minimum(
            first_weights[positions],
            self.weights.take((grams[positions] << 32 >> shift).view(np.int64)),
        )
        positions = positions[weights > 0]
        prefix_sums = np.cumsum([0, *weights[weights > 0].tolist()])
        stops = np.searchsorted(
            positions, positions + self.rules.reach - self.rules.q, "right"
        )
        covered_until = np.maximum.accumulate(
            np.where(prefix_sums[stops] - prefix_sums[:-1] >= _FULL_SHARE, stops, 0)
        )
        positions = positions[covered_until > np.arange(len(positions))]
        return positions, grams[positions]

    def screen(self, texts: pa.Array) -> tuple[list[int], list[str], list[np.ndarray]]:
        """Return candidate row indices, their texts masked outside the candidate regions, and their matched q-grams."""
        regions = defaultdict(list)
        hits = defaultdict(list)
        margin = self.rules.reach + 1
        for rows, chunk_offset, chunk in iter_text_chunks(
            texts, ALNUM_WORD_PATTERN, self.rules.reach
        ):
            normalized = NormalizedTexts.of(chunk)
            positions, grams = self._hits(normalized)
            bounds = np.searchsorted(positions, normalized.offsets)
            for i in np.flatnonzero(np.diff(bounds)):
                row_positions = positions[bounds[i] : bounds[i + 1]]
                is_gap = np.diff(row_positions) > margin
                endpoints = [
                    row_positions[np.append(True, is_gap)] - margin,
                    row_positions[np.append(is_gap, True)] + margin,
                ]
                endpoints = normalized.origins[
                    np.clip(
                        endpoints, normalized.offsets[i], normalized.offsets[i + 1] - 1
                    )
                ]
                regions[rows[i]] += (
                    endpoints.T + [0, 1] + chunk_offset - normalized.original_offsets[i]
                ).tolist()
                hits[rows[i]].append(grams[bounds[i] : bounds[i + 1]])
        masked_texts = [
            self._blank(texts[row].as_py(), spans) for row, spans in regions.items()
        ]
        return (
            list(regions),
            masked_texts,
            [np.unique(np.concatenate(hashes)) for hashes in hits.values()],
        )

    def _blank(self, text: str, regions: list[list[int]]) -> str:
        """Mask text outside the regions. Padding with spaces preserves offsets and compresses well in a shuffle."""
        separator = f" {_SEPARATOR * self.rules.reach} "
        parts = []
        cursor = 0
        for start, stop in [*sorted(regions), (len(text), len(text))]:
            if start - cursor > len(separator):
                parts.append(separator.ljust(start - cursor))
                cursor = start
            parts.append(text[cursor:stop])
            cursor = max(cursor, stop)
        return "".join(parts)
