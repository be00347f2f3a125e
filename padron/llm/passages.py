"""Task-level search for passages of benchmark items in a batch of texts, using a q-gram filter.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the document, on neighbouring diagonals. With one whole-word edit, this holds for the rest of the passage.
Each item's q-grams are indexed once. A window slides along overlapping bands of diagonals, one character at
a time, and only passages that reach the threshold undergo banded alignment. There are no false negatives (Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from padron.llm.batches import (
    ALNUM_WORD_PATTERN,
    SPACE,
    NormalizedTexts,
    SpanHasher,
    batch_by_bytes,
    slice_by_budget,
    iter_text_chunks,
    concat_ranges,
    run_start_mask,
    mix64,
    word_spans,
)

_HIT_BATCH_SIZE = 500_000
_CELL_BATCH_SIZE = 100_000

# Q-gram length and hash width in bits for the second, finer filter applied before alignment.
_FINE_Q = 3
_FINE_BITS = 11


@dataclass(frozen=True)
class MatchRules:
    """Matching criteria for benchmark leaks. Lengths refer to normalized text, which ignores case and punctuation.

    A passage is any ``passage_chars`` consecutive characters of an item; a shorter item is a single passage. Items
    under ``min_chars`` must match exactly, on word boundaries. Items under ``q`` have no q-grams and never match.

    One edit per passage may replace, delete or insert a whole word of up to ``max_word_chars``. The rest of
    the passage must then have at least ``min_chars``, and the edit percentage applies to that remainder.

    A leak is summarized from the item's passages with the fewest edits. ``every_passage`` includes all matching
    passages instead, which requires many more alignments and finds the same leaks.
    """

    passage_chars: int = 64
    min_chars: int = 32
    max_edit_pct: int = 5
    q: int = 12
    max_word_chars: int = 32
    every_passage: bool = False

    def __post_init__(self) -> None:
        if (
            self.min_shared(
                np.arange(self.min_chars, self.passage_chars + 1), self.q
            ).min()
            < 1
        ):
            raise ValueError(
                f"{self.max_edit_pct}% of edits can destroy every {self.q}-gram; choose a smaller q"
            )

    def max_edits(self, lengths: np.ndarray | int) -> np.ndarray | int:
        return lengths * self.max_edit_pct // 100

    def min_shared(self, lengths: np.ndarray, q: int) -> np.ndarray:
        return lengths + 1 - q * (self.max_edits(lengths) + 1)

    def word_edits(self, lengths: np.ndarray, word_chars: np.ndarray) -> np.ndarray:
        """Return the cost of a whole-word edit: one, plus the edit budget contributed by the word's characters."""
        remaining = lengths - word_chars
        budget = self.max_edits(lengths)
        allowed = (remaining >= self.min_chars) & (word_chars <= self.max_word_chars)
        return 1 + budget - np.where(allowed, self.max_edits(remaining), 0)

    @property
    def drift(self) -> int:
        """Maximum distance between the diagonals of a single match."""
        return self.max_edits(self.passage_chars) + self.max_word_chars

    @property
    def reach(self) -> int:
        """Maximum number of text characters that a single match can span."""
        return self.passage_chars + self.drift


def _hash_fine_grams(code_points: np.ndarray) -> np.ndarray:
    return (mix64(SpanHasher(code_points).grams(_FINE_Q)) >> 64 - _FINE_BITS).astype(
        np.int16
    )


class PassageIndex:
    """Q-gram index over benchmark items. A passage is identified by its start offset in their normalized text."""

    def __init__(self, items: pa.Array, rules: MatchRules) -> None:
        normalized = NormalizedTexts.of(items)
        self.rules = rules
        self.points = np.append(normalized.points, np.uint32(SPACE))
        self.items = np.repeat(
            np.arange(len(items), dtype=np.int32), np.diff(normalized.offsets)
        )
        item_chars = np.diff(normalized.offsets) - (
            self.points[normalized.offsets[1:] - 1] == SPACE
        )
        self.lengths = np.minimum(item_chars, rules.passage_chars)
        self.first_passages = normalized.offsets[:-1]
        self.last_passages = self.first_passages + item_chars - self.lengths

        starts, ends = word_spans(normalized.points != SPACE, normalized.offsets)
        max_word_lengths = np.zeros(len(items), np.int64)
        np.maximum.at(max_word_lengths, self.items[starts], ends - starts)

        def min_shared_grams(q: int) -> np.ndarray:
            """Return the minimum number of q-grams a match shares with each item, whichever word is edited."""
            remainders = (
                self.lengths - np.minimum(max_word_lengths, n)
                for n in range(rules.max_word_chars + 1)
            )
            fuzzy_bound = reduce(
                np.minimum,
                (
                    rules.min_shared(np.maximum(n, rules.min_chars), q)
                    for n in remainders
                ),
            )
            return np.where(
                item_chars < rules.min_chars, item_chars + 1 - q, fuzzy_bound
            )

        self.min_shared, self.min_fine, self.fine_grams = (
            min_shared_grams(rules.q),
            min_shared_grams(_FINE_Q),
            _hash_fine_grams(self.points),
        )
        positions = concat_ranges(
            self.first_passages, np.maximum(item_chars - rules.q + 1, 0)
        )
        grams = SpanHasher(self.points).grams(rules.q)[positions]
        order = np.argsort(grams)
        self.gram_places = positions[order]
        self.grams, self.gram_starts, self.gram_counts = np.unique(
            grams[order], True, return_counts=True
        )
        # Prefilter on the leading hash bits, which rejects most of a document's q-grams in a single lookup.
        self.shift = 64 - (16 * len(self.grams) + 1).bit_length()
        self.maybe = np.zeros(1 << (64 - self.shift), bool)
        self.maybe[self.grams >> self.shift] = True

    def gram_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each of ``grams``, the lowest match threshold among its items and its largest share of one.

        The share exceeds 1 / threshold when an item repeats the q-gram.
        """
        items = self.items[self.gram_places]
        gram_ids = np.repeat(np.arange(len(self.grams)), self.gram_counts)
        _, pairs, repeats = np.unique(
            gram_ids * len(self.lengths) + items,
            return_inverse=True,
            return_counts=True,
        )
        bounds = self.min_shared[items]
        starts = self.gram_starts
        return np.minimum.reduceat(bounds, starts), np.maximum.reduceat(
            repeats[pairs] / bounds, starts
        )

    def _shared_grams(
        self, normalized: NormalizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text id, position and q-gram id of every occurrence of an indexed q-gram."""
        grams = SpanHasher(normalized.points).grams(self.rules.q)
        positions = np.flatnonzero(
            self.maybe.take((grams >> self.shift).view(np.int64))
        )
        gram_ids = np.searchsorted(self.grams, grams[positions])
        text_ids = np.searchsorted(normalized.offsets[1:], positions, "right")
        is_hit = self.grams.take(gram_ids, mode="clip") == grams[positions]
        is_hit &= positions + self.rules.q <= normalized.offsets[text_ids + 1]
        return text_ids[is_hit], positions[is_hit], gram_ids[is_hit]

    def _candidates(
        self, text_ids: np.ndarray, positions: np.ndarray, gram_ids: np.ndarray
    ) -> np.ndarray:
        """Return (text, passage, min diagonal, max diagonal, shared q-grams) columns where a band meets the threshold.

        Bands are two steps wide. Hits are sorted on a single key: band first, then position in the benchmark.
        An item's q-gram counts once per band, however often the text repeats it.
        """
        counts = self.gram_counts[gram_ids]
        step = self.rules.drift + 1
        size = len(self.points)
        text_ids = np.repeat(text_ids, counts)
        item_positions = self.gram_places[
            concat_ranges(self.gram_starts[gram_ids], counts)
        ]
        diagonals = np.repeat(positions, counts) - item_positions
        # Offset each text so that no window contains hits from two texts.
        upper_keys = (
            diagonals + text_ids * (self.rules.passage_chars + 2 * step)
        ) // step * size + item_positions
        keys = np.concatenate([upper_keys, upper_keys - size])
        order = np.argsort(keys)
        hits, run_starts = order % len(upper_keys), np.flatnonzero(
            run_start_mask(keys[order])
        )
        min_diag, max_diag = (
            ufunc.reduceat(diagonals[hits], run_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        keys, hits = keys[order[run_starts]], hits[run_starts]

        # For each hit, find the passages where it is the first hit and enough others follow.
        item_positions, items = item_positions[hits], self.items[item_positions[hits]]
        band_offsets = keys - item_positions
        max_offsets = self.lengths[items] - self.rules.q
        threshold_keys = np.append(keys, keys[-1] + size).take(
            np.arange(len(keys)) + self.min_shared[items] - 1, mode="clip"
        )
        prev_keys = np.append(keys[0] - size, keys[:-1])
        earliest = np.maximum(
            np.maximum(prev_keys + 1, threshold_keys - max_offsets) - band_offsets,
            self.first_passages[items],
        )
        n_passages = np.maximum(
            np.minimum(item_positions, self.last_passages[items]) - earliest + 1, 0
        )
        starts = np.repeat(np.arange(len(keys)), n_passages)
        passages = concat_ranges(earliest, n_passages)
        stops = np.searchsorted(
            keys, band_offsets[starts] + passages + max_offsets[starts], "right"
        )

        windows = np.column_stack([starts, stops]).ravel()
        min_diag = np.minimum.reduceat(np.append(min_diag, 0), windows)[::2]
        max_diag = np.maximum.reduceat(np.append(max_diag, 0), windows)[::2]
        candidates = np.array(
            [text_ids[hits[starts]], passages, min_diag, max_diag, stops - starts]
        )
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        return candidates[:, run_start_mask(*candidates)]

    def _align(
        self,
        passages: np.ndarray,
        code_points: np.ndarray,
        word_chars: np.ndarray,
        band: int,
    ) -> np.ndarray:
        """Return rows of edits, end and start for each passage's first best alignment to its ``code_points``.

        Only the first ``band`` diagonals are computed: after i passage characters, cell d covers i + d code points.
        ``word_chars`` holds the length of each editable word at its last character. A cost encodes the edit count as
        a multiple of ``band`` and the start in the remainder. ``char_costs`` holds the costs without a whole-word edit.
        """
        lengths = self.lengths[self.items[passages]]
        diagonals = np.arange(band)
        budget = self.rules.max_edits(self.rules.passage_chars)
        dtype = np.min_scalar_type(
            (self.rules.passage_chars + 2 * budget + 3) * band
        ).type
        edit_cost = dtype(band)
        over_budget_cost = dtype((budget + 1) * band)

        def advance_row(costs: np.ndarray, mismatch_costs: np.ndarray) -> np.ndarray:
            next_costs = costs + mismatch_costs
            np.minimum(
                next_costs[:, :-1], costs[:, 1:] + edit_cost, out=next_costs[:, :-1]
            )
            return next_costs

        def apply_insertions(costs: np.ndarray) -> None:
            for shift in (1 << bit for bit in range(budget.bit_length())):
                np.minimum(
                    costs[:, shift:],
                    costs[:, :-shift] + shift * edit_cost,
                    out=costs[:, shift:],
                )

        def gather_costs(
            costs: np.ndarray, rows: np.ndarray, cells: np.ndarray
        ) -> np.ndarray:
            values = costs.take(rows[:, None] * band + cells, mode="clip")
            return np.where((cells >= 0) & (cells < band), values, over_budget_cost)

        char_costs = np.tile(diagonals.astype(dtype)[::-1], (len(passages), 1))
        costs, word_start_costs, final_costs = (
            char_costs.copy(),
            char_costs.copy(),
            char_costs.copy(),
        )
        word_lengths = np.zeros(len(passages), np.int64)
        for row in range(lengths.max()):
            chars, next_chars = self.points.take(
                [passages + row, passages + row + 1], mode="clip"
            )
            mismatch_costs = (
                code_points[:, row : row + band] != chars[:, None]
            ) * edit_cost
            char_costs, costs = advance_row(char_costs, mismatch_costs), advance_row(
                costs, mismatch_costs
            )
            apply_insertions(char_costs)
            is_word_char = chars != SPACE
            is_last = lengths == row + 1
            word_lengths += is_word_char
            word_edit_costs = (
                self.rules.word_edits(lengths, word_lengths).astype(dtype)[:, None]
                * edit_cost
            )
            ends = np.flatnonzero(is_word_char & (is_last | (next_chars == SPACE)))
            spaces = np.flatnonzero(~is_word_char)
            text_word_lengths = word_chars[ends, row : row + band]
            text_word_starts = np.where(
                text_word_lengths > 0,
                diagonals - text_word_lengths,
                -self.rules.reach - 1,
            )
            replace_costs = (
                gather_costs(
                    word_start_costs, ends, text_word_starts + word_lengths[ends, None]
                )
                + word_edit_costs[ends]
            )
            insert_costs = (
                gather_costs(char_costs, ends, text_word_starts - 1) + edit_cost
            )
            delete_costs = (
                gather_costs(
                    word_start_costs, spaces, diagonals + word_lengths[spaces, None] + 1
                )
                + word_edit_costs[spaces]
            )
            costs[ends] = np.minimum(
                costs[ends], np.minimum(replace_costs, insert_costs)
            )
            costs[spaces] = np.minimum(costs[spaces], delete_costs)
            apply_insertions(costs)
            word_start_costs[spaces], word_lengths[spaces], final_costs[is_last] = (
                char_costs[spaces],
                0,
                costs[is_last],
            )
        best = (final_costs // edit_cost).argmin(axis=1)
        edits, remainders = np.divmod(
            final_costs[np.arange(len(best)), best].astype(np.int64), band
        )
        return np.array([edits, best + lengths, band - 1 - remainders])

    def _may_align(
        self,
        fine_grams: np.ndarray,
        passages: np.ndarray,
        starts: np.ndarray,
        band: int,
    ) -> np.ndarray:
        """Check that the text from ``starts`` has enough of each passage's fine q-grams, which mostly survive edits."""
        rows = np.arange(len(passages))[:, None]
        offsets = np.arange(self.rules.passage_chars - _FINE_Q + 1)
        present = np.zeros((len(passages), 1 << _FINE_BITS), bool)
        present[
            rows,
            fine_grams.take(
                starts[:, None] + np.arange(len(offsets) + band), mode="clip"
            ),
        ] = True
        shared = present[
            rows, self.fine_grams.take(passages[:, None] + offsets, mode="clip")
        ]
        return shared.sum(axis=1) >= self.min_fine[self.items[passages]]

    def _verified(
        self, normalized: NormalizedTexts, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield verified (text, passage, edits, end, start) columns. All q-grams on one diagonal is an exact match."""

        def is_word_boundary(positions: np.ndarray) -> np.ndarray:
            out_of_bounds = (positions < normalized.offsets[text_ids]) | (
                positions >= normalized.offsets[text_ids + 1]
            )
            return out_of_bounds | (
                normalized.points.take(positions, mode="clip") == SPACE
            )

        text_ids, passages, min_diag, max_diag, n_shared = candidates
        lengths = self.lengths[self.items[passages]]
        leak_keys = text_ids * len(self.lengths) + self.items[passages]
        starts = passages + min_diag
        is_short = lengths < self.rules.min_chars
        has_all_grams = n_shared == lengths - self.rules.q + 1
        is_exact = has_all_grams & (min_diag == max_diag) & ~is_short
        yield np.array(
            [text_ids, passages, np.zeros_like(text_ids), starts + lengths, starts]
        )[:, is_exact]
        is_resolved = (
            is_exact
            if self.rules.every_passage
            else is_exact | ~has_all_grams & np.isin(leak_keys, leak_keys[is_exact])
        )
        if not (is_resolved | is_short).all():
            yield from self._aligned(
                normalized, candidates[:, ~is_resolved & ~is_short]
            )

        n_starts = np.where(has_all_grams & is_short, max_diag - min_diag + 1, 0)
        (text_ids, passages, lengths), starts = np.repeat(
            [text_ids, passages, lengths], n_starts, axis=1
        ), concat_ranges(starts, n_starts)
        is_equal = (
            normalized.points.take(concat_ranges(starts, lengths), mode="clip")
            == self.points[concat_ranges(passages, lengths)]
        )
        is_equal = np.logical_and.reduceat(is_equal, np.cumsum(lengths) - lengths)
        in_bounds = (starts >= normalized.offsets[text_ids]) & (
            starts + lengths <= normalized.offsets[text_ids + 1]
        )
        is_match = (
            is_equal
            & in_bounds
            & is_word_boundary(starts - 1)
            & is_word_boundary(starts + lengths)
        )
        yield np.array(
            [text_ids, passages, np.zeros_like(text_ids), starts + lengths, starts]
        )[:, is_match]

    def _aligned(
        self, normalized: NormalizedTexts, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, passage, edits, end, start) columns for candidates that align within their edit budget."""
        starts, ends = word_spans(normalized.points != SPACE, normalized.offsets)
        word_chars = np.zeros(len(normalized.points), np.int32)
        fine_grams = _hash_fine_grams(normalized.points)
        word_chars[ends - 1] = np.where(
            ends - starts <= self.rules.max_word_chars, ends - starts, 0
        )
        text_ids, passages, min_diag, max_diag, _ = candidates
        band_starts = passages + min_diag - self.rules.drift
        bands = max_diag - min_diag + 2 * self.rules.drift + 1
        filtered = np.flatnonzero(
            np.concatenate(
                [
                    self._may_align(
                        fine_grams,
                        passages[chunk],
                        band_starts[chunk],
                        bands[chunk].max(),
                    )
                    for chunk in slice_by_budget(bands, _CELL_BATCH_SIZE)
                ]
            )
        )
        for chunk in (
            filtered[chunk]
            for chunk in slice_by_budget(bands[filtered], _CELL_BATCH_SIZE)
        ):
            band = int(bands[chunk].max())
            positions = band_starts[chunk, None] + np.arange(
                band + self.rules.passage_chars
            )
            in_bounds = (positions >= normalized.offsets[text_ids[chunk], None]) & (
                positions < normalized.offsets[text_ids[chunk] + 1, None]
            )
            windows = (
                values.take(positions, mode="clip") * in_bounds
                for values in (normalized.points, word_chars)
            )
            edits, *span = self._align(passages[chunk], *windows, band)
            within_budget = edits <= self.rules.max_edits(
                self.lengths[self.items[passages[chunk]]]
            )
            yield np.array(
                [text_ids[chunk], passages[chunk], edits, *(span + band_starts[chunk])]
            )[:, within_budget]

    def _matches(self, normalized: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the verified matches. Hits are processed in overlapping chunks to bound memory use."""
        text_ids, positions, gram_ids = self._shared_grams(normalized)
        for chunk in slice_by_budget(self.gram_counts[gram_ids], _HIT_BATCH_SIZE):
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions, positions[chunk.stop - 1] + self.rules.reach
                ),
            )
            candidates = self._candidates(
                text_ids[chunk], positions[chunk], gram_ids[chunk]
            )
            yield np.concatenate(list(self._verified(normalized, candidates)), axis=1)

    def _occurrences(self, batch: pa.Array) -> Iterator[np.ndarray]:
        """Yield each passage's best match per chunk as (row, passage, edits, end, start), in original text offsets."""
        for rows, chunk_offset, chunk in iter_text_chunks(
            batch, ALNUM_WORD_PATTERN, self.rules.reach
        ):
            normalized = NormalizedTexts.of(chunk)
            for text_ids, passages, edits, ends, starts in self._matches(normalized):
                last, first = (
                    normalized.origins[np.array([ends - 1, starts])]
                    - normalized.original_offsets[text_ids]
                    + chunk_offset
                )
                yield _best(
                    np.array([rows[text_ids], passages, edits, last + 1, first])
                )

    def _summaries(self, batch: pa.Array) -> Iterator[np.ndarray]:
        """Yield columns of row, item and leak statistics. Aggregates a few texts at a time, as passages are numerous."""
        for rows, chunk in batch_by_bytes(batch):
            matches = _best(
                np.concatenate(
                    [np.zeros((5, 0), np.int64), *self._occurrences(chunk)], axis=1
                )
            )
            is_run_start = run_start_mask(matches[0], self.items[matches[1]])
            min_edits = np.minimum.reduceat(matches[2], np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
            text_ids, passages, edits, ends, starts = matches[
                :, (matches[2] == min_edits) | self.rules.every_passage
            ]
            run_starts = np.flatnonzero(run_start_mask(text_ids, self.items[passages]))
            yield np.array(
                [
                    rows.start + text_ids[run_starts],
                    self.items[passages[run_starts]],
                    np.minimum.reduceat(starts, run_starts),
                    np.maximum.reduceat(ends, run_starts),
                    np.minimum.reduceat(edits, run_starts),
                    np.diff(run_starts, append=len(text_ids)),
                ]
            )

    def search(
        self, batch: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Return the row index, item index and leak statistics for every matching (text, item) pair."""
        rows, items, *stats = np.concatenate(
            [np.zeros((6, 0), np.int64), *self._summaries(batch)], axis=1
        )
        return rows, items, dict(zip(("start", "end", "edits", "passages"), stats))


def _best(occurrences: np.ndarray) -> np.ndarray:
    """Deduplicate by row and passage, keeping the first occurrence with the fewest edits."""
    ordered = occurrences[:, np.lexsort(occurrences[::-1])]
    return ordered[:, run_start_mask(*ordered[:2])]
