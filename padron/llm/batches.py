"""NumPy utilities for processing batches of Arrow strings on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Default batch size, chosen so that the intermediate arrays fit in the CPU cache.
CACHE_BYTES = 128 * 1024

# Matches a word as defined by :class:`NormalizedTexts`.
ALNUM_WORD_PATTERN = r"[^\W_]+"

SPACE = 0x20
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices that fit the size budget, excluding each slice's last item."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // budget)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < stop
    ]


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = CACHE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) batches of roughly equal byte size, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for rows in slice_by_budget(pc.binary_length(texts).to_numpy() + 1, batch_bytes):
        yield rows, texts[rows]


def _split_with_overlap(
    text: str, word_re: re.Pattern, overlap: int, chunk_chars: int
) -> Iterator[tuple[int, str]]:
    start = 0
    while (
        len(
            ends := [
                match.end()
                for match in islice(
                    word_re.finditer(text, start + chunk_chars), overlap + 2
                )
            ]
        )
        > overlap + 1
    ):
        yield start, text[start : ends[overlap]]
        start = ends[0]
    yield start, text[start:]


def iter_text_chunks(
    texts: pa.Array, word_pattern: str, overlap: int = 0, batch_bytes: int = CACHE_BYTES
) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
    """Batch like :func:`batch_by_bytes`, but chunk long texts. Yield (row indices, code point offset, texts).

    Texts are split only at the end of a ``word_pattern`` match. Each chunk repeats ``overlap`` words of the previous
    chunk and has at least one more, so every sequence of ``overlap`` + 1 words falls in exactly one chunk.
    """
    for row_slice, batch in batch_by_bytes(texts, batch_bytes):
        rows = np.arange(row_slice.start, row_slice.stop)
        if len(batch[-1].as_buffer()) <= batch_bytes:
            yield rows, 0, batch
            continue
        if len(rows) > 1:
            yield rows[:-1], 0, batch[:-1]
        for start, chunk in _split_with_overlap(
            batch[-1].as_py(), re.compile(word_pattern), overlap, batch_bytes
        ):
            yield rows[-1:], start, pa.array([chunk])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _hash_powers(
            max(len(symbols) + 1, 2 * CACHE_BYTES).bit_length()
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            (symbols + np.uint64(1)) * powers[1 : len(symbols) + 1], out=self._sums[1:]
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of the given length."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True in ``in_word``. Runs never cross text boundaries."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@cache
def _alnum_lookup_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.char.isalnum(code_points.view("U1")), code_points, np.uint32(SPACE)
    )


@dataclass(frozen=True)
class NormalizedTexts:
    """Lowercased texts in which each non-alphanumeric run after a word is collapsed to a single space.

    ``origins`` maps each character to its position in the original texts, which start at ``original_offsets``.
    """

    points: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        lowered = pc.utf8_lower(texts).to_pylist()
        offsets = np.cumsum([0, *map(len, lowered)])
        code_points = _alnum_lookup_table().take(
            np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
        )
        in_word = code_points != SPACE
        after_word = np.concatenate([[False], in_word])
        after_word[offsets] = False
        origins = np.flatnonzero(in_word | after_word[:-1])
        return cls(
            code_points[origins], np.searchsorted(origins, offsets), origins, offsets
        )
