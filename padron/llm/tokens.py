"""Exact token counts from Arrow UDFs that return only lengths, and token ids for sequence packing.

Texts are split at boundaries that no token can span: before a space or newline that follows a word. A text of any
length thus becomes short pieces, which are deduplicated and then encoded in batches of equal byte size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from padron.llm.batches import SPACE, batch_by_bytes, slice_by_budget, to_utf8_buffer
from padron.llm.vocabularies import (
    encoder,
    load_length_counter,
    resolve_vocabulary_path,
)
from padron.session import ship_package

# Storage type for packed token ids.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SPLIT_BYTES = 4 * 1024 * 1024
_ENCODE_BYTES = 32 * 1024

# Per-worker cache limits: number of pieces, and characters per piece.
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_CHARS = 24

# Characters that a tokenizer may merge with a following space: whitespace and SentencePiece's whitespace marker.
_WHITESPACE_CHARS = {
    char for char in map(chr, range(0x3001)) if char.isspace() or char in "\u180e▁"
}
_WHITESPACE_BYTES = [char.encode() for char in _WHITESPACE_CHARS]

# Prefix for encoding mid-text pieces, since a tokenizer may treat the start of a text specially.
_CONTEXT = "a"

# A rare word that delimits the token ids of consecutive pieces.
_SENTINEL = " ~"

# For each candidate separator byte, test pieces whose token counts must sum to that of their concatenation.
_PROBES = {
    SPACE: (
        "It",
        " is",
        " one",
        " of",
        " the",
        " 1,000",
        " ways,",
        "  in",
        " a",
        " way.\nIt's",
        " 2",
        " 3",
        " ",
    ),
    ord("\n"): (
        "It is.",
        "\nSo,",
        "\n\nit:",
        "\n is {",
        "\nf(1);",
        "\n}",
        "\nthe",
        "\n2",
        "\n中。",
        "\n文",
        "\n",
    ),
}


def find_safe_split_offsets(data: np.ndarray, separator: int) -> np.ndarray:
    """Return the UTF-8 byte offsets of separators that are not preceded by whitespace."""
    offsets = np.flatnonzero(data == separator)
    preceding_bytes = np.zeros(len(offsets), np.uint32)
    is_safe = np.ones(len(offsets), bool)
    for width in (1, 2, 3):
        preceding_bytes |= data.take(offsets - width, mode="clip").astype(
            np.uint32
        ) << 8 * (width - 1)
        is_safe &= ~np.isin(
            preceding_bytes,
            [
                int.from_bytes(whitespace)
                for whitespace in _WHITESPACE_BYTES
                if len(whitespace) == width
            ],
        )
    return offsets[is_safe]


def _split_texts(texts: pa.Array, separators: list[int]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces. Also return each text's first piece index, then the total count."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate(
            [
                offsets,
                *(find_safe_split_offsets(data, separator) for separator in separators),
            ]
        )
    ] = True
    bounds = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(bounds, offsets)


class _PieceCounter:
    """Counts tokens piece by piece. A separator is skipped if its probe shows the tokenizer merges across it."""

    def __init__(self, path: str) -> None:
        self._encode = load_length_counter(path)
        self._remembered: dict[str, int] = {}
        self._context = self._encode([_CONTEXT])[0]
        self._separators = [
            separator for separator, pieces in _PROBES.items() if self._adds_up(pieces)
        ]

    def _adds_up(self, pieces: tuple[str, ...]) -> bool:
        full_count, first_count = self._encode(["".join(pieces), pieces[0]])
        return first_count + self._within_text(pa.array(pieces[1:])).sum() == full_count

    def _alone(self, texts: pa.Array) -> np.ndarray:
        batches = (
            batch.to_pylist() for _, batch in batch_by_bytes(texts, _ENCODE_BYTES)
        )
        return np.array([n for batch in batches for n in self._encode(batch)], int)

    def _within_text(self, pieces: pa.Array) -> np.ndarray:
        cache = self._remembered
        lengths = np.array(
            [cache.get(piece, -1) for piece in pieces.to_numpy(zero_copy_only=False)],
            int,
        )
        cache_misses = np.flatnonzero(lengths < 0)
        for rows, batch in batch_by_bytes(pieces.take(cache_misses), _ENCODE_BYTES):
            batch = batch.to_numpy(zero_copy_only=False)
            lengths[cache_misses[rows]] = counts = [
                n - self._context for n in self._encode((_CONTEXT + batch).tolist())
            ]
            if len(cache) < _MAX_CACHED_PIECES:
                cache.update(
                    entry
                    for entry in zip(batch, counts)
                    if len(entry[0]) <= _MAX_CACHED_PIECE_CHARS
                )
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._separators:
            return self._alone(texts)
        pieces, text_offsets = _split_texts(texts, self._separators)
        dict_encoded = pieces.dictionary_encode()
        lengths = self._within_text(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        first_indices = text_offsets[:-1][np.diff(text_offsets) > 0]
        lengths[first_indices] = self._alone(pieces.take(first_indices))
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[text_offsets])


class _PieceEncoder:
    """Encodes piece by piece, like :class:`_PieceCounter`. Ids are stored as bytes so Arrow can concatenate them."""

    def __init__(self, path: str) -> None:
        self._encode = encoder(path)
        self._remembered: dict[str, bytes] = {}
        context_ids, self._lead = self._encode([_CONTEXT, _CONTEXT + _SENTINEL])
        self._mark_ids = len(self._lead) - len(context_ids)
        self._separators = list(
            takewhile(lambda separator: self._adds_up(_PROBES[separator]), _PROBES)
        )

    def _adds_up(self, pieces: tuple[str, ...]) -> bool:
        full_ids, first_ids = self._alone(pa.array(["".join(pieces), pieces[0]]))
        return b"".join([first_ids, *self._within_text(list(pieces[1:]))]) == full_ids

    def _alone(self, texts: pa.Array) -> list[bytes]:
        batches = (
            batch.to_pylist() for _, batch in batch_by_bytes(texts, _ENCODE_BYTES)
        )
        return [
            np.array(ids, TOKEN_ID_DTYPE).tobytes()
            for batch in batches
            for ids in self._encode(batch)
        ]

    def _strung_together(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces as one sentinel-delimited text, which is twice as fast as encoding them individually."""
        ids = np.array(
            self._encode([_SENTINEL.join([_CONTEXT, *pieces])])[0], TOKEN_ID_DTYPE
        )
        if len(pieces) == 1:
            return [ids[len(self._lead) :].tobytes()]
        starts = (
            np.flatnonzero(np.isin(ids, self._lead[-1:])) + 1
        ) * TOKEN_ID_DTYPE.itemsize
        if len(starts) != len(pieces):
            return [self._strung_together([piece])[0] for piece in pieces]
        id_bytes = ids.tobytes()
        stops = starts[1:] - self._mark_ids * TOKEN_ID_DTYPE.itemsize
        return [
            id_bytes[start:stop]
            for start, stop in zip(starts.tolist(), [*stops.tolist(), None])
        ]

    def _within_text(self, pieces: list[str]) -> list[bytes]:
        cache = self._remembered
        encoded = list(map(cache.get, pieces))
        cache_misses = np.array(
            [index for index, ids in enumerate(encoded) if ids is None], int
        )
        # Trailing whitespace in a piece could merge with the sentinel that follows it.
        needs_isolation = np.array(
            [
                pieces[index][-1] in _WHITESPACE_CHARS or _SENTINEL[-1] in pieces[index]
                for index in cache_misses
            ],
            bool,
        )
        batchable = cache_misses[~needs_isolation]
        batches = slice_by_budget(
            np.array([len(pieces[index]) for index in batchable], int), _ENCODE_BYTES
        )
        for indices in (
            *(batchable[batch].tolist() for batch in batches),
            *cache_misses[needs_isolation, None].tolist(),
        ):
            for index, ids in zip(
                indices, self._strung_together([pieces[index] for index in indices])
            ):
                encoded[index] = ids
                if (
                    len(cache) < _MAX_CACHED_PIECES
                    and len(pieces[index]) <= _MAX_CACHED_PIECE_CHARS
                ):
                    cache[pieces[index]] = ids
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = _split_texts(texts, self._separators)
        is_first_piece = np.zeros(len(pieces), bool)
        is_first_piece[text_offsets[text_offsets < len(pieces)]] = True
        mid_text_pieces = pieces.filter(~is_first_piece).dictionary_encode()
        encoded = self._within_text(
            mid_text_pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = np.cumsum(is_first_piece) + (len(encoded) - 1)
        codes[~is_first_piece] = mid_text_pieces.indices.to_numpy()
        encoded += self._alone(pieces.filter(is_first_piece))
        data, offsets = to_utf8_buffer(pa.array(encoded, pa.large_binary()).take(codes))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )


_get_piece_counter = lru_cache(maxsize=2)(_PieceCounter)
_get_piece_encoder = lru_cache(maxsize=2)(_PieceEncoder)


def iter_token_ids(
    texts: pa.Array, path: str
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each sub-batch's row slice, concatenated token ids, and offsets (each text's start, then the end)."""
    for rows, batch in batch_by_bytes(texts, _SPLIT_BYTES):
        yield rows, *_get_piece_encoder(path).encode(batch)


def compute_token_lengths(texts: pa.Array, path: str) -> pa.Array:
    """Return the number of tokens in each text of a batch."""
    lengths = np.zeros(len(texts), np.int64)
    for rows, batch in batch_by_bytes(texts, _SPLIT_BYTES):
        lengths[rows] = _get_piece_counter(path).count(batch)
    return pa.array(lengths)


def count_tokens(docs: DataFrame, vocabulary: str | os.PathLike) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for the full text without added special tokens.

    Null and empty texts have 0 tokens. A run with no space or newline is encoded as one piece, however long.
    Counts depend only on the text, so null ids and duplicate rows have no effect.
    """
    path = resolve_vocabulary_path(vocabulary)
    ship_package(docs.sparkSession)
    return docs.withColumn(
        "n_tokens",
        arrow_udf(lambda texts: compute_token_lengths(texts, path), "long")("text"),
    )
