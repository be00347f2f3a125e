"""Detect credentials in text, using known patterns and random strings that a tokenizer compresses poorly.

A vocabulary trained on language averages three to five characters per token on prose or code, but fewer
than two on random strings. Digests and identifiers are excluded first, since they may look random but are not secrets.
Single-case letter runs may be words or a key. A regex cannot distinguish them, so their tokens are counted too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from padron.llm.batches import batch_by_bytes
from padron.llm.vocabularies import (
    LengthCounter,
    load_length_counter,
    resolve_vocabulary_path,
)
from padron.session import ship_package

SECRET_KINDS = ("assign", "access", "hex", "random")

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Structured strings: hex and prefixed digests, UUIDs and ULIDs, numbers and dates, and word-like identifiers or paths.
_HEX = r"(?:0x)?(?:[0-9a-f]++|[0-9A-F]++)"
_PREFIXED_HASH = r"(?i:md5|sha-?\d++)[-_].+"
_UUID = r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|0[0-9A-HJKMNP-TV-Z]{25}"
_WORDS = r"\d*+(?:[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+|At|By|Id|If|In|Is|Of|On|Or|To|Up)*+[A-Z]*+)\d*+"
_PART = rf"(?>(?:{_UUID}|{_HEX}|{_PREFIXED_HASH}|{_WORDS})(?![A-Za-z0-9]))"
_STRUCTURED = re.compile(rf"{_PART}(?:[-_/+=]{_PART})*+", re.ASCII)

# Captures runs of 3 or more single-case letters outside digests and UUIDs. Shorter runs never compress well.
_SINGLE_CASE = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_UUID}|{_PREFIXED_HASH}|(?=[A-Za-z0-9]{{7}}){_HEX}|\d*+([a-z]{{3,}}+|[A-Z]{{3,}}+)\d*+)"
    r"(?![A-Za-z0-9])",
    re.ASCII,
)

# Rare words also compress poorly, so strings with many vowels and few of j, q, x and z get a stricter threshold.
_WORD_VOWEL_RATIO = 0.3
_WORD_RARE_LETTER_RATIO = 0.1
_STRICT_THRESHOLD_FACTOR = 0.9

# Strings with fewer distinct letters are treated as placeholders or repeating patterns.
_MIN_ALPHABET = 5

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def find_known_secrets(text: str) -> Iterator[Span]:
    """Yield each known pattern's leftmost non-overlapping matches whose secret meets the minimum length.

    A span covers the whole match, so an assignment's span starts at its keyword.
    """
    for kind, (regex, min_chars) in _SECRET_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if len(match[regex.groups]) >= min_chars
        )


def _is_random(
    candidate: str,
    count_tokens: LengthCounter,
    min_chars: int,
    max_chars_per_token: float,
) -> bool:
    """Check whether a string looks random, based on its characters per token.

    Structured strings are scored only on their single-case letter runs, lowercased, because capitals, digits
    and punctuation inflate the token count.
    """
    if not _STRUCTURED.fullmatch(candidate):
        return len(candidate) <= max_chars_per_token * count_tokens([candidate])[0]
    parts = [part.lower() for part in _SINGLE_CASE.findall(candidate) if part]
    letters = "".join(parts)
    if 2 * len(letters) <= min_chars or len(set(letters)) < _MIN_ALPHABET:
        return False
    vowel_ratio, rare_letter_ratio = (
        sum(map(letters.count, group)) / len(letters) for group in ("aeiou", "jqxz")
    )
    is_wordlike = (
        vowel_ratio >= _WORD_VOWEL_RATIO
        and rare_letter_ratio <= _WORD_RARE_LETTER_RATIO
    )
    return len(letters) <= max_chars_per_token * (
        _STRICT_THRESHOLD_FACTOR if is_wordlike else 1
    ) * sum(count_tokens(parts))


def find_secret_spans(
    text: str, count_tokens: LengthCounter, min_chars: int, max_chars_per_token: float
) -> list[Span]:
    """Return all secret spans in a text, sorted by start offset and then by kind."""
    spans = list(find_known_secrets(text))
    known_mask = bytearray(len(text))
    for _, start, end in spans:
        known_mask[start:end] = b"\1" * (end - start)
    for match in re.finditer(
        rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}", text
    ):
        if known_mask.find(0, *match.span()) >= 0 and _is_random(
            match[0], count_tokens, min_chars, max_chars_per_token
        ):
            spans.append(("random", *match.span()))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def scan_secrets(
    docs: DataFrame,
    vocabulary: str | os.PathLike,
    min_chars: int = 16,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    A run of at least ``min_chars`` base64 or base64url characters is flagged as ``random`` if it does not exceed
    ``max_chars_per_token``, unless a known pattern already covers it. Null and empty texts have no secrets. Results
    depend only on each row's text, so null ids and duplicate rows do not affect them.
    """
    path = resolve_vocabulary_path(vocabulary)

    def scan(texts: pa.Array) -> pa.Array:
        count_tokens = load_length_counter(path)
        text_iter = (
            text for _, batch in batch_by_bytes(texts) for text in batch.to_pylist()
        )
        return pa.array(
            [
                find_secret_spans(text, count_tokens, min_chars, max_chars_per_token)
                for text in text_iter
            ],
            _SPANS_TYPE,
        )

    ship_package(docs.sparkSession)
    return docs.withColumn(
        "secrets",
        arrow_udf(scan, "array<struct<kind string, start long, end long>>")("text"),
    )
