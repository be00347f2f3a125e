"""Tokenizers, loaded once per Python worker. Vocabulary files must exist at the same path on every executor."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE. It is not stored in tiktoken rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[list[str]], list[list[int]]]
LengthCounter = Callable[[list[str]], list[int]]


def resolve_vocabulary_path(vocabulary: str | os.PathLike) -> str:
    """Resolve a relative path against the ``TOKENIZER_DIR`` environment variable. Absolute paths are unchanged."""
    path = Path(vocabulary)
    if path.suffix not in (".json", ".model", ".tiktoken"):
        raise ValueError(f"{path} is no .json, .model or .tiktoken vocabulary")
    if not path.is_absolute() and TOKENIZER_DIR not in os.environ:
        raise ValueError(f"Give the whole path of {path}, or set {TOKENIZER_DIR}")
    return str(Path(os.environ.get(TOKENIZER_DIR, ""), path))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """Return a function that encodes texts to token ids, without added special tokens, truncation or padding."""
    if path.endswith(".json"):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: processor.encode(texts, num_threads=1)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(path).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda texts: list(map(encoding.encode_ordinary, texts))


def load_length_counter(path: str) -> LengthCounter:
    """Return a function that counts the tokens in each text."""
    encode = encoder(path)
    return lambda texts: list(map(len, encode(texts)))
