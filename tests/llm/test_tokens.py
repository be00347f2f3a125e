import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from padron.llm.queries import token_report
from padron.llm.tokens import (
    count_tokens,
    find_safe_split_offsets,
    compute_token_lengths,
)
from padron.llm.vocabularies import load_length_counter, resolve_vocabulary_path
from tests.llm.corpora import collect_and_check, documents, make_edge_case_rows
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2003",
    "\u3000",
    "\u180e",
    "▁",
    "the",
    "é",
    "中",
    "😀",
    "'s",
    "'",
    "12",
    ".",
    "-",
    "<|endoftext|>",
    "<|",
    "<s>",
    "\u0301",
    "A",
    "à",
    "\x00",
]


@pytest.mark.parametrize(
    "vocabulary",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def test_chunked_token_counts_match_full_text_counts(vocabulary):
    rng = random.Random(2)
    path = resolve_vocabulary_path(vocabulary)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    assert compute_token_lengths(
        pa.array(texts), path
    ).to_pylist() == load_length_counter(path)(texts)


def test_does_not_split_text_when_vocabulary_merges_across_spaces(tmp_path):
    tokens = ["a", "e", "o", " ", "e ", "e o"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)}, [("e", " "), ("e ", "o")]
        )
    )
    tokenizer.save(path := str(tmp_path / "merging.json"))
    assert compute_token_lengths(pa.array(["e oe o", None]), path).to_pylist() == [2, 0]


def test_does_not_split_at_newlines_when_vocabulary_merges_across_them(tmp_path):
    tokens = ["a", ".", "\n", " ", ".\n"]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, [(".", "\n")])
    )
    tokenizer.save(path := str(tmp_path / "merging.json"))
    assert compute_token_lengths(pa.array(["a.\na a.\n"]), path).to_pylist() == [6]


def test_splits_text_without_spaces_at_newlines():
    text = "中文。\n\n" * 5000
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    assert find_safe_split_offsets(
        np.frombuffer(text.encode(), np.uint8), ord("\n")
    ).tolist() == list(range(9, 55_000, 11))
    assert compute_token_lengths(
        pa.array([text]), path
    ).to_pylist() == load_length_counter(path)([text])


def test_handles_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    for rows in (make_edge_case_rows(), [(1, None), (2, "")], []):
        for row in collect_and_check(
            count_tokens(documents(spark, rows, "n_tokens"), "byte_bpe_50k.json"), rows
        ):
            assert row.n_tokens == len(
                tokenizer.encode(row.text or "", add_special_tokens=False)
            )


def test_token_report_matches_reference_tokenizer(spark, tiny):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    counts = (
        (doc, len(tokenizer.encode(doc["text"])))
        for doc in read_rows(tiny, "documents")
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 512) for doc, n in counts
    ]
    assert sorted(map(tuple, token_report(spark, tiny).collect())) == sorted(expected)
