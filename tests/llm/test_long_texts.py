import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from padron.llm.batches import CACHE_BYTES, iter_text_chunks
from padron.llm.corpus import WORD_PATTERN
from padron.llm.minhash import Similarity
from padron.llm.passages import MatchRules, PassageIndex
from padron.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_prose

BENCHMARK_ITEM = make_prose("item", 12)
LENGTH_ONLY_MODEL = ToxicityModel(np.zeros(0, np.int64), np.array([1.0, -3.0]))


def word_ngrams(text, length):
    words = re.findall(WORD_PATTERN, text or "")
    return [words[start : start + length] for start in range(len(words) - length + 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aé😀 \n", max_size=60), max_size=5),
    st.integers(0, 4),
    st.integers(1, 20),
)
def test_each_word_ngram_is_in_exactly_one_chunk(texts, overlap, chunk_size):
    actual = [[] for _ in texts]
    for rows, start, chunks in iter_text_chunks(
        pa.array(texts, pa.string()), WORD_PATTERN, overlap, chunk_size
    ):
        for row, chunk in zip(rows, chunks.to_pylist(), strict=True):
            assert (texts[row] or "").startswith(chunk, start)
            actual[row] += word_ngrams(chunk, overlap + 1)
    assert actual == [word_ngrams(text, overlap + 1) for text in texts]


def test_results_are_independent_of_chunk_boundaries():
    text = f"{make_prose(1, 100)} {BENCHMARK_ITEM} {make_prose(2, 100)}"
    pad_lengths = [0, *(CACHE_BYTES - boundary for boundary in range(0, len(text), 13))]
    texts = pa.array([" " * pad_length + text for pad_length in pad_lengths])
    assert (
        len(Similarity().signatures(texts).unique())
        == len(LENGTH_ONLY_MODEL.scores(texts).unique())
        == 1
    )
    _, _, leaks = PassageIndex(pa.array([BENCHMARK_ITEM]), MatchRules()).search(texts)
    assert leaks["start"].tolist() == [
        pad_length + text.index(BENCHMARK_ITEM) for pad_length in pad_lengths
    ]
    assert (
        set(leaks["end"] - leaks["start"]) == {len(BENCHMARK_ITEM) - 1}
        and not leaks["edits"].any()
    )


@pytest.mark.parametrize(
    "work",
    [
        Similarity().signatures,
        LENGTH_ONLY_MODEL.scores,
        PassageIndex(pa.array([BENCHMARK_ITEM]), MatchRules()).search,
    ],
)
def test_peak_memory_is_bounded_for_long_text(work):
    work(pa.array([make_prose(3, 30_000)]))
    text = pa.array([make_prose(3, 30_000) * 40])
    tracemalloc.start()
    try:
        work(text)
        assert tracemalloc.get_traced_memory()[1] < 4 * text.nbytes
    finally:
        tracemalloc.stop()
