import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from padron.llm import bwt
from padron.llm.anchors import AnchorSearch
from padron.llm.queries import repeat_report
from padron.llm.substrings import remove_duplicate_substrings
from padron.session import ship_package
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    make_prose,
)
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def brute_force_deduplicate(rows, length):
    """Return the expected removed spans and remaining bytes, keyed by (doc_id, text)."""

    def get_byte_ngrams(text):
        data = (text or "").encode()
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    min_doc_ids, results = {}, {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_byte_ngrams(text), doc_id))
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(get_byte_ngrams(text)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 21, 50])
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(depth):
    rng = random.Random(depth)
    for _ in range(30):
        fragments = [
            bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 30))) for _ in range(3)
        ]
        shards = [
            b"".join(rng.choices(fragments, k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 5))
        ]
        merged = bwt.merge(
            [bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards],
            depth,
        )
        starts = [(shard, start) for shard in shards for start in range(len(shard))]
        suffixes = [
            (starts[pos][0] * (depth + 1))[starts[pos][1] :][:depth]
            for pos in merged.places
        ]
        assert sorted(merged.places) == list(range(len(starts))) and suffixes == sorted(
            suffixes
        )
        assert merged.common.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert merged.bwt.tolist() == [
            starts[pos][0][starts[pos][1] - 1] for pos in merged.places
        ]


@pytest.mark.parametrize(
    ("length", "task_rows"), [(50, 100_000), (50, 3), (7, 100_000), (2, 5)]
)
def test_matches_brute_force_with_and_without_hot_anchors(
    as_if_huge, length, task_rows
):
    rng = random.Random(5)
    passage = make_prose("passage", 60)
    excerpts = (passage[rng.randrange(200) :][: rng.randrange(160)] for _ in range(90))
    rows = [
        (100 - n, make_prose(n, 9) + excerpt + make_prose(-n, 9))
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(200 + n, passage) for n in range(40)] + [
        (None, passage),
        (1, "q" * 49),
        (2, "q" * 49),
        (3, "la " * 17),
    ]
    rows += [
        (4, "w" * 50),
        (5, "é" + "w" * 50 + "é"),
        (6, "k" * 25),
        (7, "k" * 25),
        (8, "k" * 50),
        *make_edge_case_rows(),
    ]
    expected = brute_force_deduplicate(rows, length)
    for row in collect_and_check(
        remove_duplicate_substrings(
            documents(as_if_huge(task_rows), rows, "kept_bytes"), length
        ),
        rows,
    ):
        assert (row.removed_spans, row.kept_bytes) == expected[row.doc_id, row.text]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "short")], [(1, make_prose(1, 50)), (2, make_prose(2, 50))]],
)
def test_preserves_text_without_duplicate_substrings(spark, rows):
    actual = collect_and_check(
        remove_duplicate_substrings(documents(spark, rows)), rows
    )
    assert all(
        (row.removed_spans, row.kept_bytes) == ([], (row.text or "").encode())
        for row in actual
    )


def test_duplicate_passage_is_routed_to_one_partition_as_single_span(spark):
    passage = make_prose("passage", 300)
    search = AnchorSearch(50, scan_bytes=2**20, fan_out=3, digits=2)
    rows = [(n, f"{'x' * n}|{passage}|{n}") for n in range(20)] + [
        (20, make_prose("other", 300))
    ]
    texts = (
        documents(spark, rows)
        .coalesce(1)
        .select("doc_id", "text", xxhash64("text").alias("hash"))
    )
    ship_package(spark)
    routed_texts = (
        texts.join(search.homes(texts), "hash")
        .withColumn("key", lit(b""))
        .toArrow()
        .combine_chunks()
    )
    spans = pa.Table.from_batches(
        search.stretches(routed_texts.to_batches())
    ).to_pylist()
    passage_spans = [span for span in spans if passage.encode() in span["data"]]
    assert sorted(span["doc_id"] for span in passage_spans) == list(range(20))
    assert len({span["home"] for span in passage_spans}) == 1 and all(
        span["doc_id"] < 20 for span in spans
    )


@pytest.mark.parametrize(
    ("size", "digits"), [(0, 1), (10**9, 1), (10**12, 2), (10**14, 3)]
)
def test_larger_corpus_adds_shuffle_rounds_and_keeps_fan_out_bounded(
    spark, size, digits
):
    search = AnchorSearch.for_corpus(spark, size, 50)
    assert (
        search.digits == digits
        and size / search.scan_bytes <= search.fan_out**digits <= 512**digits
    )


def test_repeat_report_matches_brute_force(spark, sample):
    expected = brute_force_deduplicate(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample, "documents")], 50
    )
    assert sorted(map(tuple, repeat_report(spark, sample).collect())) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in expected.items()
    )
