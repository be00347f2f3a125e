import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from padron.llm.packing import (
    Packing,
    partition_by_differencing,
    pack_sequences,
    plan_windows,
    unpack_pieces,
)
from padron.llm.queries import packing_report
from padron.llm.tokens import iter_token_ids
from padron.llm.vocabularies import encoder, resolve_vocabulary_path
from tests.llm.corpora import documents, make_edge_case_rows, make_prose
from tests.llm.test_tokens import TEXT_FRAGMENTS
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def tokenize_in_chunks(texts, path):
    return [
        text_ids.tolist()
        for _, ids, bounds in iter_token_ids(texts, path)
        for text_ids in np.split(ids, bounds[1:-1])
    ]


@pytest.mark.parametrize(
    "name",
    [
        VOCABULARY_FILE,
        "byte_bpe_50k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_chunked_token_ids_match_full_text_encoding(name):
    rng = random.Random(3)
    path = resolve_vocabulary_path(name)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "Σ", "İ", "e"], k=rng.randrange(25)))
        for _ in range(3000)
    ]
    assert tokenize_in_chunks(pa.array(texts), path) == encoder(path)(texts)
    assert tokenize_in_chunks(pa.array([None, ""]), path) == [[], []]


def test_encodes_full_text_when_vocabulary_merges_across_spaces(tmp_path):
    tokens = ["a", "e", "o", " ", "e ", "e o"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)}, [("e", " "), ("e ", "o")]
        )
    )
    tokenizer.save(path := str(tmp_path / "merging.json"))
    assert tokenize_in_chunks(pa.array(["e oe o", None, "a"]), path) == [
        [5, 5],
        [],
        [0],
    ]


def reference_differencing_loads(lengths, n_windows):
    """Return the non-zero window loads from a naive largest differencing method where each partition stores all windows."""
    partitions = [
        (item, [0] * (n_windows - 1) + [length]) for item, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        partitions.sort(
            key=lambda partition: (partition[1][0] - partition[1][-1], partition[0])
        )
        (item, first_loads), (_, second_loads), *partitions = partitions
        partitions.append(
            (item, sorted(map(sum, zip(first_loads, reversed(second_loads)))))
        )
    return [load for load in partitions[0][1] if load]


def test_differencing_matches_reference_implementation():
    rng = random.Random(1)
    assert np.bincount(
        partition_by_differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4]
    ).tolist() == [14, 16]
    for _ in range(300):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 50))]
        n_windows = rng.randint(1, 12)
        loads = np.bincount(
            partition_by_differencing(np.array(lengths), n_windows), lengths
        )
        assert sorted(loads) == reference_differencing_loads(lengths, n_windows)


def test_plan_uses_smallest_window_count_that_fits():
    rng = random.Random(2)
    for _ in range(100):
        lengths = [rng.randint(20, 99) for _ in range(rng.randint(1, 40))]
        min_windows = next(
            n
            for n in range(1, 99)
            if max(reference_differencing_loads(lengths, n)) <= 100
        )
        windows, _, pieces, _, _ = plan_windows(
            np.array(lengths), Packing(capacity=100, max_padding=1)
        )
        assert (windows.max() + 1, sorted(pieces)) == (
            min_windows,
            list(range(len(lengths))),
        )


@pytest.mark.parametrize("max_padding", [0, 0.03, 0.2])
def test_splits_pieces_to_respect_max_padding(max_padding):
    rng = random.Random(4)
    for low, high in [
        (51, 51),
        (34, 34),
        (60, 100),
        (1, 100),
        (100, 100),
        (99, 99),
    ] * 10:
        lengths = [rng.randint(low, high) for _ in range(rng.randint(1, 300))]
        segments = plan_windows(
            np.array(lengths), Packing(capacity=100, max_padding=max_padding)
        ).T.tolist()
        loads, packed_tokens = Counter(), Counter()
        for window, offset, _, _, length in segments:
            assert offset == loads[window] and 0 < length <= 100 - offset
            loads[window] += length
        for piece, start, length in sorted(segment[2:] for segment in segments):
            assert start == packed_tokens[piece]
            packed_tokens[piece] += length
        assert list(packed_tokens.values()) == lengths and len(segments) < len(
            lengths
        ) + len(loads)
        assert len(loads) == -(-sum(lengths) // 100) or sum(lengths) >= (
            1 - max_padding
        ) * 100 * len(loads)


@pytest.mark.parametrize(
    "packing", [Packing(), Packing(capacity=96, pad_id=7, pool_bytes=20_000)]
)
def test_packing_is_lossless_and_deterministic(spark, ids_of, packing):
    rows = [*make_edge_case_rows(), *((n, make_prose(n, n)) for n in range(1, 150))]
    sequences = pack_sequences(
        documents(spark, rows, "ids", "pool", "start"), VOCABULARY_FILE, packing
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == n_tokens and piece.length > 0
            n_tokens += piece.length
            indexed_tokens = enumerate(ids[piece.offset : n_tokens], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
            )
        padding = 0 if n_tokens.bit_count() == 1 else packing.capacity - n_tokens
        assert (
            n_tokens == sequence.n_tokens <= packing.capacity
            and ids[n_tokens:] == [packing.pad_id] * padding
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    repacked = pack_sequences(
        documents(spark, rows[::-1]).repartition(5), VOCABULARY_FILE, packing
    ).collect()
    assert sorted(repacked) == sorted(sequences)


def test_heavily_duplicated_row_is_distributed_across_pools(as_if_huge):
    rows = [
        (n, make_prose(n, 10)) if n % 3 else (None, make_prose("again", 10))
        for n in range(900)
    ]
    packing = Packing(capacity=2**16, pool_bytes=10_000)
    pieces = unpack_pieces(
        pack_sequences(documents(as_if_huge(50), rows), VOCABULARY_FILE, packing)
    ).collect()
    duplicate_counts = Counter(
        piece.sequence_id for piece in pieces if piece.doc_id is None
    )
    assert (
        len(pieces) == 900
        and duplicate_counts.total() == 300
        and max(duplicate_counts.values()) < 60
    )


def test_handles_empty_input(spark):
    assert (
        unpack_pieces(pack_sequences(documents(spark, []), VOCABULARY_FILE)).collect()
        == []
    )


def test_packing_report_accounts_for_every_token(spark, sample, ids_of):
    encoded = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in read_rows(sample, "documents")
    }
    pieces = sorted(packing_report(spark, sample).collect())
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (start, doc_tokens) == (packed_tokens[doc_id], len(encoded[doc_id]))
        assert checksum == zlib.crc32(
            np.array(encoded[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_tokens[doc_id] += length
        sequences[sequence_id] += range(offset, offset + length)
    assert packed_tokens == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert all(
        sorted(offsets) == list(range(min(len(offsets), 4096)))
        for offsets in sequences.values()
    )
    assert packed_tokens.total() >= 0.98 * 4096 * len(sequences)
    assert len(pieces) == sum(-(-len(ids) // 4096) for ids in encoded.values())
