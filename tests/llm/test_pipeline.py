from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from padron.session import stash
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_documents_table,
    make_edge_case_rows,
    make_prose,
    replace_words,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_ITEM = make_prose("item", 30)


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )


def test_each_stage_produces_expected_rows(spark, tmp_path):
    write_benchmark(tmp_path)
    clean_rows = [(n, make_prose(n, 120), f"source{n % 3}") for n in range(90)]
    bad_rows = [
        (100, make_prose(100, 80).replace(" ", " | ")),
        (101, make_prose(101, 10)),
        (102, "Home | Shop | Help\n" + clean_rows[0][1]),
        (103, replace_words(clean_rows[1][1], 1, 1)),
        (104, make_prose(104, 90) + "\n" + BENCHMARK_ITEM),
    ]
    docs, ids_by_stage = (
        documents(
            spark,
            clean_rows + bad_rows + make_edge_case_rows(),
            "kept",
            "class_id",
            "leaks",
            "epoch",
        ),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns + ["position"] * ("source_mix" in ids_by_stage)
        docs = stash(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    valid_edge_case_ids = [None, 9006, 9006, 9006, 9007, -(2**63), 2**63 - 1]
    assert ids_by_stage["quality_rules"] == Counter(
        [*range(90), 102, 103, 104, *valid_edge_case_ids]
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["near_duplicates"] == Counter(
        [102, 103, 9006, 2**63 - 1]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [104]
    )
    assert (
        set(ids_by_stage["source_mix"]) <= set(ids_by_stage["decontamination"])
        and 2 in ids_by_stage["source_mix"].values()
    )
    assert ids_by_stage["sharding"] == ids_by_stage["source_mix"]
    assert (
        docs.select("shard", "slot").distinct().count()
        == ids_by_stage["sharding"].total()
    )
    shard_positions = [
        (shard, position)
        for shard, _, position in sorted(
            docs.select("shard", "slot", "position").collect()
        )
    ]
    assert shard_positions == sorted(shard_positions)


def test_handles_empty_input(spark, tmp_path):
    write_benchmark(tmp_path)
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        [*DOCUMENTS_SCHEMA.names, "position", "size", "shard", "slot"],
        0,
    )


def test_cli_writes_each_shard_in_slot_order(spark, tiny, tmp_path):
    corpus_pipeline.main([str(tiny), str(tmp_path / "shards")])
    for shard in range(8):
        slots = pq.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        assert slots and slots == list(range(len(slots)))
