from collections import Counter
from hashlib import md5
from itertools import accumulate, cycle

import pytest
import xxhash
from pyspark.sql.functions import col, when

from padron.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    compute_mix_usage,
)
from padron.llm.queries import mix_report
from padron.llm.totals import add_running_totals
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    split_words,
)
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side

SOURCES = ["hot", "hot", "hot", "B", "a", "é", "😀", "\uffff", None]
ROWS = [(n, make_prose(n, 5 + n % 17), SOURCES[n % 9]) for n in range(900)]


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def test_report_meets_redistributed_targets(spark, sample):
    docs = {doc["doc_id"]: doc for doc in read_rows(sample, "documents")}
    report = mix_report(spark, sample)
    rows = report.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        assert row.size == len(split_words(docs[row.doc_id]["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[docs[row.doc_id]["source"]] += row.size
        sampled_words[docs[row.doc_id]["source"]] += row.taken
    targets = compute_redistributed_targets(sizes)
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - row.target) <= max_doc_size
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < max_doc_size
    assert len(rows) == len(docs) and not uses_python_udf(report)


def test_mix_matches_sequential_weighted_fair_queue(spark):
    def get_shuffle_key(row):
        doc_id, text, source = row
        key = (
            md5(
                f"{doc_id}:{md5(source.encode()).hexdigest() if source else ''}:{text}".encode()
            ).digest()
            + b"0"
        )
        return (
            xxhash.xxh64_intdigest(bytes(4), xxhash.xxh64_intdigest(key, 42)) ^ 2**63,
            key,
        )

    sizes = Counter()
    queued_words = Counter()
    queue = []
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    for epoch in range(2):
        for row in sorted(ROWS, key=get_shuffle_key):
            queued_words[row[2]] += (size := len(split_words(row[1])))
            queue.append(
                (
                    queued_words[row[2]] / targets[row[2]],
                    epoch,
                    get_shuffle_key(row)[1],
                    row[0],
                    size,
                )
            )
    end_offsets = accumulate(entry[-1] for entry in sorted(queue))
    expected = [
        (end - entry[4], entry[3])
        for entry, end in zip(sorted(queue), end_offsets)
        if end <= 1.5 * sizes.total()
    ]
    docs = documents(spark, ROWS)
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), numbers=["position"]
    )
    assert sorted(mix.select("position", "doc_id").collect()) == expected


def test_every_mix_prefix_preserves_source_proportions(spark):
    weights = [("hot", 2.0), ("a", 1.0), (None, 1.0), ("B", None), ("é", -1.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mix = mix_sources(
        documents(spark, ROWS),
        weights,
        MixConfig(budget_share=0.6),
        numbers=["epoch", "position"],
    )
    sampled_words = Counter()
    for row in mix.orderBy("position").collect():
        assert row.position == sampled_words.total()
        sampled_words[row.source] += len(split_words(row.text))
        assert all(
            abs(sampled_words[source] - share * sampled_words.total()) < 42
            for source, share in (("hot", 0.5), (None, 0.25))
        )
    assert set(sampled_words) == {"hot", "a", None}


def test_mix_is_deterministic_with_edge_case_rows(spark, as_if_huge):
    rows = [*ROWS, *make_edge_case_rows(), (5000, None, "wordless")]
    docs = documents(spark, rows, "size", "epoch")
    reversed_docs = documents(as_if_huge(10), rows[::-1])
    usage = compute_mix_usage(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    assert sorted(row.target for row in usage) == pytest.approx(
        sorted(targets[source] for *_, source in rows)
    )
    mix = mix_sources(reversed_docs, assign_cyclic_weights(reversed_docs, (5, 2, 1)))
    assert mix.columns == reversed_docs.columns
    assert Counter(row.doc_id for row in mix.collect()) == Counter(
        row.doc_id for row in usage for _ in range(row.uses)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    usage = compute_mix_usage(docs, assign_cyclic_weights(docs, (1,))).collect()
    assert [(row.target, row.uses) for row in usage] == [(0, 0)] * len(rows)


def test_running_totals_carry_across_range_partitions(as_if_huge):
    spark = as_if_huge(10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbers = spark.range(300).withColumn("kind", when(col("id") % 5 == 0, "fifth"))
    rows = add_running_totals(numbers, ["id"], ["id"], ["kind"]).orderBy("id").collect()
    for kind in ("fifth", None):
        group_rows = [row for row in rows if row.kind == kind]
        assert [*(row.id_before for row in group_rows), group_rows[0].id_all] == list(
            accumulate((row.id for row in group_rows), initial=0)
        )
