"""Tests for skewed tables where one duplicated row is a third of the data and all-null rows exceed the per-task row limit."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from padron.llm.corpus import doc_key
from padron.llm.mixing import MixConfig, mix_sources
from padron.llm.near_duplicates import jaccard_join
from padron.llm.repeated_rows import DuplicateRows
from padron.llm.substrings import remove_duplicate_substrings
from padron.operators.joins import BROADCAST_BYTES
from tests.llm.corpora import collect_and_check, documents, make_prose

pytestmark = pytest.mark.side_by_side

HOT_KEY_TEXT = make_prose("hot", 20)
ROWS = (
    [(1000, HOT_KEY_TEXT, "a")] * 150
    + [(None, None, None)] * 60
    + [(1, HOT_KEY_TEXT, "b")]
)
ROWS += [(n, make_prose(n, 20), "ab"[n % 2]) for n in range(2, 241)]


def test_join_keeps_duplicate_rows_spread_across_partitions(as_if_huge):
    spark = as_if_huge(50)
    spark.conf.set(BROADCAST_BYTES, 1000)
    docs = documents(spark, ROWS)
    counts = docs.groupBy(doc_key().alias("key")).agg(count("*").alias("repeats"))
    actual = collect_and_check(
        DuplicateRows(counts, 150)
        .annotate(docs, counts)
        .withColumn("task", spark_partition_id()),
        ROWS,
    )
    assert {row.doc_id: row.repeats for row in actual} == Counter(
        row[0] for row in ROWS
    )
    assert len({row.task for row in actual if row.doc_id == 1000}) == 3


@pytest.mark.parametrize("task_rows", [50, 1000])
def test_mix_assigns_distinct_positions_to_duplicate_rows(as_if_huge, task_rows):
    spark = as_if_huge(task_rows)
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )
    mixed_df = mix_sources(
        documents(spark, ROWS, "row", "serial"),
        weights,
        MixConfig(budget_share=0.5),
        ["epoch", "position"],
    )
    source_counts = Counter()
    for row in mixed_df.orderBy("position").collect():
        assert (
            row.position == 20 * source_counts.total()
            and abs(source_counts["a"] - source_counts["b"]) <= 1
        )
        source_counts[row.source] += 1
    assert source_counts.total() == 195


def test_jaccard_join_counts_duplicate_rows_as_links(as_if_huge):
    actual = collect_and_check(jaccard_join(documents(as_if_huge(50), ROWS)), ROWS)
    linked = {row.doc_id: (row.class_id, row.n_links) for row in actual if row.n_links}
    assert linked == {1: (1, 150), 1000: (1, 150), None: (None, 59)}


def test_substring_deduplication_applies_to_every_duplicate_row(as_if_huge):
    for row in collect_and_check(
        remove_duplicate_substrings(documents(as_if_huge(50), ROWS)), ROWS
    ):
        assert row.kept_bytes == (
            b"" if row.doc_id in (1000, None) else row.text.encode()
        )
