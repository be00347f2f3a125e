"""Tests for folders, scratch space and stored tables."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from padron.folders import Folder
from padron.session import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    stash,
    apply_with_checkpoints,
)
from padron.sinks import tables
from padron.sinks.tables import StoredTable, build_source_pruning_filter


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(key, value)")


def test_scratch_folder_uses_cluster_checkpoint_dir():
    assert create_scratch_folder(
        make_fake_cluster_session("hdfs://namenode/shared"), "job"
    ).uri.startswith("hdfs://namenode/shared/job-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(make_fake_cluster_session(None), "job")


def test_apply_with_checkpoints_deletes_only_its_own_intermediate_files(spark):
    def double_ids(df):
        tracked_dfs.extend([df, stash(df.selectExpr("id * 2 AS id"))])
        return tracked_dfs[-1]

    tracked_dfs = []
    result_df = apply_with_checkpoints(stash(spark.range(3)), [double_ids, double_ids])
    assert sorted(result_df.collect()) == [(0,), (4,), (8,)]
    assert [Folder.at(spark, df.inputFiles()[0]).has() for df in tracked_dfs] == [
        True,
        False,
        False,
        False,
    ]


def test_publish_is_atomic(spark, tmp_path):
    folder = Folder.at(spark, tmp_path / "año 50% [a]")
    folder.publish("report.gz", b"first")
    with pytest.raises(TypeError):
        folder.publish("report.gz", object())
    assert (
        (tmp_path / "año 50% [a]" / "report.gz").read_bytes()
        == folder.read("report.gz")
        == b"first"
    )


def test_upserts_replace_all_rows_for_key_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_COMPACT_AFTER", 2)
    table = StoredTable(spark, Folder.at(spark, tmp_path / "[a]"), "t", key=["key"])
    table.upsert(pairs(spark, (1, 10), (1, 11), (2, 20), (3, 30)))
    table.upsert(pairs(spark, (1, 12)))
    table.upsert(pairs(spark, (2, 21), (4, 40)))
    table.upsert(pairs(spark, (4, 41)))
    assert sorted(table.read().collect()) == [(1, 12), (2, 21), (3, 30), (4, 41)]
    assert sorted(table.read(before=2).collect()) == [(1, 12), (2, 20), (3, 30)]


def test_compaction_merges_small_commits_without_rewriting_large_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_COMPACT_AFTER", 3)
    table = StoredTable(spark, Folder.at(spark, tmp_path), "t")
    for rows in ([(n, 0) for n in range(100)], *([(n, 1)] for n in range(6))):
        table.upsert(pairs(spark, *rows))
    row_counts = [len(pq.read_table(part)) for part in tmp_path.glob("tables/t/*-*")]
    assert (
        sum(count >= 100 for count in row_counts) == 1
        and len(table._live_commits()) <= 3
    )
    assert table.read().count() == 106 and table.written_in(5).collect() == [(4, 1)]


def test_source_filter_prunes_buckets_and_ranges_for_small_and_large_changes(
    spark, tmp_path, capsys
):
    table = StoredTable(
        spark, Folder.at(spark, tmp_path), "t", key=["source"], by_source=True
    )
    base_df = spark.range(3000).selectExpr("string(id) AS source", "0 AS value")
    for df in (base_df, pairs(spark, ("7", 1)).toDF("source", "value")):
        table.upsert(df)
    pruned_df = table.read(
        where=build_source_pruning_filter(base_df.filter("source = '7'"))
    )
    pruned_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(source_bucket" in plan
        and "LessThanOrEqual(source,7)" in plan
    )
    assert pruned_df.collect() == [("7", 1)]
    assert (
        1111
        <= table.read(
            where=build_source_pruning_filter(base_df.filter("source LIKE '1%'"))
        ).count()
        < 1200
    )


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, Folder.at(spark, tmp_path), "t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(spark, (1, 10)), version=0)
    table.upsert(pairs(spark, (1, 10)), version=0)
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(4).select("id", assert_true(col("id") < 3).cast("int")),
            version=1,
        )
    table.upsert(pairs(spark, (1, 11)), version=1)
    assert sorted(table.read().collect()) == [(1, 10), (1, 11)]
