"""Build a sharded training mix from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the data directory. Handling of null,
empty and duplicate rows is defined by each stage's operator; see :mod:`padron.llm`.

Usage: ``python corpus_pipeline.py INPUT OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from padron.llm.corpus import read_corpus
from padron.llm.decontamination import decontaminate
from padron.llm.mixing import assign_cyclic_weights, mix_sources
from padron.llm.near_duplicates import drop_near_duplicates
from padron.llm.quality import clean_documents
from padron.llm.queries import SHARDS, SOURCE_WEIGHTS
from padron.llm.sharding import assign_shards, find_shared_line_links, write_shards
from padron.session import build_session, apply_with_checkpoints


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, too repetitive or lose too much text."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, at most twice each, and add each row's ``position`` in the mix."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), numbers=["position"]
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, preserving the mix order within each shard."""
    order_by = "position" if "position" in docs.columns else None
    return assign_shards(docs, find_shared_line_links(docs), SHARDS, order_by=order_by)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared directory."""
    return apply_with_checkpoints(
        read_corpus(spark, sf_dir),
        (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "input", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
