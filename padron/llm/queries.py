"""Reports on the corpus in a data folder, with digests in place of texts and token ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from padron.folders import Location
from padron.llm.corpus import read_corpus, text_or_empty
from padron.llm.credentials import scan_secrets
from padron.llm.decontamination import find_leaks
from padron.llm.licenses import scan_licenses
from padron.llm.manifest import (
    Manifest,
    audit_documents,
    build_manifest,
    summarize_proofs,
)
from padron.llm.mixing import assign_cyclic_weights, compute_mix_usage
from padron.llm.near_duplicates import jaccard_join
from padron.llm.negatives import mine_hard_negatives
from padron.llm.packing import Packing, pack_sequences, unpack_pieces
from padron.llm.quality import assess_quality
from padron.llm.sharding import assign_shards, find_shared_line_links
from padron.llm.substrings import remove_duplicate_substrings
from padron.llm.tokens import count_tokens
from padron.llm.toxicity import fit_toxicity, score_toxicity
from padron.operators.joins import join_lookup
from padron.session import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")


def quality_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report each document's quality metrics, how much line filtering removes, and whether it is kept."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _array_size("removed_lines").alias("n_removed_lines"),
        "lost_chars",
    )


def token_report(
    spark: SparkSession,
    data_dir: Location,
    vocabulary: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    return count_tokens(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def contamination_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report whether each document contains a benchmark passage, with the matched items and minimum edit count."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (_array_size("leaks") > 0).alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        array_min("leaks.edits").alias("min_edits"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def mix_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = read_corpus(spark, data_dir)
    usage = compute_mix_usage(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return usage.selectExpr(
        "doc_id", "size", "source_size", "target", "uses * size AS taken", "uses"
    )


def repeat_report(
    spark: SparkSession, data_dir: Location, length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(read_corpus(spark, data_dir), length).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_report(
    spark: SparkSession, data_dir: Location, shards: int = SHARDS
) -> DataFrame:
    """Report each document's slot in byte-balanced shards that co-locate texts that are equal or share long lines."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, find_shared_line_links(docs), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_report(
    spark: SparkSession, data_dir: Location, threshold: float = 0.7
) -> DataFrame:
    """Report each document's toxicity score from a model trained without the held-out third's texts or labels.

    Texts labelled toxic are the positives. The other labels are used only to estimate the class prior.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positive_ids = labels.filter(col("toxic") == 1).select("doc_id").distinct()
    model = fit_toxicity(
        join_lookup(docs, positive_ids, ["doc_id"], "semi", ["text"]),
        docs.filter(~held_out),
        prior,
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the licences each document names or quotes. The score is the highest containment, or 1 for a key phrase."""

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(
            array_max("notices.containment"),
            (_array_size("phrases") > 0).cast("double"),
        ).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report each document's near-duplicate cluster and how many others share 80% of its five-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def secret_report(
    spark: SparkSession, data_dir: Location, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of those matching a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    known_kinds = ("assign", "access", "hex")
    return scan_secrets(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in known_kinds),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _array_size(filter_by_kind("random")).alias("n_random"),
    )


def packing_report(
    spark: SparkSession,
    data_dir: Location,
    vocabulary: str = "word_bpe_49k.json",
    capacity: int = 4096,
) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return unpack_pieces(
        pack_sequences(read_corpus(spark, data_dir), vocabulary, Packing(capacity))
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def hard_negative_report(
    spark: SparkSession, data_dir: Location, anchor_step: int = 100
) -> DataFrame:
    """Mine training triplets from all embeddings, using those whose id is a multiple of ``anchor_step`` as anchors."""
    return mine_hard_negatives(
        read_corpus(spark, data_dir, "embeddings"), col("vec_id") % anchor_step == 0
    )


def manifest_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest to ``manifest`` in the output folder and return each document's proof."""
    manifest = build_manifest(read_corpus(spark, data_dir))
    manifest.write(
        resolve_output_folder(spark, output_dir, "manifest_report") / "manifest"
    )
    root = lit(manifest.root).cast("string").alias("root")
    return manifest.prove(manifest.entries).select(
        "name.doc_id", "leaf", "subroot", root, "proof"
    )


def audit_report(
    spark: SparkSession, data_dir: Location, manifest_dir: Location = "manifest"
) -> DataFrame:
    """Report whether each document still matches the manifest in ``manifest_dir``."""
    return summarize_proofs(
        audit_documents(
            read_corpus(spark, data_dir), Manifest.read(spark, manifest_dir)
        )
    )
