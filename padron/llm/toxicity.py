"""A toxicity classifier trained on positive (confirmed toxic) and unlabelled texts, with no labelled negatives.

Features are words and word prefixes, so a stem generalises across suffixes. Spark counts them over all training
texts and keeps every informative feature. Texts with the same features and length are then aggregated into one
example, and the weights are fitted on all examples; see :mod:`padron.llm.positive_unlabelled`. No sampling is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log,
    size,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import total
from padron.llm.batches import (
    ALNUM_WORD_PATTERN,
    SPACE,
    NormalizedTexts,
    SpanHasher,
    batch_by_bytes,
    iter_text_chunks,
    run_start_mask,
    word_spans,
)
from padron.llm.positive_unlabelled import (
    ENTRIES_TYPE,
    SHARE_COLUMNS,
    minimise_risk,
    sigmoid,
)
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import (
    MAX_TASKS,
    settle,
    materialize_with_metrics,
    ship_package,
    task_rows,
)

_STEM_CHARS = (3, 4, 5, 6, 7)
_BATCH_BYTES = 2 * 1024 * 1024

# For task sizing: summing this many design matrix entries costs about as much as processing one ordinary row.
_CELLS_PER_ROW = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Feature selection and optimiser settings. Each of the ``steps`` is one pass over the examples.

    A feature is selected if its estimated precision for toxic texts is at least ``min_precision``, and the
    log-likelihood ratio of its over-representation in the positives is at least ``min_evidence``. The model is sent
    to every executor, at 16 bytes per feature, so training fails if more than ``max_features`` qualify.
    """

    min_precision: float = 0.35
    min_evidence: float = 4.0
    max_features: int = 4_000_000
    steps: int = 30
    learning_rate: float = 0.3
    shrinkage: float = 1e-6


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and stem feature, and the row index of each word."""
    normalized = NormalizedTexts.of(texts)
    starts, ends = word_spans(normalized.points != SPACE, normalized.offsets)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, normalized.offsets))
    )
    word_indices = np.arange(len(starts))
    hasher = SpanHasher(normalized.points)
    features = [(word_indices, ~hasher.spans(starts, ends))]
    for stem_length in _STEM_CHARS:
        long_enough = np.flatnonzero(ends - starts >= stem_length)
        word_indices = word_indices[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        features.append((word_indices, hasher.spans(starts, starts + stem_length)))
    word_indices, hashes = map(np.concatenate, zip(*features))
    return word_indices, hashes.view(np.int64), rows


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    partial_sets = [[] for _ in texts]
    for text_indices, _, chunks in iter_text_chunks(texts, ALNUM_WORD_PATTERN):
        word_indices, hashes, word_rows = _extract_features(chunks)
        rows = word_rows[word_indices]
        order = np.lexsort((hashes, rows))
        order = order[run_start_mask(rows[order], hashes[order])]
        for text_index, features in zip(
            text_indices,
            np.split(
                hashes[order], np.searchsorted(rows[order], np.arange(1, len(chunks)))
            ),
        ):
            partial_sets[text_index].append(features)
    feature_sets = [
        parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
        for parts in partial_sets
    ]
    return pa.array(feature_sets, pa.list_(pa.int64()))


def _build_design_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (rows, columns, values) of log feature counts, then log length, then a bias of 1.

    A word's in-vocabulary features are scaled up to make up for its missing ones, so a stem carries the same
    weight with an unseen suffix.
    """
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary >> 48] = True
    n_features = len(vocabulary)
    row_indices = np.arange(len(texts))
    hits = [np.zeros(0, np.int64)]
    hit_weights = [np.zeros(0)]
    n_words = np.zeros(len(texts), np.int64)
    for text_indices, _, chunks in iter_text_chunks(texts, ALNUM_WORD_PATTERN):
        word_indices, hashes, word_rows = _extract_features(chunks)
        candidates = np.flatnonzero(prefilter[hashes >> 48])
        columns = np.searchsorted(vocabulary, hashes[candidates])
        in_vocabulary = vocabulary.take(columns, mode="clip") == hashes[candidates]
        word_indices = word_indices[candidates[in_vocabulary]]
        hits.append(
            text_indices[word_rows[word_indices]] * n_features + columns[in_vocabulary]
        )
        hit_weights.append(
            (len(_STEM_CHARS) + 1) / np.bincount(word_indices)[word_indices]
        )
        n_words[text_indices] += np.bincount(word_rows, minlength=len(chunks))
    flat_indices, inverse = np.unique(np.concatenate(hits), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(hit_weights))
    entries = (
        (*np.divmod(flat_indices, max(n_features, 1)), np.log2(1 + counts)),
        (
            row_indices,
            np.full(len(row_indices), n_features),
            np.log10(1 + n_words / 100),
        ),
        (
            row_indices,
            np.full(len(row_indices), n_features + 1),
            np.ones(len(row_indices)),
        ),
    )
    return tuple(map(np.concatenate, zip(*entries)))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with sorted feature hashes and one weight per design matrix column."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_design_matrix(texts, self.vocabulary)
        return pa.array(sigmoid(np.bincount(rows, self.weights[columns] * values)))


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts with a duplicate hash are compared in full."""
    texts = docs.select("text", xxhash64("text").alias("draw")).dropna()
    hash_counts, metrics = materialize_with_metrics(
        texts.groupBy("draw").count(), texts=count("*")
    )
    duplicate_hashes = hash_counts.filter(col("count") > 1).select("draw")
    unique_texts, duplicate_texts = (
        join_lookup(texts, duplicate_hashes, ["draw"], how, ["text"]).select("text")
        for how in ("anti", "semi")
    )
    return unique_texts.union(duplicate_texts.distinct()), metrics["texts"]


def _compute_partial_feature_counts(texts: DataFrame) -> DataFrame:
    """Return per-batch document frequencies. Sum ``texts`` by ``feature`` to get the totals."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sub_batch in batch_by_bytes(batch["text"], _BATCH_BYTES):
                features, counts = np.unique(
                    _extract_feature_sets(sub_batch).flatten().to_numpy(),
                    return_counts=True,
                )
                yield pa.record_batch({"feature": features, "texts": counts})

    return texts.mapInArrow(count_features, "feature long, texts long")


def _select_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    size_ratio: float,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select informative features from deduplicated texts. ``size_ratio`` is the positive-to-unlabelled count ratio."""
    counts = settle(
        _compute_partial_feature_counts(positives)
        .groupBy("feature")
        .agg(F.sum("texts").alias("seen"))
    )
    unlabelled_counts = join_lookup(
        _compute_partial_feature_counts(unlabelled),
        counts.select("feature"),
        ["feature"],
        "semi",
        ["texts"],
    )
    counts = counts.join(
        unlabelled_counts.groupBy("feature").agg(F.sum("texts").alias("elsewhere")),
        "feature",
        "left",
    )
    observed = col("seen")
    expected = (zeroifnull("elsewhere") + 1) * size_ratio
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    meets_precision = (observed > expected) & (
        prior * observed >= config.min_precision * expected
    )
    selected = counts.filter(
        meets_precision & (log_likelihood_ratio >= config.min_evidence)
    ).select("feature")
    selected, metrics = materialize_with_metrics(selected, features=count("*"))
    if metrics["features"] > config.max_features:
        raise ValueError(
            f"{metrics['features']:,} features qualify; raise min_evidence or max_features"
        )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def build_training_examples(
    positives: DataFrame, unlabelled: DataFrame, vocabulary: np.ndarray
) -> DataFrame:
    """Return the distinct design matrix rows, each with the fraction of either table's distinct texts it represents."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_design_matrix(texts, vocabulary)
        order = np.argsort(rows, kind="stable")
        entries = pa.StructArray.from_arrays(
            [columns[order], values[order]], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], np.arange(len(texts) + 1)), entries
        )

    spark = positives.sparkSession
    sources = zip(SHARE_COLUMNS, (positives, unlabelled))
    ship_package(spark)
    texts = union_tables(
        *(
            docs.select("text", lit(kind).alias("kind")).dropna()
            for kind, docs in sources
        )
    )
    vectorized = texts.select(
        "kind",
        xxhash64("text"),
        arrow_udf(vectorize, ENTRIES_TYPE)("text").alias("entries"),
    )
    counts = (
        vectorized.distinct()
        .groupBy("entries")
        .agg(*(count_if(col("kind") == name).alias(name) for name in SHARE_COLUMNS))
    )
    counts, metrics = materialize_with_metrics(
        counts,
        cells=total(size("entries")),
        **{name: total(name) for name in SHARE_COLUMNS},
    )
    examples = counts.withColumns(
        {name: col(name) / max(metrics[name], 1) for name in SHARE_COLUMNS}
    )
    return settle(
        examples.coalesce(
            min(metrics["cells"] // (_CELLS_PER_ROW * task_rows(spark)) + 1, MAX_TASKS)
        )
    )


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` column of both tables. ``prior`` is the toxic fraction of the unlabelled texts.

    Null texts are dropped, and duplicate texts count once. If either table has no texts, or the prior is 0 or 1,
    training is skipped and the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
    ship_package(positives.sparkSession)
    (positive_texts, n_positive), (unlabelled_texts, n_unlabelled) = _deduplicate_texts(
        positives
    ), _deduplicate_texts(unlabelled)
    length_and_bias = np.array([0, np.log((prior + 1e-12) / (1 - prior + 1e-12))])
    if not (n_positive and n_unlabelled) or prior in (0, 1):
        return ToxicityModel(np.zeros(0, np.int64), length_and_bias)
    vocabulary = _select_features(
        positive_texts, unlabelled_texts, n_positive / n_unlabelled, prior, config
    )
    # Constrain feature weights to be non-negative, so a feature can only raise a score.
    initial_weights, lower_bounds = (
        np.append(np.zeros(len(vocabulary)), tail)
        for tail in (length_and_bias, [-np.inf, -np.inf])
    )
    examples = build_training_examples(positives, unlabelled, vocabulary)
    hyperparameters = config.steps, config.learning_rate, config.shrinkage
    return ToxicityModel(
        vocabulary,
        minimise_risk(examples, prior, initial_weights, lower_bounds, *hyperparameters),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full text; higher means more likely to be toxic.

    Null and empty texts are scored as texts with no matching features. Scores depend only on the text,
    so null ids and duplicate rows have no effect.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(
        "score", arrow_udf(lambda texts: model.scores(texts), "double")("text")
    )
