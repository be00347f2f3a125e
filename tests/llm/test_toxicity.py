"""Tests for the toxicity classifier. All toxic terms are synthetic."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from padron.llm.corpus import read_corpus
from padron.llm.positive_unlabelled import estimate_risks
from padron.llm.queries import toxicity_report
from padron.llm.toxicity import (
    TrainingConfig,
    _extract_features,
    fit_toxicity,
    score_toxicity,
    build_training_examples,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_and_check,
    documents,
    make_documents_table,
    make_edge_case_rows,
    make_prose,
)
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def make_toxic_text(seed):
    rng = random.Random(seed)
    toxic_terms = (
        rng.choice(["wyzzq", "qwax", "zorp"]) + rng.choice(SYLLABLES) for _ in range(3)
    )
    return " ".join([make_prose(seed, rng.randint(20, 200)), *toxic_terms])


def test_learns_toxic_stems_without_negative_labels(spark):
    def make_corpus(doc_ids):
        return [
            (n, make_toxic_text(n) if n % 5 == 0 else make_prose(n, 20 + n % 180))
            for n in doc_ids
        ]

    positive_df = documents(
        spark, [(n, make_toxic_text(-n)) for n in range(1, 150)] + [(0, None)]
    )
    unlabelled_df = documents(spark, make_corpus(range(1200)) + make_edge_case_rows())
    model = fit_toxicity(positive_df, unlabelled_df, 0.2)
    rows = make_corpus(range(2000, 2500)) + make_edge_case_rows()
    scored_rows = collect_and_check(
        score_toxicity(documents(spark, rows, "score"), model), rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        sum(
            (row.score >= 0.7) != (row.doc_id in range(2000, 2500, 5))
            for row in scored_rows
        )
        <= 2
    )


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    toxic_terms = ["".join(rng.choices("qwxyzkvj", k=8)) for _ in range(600)]
    toxic = [(n, f"{make_prose(n, 20)} {toxic_terms[n % 600]}") for n in range(4800)]
    unlabelled = toxic[:1200] + [(n, make_prose(n, 21)) for n in range(5000, 19_000)]
    model = fit_toxicity(
        documents(spark, toxic), documents(spark, unlabelled), 1200 / len(unlabelled)
    )
    assert (
        min(
            model.scores(
                pa.array([f"{make_prose('new', 20)} {term}" for term in toxic_terms])
            ).to_pylist()
        )
        >= 0.7
    )
    clean_scores = model.scores(pa.array([make_prose(f"c{n}", 21) for n in range(500)]))
    assert sum(score >= 0.7 for score in clean_scores.to_pylist()) <= 5


def test_model_is_invariant_to_duplicates_and_partitioning(as_if_huge, spark):
    toxic = [(n, make_toxic_text(n)) for n in range(100)]
    config = TrainingConfig(steps=4)
    unlabelled = toxic + [(n, make_prose(n, 50)) for n in range(100, 600)]
    baseline = fit_toxicity(
        documents(spark, toxic), documents(spark, unlabelled), 0.2, config
    )
    scaled_spark = as_if_huge(10)
    model = fit_toxicity(
        *(
            documents(scaled_spark, rows + rows[-1:] * 50)
            for rows in (toxic, unlabelled)
        ),
        0.2,
        config,
    )
    assert model.vocabulary.tolist() == baseline.vocabulary.tolist() != []
    assert model.weights.tolist() == baseline.weights.tolist()
    with pytest.raises(ValueError, match="features qualify"):
        fit_toxicity(
            documents(spark, toxic),
            documents(spark, unlabelled),
            0.2,
            TrainingConfig(max_features=1),
        )


def test_risks_and_gradients_match_dense_reference(as_if_huge):
    def dense_features(text):
        words = re.findall(r"[^\W_]+", text)
        feature_masks = [
            np.isin(vocabulary, _extract_features(pa.array([word]))[1])
            for word in words
        ]
        counts = sum(
            (6 * mask / max(mask.sum(), 1) for mask in feature_masks),
            np.zeros(len(vocabulary)),
        )
        return [*np.log2(1 + counts), np.log10(1 + len(words) / 100), 1]

    def reference_risks(weights):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-matrix @ weights))) for matrix in matrices
        )
        return np.array(
            [0.3 * (1 - positive_mean), unlabelled_mean - 0.3 * positive_mean]
        )

    spark = as_if_huge(10)
    vocabulary = np.unique(_extract_features(pa.array(["wyzzqba zorp qwaxce ba"]))[1])
    toxic = [make_toxic_text(n) for n in range(20)]
    corpora = toxic, [*toxic[:5], "", *(make_prose(n, 5 + n % 3) for n in range(200))]
    matrices = [np.array(list(map(dense_features, texts))) for texts in corpora]
    dfs_with_duplicates = (
        documents(spark, enumerate([*texts, texts[0], None])) for texts in corpora
    )
    examples = build_training_examples(*dfs_with_duplicates, vocabulary)
    weights = np.random.default_rng(0).normal(size=len(vocabulary) + 2) / 3
    risks = estimate_risks(examples, weights, 0.3)
    numerical_gradients = [
        (reference_risks(weights + step) - reference_risks(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert (
        np.allclose(
            [risk.value for risk in risks], reference_risks(weights), rtol=1e-12
        )
        and examples.count() < 50
    )
    assert np.allclose(
        [risk.gradient for risk in risks], np.transpose(numerical_gradients), atol=1e-9
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (2, None), (None, None)], [(1, 0), (2, 0)]]
)
def test_predicts_non_toxic_without_positive_labels(spark, tmp_path, labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table(list(zip(*labels)) or [[], []], schema=schema),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_documents_table([(1, make_toxic_text(1)), (2, None), (None, "")]),
        tmp_path / "documents.parquet",
    )
    assert [
        (round(row.score, 6), row.predicted)
        for row in toxicity_report(spark, tmp_path).collect()
    ] == [(0, 0)] * 3


def test_scores_equal_prior_without_positive_examples(spark):
    model = fit_toxicity(
        documents(spark, []), documents(spark, make_edge_case_rows()), 0.25
    )
    assert {
        round(row.score, 6)
        for row in score_toxicity(
            documents(spark, make_edge_case_rows()), model
        ).collect()
    } == {0.25}
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    folder = data_root / "sf0.1"
    labels_df = read_corpus(spark, folder, "labels")
    rows = (
        toxicity_report(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    labels = [
        (
            {**row, "toxic": 1 - row["toxic"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )
        for row in read_rows(sample, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(sample / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert sorted(toxicity_report(spark, tmp_path).collect()) == sorted(
        toxicity_report(spark, sample).collect()
    )
