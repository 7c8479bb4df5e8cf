"""Test the quality classifier: held-out accuracy and co-training of the content and metadata views."""

import numpy as np
import pytest

from newsweir.llm.corpus import Corpus
from newsweir.llm.quality.cotraining import co_train, score_quality
from newsweir.llm.quality.logistic import Logistic, sigmoid
from tests.llm.building import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    pages,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 1, (20_000, 2))
    model = Logistic.fit(
        features, 1.0 * (rng.random(20_000) < sigmoid(features @ [2, -1] - 3))
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, -3], abs=0.15)


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    scores = score_quality(
        corpus.documents(), corpus.pages(), corpus.labels().filter("doc_id % 2 = 0")
    )
    predictions = scores.join(corpus.labels().filter("doc_id % 2 = 1"), "doc_id")
    accuracy, recall, brier_score = predictions.selectExpr(
        "avg(int(int(kept) = quality))",
        "avg(int(kept)) FILTER (WHERE quality = 1)",
        "avg(pow(score - quality, 2))",
    ).first()
    assert scores.count() == corpus.documents().count()
    assert accuracy > 0.97 and recall > 0.99 and brier_score < 0.02


def test_co_training_learns_features_absent_from_labelled_data(spark):
    # Both features of each view indicate low quality, but only the first appears in labelled rows.
    patterns = [([0, 0], [0, 0], True), ([1, 0], [1, 0], False), ([0, 0], [0, 0], None)]
    patterns += [([0, 1], [1, 0], None), ([1, 0], [0, 1], None), ([0, 1], [0, 1], None)]
    rows = [
        (
            n,
            *[
                [float(value) for value in (*view, not any(view))]
                for view in patterns[n % 6][:2]
            ],
            patterns[n % 6][2],
        )
        for n in range(600)
    ]
    features = spark.createDataFrame(
        rows, "doc_id long, content array<float>, metadata array<float>, good boolean"
    )
    baseline, co_trained = (
        co_train(features.coalesce(2), rounds, pseudo_labels_per_round=100)
        for rounds in (0, 2)
    )
    baseline_row, co_trained_row = (
        collect_by_id(model.score(features))[5] for model in (baseline, co_trained)
    )
    assert min(baseline_row.content_score, baseline_row.metadata_score) > 0.3
    assert (
        max(
            co_trained_row.content_score,
            co_trained_row.metadata_score,
            co_trained_row.score,
        )
        < 0.1
    )
    assert co_trained.exchanged == {"content": [100, 100], "metadata": [100, 100]}


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    high_quality_rows = [(n, generate_text(n, 30 + 5 * n)) for n in range(40)]
    spam_rows = [(n, "BUY!! " * n) for n in range(40, 60)]
    labels = [(n, int(n < 40)) for n in range(2, 58)] + [
        (0, None),
        (None, 1),
        (1, 0),
        (1, 1),
        (2, 1),
        (5000, 0),
    ]
    page_rows = [
        (1, "https://a.example/1", None),
        (1, "https://a.example/1", None),
        (None, None, "<title>"),
    ]
    tables = (
        documents(spark, high_quality_rows + spam_rows + EDGE_CASE_ROWS),
        pages(spark, page_rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    actual = score_quality(*map(with_clashing_columns, tables)).collect()
    assert len(actual) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert {
        row.doc_id for row in actual if row.kept and row.doc_id in range(60)
    } == set(range(40))


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(903, 1)], True), ([(903, 0), (904, 0)], False)]
)
def test_empty_or_single_class_labels_give_constant_predictions(spark, labels, kept):
    result_df = score_quality(
        documents(spark, EDGE_CASE_ROWS),
        pages(spark, []),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert {row.kept for row in result_df.collect()} == {kept}
