"""Co-training (Blum and Mitchell, 1998) of a content classifier and a page metadata classifier.

In each round, both views score every unlabelled document, and each view's confident predictions become pseudo-labels
for the other. Both views and the model that combines them are calibrated on out-of-fold scores of gold labels only.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.quality.logistic import Logistic
from newsweir.llm.quality.views import extract_view_features
from newsweir.llm.rows import collect_stratified_samples
from newsweir.scratch import materialize

MAX_LABELLED = 20_000
PSEUDO_LABELS_PER_ROUND = 1_000
ROUNDS = 3
CONFIDENCE_THRESHOLD = 0.95

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_FOLDS = 3


class Examples(NamedTuple):
    """A view's feature matrix (one row per document) and binary quality labels."""

    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, view: str) -> "Examples":
        values = pc.list_flatten(rows[view]).to_numpy().astype(np.float64)
        return cls(
            values.reshape(len(rows), len(values) // max(len(rows), 1)),
            rows["good"].to_numpy().astype(float),
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their combiner, and the number of pseudo-labels each received per round."""

    views: dict[str, Logistic]
    combiner: Logistic
    exchanged: dict[str, list[int]] = field(default_factory=dict)

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of good quality), the ``kept`` flag and per-view scores."""
        logits = features.select(
            "doc_id",
            *[model.column(view).alias(view) for view, model in self.views.items()],
        )
        score = _sigmoid(self.combiner.column(F.array(*self.views)))
        view_scores = [
            _sigmoid(F.col(view)).alias(f"{view}_score") for view in self.views
        ]
        return logits.select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).alias("kept"),
            *view_scores,
        )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(0.5 * log_odds)


def score_quality(
    docs: DataFrame, pages: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Co-train on ``docs`` (doc_id, text, source, lang), their ``pages`` and ``labels``, and score every row.

    Null texts are treated as empty, and documents without a page use only source and language as metadata. Duplicate
    rows get the same score. With no labels, all scores are 0.5. The threshold is inclusive. Texts are never truncated,
    other columns are ignored, and empty input gives empty output.
    """
    features = build_labelled_features(docs, pages, labels)
    return co_train(features).score(features, threshold)


def build_labelled_features(
    docs: DataFrame, pages: DataFrame, labels: DataFrame
) -> DataFrame:
    """Materialise both views' features with the majority label ``good`` (null if labels are missing, null or tied)."""
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("share"))
        .filter("share != 0.5")
    )
    majority_labels = votes.select("doc_id", (F.col("share") > 0.5).alias("good"))
    return materialize(
        extract_view_features(docs, pages).join(majority_labels, "doc_id", "left")
    )


def co_train(
    features: DataFrame,
    rounds: int = ROUNDS,
    confidence: float = CONFIDENCE_THRESHOLD,
    max_labelled: int = MAX_LABELLED,
    pseudo_labels_per_round: int = PSEUDO_LABELS_PER_ROUND,
) -> QualityModel:
    """Fit the model on the output of :func:`build_labelled_features`.

    Each classifier trains on at most ``max_labelled`` gold labels, plus up to ``pseudo_labels_per_round`` pseudo-labels
    per round. These are sampled from all documents that the other view classifies with probability at least
    ``confidence``, following the class balance of the gold labels.
    """
    keyed = features.withColumns(
        {"lot": F.xxhash64("doc_id", "content"), "stratum": F.lit("labelled")}
    )
    (sample,) = collect_stratified_samples(
        keyed.filter("good IS NOT NULL"), {"labelled": max_labelled}
    ).values()
    gold = {view: Examples.of(sample, view) for view in _OTHER_VIEW}
    pseudo_labels = {view: [] for view in _OTHER_VIEW}
    model = _fit(gold, pseudo_labels)

    for round_index in range(rounds if len(sample) else 0):
        n_positive = round(pseudo_labels_per_round * gold["content"].labels.mean())
        unlabelled = keyed.filter("good IS NULL").withColumn(
            "lot", F.xxhash64("lot", F.lit(round_index))
        )
        quotas = {True: n_positive, False: pseudo_labels_per_round - n_positive}
        for view, batch in _select_pseudo_labels(
            unlabelled, model, confidence, quotas
        ).items():
            pseudo_labels[view].append(batch)
        model = _fit(gold, pseudo_labels)
    return model


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    confidence: float,
    quotas: dict[bool, int],
) -> dict[str, Examples]:
    """Sample examples for each view, labelled with the other view's confident predictions."""
    min_log_odds = math.log(confidence / (1 - confidence))
    predictions = [
        F.struct(
            F.lit(student).alias("pupil"),
            F.col(student).alias("features"),
            model.views[teacher].column(teacher),
        )
        for student, teacher in _OTHER_VIEW.items()
    ]
    candidates = unlabelled.select("lot", F.inline(F.array(predictions))).toDF(
        "lot", "pupil", "features", "log_odds"
    )
    confident = candidates.filter(F.abs("log_odds") >= min_log_odds).withColumn(
        "good", F.col("log_odds") > 0
    )
    confident = confident.withColumn(
        "stratum", F.concat_ws(" ", "pupil", F.col("good").cast("int"))
    )
    limits = {
        f"{view} {label:d}": quota
        for view in _OTHER_VIEW
        for label, quota in quotas.items()
    }
    sample = pa.concat_tables(collect_stratified_samples(confident, limits).values())
    return {
        view: Examples.of(sample.filter(pc.equal(sample["pupil"], view)), "features")
        for view in _OTHER_VIEW
    }


def _fit(
    gold: dict[str, Examples], pseudo_labels: dict[str, list[Examples]]
) -> QualityModel:
    fitted = {
        view: _fit_view(
            gold[view], [batch for batch in pseudo_labels[view] if len(batch.labels)]
        )
        for view in gold
    }
    oof_scores = np.column_stack([log_odds for _, log_odds in fitted.values()])
    return QualityModel(
        {view: classifier for view, (classifier, _) in fitted.items()},
        Logistic.calibrating(oof_scores, gold["content"].labels),
        {
            view: [len(batch.labels) for batch in batches]
            for view, batches in pseudo_labels.items()
        },
    )


def _fit_view(
    gold: Examples, pseudo_labels: list[Examples]
) -> tuple[Logistic, np.ndarray]:
    """Fit one view and return its calibrated classifier and the out-of-fold log odds of the gold examples."""

    def fit_subset(train_mask: np.ndarray) -> Logistic:
        batches = [
            Examples(gold.features[train_mask], gold.labels[train_mask]),
            *pseudo_labels,
        ]
        return Logistic.fit(*map(np.concatenate, zip(*batches)))

    folds = np.arange(len(gold.labels)) % _FOLDS
    oof_scores = np.empty((len(gold.labels), 1))
    for fold in range(_FOLDS):
        oof_scores[folds == fold, 0] = fit_subset(folds != fold).log_odds(
            gold.features[folds == fold]
        )
    calibrator = Logistic.calibrating(oof_scores, gold.labels)
    return fit_subset(folds >= 0).then(calibrator), calibrator.log_odds(oof_scores)
