"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One naive Bayes classifier uses a document's content and another uses its metadata. In each round,
each classifier trains on the other's confident pseudo-labels for the unlabelled documents. Training
only needs feature counts, so every round is a single aggregation over the whole corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import Columns, filter_batches, map_batches
from orderlake.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from orderlake.llm.quality_features import (
    NUM_FEATURES,
    VIEWS,
    build_document_views,
    view_input_columns,
    extract_view_features,
)
from orderlake.sources.workspace import materialize, materialized

_UNLABELLED = -1
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training settings for the quality classifier.

    ``metadata`` lists the columns of the metadata view, and ``exchanges`` is the number of
    co-training rounds. A view assigns a pseudo-label when the probability of the opposite class is
    at most ``doubt`` times that class's prior. Only calibration uses a sample: at most
    ``calibration_rows`` labelled documents, selected by hash.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    exchanges: int = 3
    doubt: float = 0.1
    calibration_rows: int = 10_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on the documents and their ``labels`` (``doc_id``, ``quality``), and score them all.

    Returns one row per input row, including duplicates and rows with a null id: the document key,
    the calibrated probabilities of high quality (``content_score``, ``metadata_score`` and the
    combined ``score``), and ``kept``, which is true if ``score`` meets the threshold. A document's
    own label does not override its score. Null or blank texts score zero.

    Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to the minimum.
    If the calibration sample lacks either class, no model is trained: scores are null and every
    non-blank text is kept. Null metadata is treated as its own category. Apart from the id and
    text, only the metadata columns are read.
    """
    views = materialize(_build_labelled_views(docs, labels, training))
    model = co_train(views.filter("has_words"), training)
    if model is None:
        null_scores = [
            F.lit(None).cast("double").alias(name) for name in _SCORE_COLUMNS
        ]
        return views.select(*DOC_KEY, *null_scores, F.col("has_words").alias("kept"))
    schema = ", ".join([DOC_KEY_SCHEMA, *(f"{name} double" for name in _SCORE_COLUMNS)])
    scores = map_batches(
        views, lambda b: [*b.select(DOC_KEY).columns, *_score_batch(b, model)], schema
    )
    return scores.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all columns unchanged.

    After training, features are recomputed and scored map-side to avoid shuffling the text.
    """
    with materialized(_build_labelled_views(docs, labels, training)) as views:
        model = co_train(views.filter("has_words"), training)

    def passes_quality_filter(batch: pa.RecordBatch) -> list[bool]:
        features = extract_view_features(batch)
        if model is None:
            return features["has_words"].to_pylist()
        return (_score_batch(features, model)[-1] >= threshold).tolist()

    return filter_batches(
        docs, view_input_columns(docs, training.metadata), passes_quality_filter
    )


@dataclass(frozen=True)
class ViewModel:
    """Naive Bayes model for one view: per-feature log likelihood ratios with Platt scaling."""

    evidence: np.ndarray
    slope: float
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds that each document is high quality."""
        return self.slope * self.evidence[features].sum(axis=1) + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, the positive class prior, and the weights that combine the views."""

    views: Mapping[str, ViewModel]
    prior: float
    blend: np.ndarray

    @classmethod
    def fit(
        cls, counts: np.ndarray, sample_features: list, labels: np.ndarray
    ) -> "QualityModel":
        """Fit from counts by view, label and feature, and calibrate on a labelled sample.

        The sample must be included in the counts. Its documents are scored leave-one-out, with
        each one's own contribution subtracted.
        """
        views = {}
        calibrated = []
        label_column = labels[:, None]
        prior_log_odds = np.log(labels.sum() / (1 - labels).sum())
        for view, (neg, pos), features in zip(VIEWS, counts, sample_features):
            pos_fraction = pos.sum() / (pos + neg).sum()
            loo_scores = _log_likelihood_ratio(
                neg[features] - (1 - label_column),
                pos[features] - label_column,
                pos_fraction,
            ).sum(axis=1)
            coefs = _fit_logistic_weights(
                [loo_scores], labels, start=[0, prior_log_odds], stiffness=1e-6
            )
            # Fall back to the prior if the view does no better than chance on held-out documents.
            slope, intercept = coefs if coefs[0] > 0 else (0, prior_log_odds)
            views[view] = ViewModel(
                _log_likelihood_ratio(neg, pos, pos_fraction), slope, intercept
            )
            calibrated.append(slope * loo_scores + intercept)
        # Start by assuming independent views: sum their log odds and subtract the double-counted
        # prior. The fit then adjusts these weights to the labels.
        blend = _fit_logistic_weights(
            calibrated, labels, start=[1, 1, -prior_log_odds], stiffness=0.1
        )
        return cls(views, labels.mean(), blend)

    def confident_labels(
        self, view: str, features: np.ndarray, doubt: float
    ) -> np.ndarray:
        """Return one view's pseudo-labels, with -1 where it is not confident."""
        probs = _sigmoid(self.views[view].log_odds(features))
        is_confident = [
            probs <= doubt * self.prior,
            1 - probs <= doubt * (1 - self.prior),
        ]
        return np.select(is_confident, [0, 1], _UNLABELLED)


def co_train(views: DataFrame, training: CoTrainingConfig) -> QualityModel | None:
    """Train on rows with both views and a ``label``, which is -1 for unlabelled rows."""
    labelled = views.filter(F.col("label") != _UNLABELLED)
    # Pre-filter by hash so the rows sent to the driver don't grow with the number of tasks.
    sample_key = F.pmod(F.xxhash64(*DOC_KEY), F.lit(2**53)) / 2**53
    candidates = labelled.filter(
        sample_key * labelled.count() < 2 * training.calibration_rows
    )
    sample = candidates.orderBy(sample_key, *VIEWS).limit(training.calibration_rows)
    sample = sample.select("label", *VIEWS).collect()
    labels = np.array([row.label for row in sample])
    if len(set(labels)) < 2:
        return None
    sample_features = [np.array([row[view] for row in sample]) for view in VIEWS]

    model = None
    for _ in range(1 + training.exchanges):
        count_batch = partial(_count_features, teacher=model, doubt=training.doubt)
        partial_counts = map_batches(
            views.select("label", *VIEWS), count_batch, "place long, uses long"
        )
        counts = np.zeros((len(VIEWS), 2, NUM_FEATURES))
        # Safe to collect: at most one row per view, label and feature.
        for flat_index, total in partial_counts.groupBy("place").sum("uses").collect():
            counts.flat[flat_index] = total
        model = QualityModel.fit(counts, sample_features, labels)
    return model


def _build_labelled_views(
    docs: DataFrame, labels: DataFrame, training: CoTrainingConfig
) -> DataFrame:
    label = F.col("quality").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    views = build_document_views(docs, training.metadata).join(
        valid_labels, "doc_id", "left"
    )
    return views.fillna({"label": _UNLABELLED})


def _count_features(
    batch: pa.RecordBatch, teacher: QualityModel | None, doubt: float
) -> Columns:
    """Count each view's features by class, using known labels and the other view's pseudo-labels."""
    counts = []
    for view, other_view in zip(VIEWS, reversed(VIEWS)):
        labels = batch["label"].to_numpy()
        if teacher is not None:
            pseudo_labels = teacher.confident_labels(
                other_view, _get_feature_matrix(batch, other_view), doubt
            )
            labels = np.where(labels == _UNLABELLED, pseudo_labels, labels)
        features = _get_feature_matrix(batch, view)
        counts += [
            np.bincount(features[labels == label].ravel(), minlength=NUM_FEATURES)
            for label in (0, 1)
        ]
    counts = np.concatenate(counts)
    return np.flatnonzero(counts), counts[counts > 0]


def _score_batch(batch: pa.RecordBatch, model: QualityModel) -> list[np.ndarray]:
    content, metadata = (
        model.views[view].log_odds(_get_feature_matrix(batch, view)) for view in VIEWS
    )
    combined = (
        np.column_stack([content, metadata, np.ones(batch.num_rows)]) @ model.blend
    )
    has_words = batch["has_words"].to_numpy(zero_copy_only=False)
    return [
        _sigmoid(log_odds) * has_words for log_odds in (content, metadata, combined)
    ]


def _get_feature_matrix(batch: pa.RecordBatch, view: str) -> np.ndarray:
    return batch[view].flatten().to_numpy().reshape(batch.num_rows, -1)


def _log_likelihood_ratio(
    neg_counts: np.ndarray, pos_counts: np.ndarray, pos_fraction: float
) -> np.ndarray:
    """Return the log likelihood ratio, smoothed so that unseen features contribute zero."""
    return np.log(
        (pos_counts / pos_fraction + 1) / (neg_counts / (1 - pos_fraction) + 1)
    )


def _fit_logistic_weights(
    scores: list[np.ndarray], labels: np.ndarray, start: list[float], stiffness: float
) -> np.ndarray:
    """Fit logistic regression weights for the scores and an intercept using Newton's method.

    ``stiffness`` is the strength of an L2 penalty towards the initial weights ``start``. Platt's
    label smoothing keeps the weights finite.
    """
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([*scores, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        cross_entropy = np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights)
        return cross_entropy.sum() + stiffness / 2 * np.square(weights - start).sum()

    weights = np.array(start, float)
    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + stiffness * (weights - start)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + stiffness * np.eye(
            len(start)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
