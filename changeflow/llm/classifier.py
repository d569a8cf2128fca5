"""Calibrated text classification using logistic regression over extracted features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import map_texts
from changeflow.llm.labelled import LabelledTexts
from changeflow.llm.texts import whole_text

_FOLDS = 5
_NEWTON_STEPS = 30


class FeatureExtractor(Protocol):
    """A model trained on labelled texts that computes numeric features for other texts."""

    def prepare(self) -> Callable[[str], Sequence[float]]:
        """Return a function that maps a text to its feature vector."""


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over extracted features, which are clipped to their training range."""

    instrument: FeatureExtractor
    slopes: np.ndarray
    intercept: float
    known_range: tuple[np.ndarray | float, np.ndarray | float] = (0.0, 0.0)

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that a text has label 1, or 0 if it is null, empty or blank."""

        def make_scorer() -> Callable[[str], float]:
            featurize = self.instrument.prepare()
            return lambda value: (
                self._calibrated(featurize(value)) if value.strip() else 0.0
            )

        return map_texts(make_scorer, "double", whole_text(text))

    def score(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold) for each row.

        Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
        """
        scored = docs.select("doc_id", self.probability().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _calibrated(self, features: Sequence[float]) -> float:
        clipped = np.clip(features, *self.known_range)
        return float(_logistic(self.slopes @ clipped + self.intercept))


def fit_classifier(
    sample: LabelledTexts, train: Callable[[np.ndarray], FeatureExtractor]
) -> TextClassifier:
    """Train a feature extractor on the whole sample and calibrate it by cross-validation.

    ``train`` takes a boolean mask selecting the training texts. Calibration uses out-of-fold
    features because an extractor is overly optimistic on its own training data. A single-class
    sample predicts that class for every text, and an empty sample predicts class 0.
    """
    folds = np.arange(len(sample.texts)) % _FOLDS
    extractor = train(folds >= 0)
    n_features = len(extractor.prepare()(""))
    if len(set(sample.labels)) < 2:
        intercept = np.inf if sample.labels.any() else -np.inf
        return TextClassifier(extractor, np.zeros(n_features), intercept)

    features = np.empty((len(folds), n_features))
    for fold in range(_FOLDS):
        featurize = train(folds != fold).prepare()
        for row in np.flatnonzero(folds == fold):
            features[row] = featurize(sample.texts[row])
    params = _fit_logistic(features, sample.labels, sample.weights)
    return TextClassifier(
        extractor, *params, (features.min(axis=0), features.max(axis=0))
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted, L2-regularised logistic regression and return its slopes and intercept."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = 1.0
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = weights / weights.mean()
    penalty = np.diag([0.5] * len(mean) + [0.01])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(design @ coefficients)
        gradient = design.T @ (weights * (labels - probs)) - penalty @ coefficients
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    slopes = coefficients[:-1] / std
    return slopes, float(coefficients[-1] - slopes @ mean)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
