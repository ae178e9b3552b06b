"""Quality classifier: a linear support vector machine on Naive Bayes features.

Every n-gram indicator is scaled by the logarithm of the ratio between its
frequencies in good and in poor texts.  Dual coordinate descent then fits a
linear model with hinge loss to the scaled indicators, and a logistic curve
fitted to texts that the model has not seen turns its margin into a probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import (
    LinearModel,
    NgramSpec,
    Sample,
    calibrated,
    frequent_features,
    labelled_sample,
    positions,
    scored,
)

SPEC = NgramSpec(order=2, fold_case=False, repeats=True)


def log_count_ratios(columns: list[np.ndarray], labels: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """log((share among texts of label 1) / (share among texts of label 0)) per feature."""
    sums = []
    for label in (1, 0):
        own = [c for c, y in zip(columns, labels) if y == label]
        counts = np.bincount(np.concatenate(own), minlength=size) if own else np.zeros(size)
        sums.append((counts + smoothing) / (len(own) + 2 * smoothing))
    return np.log(sums[0] / sums[1])


def fit_hinge(
    columns: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 30, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent.

    Each step picks one text and moves its multiplier, between 0 and ``cost``, to the
    optimum given all others.  Texts are scaled to length 1, so long ones do not rule.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    values = []
    for c in columns:
        v = scale[c]
        values.append(v / max(np.sqrt(v @ v + 1.0), 1e-12))
    ones = np.array([1.0 / max(np.sqrt(scale[c] @ scale[c] + 1.0), 1e-12) for c in columns])
    squares = np.array([v @ v for v in values]) + ones**2
    weights, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(columns))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(columns)):
            c, v = columns[i], values[i]
            slack = signs[i] * (weights[c] @ v + bias * ones[i]) - 1.0
            new = min(max(alpha[i] - slack / squares[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[c] += step * v
                bias += step * ones[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights * scale, bias


def fit(sample: Sample, spec: NgramSpec = SPEC, min_texts: int = 3, max_features: int = 200_000) -> LinearModel:
    """The classifier learned from ``sample``.

    With texts of one class only, every text gets that class's smoothed share; with
    none, 0.5.
    """
    n = len(sample.labels)
    present = set(sample.labels.tolist())
    if len(present) < 2:
        positive = float(sample.labels.sum())
        return LinearModel(spec, np.zeros(0, np.uint64), np.zeros(0), 0.0, 1.0, float(np.log((positive + 1) / (n - positive + 1))))
    features = frequent_features(sample.rows, min_texts, max_features)
    if not len(features):
        features = frequent_features(sample.rows, 1, max_features)
    columns = [positions(r, features) if len(features) else np.zeros(0, np.int64) for r in sample.rows]

    def trained(rows: np.ndarray) -> tuple[np.ndarray, float]:
        part, y = [columns[i] for i in rows], sample.labels[rows]
        return fit_hinge(part, log_count_ratios(part, y, len(features)), y)

    # The margins of a text come from a model that was fitted without it.
    margins = np.zeros(n)
    fold = np.arange(n) % 3
    for k in range(3):
        rest = np.flatnonzero(fold != k)
        if len(set(sample.labels[rest].tolist())) < 2:
            continue
        weights, bias = trained(rest)
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[columns[i]].sum() + bias
    weights, bias = trained(np.arange(n))
    slope, shift = calibrated(margins, sample.labels, sample.weights, neutral=bias)
    return LinearModel(spec, features, weights, bias, slope, shift)


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = 8_000,
    threshold: float = 0.7,
    keep_columns: bool = False,
) -> DataFrame:
    """Score every document between 0 (poor) and 1 (good).

    ``documents`` needs doc_id and text; ``labels`` holds doc_id and label (1: good) of
    the documents to learn from.  The model is fitted to at most ``training_rows`` of
    them; every document is scored by its whole text.  Returns doc_id, score and
    predicted (1 from ``threshold`` on) for each row, repeated rows and NULL ids
    included, or with ``keep_columns`` these two behind all columns of ``documents``.  NULL and empty texts get the score of a text without known n-grams.
    """
    model = fit(labelled_sample(documents, labels, SPEC, training_rows))
    return scored(documents, model, keep_columns).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
