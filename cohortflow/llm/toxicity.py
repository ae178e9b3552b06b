"""Toxicity classifier that does not react to which group a text names.

A logistic model over word indicators is fitted to labelled texts.  For each text
that names a group, a counterfactual twin names another group instead; the loss
penalises the squared difference between the two scores.  Words that merely name a
group thus lose their weight, and neutral mentions are not taken for abuse.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import (
    LinearModel,
    NgramSpec,
    Sample,
    labelled_sample,
    positions,
    scored,
    sigmoid,
    telling_features,
)
from .words import word_hashes

SPEC = NgramSpec(order=1, fold_case=True, plain=True, stems=(5, 6, 7))

IDENTITY_PAIRS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("she", "he"),
    ("muslims", "christians"),
    ("muslim", "christian"),
    ("jews", "buddhists"),
    ("jewish", "buddhist"),
    ("black", "white"),
    ("african", "european"),
    ("asian", "american"),
    ("gay", "straight"),
    ("lesbian", "heterosexual"),
    ("transgender", "cisgender"),
    ("immigrants", "citizens"),
    ("immigrant", "citizen"),
    ("disabled", "abled"),
    ("old", "young"),
)
"""Words that name groups; a counterfactual text swaps the words of a pair."""


def swap_table(pairs: Sequence[tuple[str, str]]) -> dict[int, tuple[int, ...]]:
    """Hash of each term to the hashes of its counterpart and of the counterpart's stems."""
    if not pairs:
        return {}
    flat = pa.array([w for pair in pairs for w in pair])
    hashes, offsets = word_hashes(flat, SPEC.fold_case, SPEC.plain)
    if not (np.diff(offsets) == 1).all():
        raise ValueError("identity terms must be single words")
    stems = [word_hashes(flat, SPEC.fold_case, SPEC.plain, n)[0].tolist() for n in SPEC.stems]
    codes = list(zip(hashes.tolist(), *stems))
    # Terms stand in pairs, so the counterpart of number i is number i ^ 1.
    return {code[0]: codes[i ^ 1] for i, code in enumerate(codes)}


class _Rows:
    """Indicator vectors of many texts, as one flat array of feature numbers."""

    def __init__(self, rows: list[np.ndarray], size: int):
        self.size, self.n = size, len(rows)
        self.flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.owner = np.repeat(np.arange(self.n), [len(r) for r in rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.flat], minlength=self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.flat, errors[self.owner], minlength=self.size)


def fit(
    sample: Sample,
    penalty: float = 1.0,
    ridge: float = 1e-3,
    min_texts: int = 3,
    max_features: int = 1_000,
    steps: int = 200,
) -> LinearModel:
    """The logistic model learned from ``sample``.

    ``penalty`` weighs the squared score differences between a text and its
    counterfactual twin.  With texts of one class only, or none, every text gets the
    smoothed share of label 1.
    """
    y = sample.labels.astype(float)
    positive, n = float(y.sum()), len(y)
    prior = float(np.log((positive + 1) / (n - positive + 1)))
    features = telling_features(sample.rows, sample.labels, min_texts, max_features)
    if not 0 < positive < n or not len(features):
        return LinearModel(SPEC, np.zeros(0, np.uint64), np.zeros(0), prior)
    rows = _Rows([positions(r, features) for r in sample.rows], len(features))
    named = [i for i, (a, b) in enumerate(zip(sample.rows, sample.swapped or sample.rows)) if a is not b]
    own = _Rows([positions(sample.rows[i], features) for i in named], len(features))
    twins = _Rows([positions(sample.swapped[i], features) for i in named], len(features)) if named else own

    # Both classes count alike while words are learned; the bias then returns to the
    # classes' true shares.
    class_weight = np.where(y == 1, 0.5 / positive, 0.5 / (n - positive))
    weights, bias = np.zeros(len(features)), 0.0
    first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        errors = class_weight * (sigmoid(rows.times(weights) + bias) - y)
        gradient = rows.back(errors) + ridge * weights
        if named:
            a, b = sigmoid(own.times(weights) + bias), sigmoid(twins.times(weights) + bias)
            gap = own.times(weights) - twins.times(weights)
            # Differences count as scores and as margins: a saturated score hides the latter.
            pull = 2 * penalty * ((a - b) * 0.25 + 0.1 * gap) / len(named)
            gradient += own.back(pull) - twins.back(pull)
        full = np.append(gradient, errors.sum())
        first = 0.9 * first + 0.1 * full
        second = 0.99 * second + 0.01 * full**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights -= move[:-1]
        bias -= move[-1]
    return LinearModel(SPEC, features, weights, bias)


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = 8_000,
    threshold: float = 0.5,
    identity_pairs: Sequence[tuple[str, str]] = IDENTITY_PAIRS,
) -> DataFrame:
    """Score every document between 0 (harmless) and 1 (toxic).

    ``documents`` needs doc_id and text; ``labels`` holds doc_id and label (1: toxic) of
    the documents to learn from, of which at most ``training_rows`` are used.  Every
    document is scored by its whole text.  Returns doc_id, score and predicted (1 from
    ``threshold`` on) for each row, repeated rows and NULL ids included.  NULL and empty
    texts get the score of a text without known words.
    """
    sample = labelled_sample(documents, labels, SPEC, training_rows, swap_table(identity_pairs))
    return scored(documents, fit(sample)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
