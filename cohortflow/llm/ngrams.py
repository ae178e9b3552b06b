"""Sparse n-gram indicators of texts, and linear models over them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .words import batches_by_bytes, mix, shingle_hashes, text_index, word_hashes


@dataclass(frozen=True)
class NgramSpec:
    """Which n-grams describe a text: runs of 1 to ``order`` words."""

    order: int = 2
    fold_case: bool = True
    plain: bool = False
    repeats: bool = False
    """Also: does some word follow itself, once or twice in a row, whatever the word?"""
    stems: tuple[int, ...] = ()
    """Also the first so many bytes of each word, which its inflected forms share;
    a stem found more than once counts as a further n-gram."""


def text_ngrams(
    texts: pa.Array, spec: NgramSpec, swaps: Mapping[int, tuple[int, ...]] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the index of the text each belongs to (with repeats).

    ``swaps`` maps the hash of a word to those of the word that replaces it: its own,
    then one per stem length of ``spec``.
    """
    words, offsets = word_hashes(texts, spec.fold_case, spec.plain)
    if swaps:
        old = np.array(sorted(swaps), dtype=np.uint64)
        new = np.array([swaps[int(k)] for k in old], dtype=np.uint64)
        at = np.minimum(np.searchsorted(old, words), len(old) - 1)
        swapped = old[at] == words
        words = np.where(swapped, new[at, 0], words)
    grams, owners = [words], [text_index(offsets)]
    for n in range(2, spec.order + 1):
        counts = np.diff(offsets)
        if not (counts >= n).any():
            break
        hashes, owner = shingle_hashes(words, offsets, n)
        whole = counts[owner] >= n  # leave out the stand-ins of shorter texts
        grams.append(hashes[whole])
        owners.append(owner[whole])
    for i, length in enumerate(spec.stems):
        stems = word_hashes(texts, spec.fold_case, spec.plain, length)[0]
        if swaps:
            stems = np.where(swapped, new[at, i + 1], stems)
        grams.append(stems)
        owners.append(owners[0])
        # Text and leading hash bits in one number: equal neighbours, once sorted, are
        # repeats within a text.
        low = np.uint64(40)
        keys = np.sort((owners[0].astype(np.uint64) << low) | (stems >> np.uint64(24)))
        repeated = keys[1:][keys[1:] == keys[:-1]]
        grams.append(mix((repeated & np.uint64((1 << 40) - 1)) + np.uint64(length)))
        owners.append((repeated >> low).astype(np.int64))
    if spec.repeats:
        owner, again = owners[0], np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        thrice = again.copy()
        thrice[1:] &= again[:-1]
        for code, where in ((1, again), (2, thrice)):
            owners.append(owner[where])
            grams.append(np.full(len(owners[-1]), code, dtype=np.uint64))
    return np.concatenate(grams), np.concatenate(owners)


def indicator_rows(texts: pa.Array, spec: NgramSpec, swaps: Mapping[int, tuple[int, ...]] | None = None) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    grams, owner = text_ngrams(texts, spec, swaps)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [grams[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@dataclass(frozen=True)
class LinearModel:
    """Weights of known n-grams (sorted by hash) and the map from margin to probability."""

    spec: NgramSpec
    features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Bias plus the weights of the known n-grams that occur in each text, each once."""
        out = np.full(len(texts), self.bias)
        if not len(self.features) or not len(texts):
            return out
        grams, owner = text_ngrams(texts, self.spec)
        # A small filter on the leading bits spares most unknown n-grams the search.
        lead = np.zeros(1 << 20, dtype=bool)
        lead[self.features >> np.uint64(44)] = True
        near = np.flatnonzero(lead[grams >> np.uint64(44)])
        grams, owner = grams[near], owner[near]
        at = np.minimum(np.searchsorted(self.features, grams), len(self.features) - 1)
        known = self.features[at] == grams
        pairs = np.unique(owner[known].astype(np.int64) * len(self.features) + at[known])
        return out + np.bincount(
            pairs // len(self.features), self.weights[pairs % len(self.features)], minlength=len(texts)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def calibrated(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, neutral: float
) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities.

    The curve passes through the share of label 1 at the ``neutral`` margin, that of a
    text without any known n-gram; its slope is the most likely one.
    """
    positive, negative = weights[labels == 1].sum(), weights[labels == 0].sum()
    prior = float(np.log((positive + 1) / (negative + 1)))
    # Targets a little inside 0 and 1 keep the slope finite for separable classes.
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))

    def loss(log_slope: float) -> float:
        z = np.exp(log_slope) * (margins - neutral) + prior
        return float(weights @ (np.logaddexp(0, z) - target * z))

    grid = np.linspace(-7, 7, 57)
    for _ in range(4):
        best = int(np.argmin([loss(g) for g in grid]))
        grid = np.linspace(grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)], 17)
    slope = float(np.exp(grid[len(grid) // 2]))
    return slope, prior - slope * neutral


@dataclass(frozen=True)
class Sample:
    """Labelled texts as n-gram indicators, weighted to stand for all labelled rows."""

    rows: list[np.ndarray]
    labels: np.ndarray
    weights: np.ndarray
    swapped: list[np.ndarray] | None = None


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    spec: NgramSpec,
    max_rows: int,
    swaps: Mapping[int, tuple[int, ...]] | None = None,
) -> Sample:
    """Up to ``max_rows`` labelled texts, half of each class where there are as many.

    ``labels`` has columns doc_id and label (0 or 1).  Rows without either are left
    out, and a document with contradicting labels takes the more frequent one.  The
    choice follows a hash of the id, so it does not depend on the order of rows.
    """
    votes = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    )
    sizes = {r["label"]: r["n"] for r in votes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.xxhash64(F.col("doc_id"), F.lit(17))
    chosen = None
    for label in (0, 1):
        part = votes.where(F.col("label") == label).orderBy(order, "doc_id").limit(max_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_bytes(whole, "text"):
                plain = indicator_rows(batch.column("text"), spec)
                other = indicator_rows(batch.column("text"), spec, swaps) if swaps else plain
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": batch.column("label").cast(pa.int32()),
                        "grams": pa.array([g.tobytes() for g in plain], pa.binary()),
                        "swapped": pa.array(
                            [b"" if a is b or np.array_equal(a, b) else b.tobytes() for a, b in zip(plain, other)],
                            pa.binary(),
                        ),
                    }
                )

    # At most max_rows ids and labels: small enough to send to every task.
    # An id that many rows share gives one text, so the sample stays as small.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    table = texts.mapInArrow(extract, "label int, grams binary, swapped binary").toArrow()
    rows = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]  # no copies: this is the driver's memory
    swapped = [np.frombuffer(g, np.uint64) if g else r for g, r in zip(table["swapped"].to_pylist(), rows)]
    y = np.array(table["label"].to_pylist(), dtype=np.int64)
    # The sorted order makes the fit independent of the order in which tasks end.
    order = sorted(range(len(rows)), key=lambda i: (int(y[i]), len(rows[i]), rows[i][:8].tobytes()))
    rows, swapped, y = [rows[i] for i in order], [swapped[i] for i in order], y[order]
    drawn = np.bincount(y, minlength=2)
    share = np.array([sizes.get(c, 0) / max(drawn[c], 1) for c in (0, 1)])
    return Sample(rows, y, share[y] / max(share[y].mean(), 1e-9) if len(y) else np.zeros(0), swapped)


def frequent_features(rows: list[np.ndarray], min_texts: int, max_features: int) -> np.ndarray:
    """The n-grams found in at least ``min_texts`` texts, most frequent first kept, sorted."""
    if not rows:
        return np.zeros(0, np.uint64)
    grams, counts = np.unique(np.concatenate(rows), return_counts=True)
    good = np.flatnonzero(counts >= min_texts)
    good = good[np.argsort(-counts[good], kind="stable")[:max_features]]
    return np.sort(grams[good])


def telling_features(
    rows: list[np.ndarray], labels: np.ndarray, min_texts: int, max_features: int, threshold: float = 15.0
) -> np.ndarray:
    """The n-grams whose presence depends most on the label, by the chi-square statistic, sorted."""
    known = frequent_features(rows, min_texts, 1 << 62)
    if not len(known):
        return known
    counts = np.zeros((2, len(known)))
    for label in (0, 1):
        own = [positions(r, known) for r, y in zip(rows, labels) if y == label]
        if own:
            counts[label] = np.bincount(np.concatenate(own), minlength=len(known))
    sizes = np.bincount(labels, minlength=2).astype(float)
    expected = np.outer(sizes / sizes.sum(), counts.sum(0))
    absent = sizes[:, None] - expected
    chi = ((counts - expected) ** 2 * (1 / np.maximum(expected, 1e-9) + 1 / np.maximum(absent, 1e-9))).sum(0)
    best = np.argsort(-chi, kind="stable")[:max_features]
    return np.sort(known[best[chi[best] >= threshold]])


def positions(row: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Indices in ``features`` of the n-grams of ``row`` that are known."""
    at = np.minimum(np.searchsorted(features, row), len(features) - 1)
    return at[features[at] == row]


def scored(documents: DataFrame, model: LinearModel, keep_columns: bool = False) -> DataFrame:
    """One row (doc_id, score) for each document; NULL and empty texts are scored too.

    With ``keep_columns`` all columns of ``documents`` stay, and the score joins them in
    place of any column of that name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score") if keep_columns else documents.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_bytes(whole, "text"):
                scores = pa.array(shared.value.probabilities(batch.column("text")), pa.float64())
                names = batch.schema.names if keep_columns else ["doc_id"]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), scores], [*names, "score"])

    fields = [f for f in kept.schema.fields if keep_columns or f.name == "doc_id"]
    return kept.mapInArrow(score, StructType([*fields, StructField("score", DoubleType())]))
