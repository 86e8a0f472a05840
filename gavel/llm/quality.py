"""Quality scores from Naive Bayes support vectors.

A document is the set of its byte n-grams, and of the pairs and triples of equal
words behind each other.  Each n-gram counts with the log
ratio of its frequency in good and in bad labelled documents, and a linear
model with hinge loss, fitted by dual coordinate descent, weighs them.  A
logistic curve fitted on held-back labelled rows turns margins into scores.

Fitting reads a bounded sample of labelled rows (``sample_rows``); scoring
reads every whole text once, without a shuffle.  Null and empty texts have no
n-grams and get the score of the model's bias.  Rows with a null label are not
used for fitting.  Without usable labels of both kinds every score is the share
of good labels, or 0.5 when there are none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import buffer_of, map_text, mix, word_hashes

ORDERS = (1, 2, 3, 5)
BITS = 18


def ngram_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text the distinct hashed ids of its byte n-grams."""
    grams = []
    value = np.zeros(len(data), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        value = (value[: len(data) - order + 1] << np.uint64(8)) | data[order - 1 :] if len(data) >= order else value[:0]
        if order in ORDERS:
            grams.append((order, (mix(value + np.uint64(order << 56)) >> np.uint64(64 - BITS)).astype(np.int32)))
    words, bounds = word_hashes(data, offsets)
    same = np.append(words[1:] == words[:-1], False) if len(words) else np.empty(0, bool)
    out = []
    for a, b, first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        found = [ids[a : b - order + 1] for order, ids in grams if b - a >= order]
        pairs = same[first : last - 1] if last - first > 1 else same[:0]
        repeats = [k for k, seen in enumerate((pairs.any(), (pairs[1:] & pairs[:-1]).any())) if seen]
        ids = np.sort(np.concatenate([*found, np.array(repeats, np.int32)]))
        out.append(ids[np.append(True, ids[1:] != ids[:-1])] if len(ids) else ids)
    return out


@dataclass
class QualityModel:
    """Weight of each n-gram id, the bias, and the logistic curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        # each n-gram set is scaled to length one, so long and short texts share one range
        return np.array([self.weights[s].sum() / np.sqrt(len(s)) if len(s) else 0.0 for s in sets]) + self.bias

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(sets) + self.shift, -30, 30)))


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float, epochs: int,
             seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; good and bad rows weigh the same in total."""
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    penalty = share / cost  # 1 / (2C) for each row, with C inverse to the row's class share
    scale = np.array([1 / np.sqrt(max(len(r), 1)) for r in rows])
    norms = np.array([float((ratio[r] ** 2).sum()) for r in rows]) * scale**2 + 1.0
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            values = ratio[rows[i]] * scale[i]
            gradient = signs[i] * (weights[rows[i]] @ values + bias) - 1 + penalty[i] * alpha[i]
            new = max(alpha[i] - gradient / (norms[i] + penalty[i]), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                alpha[i] = new
    return weights, bias


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the score curve, by Newton steps with a slight pull towards slope 1 and shift 0."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    w = np.array([1.0, 0.0])
    pull = 1e-4 * len(x)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + pull * (w - [1.0, 0.0])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def fit(sets: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fit ratios, weights and the score curve on n-gram sets with 0/1 labels."""
    size = 1 << BITS
    if not len(labels) or labels.min() == labels.max():
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))

    def train(keep: np.ndarray) -> QualityModel:
        rows, marks = [sets[i] for i in keep], labels[keep]
        counts = [np.bincount(np.concatenate([r for r, m in zip(rows, marks) if m == k] or [np.empty(0, np.int32)]),
                              minlength=size) + 1.0 for k in (1, 0)]
        ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        weights, bias = _descend(rows, marks, ratio, cost, epochs, seed)
        return QualityModel(weights * ratio, bias, 1.0, 0.0)

    order = np.random.default_rng(seed).permutation(len(labels))
    back = order[: len(order) // 5]
    model = train(np.sort(order))
    if len(set(labels[back])) == 2:
        part = train(np.sort(order[len(back) :]))
        model.slope, model.shift = _logistic(part.margins([sets[i] for i in back]), labels[back])
    return model


def train_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Fit on at most ``sample_rows`` rows of ``labelled`` (doc_id, quality), chosen by a hash of doc_id."""
    sample = (
        labelled.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(*buffer_of(batch.column("text")))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
             pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "quality", "grams"])

    rows = map_text(texts, grams, "doc_id long, quality int, grams binary").toArrow().sort_by("doc_id")
    sets = [np.frombuffer(g, np.int32) for g in rows.column("grams").to_pylist()]
    return fit(sets, rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher for better) of every document, in one pass over whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two megabytes, whatever the input

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.scores(ngram_sets(*buffer_of(batch.column("text"))))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_text(docs.select("doc_id", "text"), score, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: QualityModel, limit: float = 0.5) -> DataFrame:
    """The documents, in their own columns, that score ``limit`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.scores(ngram_sets(*buffer_of(batch.column("text")))) >= limit))

    return map_text(docs, keep, docs.schema)
