"""Language identification from averaged subword embeddings.

The embeddings of a text's hashed byte n-grams are averaged and a linear
softmax picks the language.  Both are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents.  A temperature
fitted on held-back rows calibrates the score, and a score below the calibrated
limit marks the answer as rejected.

Training uses at most ``sample_rows`` labelled rows; prediction reads every
whole text once, without a shuffle.  A null text, or one without any letter,
gets ``und`` with score 0 and counts as rejected.  Rows without a language are
not used for training; without any labelled text every answer is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import LOWER, buffer_of, map_text, mix

ORDERS = (2, 3, 4)
BITS = 15
WIDTH = 16
UNKNOWN = "und"
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also takes signs such as ½ and ²


def has_letter(text: str | None) -> bool:
    return text is not None and any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


def subwords(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text the hashed ids of all its byte n-grams, repeats included; A-Z count as a-z."""
    data = LOWER[data]
    value, grams = np.zeros(len(data), np.uint64), []
    for order in range(1, max(ORDERS) + 1):
        value = (value[: len(data) - order + 1] << np.uint64(8)) | data[order - 1 :] if len(data) >= order else value[:0]
        if order in ORDERS:
            grams.append((order, (mix(value + np.uint64(order << 56)) >> np.uint64(64 - BITS)).astype(np.int32)))
    return [
        np.concatenate([ids[a : max(a, b - order + 1)] for order, ids in grams])
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


@dataclass
class LanguageModel:
    """Language names, each n-gram's share in the logits, temperature and the limit below which answers are rejected."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        return self._softmax([self.logits[t].mean(0) if len(t) else np.zeros(len(self.languages)) for t in texts])

    def _softmax(self, means: list[np.ndarray]) -> np.ndarray:
        raw = (np.array(means).reshape(len(means), len(self.languages)) + self.bias) / self.temperature
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 6, rate: float = 0.5, accuracy: float = 0.99,
        seed: int = 5) -> LanguageModel:
    """Train embeddings and softmax on each text's distinct subword ids and their counts; every fifth row is held back to calibrate."""
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels], int)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BITS, WIDTH))
    out, bias = rng.normal(0, 0.1, (WIDTH, len(names))), np.zeros(len(names))
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    counted = {int(i): texts[i] for i in used if len(texts[i][0])}
    steps, total = 0, max(1, epochs * len(counted))
    for _ in range(epochs):
        for i in rng.permutation(list(counted)):
            ids, counts = counted[int(i)]
            share = counts / counts.sum()
            mean = share @ embed[ids]
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            step = rate * (1 - steps / total)
            # rare n-grams have tiny shares; the factor brings their steps to the scale of the softmax's
            embed[ids] -= step * np.outer(np.minimum(share * len(ids), 4.0), out @ p)
            out -= step * np.outer(mean, p)
            bias -= step * 0.1 * p
            steps += 1
    model = LanguageModel(names, (embed @ out).astype(np.float32), bias)
    rows = [i for i in held if len(texts[i][0])]
    if rows:
        means = [counts @ model.logits[ids] / counts.sum() for ids, counts in (texts[i] for i in rows)]
        loss = {}
        for temperature in np.geomspace(0.1, 10, 41):
            model.temperature = float(temperature)
            chosen = model._softmax(means)[np.arange(len(rows)), target[rows]]
            loss[model.temperature] = -np.log(np.maximum(chosen, 1e-12)).mean()
        model.temperature = min(loss, key=loss.get)
        p = model._softmax(means)
        best = np.argsort(-p.max(1), kind="stable")
        right = np.cumsum(p.argmax(1)[best] == target[rows][best]) / np.arange(1, len(rows) + 1)
        enough = np.flatnonzero(right >= accuracy)
        model.limit = float(p.max(1)[best][enough[-1]]) if len(enough) else 1.0
    return model


def train_languages(docs: DataFrame, usable: Column, sample_rows: int = 3000) -> LanguageModel:
    """Fit on at most ``sample_rows`` documents with a language that are ``usable``, chosen by a hash of doc_id."""
    sample = (
        docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select(F.xxhash64("doc_id").alias("place"), "doc_id", "lang")
        .orderBy("place", "doc_id", "lang").limit(sample_rows).select("doc_id", F.col("lang").alias("label")).distinct()
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(x, return_counts=True) for x in subwords(*buffer_of(batch.column("text")))]
        column = lambda part, kind: pa.array([x[part].astype(kind).tobytes() for x in found], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), column(0, np.int32), column(1, np.int64)],
            ["doc_id", "label", "grams", "counts"])

    rows = map_text(texts, grams, "doc_id long, label string, grams binary, counts binary").toArrow().sort_by("doc_id")
    numbers = lambda name, kind: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
    return fit(list(zip(numbers("grams", np.int32), numbers("counts", np.int64))), rows.column("label").to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes, whatever the input

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        m, texts = shared.value, batch.column("text")
        known = np.array([has_letter(t) for t in texts.to_pylist()], bool)
        if not m.languages:
            known[:] = False
            names, scores = [UNKNOWN] * len(known), np.zeros(len(known))
        else:
            p = m.probabilities(subwords(*buffer_of(texts)))
            names = [m.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), known)]
            scores = np.where(known, p.max(1), 0.0)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array(~known | (scores < m.limit))], ["doc_id", "lang_pred", "score", "rejected"])

    return map_text(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double, rejected boolean")
