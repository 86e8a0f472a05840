"""Rule statistics of whole texts, and an isolation forest that finds the odd ones.

``rule_statistics`` measures each text: words, symbols, repeated lines and
repeated three-word windows.  ``Forest`` isolates rows by random splits over
ratios of these statistics: rows that few splits part from the rest are odd.
The path length below which a document is dropped comes from labelled rows.

Statistics take one pass over whole texts, without a shuffle; the forest is
built from a bounded sample (``sample_rows``).  A null text counts as empty and
has zeros everywhere.  Without labels of both kinds the limit is zero and the
forest drops nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import SPACE, buffer_of, map_text, mix, span_hashes, word_hashes, word_spans

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits",
          "n_repeat_pairs", "n_lines"]
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _members(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


SYMBOLS = _members("#*$%&|<>")
MARKS = _members("!?.,;:")
UPPER = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _members("0123456789")
NEWLINE = np.zeros(256, bool)
NEWLINE[ord("\n")] = True


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once within their text, and which of those follow an equal one."""
    tagged = mix(keys + mix(owner.astype(np.uint64)))
    order = np.argsort(tagged, kind="stable")
    equal = tagged[order][1:] == tagged[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    later[order[1:][equal]] = True
    return again, later


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of COUNTS for each text."""
    texts = len(offsets) - 1

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    words, bounds = word_hashes(data, offsets)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        inside = owner[2:] == owner[:-2]
        window = np.flatnonzero(inside)
        again, _ = _repeats(mix(mix(words[window]) + words[window + 1]) + words[window + 2], owner[window])
        for step in range(3):
            repeated[window[again] + step] = True
    pairs = np.zeros(len(words), bool)
    pairs[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    starts, ends = word_spans(data, offsets, NEWLINE)
    filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
    with_word = filled[ends] > filled[starts]
    starts, ends = starts[with_word], ends[with_word]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    _, later = _repeats(span_hashes(data, starts, ends), line_owner)
    per = lambda who, flags: np.bincount(who, flags, texts).astype(np.int64)
    return np.stack([
        np.diff(bounds), total(~SPACE[data] & ((data & 0xC0) != 0x80)), total(SYMBOLS[data]), per(line_owner, later),
        per(owner, repeated), total(UPPER[data]), total(MARKS[data]), total(DIGITS[data]), per(owner, pairs),
        per(line_owner, np.ones(len(starts))),
    ], 1)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every document."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = measure(*buffer_of(batch.column("text")))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *COUNTS])

    return map_text(docs.select("doc_id", "text"), count, SCHEMA)


def ratios(rows: np.ndarray) -> np.ndarray:
    """What the forest splits on: how much of a text each rule statistic takes up."""
    n = dict(zip(COUNTS, rows.T.astype(float)))
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.stack([
        n["n_symbols"] / words, n["n_repeat_words"] / words, n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
        n["n_upper"] / chars, n["n_marks"] / words, n["n_digits"] / chars, n["n_repeat_pairs"] / words, chars / words,
    ], 1)


@dataclass
class Forest:
    """Trees as arrays: split feature (-1 for a leaf), split value, left child, and path length at a leaf."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    length: np.ndarray
    limit: float = 0.0

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Mean path length of each point over all trees; short paths are odd."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, value, left, length in zip(self.feature, self.value, self.left, self.length):
            node = np.zeros(len(points), int)
            while (inner := feature[node] >= 0).any():
                right = points[rows, feature[node]] > value[node]
                node = np.where(inner, left[node] + right, node)
            total += length[node]
        return total / max(len(self.feature), 1)


def _expected(n: int) -> float:
    """Mean path length of a search among n rows that share a leaf."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow(points: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, rows: int = 1024,
         depth: int = 12, seed: int = 3) -> Forest:
    """Isolation trees over random subsamples of good rows.

    Splits are random values of random features over the range from ``low`` to
    ``high`` that all rows span, so what lies off the good rows is cut off first.
    """
    rng = np.random.default_rng(seed)
    built = []
    for _ in range(trees if len(points) else 0):
        nodes: list[list[float]] = [[-1, 0.0, 0, 0.0]]
        todo = [(0, points[rng.permutation(len(points))[:rows]], low, high, 0)]
        while todo:
            at, part, least, most, level = todo.pop()
            wide = np.flatnonzero(most > least)
            if level >= depth or len(part) < 2 or not len(wide):
                nodes[at][3] = level + _expected(len(part))
                continue
            k = int(rng.choice(wide))
            cut = rng.uniform(least[k], most[k])
            nodes[at][:3] = [k, cut, len(nodes)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
            above, below = least.copy(), most.copy()
            above[k] = below[k] = cut
            side = part[:, k] > cut
            todo += [(len(nodes) - 2, part[~side], least, below, level + 1), (len(nodes) - 1, part[side], above, most, level + 1)]
        built.append(np.array(nodes))
    size = max(map(len, built), default=1)
    full = np.stack([np.pad(t, ((0, size - len(t)), (0, 0))) for t in built]) if built else np.zeros((0, 1, 4))
    return Forest(full[..., 0].astype(int), full[..., 1], full[..., 2].astype(int), full[..., 3])


def calibrate(forest: Forest, points: np.ndarray, good: np.ndarray, keep: float = 0.995) -> None:
    """Set the limit that best parts bad from good rows while at least ``keep`` of the good ones stay."""
    if not len(good) or good.all() or not good.any():
        forest.limit = 0.0
        return
    paths = forest.path_lengths(points)
    most = float(np.quantile(paths[good], 1 - keep))
    cuts = np.unique(np.append(paths[paths <= most], most))
    gain = [(paths[~good] < c).mean() - (paths[good] < c).mean() for c in cuts]
    forest.limit = float(cuts[int(np.argmax(gain))])


def fit_forest(statistics: DataFrame, labelled: DataFrame, min_words: int = 50, sample_rows: int = 20000) -> Forest:
    """Grow and calibrate on at most ``sample_rows`` labelled rows (doc_id, quality), chosen by a hash of doc_id."""
    sample = (
        labelled.where(F.col("quality").isin(0, 1)).select("doc_id", "quality", F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id", "quality").limit(sample_rows)
    )
    rows = statistics.join(F.broadcast(sample), "doc_id").toPandas()  # bounded by sample_rows
    rows = rows.sort_values(["place", "doc_id", "quality"], kind="stable")
    counts = rows[COUNTS].to_numpy(np.int64).reshape(-1, len(COUNTS))
    points, good = ratios(counts), rows["quality"].to_numpy() == 1
    if not good.any():
        return grow(points[:0], points, points)
    forest = grow(points[good], points.min(0), np.quantile(points, 0.999, axis=0))
    judged = ~base_rules(counts, min_words)  # what the plain rules drop says nothing about the limit
    calibrate(forest, points[judged], good[judged])
    return forest


def base_rules(counts: np.ndarray, min_words: int) -> np.ndarray:
    """Rows with too few words, or with over half of them in repeated windows."""
    words, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (words < min_words) | (100 * repeated > 50 * words)


def judge_rules(statistics: DataFrame, forest: Forest, min_words: int = 50) -> DataFrame:
    """Add path_length, base_failed (too few words, or over half in repeated windows) and kept to the statistics."""
    shared = statistics.sparkSession.sparkContext.broadcast(forest)  # fixed number of small trees

    def score(batches):
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS], 1)
            lengths = shared.value.path_lengths(ratios(rows))
            yield batch.append_column("path_length", pa.array(lengths, pa.float64())).append_column(
                "base_failed", pa.array(base_rules(rows, min_words)))

    scored = statistics.mapInArrow(score, f"{SCHEMA}, path_length double, base_failed boolean")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= F.lit(forest.limit)))
