"""Packing token pieces into sequences of one length with little padding.

Documents are tokenised and cut at full windows; what is left of each goes into
a histogram of lengths.  Combinations of a few lengths that fill a window are
listed, non-negative least squares says how often to use each, and the counts
are rounded down.  Lengths that remain are packed greedily, longest first.

Only the histogram, with one number per length, reaches the driver.  Pieces of
one length are interchangeable, so a random rank among them picks the place.
A null text counts as empty and holds only the end token.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.ranks import random_ranks
from gavel.llm.text import map_text
from gavel.session import materialize

END_TOKEN = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str, added: tuple[tuple[str, int], ...]):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(added))


def token_pieces(docs: DataFrame, ranks_file: str, window: int = 1024) -> DataFrame:
    """Tokenise whole texts, end each with END_TOKEN and cut it after every ``window`` tokens.

    ``ranks_file`` is a byte-level vocabulary in rank form, readable by the
    driver; Spark hands it to the executors.  The .json file of the same name
    beside it lists the added tokens, whose strings get one id wherever they
    stand.  Returns doc_id, start, length, ids (little-endian unsigned 32-bit)
    and doc_tokens.
    """
    name = ranks_file.rsplit("/", 1)[-1]
    with open(f"{ranks_file.rsplit('.', 1)[0]}.json", encoding="utf-8") as vocabulary:
        added = tuple((token["content"], token["id"]) for token in json.load(vocabulary)["added_tokens"])
    docs.sparkSession.sparkContext.addFile(ranks_file)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = _encoding(SparkFiles.get(name), added)
        rows: list[tuple] = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array(encoding.encode(text or "", allowed_special="all") + [END_TOKEN], "<u4")
            for start in range(0, len(ids), window):
                part = ids[start : start + window]
                rows.append((doc, start, len(part), part.tobytes(), len(ids)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens"])

    return map_text(docs.select("doc_id", "text"), cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def combinations(counts: np.ndarray, window: int, wide: int = 6) -> list[tuple[int, ...]]:
    """Up to four lengths that fill a window exactly; longer ones start from the ``wide`` most frequent lengths."""
    there = np.flatnonzero(counts[:window])
    has = np.zeros(window + 1, bool)
    has[there] = True
    frequent = there[np.argsort(-counts[there], kind="stable")][:wide].tolist()
    found = {(window,)} if counts[window] else set()
    for a in there.tolist():
        if a * 2 <= window and has[window - a]:
            found.add((window - a, a))
        for i, b in enumerate(frequent):
            if 0 < (rest := window - a - b) and has[rest]:
                found.add(tuple(sorted((a, b, rest), reverse=True)))
            for c in frequent[i : i + 3]:
                if 0 < (rest := window - a - b - c) and has[rest]:
                    found.add(tuple(sorted((a, b, c, rest), reverse=True)))
    return sorted(found)


def repeat_counts(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to use each pattern to meet the histogram."""
    left = counts.astype(float)
    used = [np.unique(p, return_counts=True) for p in patterns]
    x = np.zeros(len(patterns))
    for _ in range(sweeps):
        moved = 0.0
        for k, (lengths, times) in enumerate(used):
            new = max(0.0, x[k] + float(left[lengths] @ times) / float(times @ times))
            if step := new - x[k]:
                left[lengths] -= step * times
                x[k] = new
                moved = max(moved, abs(step))
        if moved < 0.05:
            break
    return x


def plan_sequences(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences made by it; together they use up the histogram."""
    left = counts.copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], most: float) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        if n := int(min(most, (left[lengths] // times).min())):
            left[lengths] -= n * times
            plan.append((pattern, n))

    patterns = combinations(counts, window)
    for pattern, share in zip(patterns, repeat_counts(patterns, counts)):
        use(pattern, np.floor(share + 1e-9))
    while left.any():
        pattern, room, free = [], window, left.copy()
        while len(fits := np.flatnonzero(free[: room + 1])):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        use(tuple(pattern), np.inf)
    return plan


def pack(pieces: DataFrame, window: int = 1024, seed: int = 13) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``window``.

    Sequences are numbered from 0; inside each, pieces lie behind each other
    from offset 0 on.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.select(F.struct("*").alias("piece"), "length", F.monotonically_increasing_id().alias("id")), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    runs, taken, sequence = [], np.zeros(window + 1, np.int64), 0
    for pattern, n in plan_sequences(counts, window):
        offset = 0
        for length in pattern:
            runs.append((length, int(taken[length]), int(taken[length]) + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    # at most a few rows per length, whatever the number of pieces
    names = ["size", "first", "end", "sequence", "offset"]
    table = pa.table([pa.array(column, pa.int64()) for column in np.array(runs, np.int64).reshape(-1, 5).T], names)
    places = F.broadcast(spark.createDataFrame(table))
    ranked = random_ranks(pieces, "length", "id", "rank", seed, int(counts.sum()))
    return ranked.join(places, (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))).select(
        "piece.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
