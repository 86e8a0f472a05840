"""Stretches of a text that repeat one passage over and over, found by dyadic square catching.

A catcher watches every completed block of 2^k words, and every second one
starts in the middle of a block.  The words appended behind a block advance its
catcher until the block comes back at a distance of half its length to its full
length: a square.  Blocks are at least as long as the periods they look for, so
the first return is the smallest period.  Squares caught by neighbours belong to
one run; each run is followed word by word to both ends.  All catchers of one
level advance together, as arrays over the words of many texts.

A run holds at least four periods, so one catcher of its level always lies
inside it.  Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame

from gavel.llm.text import buffer_of, map_text, mix, span_hashes, word_spans

PERIODS = 4  # of the shortest run; with fewer, a run could lie between two catchers
SHORTEST = 6  # words

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of two equally long arrays are equal."""
    done, step = 0, 16
    while done < len(a):
        odd = a[done : done + step] != b[done : done + step]
        if odd.any():
            return done + int(odd.argmax())
        done, step = done + step, step * 4
    return len(a)


def squares(words: np.ndarray, bounds: np.ndarray):
    """(text, place, period) of the first square in each row of neighbouring catchers of one text."""
    blocks, size, longest = words, 1, int(np.diff(bounds).max(initial=0))
    while len(blocks) and (size // 2 + 1) * PERIODS <= longest:
        step = max(size // 2, 1)
        ahead = np.concatenate([blocks[1:], np.zeros(size, np.uint64)])
        starts = blocks[::step]
        back = as_strided(ahead, (len(starts), size), (8 * step, 8), writeable=False) == starts[:, None]
        first = back.argmax(1)
        caught = np.flatnonzero(back[np.arange(len(starts)), first] & (2 * first + 2 > size))
        if len(caught):
            periods, texts = first[caught] + 1, np.searchsorted(bounds, caught * step, "right") - 1
            new = np.ones(len(caught), bool)
            new[1:] = (np.diff(caught) > 1) | (np.diff(periods) != 0) | (np.diff(texts) != 0)
            yield from zip(texts[new].tolist(), (caught[new] * step).tolist(), periods[new].tolist())
        blocks = mix(blocks[:-size] * np.uint64(0x9FB21C651E98DF25)) + blocks[size:]
        size *= 2


def runs_of(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, start, end, period) of all runs in texts whose words start at ``bounds``, in order."""
    found = set()
    for text, place, period in squares(words, bounds):
        low, high = int(bounds[text]), int(bounds[text + 1])
        if place + period >= high:
            continue
        end = place + period + _agree(words[place : high - period], words[place + period : high])
        start = place - _agree(words[low:place][::-1], words[low + period : place + period][::-1])
        if end - start >= max(SHORTEST, PERIODS * period):
            found.add((text, start, end, period))
    return sorted(found, key=lambda run: (run[1], run[3]))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, offsets: np.ndarray,
            kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    places = np.flatnonzero(kept)
    text = np.searchsorted(bounds, places, "right")
    more = np.append(text[1:] == text[:-1], False) if len(places) else np.empty(0, bool)
    marks = np.zeros(len(data) + 2, np.int8)
    marks[starts[places]] += 1
    marks[ends[places] + more] -= 1
    stay = np.cumsum(marks[: len(data)], dtype=np.int8) > 0
    data = data.copy()
    data[ends[places[more]]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(stay, dtype=np.int64)])
    buffers = [None, pa.py_buffer(sizes[offsets].astype(np.int64)), pa.py_buffer(data[stay])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start and period) and ``collapsed`` for every row.

    Words are separated by white space and numbered from 0.  A run is as long as its period holds, at least four
    periods and six words.  ``collapsed`` has the text's words joined by single spaces, with only the first period of
    every run.  Rows stay as many as they are, also those that share a doc_id or have none.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = buffer_of(batch.column("text"))
        starts, ends = word_spans(data, offsets)
        words, bounds = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        kept = np.ones(len(words), bool)
        runs: list[list] = [[] for _ in range(batch.num_rows)]
        for text, start, end, period in runs_of(words, bounds):
            runs[text].append({"start": start - int(bounds[text]), "length": end - start, "period": period})
            kept[start + period : end] = False
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(runs, RUNS), _joined(data, starts, ends, bounds, offsets, kept)],
            ["doc_id", "runs", "collapsed"])

    return map_text(docs.select("doc_id", "text"), work,
                    "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
