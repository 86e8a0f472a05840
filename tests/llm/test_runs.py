"""Repeated passages: runs against a search of all periods, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from gavel.llm.runs import collapse_runs, runs_of
from gavel.llm.text import mix


def all_runs(words: list[int]) -> set[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(6, 4 * period):
                found.setdefault((i, end + period), period)
            i = end + 1
    return {(start, end, period) for (start, end), period in found.items()}


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words: list[int] = []
            while len(words) < rng.randint(0, 90):
                words += [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 12))] * rng.randint(1, 6)
                words = words[: len(words) - rng.randint(0, 3)]
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        found = runs_of(mix(np.array(sum(texts, []), np.uint64)), bounds)
        assert len(found) == len(set(found))
        for k, words in enumerate(texts):
            assert {(s - bounds[k], e - bounds[k], p) for text, s, e, p in found if text == k} == all_runs(words)


def test_odd_rows_keep_their_words(corpus, empty):
    rows = collapse_runs(corpus).collect()
    texts = {r.doc_id: r.text for r in corpus.collect() if r.doc_id is not None}
    assert len(rows) == corpus.count() and collapse_runs(empty).count() == 0
    assert all(r.collapsed == " ".join((texts[r.doc_id] or "").split()) and r.runs == [] for r in rows if r.doc_id is not None)


def test_long_texts_keep_one_period(spark):
    text = "start " + "a b c\n" * 400_000 + "end"
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.collapsed == "start a b c end" and [tuple(r) for r in row.runs] == [(1, 1_200_000, 3)]
