"""Rows that every corpus operator must get through: all texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, length long, `count` string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Nulls in any column, empty and long texts, ties, a repeated row, and extra columns named like inner ones."""
    base = prose(1, 120)
    texts = [base, base, base.replace("a", "e", 1), None, "", " \n\t ", "One", "x" * 3000, prose(2, 9000), "12 34\n\n12 34",
             "É Ü ß\nÉ Ü ß", "Shared line of the site.\n" + prose(3, 60), "Shared line of the site.\n" + prose(4, 60),
             "Shared line of the site.\n" + prose(5, 60), prose(6, 80) + "\nShared line of the site."]
    rows = [(k, t, ("en", "de", None)[k % 3], None if k == 5 else f"s{k % 5}", len(t or ""), "r", k, None) for k, t in enumerate(texts)]
    rows += [rows[1], (None, base, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.where("false")
