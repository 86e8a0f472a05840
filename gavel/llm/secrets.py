"""Secrets in texts: plain patterns, and automata inferred from the credentials that these find.

The patterns label credentials by kind.  From a bounded sample of each kind's
strings a prefix tree is built whose statistically compatible states are merged
into a probabilistic automaton of the format.  Every other run of characters
that has a format's signs and at least its shortest length is scored by its
likelihood under that format against that of ordinary words and numbers, and
likely ones become further spans of kind ``format``.

A kind with few strings has a format too, with limits that are the stricter the
fewer they are.  Whole texts are read twice, without a shuffle: for the labelled
strings, and for those that have their formats.  A null text counts as empty.
Without any labelled credential there are no formats, and only the patterns'
spans remain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import map_text
from gavel.session import discard, materialize

KINDS = ["assign", "access", "hex", "format"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # leftmost and greedy, so each match is a maximal run
DIGIT = re.compile(r"[0-9]")
TURN = re.compile(r"[a-z][A-Z]")
WORD = re.compile(r"(?<!\S)\S+")
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Spans of the plain patterns: kind, start, end and the credential itself."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def ordinary_word(text: str, known: list[tuple[str, int, int, str]], places: int = 50) -> str | None:
    """The longest of the words behind evenly spaced places of the whole text, without those that may be credentials."""
    found = (WORD.search(text, k) for k in range(0, len(text), len(text) // places + 1))
    plain = (m[0] for m in found if m and not (len(m[0]) >= 16 and DIGIT.search(m[0]))
             and not any(s[1] < m.end() and m.start() < s[2] for s in known))
    return max(plain, key=len, default=None)


def symbols(value: str) -> str:
    """Character classes of a credential: digits, a-f, other small letters, A-F, other capitals; signs stay."""
    return "".join(
        "9" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else "A" if c in "ABCDEF" else "Z" if c.isupper() else c
        for c in value)


EVIDENCE = log(10_000)  # how many times likelier a string must be as a credential, since most strings are none
FOLDS = 10  # parts in which labelled strings are held back to set the limits
CLASS_SIZE = {"9": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
END = ""


@dataclass
class Automaton:
    """States with counts of the symbols that leave them; END counts strings that stop there.

    A string has the format if its likelihood reaches ``floor`` and is over that of
    ordinary words by ``limit``.  ``signs`` and ``shortest`` are those of the labelled strings.
    """

    counts: list[dict[str, int]] = field(default_factory=list)
    target: list[dict[str, int]] = field(default_factory=list)
    limit: float = 0.0
    floor: float = 0.0
    signs: str = ""
    shortest: int = 1

    def likelihood(self, value: str) -> float:
        """Mean log likelihood of each character, the end included.

        A step that no string took counts as rare, the less so the fewer strings there
        were, and leads back to the start.
        """
        state, total = 0, 0.0
        text = symbols(value)
        for symbol in [*text, END]:
            seen = self.counts[state]
            n = sum(seen.values())
            rare = max(0.012, 1 / (n + 1))  # shared by five classes, six signs and the end
            total += log((1 - rare) * seen.get(symbol, 0) / max(n, 1) + rare / 12) - log(CLASS_SIZE.get(symbol, 1))
            state = self.target[state].get(symbol, 0)
        return total / (len(text) + 1)

    def pattern(self) -> re.Pattern:
        """Whole runs of letters, digits and the format's signs that are long enough."""
        return re.compile(rf"(?<![\w+/=-])[A-Za-z0-9{re.escape(self.signs)}]{{{self.shortest},}}+(?![\w+/=-])")

    def accepts(self, value: str, ordinary: float) -> bool:
        own = self.likelihood(value)
        return own >= self.floor and own - ordinary >= max(self.limit, EVIDENCE / (len(value) + 1))


class Words:
    """Ordinary words and numbers by pairs of neighbouring characters, whatever their case."""

    def __init__(self, words: list[str]):
        self.pairs: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for word in [*words, "1234567890123456", "2000-10-10", "1000.00", "10/10/2000"]:
            text = DIGIT.sub("9", word.lower())
            for a, b in zip([END, *text], [*text, END]):
                self.pairs[a][b] += 1
        self.pairs = {a: dict(b) for a, b in self.pairs.items()}

    def likelihood(self, value: str) -> float:
        """Mean log likelihood of each character, the end included; a capital behind a small letter counts as rare."""
        text = DIGIT.sub("9", value.lower())
        total = -log(10) * text.count("9") - log(50) * len(TURN.findall(value))
        for a, b in zip([END, *text], [*text, END]):
            seen = self.pairs.get(a, {})
            total += log((seen.get(b, 0) + 0.1) / (sum(seen.values()) + 4))
        return total / (len(text) + 1)


def infer(values: list[str], alpha: float = 0.01) -> Automaton:
    """Merge compatible states of the strings' prefix tree, from the root outwards."""
    counts: list[dict[str, int]] = [defaultdict(int)]
    target: list[dict[str, int]] = [{}]
    for value in values:
        state = 0
        for symbol in symbols(value):
            counts[state][symbol] += 1
            if symbol not in target[state]:
                target[state][symbol] = len(counts)
                counts.append(defaultdict(int))
                target.append({})
            state = target[state][symbol]
        counts[state][END] += 1
    bound = sqrt(0.5 * log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(counts[a].values()), sum(counts[b].values())
            if not n or not m:
                continue
            slack = bound * (1 / sqrt(n) + 1 / sqrt(m))
            if slack >= 1:
                continue  # too few strings to tell them apart, here or further on
            if any(abs(counts[a].get(s, 0) / n - counts[b].get(s, 0) / m) > slack for s in {*counts[a], *counts[b]}):
                return False
            todo += [(target[a][s], target[b][s]) for s in target[a].keys() & target[b].keys()]
        return True

    def fold(into: int, state: int) -> None:
        """Add a subtree's counts to the state that it merges with."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            for symbol, n in counts[b].items():
                counts[a][symbol] += n
            for symbol, child in target[b].items():
                if symbol in target[a]:
                    todo.append((target[a][symbol], child))
                else:
                    target[a][symbol] = child

    kept, edge = [0], [(0, s) for s in sorted(target[0])]
    while edge:
        parent, symbol = edge.pop(0)
        state = target[parent][symbol]
        if state in kept:
            continue
        for other in kept:
            if compatible(other, state):
                target[parent][symbol] = other
                fold(other, state)
                edge += [(other, s) for s in sorted(target[other]) if target[other][s] not in kept and (other, s) not in edge]
                break
        else:
            kept.append(state)
            edge += [(state, s) for s in sorted(target[state])]
    place = {state: k for k, state in enumerate(kept)}
    return Automaton([dict(counts[s]) for s in kept], [{c: place[t] for c, t in target[s].items() if t in place} for s in kept])


def fit_formats(labelled: dict[str, list[str]], words: list[str], miss: float = 0.01) -> tuple[dict[str, Automaton], Words]:
    """One automaton per kind with limits that all but ``miss`` of its own strings pass, and the ordinary words.

    Of n strings at least one in n + 1 is taken to miss, so few strings give strict limits.
    """
    plain = Words(words)
    formats = {}
    for kind, values in labelled.items():
        values = [v.rstrip(".") or v for v in values]  # a full stop behind a credential ends the sentence
        automaton, folds, own = infer(values), min(len(values), FOLDS), [0.0] * len(values)
        for k in range(folds):  # each string is judged by an automaton that has not seen it
            others = infer([v for i, v in enumerate(values) if i % folds != k] or values)
            own[k::folds] = [others.likelihood(v) for v in values[k::folds]]
        gains = [a - plain.likelihood(v) for a, v in zip(own, values)]
        part = max(miss, 1 / (len(values) + 1))
        automaton.limit, automaton.floor = max(0.0, float(np.quantile(gains, part))), float(np.quantile(own, part))
        automaton.signs = "".join(sorted({c for v in values for c in v if not c.isalnum()}))
        automaton.shortest = min(map(len, values))
        formats[kind] = automaton
    return formats, plain


def format_spans(text: str, known: list[tuple[str, int, int, str]], formats: list[tuple[re.Pattern, Automaton]], plain: Words,
                 judged: dict[tuple[int, str], bool]) -> list[tuple[str, int, int, str]]:
    """Strings outside the known spans that have one of the formats; ``judged`` keeps the verdicts on strings seen before."""
    out: list[tuple[str, int, int, str]] = []
    for k, (pattern, automaton) in enumerate(formats):
        for m in pattern.finditer(text):
            value = m[0].rstrip(".")
            if (k, value) not in judged:
                if len(judged) >= 100_000:
                    judged.clear()
                judged[k, value] = len(value) >= automaton.shortest and automaton.accepts(value, plain.likelihood(value))
            start, end = m.start(), m.start() + len(value)
            if judged[k, value] and not any(s[1] < end and start < s[2] for s in (*known, *out)):
                out.append(("format", start, end, value))
    return out


def find_secrets(docs: DataFrame, sample_strings: int = 400) -> DataFrame:
    """doc_id and spans (kind, start, end, value), ordered, of every document.

    Positions are code points, end exclusive.  At most ``sample_strings``
    distinct strings of each kind, chosen by hash, train the automata.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = set()
        for text in batch.column("text").to_pylist():
            spans = pattern_spans(text or "")
            rows |= {(s[0], s[3]) for s in spans} | {("word", ordinary_word(text or "", spans))}
        kinds, values = zip(*(r for r in rows if r[1] is not None)) if rows - {("word", None)} else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    made: list[str] = []
    values = materialize(map_text(docs.select("text"), scan, "kind string, value string").distinct(), "secret-strings", made=made)
    sample: dict[str, list[str]] = defaultdict(list)
    for kind in (*KINDS[:3], "word"):
        chosen = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample_strings)
        sample[kind] = [r.value for r in chosen.collect()]  # bounded by sample_strings
    discard(docs.sparkSession, made)  # credentials stay nowhere but in the result
    words = sample.pop("word")
    formats, plain = fit_formats({k: v for k, v in sample.items() if v}, words)
    model = docs.sparkSession.sparkContext.broadcast((list(formats.values()), plain))  # a few small automata
    judged: dict[tuple[int, str], bool] = {}  # each task fills its own copy

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        automata, ordinary = model.value
        patterns = [(a.pattern(), a) for a in automata]
        rows = []
        for text in batch.column("text").to_pylist():
            found = pattern_spans(text or "")
            found += format_spans(text or "", found, patterns, ordinary, judged)
            rows.append([dict(zip(("kind", "start", "end", "value"), s)) for s in sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return map_text(docs.select("doc_id", "text"), judge, f"doc_id long, spans array<{SPAN}>")
