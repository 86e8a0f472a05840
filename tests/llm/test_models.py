"""Operators that learn: accuracy on rows that training did not see, and defined results for odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from gavel.llm import jobs, language, packing, quality, repeats, rules, secrets, sharding
from gavel.llm.contamination import measure_contamination
from gavel.llm.lines import remove_boilerplate
from gavel.llm.near_duplicates import near_duplicates


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}


def test_quality_on_held_out_rows(spark, sf001, labels):
    rows = [r for r in jobs.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    right = [r.predicted == labels[r.doc_id].quality for r in rows]
    assert len(right) > 80 and np.mean(right) > 0.94


def test_languages_on_held_out_rows(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.languages(spark, sf001).collect() if r.held_out]
    assert len(rows) > 250 and np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97


def test_rules_drop_junk_and_keep_good_documents(spark, sf001, labels):
    rows = [r for r in jobs.rule_verdicts(spark, sf001).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in rows if labels[r.doc_id].quality == 1]
    bad = [r.kept for r in rows if labels[r.doc_id].quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.25


def test_unlabelled_rows_give_neutral_models(corpus, empty):
    none = empty.selectExpr("doc_id", "cast(null as int) quality")
    model = quality.train_quality(corpus, none)
    assert {r.score for r in quality.score_quality(corpus, model).collect()} == {0.5}
    assert quality.drop_poor(corpus, model).count() == corpus.count()
    forest = rules.fit_forest(rules.rule_statistics(corpus), none)
    assert all(r.kept != r.base_failed for r in rules.judge_rules(rules.rule_statistics(corpus), forest).collect())
    silent = language.train_languages(corpus, corpus.lang == "xx")
    assert {(r.lang_pred, r.score) for r in language.predict_languages(corpus, silent).collect()} == {("und", 0.0)}


def test_texts_without_letters_have_no_language(corpus):
    found = {r.doc_id: r for r in language.predict_languages(corpus, language.train_languages(corpus, corpus.doc_id >= 0)).collect()}
    assert all(found[k].lang_pred == "und" and found[k].rejected for k in (3, 4, 5, 9))
    assert found[0].lang_pred in ("en", "de") and 0 <= found[0].score <= 1


def test_secret_patterns():
    # all credentials are made up for the test
    text = 'My PassWord: "abcdefgh12" token=short api-key=abcdefgh1 APIKEY = Zz+/_.=-9 AKIAABCDEFGH1234 AKIA12 ' + "0af" * 11
    assert [(kind, text[a:b]) for kind, a, b, _ in secrets.pattern_spans(text)] == [
        ("assign", 'PassWord: "abcdefgh12'), ("assign", "APIKEY = Zz+/_.=-9"), ("access", "AKIAABCDEFGH1234"), ("hex", "0af" * 11)]


def test_formats_find_credentials_that_no_pattern_names(spark):
    # keys of a made-up service, in the format that the named ones have
    rng = np.random.default_rng(4)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 8)) + "-" + "".join(rng.choice(list("GHIJKLMNOP"), 12))
    rows = [(k, f"some words around secret={key()} and more of them") for k in range(200)]
    rows += [(1000, f"see {key()} here"), (1001, "4207051279108084 and internationalisation-2000-words"), (1002, None)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1000]] == [("format", 4, 25)]
    assert found[1001] == [] and found[1002] == [] and len(found[5]) == 1


def test_few_labelled_strings_give_a_format(spark):
    # keys of a made-up service; only six are named
    rng = np.random.default_rng(5)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 8)) + "-" + "".join(rng.choice(list("GHIJKLMNOP"), 12))
    rows = [(k, f"some ordinary words around secret={key()} and more of them") for k in range(6)]
    rows += [(k, f"see {key()} here, not internationalisation or 4207051279108084205127") for k in range(100, 140)]
    found = [r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100").collect()]
    assert {(s.kind, s.start, s.end) for spans in found for s in spans} == {("format", 4, 25)}
    assert sum(map(len, found)) > 20


def test_short_and_letter_only_credentials_are_found(spark, sf001):
    # passwords of two made-up services: ten capitals, and nine characters with a dot
    rng = np.random.default_rng(6)
    pick = lambda letters, n: "".join(rng.choice(list(letters), n))
    for key in (lambda: pick("BCDFGHJKLMNPQRSTVWXZ", 10), lambda: pick("bcdfghkqxz", 4) + "." + pick("0123456789", 4)):
        prose = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("text not like '%=%'").orderBy("doc_id").limit(200).collect()]
        rows = [(k, f"{text} password={key()} {text}") for k, text in enumerate(prose)]
        rows += [(1000 + k, f"see {key()}. INTERNATIONAL conference 12345.6789") for k in range(50)]
        spans = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
        assert {s.start for r in spans for s in r.spans} == {4} and sum(len(r.spans) for r in spans) > 40


def test_inferred_automaton_merges_states():
    automaton = secrets.infer(["ab" * k for k in range(1, 9) for _ in range(2 ** (9 - k))])  # half of the strings stop after each pair
    assert len(automaton.counts) <= 4
    assert automaton.likelihood("ababab") > automaton.likelihood("99zz99")


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for out in (repeats.remove_repeats(empty), sharding.shard_rows(empty, 3), rules.rule_statistics(empty), near_duplicates(empty),
                measure_contamination(empty, items), remove_boilerplate(empty), packing.pack(packing.token_pieces(empty, ranks)),
                secrets.find_secrets(empty)):
        assert out.count() == 0


def test_empty_benchmark_marks_nothing(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert measure_contamination(corpus, none).where("n_hit > 0 or contaminated").count() == 0


def test_number_signs_are_no_letters():
    assert not any(language.has_letter(t) for t in (None, "", "½ ² 12", "٣ _ %")) and language.has_letter("½ é")


def test_six_labels_are_enough_to_tell_texts_apart(spark):
    texts = ["good clear words on a page"] * 3 + ["xx 11 xx 22 zz 33"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 3)) for k in range(6)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert min(scores[k] for k in range(3)) > max(scores[k] for k in range(3, 6))


def test_whole_long_texts_teach_a_language(spark):
    """The end of a long text names its language; its first part is the same in both."""
    same = "ab " * 20_000
    rows = [(k, same + ("sol luz mar " if k % 2 else "tag zug weg ") * 3000, "es" if k % 2 else "de") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(docs, language.train_languages(docs, docs.doc_id >= 0)).collect()
    assert all(r.lang_pred == ("es" if r.doc_id % 2 else "de") for r in found)
