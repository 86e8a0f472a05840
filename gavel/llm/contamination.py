"""Benchmark passages in training documents, found through a positional inverted index.

The index is a stored table of postings: which term stands at which position of
which document.  Each window of 13 words of a benchmark item is looked up by its
rarest terms in the corpus.  Their lists of postings, shifted by the terms'
offsets in the item, meet where the window may stand.  Only there the lists of
the item's other terms are met as well.  Where all terms of a window meet in one
place it is an exact phrase; where most of them do, up to one place apart, it is
a proximity match.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
An item with fewer words than a window is one window; an item without words
matches nothing.  Null texts have no words.  Rows are told apart by doc_id and
text together, and repeated rows are treated alike.  Terms are compared by
64-bit hashes.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import discard, materialize

WINDOW = 13
LISTS = 3  # rarest terms of a window whose lists are met first; one changed word leaves two of them
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    """The words of a text in order, with an empty one before or behind them where it starts or ends with a gap."""
    return F.split(F.translate(text, CAPITALS, SMALL), GAPS, -1)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def _measured(table: DataFrame) -> DataFrame:
    """Broadcast a table if it is small; leave a larger one to a shuffled join."""
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def index_terms(docs: DataFrame) -> DataFrame:
    """The postings of all documents: ``doc`` (a hash of doc_id and text), ``position`` and ``term`` (a hash)."""
    placed = docs.select(_row_key().alias("doc"), F.posexplode(_words("text")).alias("position", "word"))
    return placed.where("word != ''").select("doc", "position", F.xxhash64("word").alias("term"))


def item_terms(benchmark: DataFrame) -> DataFrame:
    """Every word of the benchmark: ``item`` (a hash of item_id and words), item_id, ``size`` of the item, offset and term."""
    words = benchmark.select("item_id", F.filter(_words("text"), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    return words.distinct().select(
        F.xxhash64(F.col("item_id").isNull(), "item_id", "words").alias("item"), "item_id", F.size("words").alias("size"),
        F.posexplode(F.transform("words", lambda w: F.xxhash64(w))).alias("offset", "term"))


def rarest_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """The places (item, size, offset, term) of the LISTS rarest terms of each window, among those that occur at all."""
    counts = postings.join(_measured(terms.select("term").distinct()), "term").groupBy("term").count()
    first, last = F.greatest(F.col("offset") - WINDOW + 1, F.lit(0)), F.greatest(F.least("offset", F.col("size") - WINDOW), F.lit(0))
    rarest = Window.partitionBy("item", "start").orderBy("count", "term", "offset")
    return (
        terms.join(counts, "term").withColumn("start", F.explode(F.sequence(F.least(first, last), last)))
        .withColumn("nth", F.row_number().over(rarest)).where(F.col("nth") <= LISTS)
        .select("item", "size", "offset", "term").distinct()
    )


def meeting_places(postings: DataFrame, rarest: DataFrame) -> DataFrame:
    """Where the lists of an item's rare terms meet: doc, item, size, offset and ``shift``, the position of the item's start.

    Two postings meet if their shifts are at most one apart, so that an inserted or
    missing word between them does no harm.  An item of one word needs no second.
    """
    shifted = postings.join(_measured(rarest), "term").select(
        "doc", "item", "size", "offset", (F.col("position") - F.col("offset")).alias("shift"))
    around = Window.partitionBy("doc", "item").orderBy("shift").rangeBetween(-1, 1)
    return shifted.withColumn("met", F.count("*").over(around)).where("met > 1 or size = 1").drop("met").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, near: int = 10) -> DataFrame:
    """Words of documents that stand where a benchmark item has them: doc, position, item_id, ``exact`` and ``near``.

    ``exact`` says that the word lies in a whole window of the item, ``near`` that
    at least ``near`` of 13 words of the item stand there, up to one place apart.
    The postings go once the passages are written.
    """
    made: list[str] = []
    postings = materialize(index_terms(docs), "postings", made=made)
    terms = materialize(item_terms(benchmark), "item-terms", made=made)
    rarest = materialize(rarest_terms(postings, terms), "rarest-terms", made=made)
    places = materialize(meeting_places(postings, rarest), "places", made=made)
    reach = F.sequence(F.greatest(F.col("offset") - WINDOW + 1, F.lit(0)), F.least(F.col("offset") + WINDOW, F.col("size")) - 1)
    expected = (
        places.select("doc", "item", "shift", F.explode(reach).alias("offset")).distinct()
        .select("doc", "item", "offset", F.explode(F.array(*[F.col("shift") + k for k in (-1, 0, 1)])).alias("shift")).distinct()
        .join(_measured(terms), ["item", "offset"]).withColumn("position", F.col("shift") + F.col("offset"))
    )
    held = postings.join(_measured(places.select("doc").distinct()), "doc", "left_semi").distinct()
    met = held.join(expected, ["doc", "position", "term"])
    # words of an item that follow each other in the document keep the same difference to their row number
    row = Window.partitionBy("doc", "item", "shift").orderBy("offset")
    run = Window.partitionBy("doc", "item", "shift", "run")
    # a word counts for its own shift and for the next, so words on two neighbouring shifts are counted together
    lane = Window.partitionBy("doc", "item", "lane").orderBy("offset").rangeBetween(0, WINDOW - 1)
    passages = materialize(
        met.withColumn("run", F.col("offset") - F.row_number().over(row))
        .withColumn("exact", F.count("*").over(run) >= F.least("size", F.lit(WINDOW)))
        .withColumn("lane", F.explode(F.array("shift", F.col("shift") + 1)))
        .withColumn("near", F.size(F.collect_set("offset").over(lane)) >= near)
        .where("exact or near").select("doc", "position", "item_id", "exact", "near"), "passages")
    discard(docs.sparkSession, made)
    return passages


def measure_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit (words inside a benchmark window), item_ids, near_ids (items found nearly, but not exactly),
    contaminated and ``doc``, a hash of doc_id and text.

    A document is contaminated if a twentieth of its words or more are hit.
    """
    ids = lambda which: F.collect_set(F.when(which, F.col("item_id").cast("string")))
    found = find_passages(docs, benchmark).groupBy("doc").agg(
        F.count_distinct(F.when(F.col("exact"), F.col("position"))).alias("n_hit"),
        ids(F.col("exact")).alias("item_ids"), ids(F.col("near")).alias("near_ids"))
    words = F.split("text", GAPS, -1)
    blank = lambda word: (word == "").cast("int")
    counted = docs.select("doc_id", _row_key().alias("doc"), F.coalesce(
        F.size(words) - blank(F.get(words, F.lit(0))) - F.when(F.size(words) > 1, blank(F.element_at(words, -1))).otherwise(0),
        F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        counted.join(found, "doc", "left")
        .select("doc_id", "doc", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.array_sort(F.coalesce("item_ids", none)).alias("item_ids"),
                F.array_sort(F.coalesce(F.array_except("near_ids", "item_ids"), none)).alias("near_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, in their own columns, that are not contaminated."""
    bad = measure_contamination(docs, benchmark).where("contaminated").select(F.col("doc").alias("_doc")).distinct()
    return docs.join(bad, _row_key() == bad["_doc"], "left_anti")
