"""The corpus jobs over a folder of tables: each takes (spark, folder) and applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import contamination, language, lines, near_duplicates, packing, quality, repeats, rules, secrets, sharding, vector_links
from gavel.session import materialize

def held_out() -> Column:
    """Rows kept back from training: those whose doc_id hashes to 1 of 3."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 50-byte strings that an earlier document holds too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards whose row counts are at most one apart, in random order."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.shard_rows(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether plain rules and the isolation forest keep it."""
    statistics = materialize(rules.rule_statistics(_table(spark, folder, "documents")), "rule-statistics")
    forest = rules.fit_forest(statistics, _table(spark, folder, "labels"))
    return rules.judge_rules(statistics, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    found = contamination.measure_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_ids")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language.train_languages(docs, ~held_out())
    return language.predict_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def boilerplate_free(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of lines that stand on several sites."""
    return lines.remove_boilerplate(_table(spark, folder, "documents"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents in sequences of 1,024, one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), ranks)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document: by plain patterns, and by formats learnt from what these find."""
    spans = F.col("spans")
    of = lambda kind: F.filter(spans, lambda s: s["kind"] == kind)
    written = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(spans, lambda s: s["kind"] != "format")
    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which document of each stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), 3, 0.85)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors of its label each embedding is linked with, and which of each group stays."""
    return vector_links.linked_vectors(_table(spark, folder, "embeddings"), 0.93)
