"""The corpus pipeline end to end on a small folder of tables, and its stages on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_narrows_the_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = docs.cache()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_get_through_odd_rows(spark, corpus, sf0001, name, stage):
    """Nulls, empty and long texts, repeated rows, no rows at all, and columns named like those inside the stages."""
    inner = ["_row", "_doc", "_text", "doc", "hash", "kept", "component", "position"]
    docs = corpus.select("*", *[F.lit(1).alias(c) for c in inner])
    out = stage(spark, docs, sf0001)
    none = stage(spark, docs.where("false"), sf0001)
    assert none.count() == 0
    if name == "packing":
        assert out.where("start = 0").count() == docs.count()
    else:
        assert out.columns == none.columns == docs.columns
        assert 0 < out.count() <= docs.count()
