"""Merging steps: the same rows before, during and after, after stops and when merged steps are written again."""

import random

import pytest
from pyspark.sql import functions as F

from gavel.schemas import LOT_PRICES, TABLES
from gavel.session import job_folder
from gavel.sinks.store import CAUGHT_UP, Store
from tests import pages as P
from tests.compare import spark_rows

NAMES = ("auction_state", "lots", "lot_prices")


def write_step(spark, store, step):
    """Made-up changes of one step: some lots and sales, and price rows with a repeat."""
    rng = random.Random(step)
    keys = rng.sample(range(12), 4)
    lots = [(str(k), "1", "A", None, f"title {step}", None, None, None, None, None, P.at(step, 0)) for k in keys]
    sales = [(str(k), f"sale {step}", None, None, None, None, None, None, None, None, None) for k in keys[:2]]
    prices = [("A", "1", str(k), float(step), P.at(step, 0), step) for k in (*keys, keys[0])]
    store.write("lots", step, spark.createDataFrame(lots, TABLES["lots"]))
    store.write("auction_state", step, spark.createDataFrame(sales, TABLES["auction_state"]))
    store.write("lot_prices", step, spark.createDataFrame(prices, LOT_PRICES))


def contents(store, before=None):
    return [spark_rows(store.read(name, before)) for name in NAMES]


def test_merged_steps_read_the_same(spark):
    store, plain = Store(spark, job_folder(spark, "merged")), Store(spark, job_folder(spark, "plain"))
    old = [("A", "1", "3", 0.5, P.at(0, 0), cycle) for cycle in (3, 3, 90)]
    for s in (store, plain):
        s.write("lot_prices", 3 - CAUGHT_UP, spark.createDataFrame(old, LOT_PRICES))
    for step in range(1, 21):
        write_step(spark, store, step)
        write_step(spark, plain, step)
        for name in NAMES:
            store.compact(name)
    wanted = contents(plain)
    assert contents(store) == wanted and contents(store, before=11) == contents(plain, before=11)
    assert all(len(store.parts(name)) < 12 for name in NAMES)
    for name in NAMES:
        store.compact(name, whole=True)
        assert len(store.parts(name)) == 1
        store.compact(name, whole=True)
    assert contents(store) == wanted and contents(store, before=20) == contents(plain, before=20)
    # a merged step written again, and one more
    for s in (store, plain):
        s.write("lots", 7, s.read("lots").where("false"))
        write_step(spark, s, 21)
    assert contents(store) == contents(plain)


def test_a_stopped_merge_changes_nothing(spark):
    store = Store(spark, job_folder(spark, "stopped-merge"))
    for step in range(1, 4):
        write_step(spark, store, step)
    before = contents(store)
    fail = F.when(F.col("step") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("step"))
    changes = store.changes
    store.changes = lambda name, before=None, parts=None: changes(name, before, parts).withColumn("step", fail)
    with pytest.raises(Exception, match="stopped"):
        store.compact("lot_prices", whole=True)
    store.changes = changes
    assert contents(store) == before and len(store.parts("lot_prices")) == 3
    store.compact("lot_prices", whole=True)
    assert contents(store) == before and len(store.parts("lot_prices")) == 1


def test_the_number_of_parts_grows_with_the_logarithm_of_the_steps(monkeypatch):
    """A thousand steps, without Spark: merges are only named."""
    store, merges = Store(None, "unused"), []
    steps: list[int] = []
    monkeypatch.setattr(store, "steps", lambda name: list(steps))
    monkeypatch.setattr(store, "merges", lambda name: list(merges))

    class Rows:
        def hint(self, *_):
            return self

        write = property(lambda self: self)

        def parquet(self, path):
            first, last, _ = path.rsplit("/", 1)[1].split("_")
            merges.append((int(first), int(last), path))

    monkeypatch.setattr(store, "changes", lambda name, before=None, parts=None: Rows())
    most = 0
    for step in range(1000):
        steps.append(step)
        store.compact("lot_prices")
        most = max(most, len(store.parts("lot_prices")))
    assert most <= 7 * 4 and sum(len(p.steps) for p in store.parts("lot_prices")) == 1000
