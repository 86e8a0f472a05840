"""Properties over the sf0.01 tables: unique keys, no lost details, partitioning-independent results."""

from pyspark.sql import functions as F

from gavel.plans import stored_reports
from gavel.plans.landed import Landed
from gavel.plans.sync import sync_landed_cycles
from gavel.plans.writes import new_store
from gavel.schemas import LOT_KEY
from tests.compare import spark_rows


def test_sync_keeps_keys_unique_and_never_loses_details(spark, sf001):
    store = new_store(spark, sf001)
    before = store.read("lots").select(
        *LOT_KEY,
        F.col("description").isNotNull().alias("had_description"),
        F.col("lot_images").isNotNull().alias("had_images"),
    )
    before_rows = {tuple(r[k] for k in LOT_KEY): (r["had_description"], r["had_images"]) for r in before.collect()}
    landed = Landed(spark, sf001, checkpointed=True)
    stats = sync_landed_cycles(store, landed)
    assert stats, "no cycle was applied"

    lots = store.read("lots")
    assert lots.count() == lots.select(*LOT_KEY).distinct().count()
    sales = store.read("auction_state")
    assert sales.count() == sales.select("auction_id").distinct().count()
    after = {tuple(r[k] for k in LOT_KEY): r for r in lots.collect()}
    for key, (had_description, had_images) in before_rows.items():
        row = after[key]
        assert not had_description or row["description"] is not None
        assert not had_images or row["lot_images"] is not None
    for s in stats:
        assert s["written"] == s["processed"] + s["skipped"]

    # A second pass over the same pages changes nothing.
    prices_before = spark_rows(store.read("lot_prices"))
    assert sync_landed_cycles(store, landed) == []
    assert spark_rows(store.read("lot_prices")) == prices_before


def test_results_do_not_depend_on_partitioning(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    spark_rows(stored_reports.live_lot_prices_current(spark, sf001)),
                    spark_rows(stored_reports.bid_change_history(spark, sf001)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
