"""Price and stored-table jobs against DuckDB reference SQL, plus properties."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gavel.operators import prices, reference_sql
from gavel.plans import stored_reports
from gavel.sources.tables import read_table
from tests.compare import assert_same, duckdb_result, spark_rows

EXACT = [
    "live_lot_prices", "live_lot_prices_current", "latest_bids", "catch_up_price_log", "lot_detail_state",
    "normalize_text", "absolutize_urls", "clean_descriptions", "derive_locations", "collect_lot_images",
    "validate_lot_keys", "sale_totals",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bid_change_history_matches_a_replay(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same(stored_reports.bid_change_history(spark, folder), folder, reference_sql("bid_change_history"))


def test_flagship_counts(spark, sf001):
    view = stored_reports.live_lot_prices(spark, sf001)
    keys = view.select("auctioneer", "auction_id", "lot_id")
    assert keys.count() == keys.distinct().count()


def test_bid_percentiles_within_tolerance(spark, odd):
    got = {r["auctioneer"]: r for r in stored_reports.bid_percentiles(spark, odd).collect()}
    exact = duckdb_result(odd, reference_sql("bid_percentiles"))
    assert len(got) == len(exact)
    for row in exact.itertuples():
        mine = got[row.auctioneer]
        assert mine["lots"] == row.lots
        assert abs(mine["median_bid"] - row.median_bid) <= 0.01 * abs(row.median_bid)
        assert abs(mine["p90_bid"] - row.p90_bid) <= 0.01 * abs(row.p90_bid)


def _obs(spark, rows):
    return spark.createDataFrame(
        rows, "auctioneer string, auction_id string, lot_id string, bid double, scraped_at timestamp, cycle_id bigint"
    )


def t(minute, second=0):
    return datetime(2026, 5, 4, 8, minute, second)


def test_history_rules(spark):
    # Made-up readings covering each row of the change rules.
    rows = [
        ("A", "1", "x", None, t(1), 1),      # never bid: nothing
        ("A", "1", "x", 10.0, t(2), 2),      # first value: logged
        ("A", "1", "x", 10.0, t(3), 3),      # same: not logged
        ("A", "1", "x", 8.0, t(4), 4),       # fall: logged
        ("A", "1", "x", None, t(5), 5),      # vanishes: NULL logged
        ("A", "1", "x", None, t(6), 6),      # still NULL: not logged
        ("A", "1", "x", 8.0, t(7), 7),       # back: logged
        ("A", "1", "x", 8.0, t(7), 7),       # exact repeat: counts once
        ("A", "1", "y", None, t(1), 1),      # a lot never bid on has no row
        ("A ", "1", "x", 5.0, t(1, 30), 1),  # a different key (trailing space)
    ]
    got = spark_rows(prices.bid_change_history(_obs(spark, rows)).select("auctioneer", "lot_id", "bid", "cycle_id"))
    assert got == sorted(
        [("A", "x", 10.0, 2), ("A", "x", 8.0, 4), ("A", "x", None, 5), ("A", "x", 8.0, 7), ("A ", "x", 5.0, 1)],
        key=repr,
    )


def test_history_standing_reading_and_order_independence(spark):
    # Made-up readings: two in one cycle (the later wins), and rows out of order.
    rows = [
        ("A", "1", "x", 7.0, t(9), 3),
        ("A", "1", "x", 5.0, t(1), 1),
        ("A", "1", "x", 6.0, t(2), 1),
        ("A", "1", "x", 6.0, t(5), 2),
    ]
    forward = spark_rows(prices.bid_change_history(_obs(spark, rows)))
    backward = spark_rows(prices.bid_change_history(_obs(spark, list(reversed(rows)))).repartition(3))
    assert forward == backward
    assert [(r[3], r[5]) for r in forward] == [(6.0, 1), (7.0, 3)]


def test_changed_bids_against_brute_force(spark, sf001):
    landed_obs = spark.read.parquet(os.path.join(sf001, "bid_observations.parquet")).where(F.col("cycle_id") >= 55)
    older = spark.read.parquet(os.path.join(sf001, "bid_observations.parquet")).where(F.col("cycle_id") < 55)
    log = prices.bid_change_history(older)
    got = spark_rows(prices.changed_bids(landed_obs, log))
    # Brute force: for each observation, the latest logged row of a lower cycle.
    obs = [r.asDict() for r in landed_obs.collect()]
    logged = [r.asDict() for r in log.collect()]
    by_key = {}
    for r in logged:
        by_key.setdefault((r["auctioneer"], r["auction_id"], r["lot_id"]), []).append(r)
    expected = []
    for o in obs:
        earlier = [r for r in by_key.get((o["auctioneer"], o["auction_id"], o["lot_id"]), []) if r["cycle_id"] < o["cycle_id"]]
        prev = None
        if earlier:
            best = max(earlier, key=lambda r: (r["scraped_at"], r["cycle_id"], r["bid"] is not None, r["bid"] or 0.0))
            prev = best["bid"]
        cur = o["bid"]
        changed = (cur is not None) if prev is None else (cur is None or abs(cur - prev) > 2.220446049250313e-16)
        if changed:
            expected.append(o)
    import pandas as pd

    from tests.compare import rows as norm_rows

    want = norm_rows(pd.DataFrame(expected, columns=prices.PRICE_COLUMNS), prices.PRICE_COLUMNS)
    assert got == want
    assert len(got) > 0


def test_late_readings_against_file_order(spark, sf001):
    import pyarrow.parquet as pq

    path = os.path.join(sf001, "bid_observations.parquet")
    got = {
        (r["auctioneer"], r["auction_id"], r["lot_id"], r["cycle_id"], r["row_index"])
        for r in prices.late_bid_readings(read_table(spark, sf001, "bid_observations")).collect()
    }
    # Brute force over the file in row order: a reading is late when an
    # earlier row of its key carries a greater cycle.
    table = pq.read_table(path).to_pylist()
    seen_max = {}
    expected = set()
    for i, r in enumerate(table):
        key = (r["auctioneer"], r["auction_id"], r["lot_id"])
        if key in seen_max and seen_max[key] > r["cycle_id"]:
            expected.add((*key, r["cycle_id"], i))
        seen_max[key] = max(seen_max.get(key, r["cycle_id"]), r["cycle_id"])
    assert got == expected
    assert len(expected) > 0
