"""Scans and type conforming over stored rows."""

from datetime import datetime

from pyspark.sql import functions as F

from gavel.operators.stored import conform_types
from gavel.plans import stored_reports
from gavel.sources.tables import scan_stored, scan_stored_by_table

PRICES_DDL = "auctioneer string, auction_id string, lot_id string, bid double, scraped_at timestamp, cycle_id bigint"


def _prices(spark):
    t = datetime(2026, 5, 4, 8, 0)
    rows = [
        # Made-up price rows: a repeated row, a trailing-space auctioneer, a leading-zero id.
        ("Acme", "10", "a", 1.0, t, 1),
        ("Acme", "10", "a", 1.0, t, 1),
        ("Acme", "10", "b", 2.0, t, 1),
        ("Acme ", "10", "a", 3.0, t, 1),
        ("Acme", "010", "a", 4.0, t, 1),
        ("Other", "20", "c", None, t, 1),
    ]
    return spark.createDataFrame(rows, PRICES_DDL)


def test_scan_stored_matches_exactly_and_keeps_repeats(spark):
    prices = _prices(spark)
    got = sorted(r["bid"] for r in scan_stored(prices, [("Acme", "10"), ("Acme", "10")]).collect())
    assert got == [1.0, 1.0, 2.0]
    only_a = sorted(r["bid"] for r in scan_stored(prices, [("Acme", "10")], ["a", "a"]).collect())
    assert only_a == [1.0, 1.0]
    assert scan_stored(prices, []).count() == 0


def test_scan_stored_by_table(spark):
    prices = _prices(spark)
    keys = spark.createDataFrame(
        [("Acme", "10", "b"), ("Acme", "10", "b"), ("Other", "20", None)], "auctioneer string, auction_id string, lot_id string"
    )
    got = sorted((r["lot_id"], r["bid"]) for r in scan_stored_by_table(prices, keys).collect())
    assert got == [("b", 2.0), ("c", None)]


def test_conform_types_reads_loose_values(spark):
    # Made-up driver output: flags as text or booleans, bids as text or numbers.
    sales = spark.createDataFrame(
        [("01", " T "), ("2", "0"), ("3", "yes"), ("4", None)], "auction_id string, is_live string")
    lots = spark.createDataFrame(
        [(" A ", "1", "x", "yes", True), ("A", "1", "y", None, False)],
        "auctioneer string, auction_id string, lot_id string, has_description string, has_images boolean")
    bids = ["12", "1.50", "1e3", "-.5", " 7.25", "1,5", "abc", "3d", None]
    prices = spark.createDataFrame([("A", "1", str(i), b) for i, b in enumerate(bids)],
                                   "auctioneer string, auction_id string, lot_id string, bid string")
    got = conform_types(sales, lots, prices)
    rows = lambda name, *columns: [tuple(r[c] for c in columns) for r in got.where(f"table_name = '{name}'").collect()]
    assert rows("auction_state", "auction_id", "is_live", "bid", "has_images") == [
        ("01", True, None, None), ("2", False, None, None), ("3", None, None, None), ("4", None, None, None)]
    assert rows("lots", "auctioneer", "has_description", "has_images", "is_live") == [(" A ", False, True, None), ("A", None, False, None)]
    assert rows("lot_prices", "bid") == [(12.0,), (1.5,), (1000.0,), (-0.5,), (None,), (None,), (None,), (None,), (None,)]
    numbers = conform_types(sales, lots, prices.withColumn("bid", F.lit(2.5)))
    assert {r.bid for r in numbers.where("table_name = 'lot_prices'").collect()} == {2.5}


def test_arrays_become_json_text_for_publication(spark):
    from gavel.sinks.exports import arrays_as_json

    df = spark.createDataFrame([("a", ["x", "y"]), ("b", None)], "lot_id string, lot_images array<string>")
    got = {r["lot_id"]: r["lot_images"] for r in arrays_as_json(df).collect()}
    assert got == {"a": '["x","y"]', "b": None}


def test_bid_percentiles_follow_the_rank_definition(spark):
    import math
    import random

    from gavel.operators.prices import bid_percentiles

    rng = random.Random(3)
    t = datetime(2026, 5, 4, 8, 0)
    rows = []
    # Made-up readings: two auctioneers, ties, NULL last bids, several cycles per lot.
    for auctioneer in ("Acme", "Zed"):
        for lot in range(57 if auctioneer == "Acme" else 8):
            last = rng.choice([None, float(rng.randint(1, 20)), float(rng.randint(1, 2000)) / 2])
            rows.append((auctioneer, "1", str(lot), 999.0, t, 1))
            rows.append((auctioneer, "1", str(lot), last, t, 2))
    df = spark.createDataFrame(rows, PRICES_DDL)
    got = {r["auctioneer"]: r for r in bid_percentiles(df).collect()}
    for auctioneer in ("Acme", "Zed"):
        bids = sorted(r[3] for r in rows if r[0] == auctioneer and r[5] == 2 and r[3] is not None)
        n = len(bids)

        def exact(q):
            return next(b for b in bids if sum(1 for x in bids if x <= b) >= q * n)

        assert got[auctioneer]["lots"] == n
        assert math.isclose(got[auctioneer]["median_bid"], exact(0.5), rel_tol=0.01)
        assert math.isclose(got[auctioneer]["p90_bid"], exact(0.9), rel_tol=0.01)


def test_a_scan_of_few_auctions_skips_most_of_a_log_written_by_auction(spark, tmp_path):
    import pyarrow.dataset as ds

    from gavel.schemas import LOT_PRICES
    from gavel.sinks.store import write_by_auction

    # Made-up price rows: 400 auctions in mixed order.
    rows = spark.range(40_000).selectExpr(
        "'Acme' auctioneer", "cast(id * 7919 % 400 as string) auction_id", "cast(id as string) lot_id", "1D bid",
        "timestamp'2026-05-04' scraped_at", "id % 5 cycle_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if the log filled eight files
    write_by_auction(rows, f"{tmp_path}/log")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = scan_stored(spark.read.schema(LOT_PRICES).parquet(f"{tmp_path}/log"), [("Acme", "17"), ("Acme", "20")])
    assert "In(auction_id, [17,20])" in found._jdf.queryExecution().toString()
    assert found.count() == 200
    groups = [g for part in ds.dataset(f"{tmp_path}/log").get_fragments() for g in part.row_groups]
    wanted = [g for g in groups if any(g.statistics["auction_id"]["min"] <= a <= g.statistics["auction_id"]["max"] for a in ("17", "20"))]
    assert len(groups) >= 4 and len(wanted) <= 2


def test_rows_without_an_auctioneer_are_listed(spark):
    from gavel.operators.stored import validate_lot_keys

    t = datetime(2026, 5, 4, 8, 0)
    # Made-up rows: names missing, empty, blank and present, and one missing twice.
    rows = [(None, "1", "a", 1.0, t, 1), (None, "1", "a", 1.0, t, 1), ("", "1", "b", 1.0, t, 1), (" ", "1", "c", 1.0, t, 1), ("A", "1", "d", 1.0, t, 1)]
    found = validate_lot_keys({"lot_prices": spark.createDataFrame(rows, PRICES_DDL)}).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("lot_prices", None, "1", "a"), ("lot_prices", None, "1", "a"), ("lot_prices", "", "1", "b")]))


def test_sale_totals_on_worked_rows(spark):
    from gavel.operators.prices import sale_totals

    t = lambda second: datetime(2026, 5, 4, 8, 0, second)
    # Made-up rows: a tie for the dearest lot, a bid that vanished, a lot without prices, a sale without bids.
    prices = spark.createDataFrame([
        ("A", "1", "b", 5.0, t(1), 1), ("A", "1", "a", 5.0, t(1), 1), ("A", "1", "c", 9.0, t(1), 1), ("A", "1", "c", None, t(2), 2),
        ("A", "1", "c", None, t(2), 2)], PRICES_DDL)
    pending = spark.createDataFrame([("A", "1", "b", 4.0, t(3), 3), ("B", "2", "z", None, t(3), 3)], PRICES_DDL)
    lots = spark.createDataFrame([("A", "1", "d")], "auctioneer string, auction_id string, lot_id string")
    found = {r.auction_id: tuple(r)[2:] for r in sale_totals(lots, prices, pending).collect()}
    assert found == {"1": (4, 2, 9.0, "a", 5.0), "2": (1, 0, None, None, None)}
