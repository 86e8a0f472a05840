"""Keyed writes: whole-row upserts, idempotent cycle partitions, failures that write nothing."""

import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.plans import writes
from gavel.plans.landed import Landed
from gavel.session import job_folder
from gavel.sinks.store import Store, with_auctioneer
from gavel.sources.tables import table_path
from tests import pages as P

AID = "10"
LOTS_DDL = (
    "lot_id string, auction_id string, auctioneer string, lot_number string, title string, image_url string, "
    "description string, location string, lot_images array<string>, url string, scraped_at timestamp"
)
PRICES_DDL = "auctioneer string, auction_id string, lot_id string, bid double, scraped_at timestamp, cycle_id bigint"


def made_up_store(spark, lots_rows=(), price_rows=(), auction_rows=()):
    tables = job_folder(spark, "write-test")
    for name, rows in (("lots", lots_rows), ("lot_prices", price_rows), ("auction_state", auction_rows)):
        spark.createDataFrame(list(rows), schemas.TABLES[name]).write.parquet(table_path(tables, name))
    return Store(spark, job_folder(spark, "write-test"), tables)


def landed_cycle(spark, cycle, cards, links, details=None):
    # Made-up pages of one cycle.
    rows = [
        (cycle, P.at(cycle, 1), P.list_url(), 200, P.list_page(cards)),
        (cycle, P.at(cycle, 2), P.lots_url(AID), 200, P.lots_page("Sale | Lots", links)),
    ]
    for i, (lid, html) in enumerate((details or {}).items()):
        rows.append((cycle, P.at(cycle, 3 + i), P.detail_url(AID, lid), 200, html))
    return Landed(spark, "unused", pages=spark.createDataFrame(rows, P.RAW_PAGES_DDL), checkpointed=True)


def stored_lot(lid, auctioneer="Acme", description="old text", images=("/i/old.jpg",)):
    return (lid, AID, auctioneer, "1", "Old title", None, description, "Perth", list(images) if images else None,
            f"{P.BASE}/x", P.at(0, 0))


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    store = made_up_store(spark, [stored_lot("a"), stored_lot("b"), stored_lot("a", auctioneer="Acme ")])
    landed = landed_cycle(spark, 5, [P.card(AID, "Sale", "Acme")], [P.lot_link(AID, "a", 1, "New title", "$3")])
    writes.upsert_lots_into(store, landed, 5)
    rows = {(r["auctioneer"], r["lot_id"]): r for r in store.read("lots").collect()}
    assert len(rows) == 3
    new = rows[("Acme", "a")]
    assert new["title"] == "New title" and new["description"] is None and new["lot_images"] is None
    assert new["scraped_at"] == P.at(5, 2)
    assert rows[("Acme ", "a")]["title"] == "Old title"
    assert rows[("Acme", "b")]["description"] == "old text"


def test_append_new_lots_never_touches_stored_keys(spark):
    store = made_up_store(spark, [stored_lot("a")])
    landed = landed_cycle(
        spark, 5, [P.card(AID, "Sale", "Acme")],
        [P.lot_link(AID, "a", 1, "A", "$3"), P.lot_link(AID, "n", 2, "N", "$4"), P.lot_link(AID, "n", 2, "N2", "$4")],
    )
    inserted = writes.append_new_lots_into(store, landed, 5).collect()
    assert [(r["lot_id"], r["title"]) for r in inserted] == [("n", "N")]
    rows = {r["lot_id"]: r for r in store.read("lots").collect()}
    assert rows["a"]["title"] == "Old title" and rows["n"]["lot_images"] is None


def test_append_lot_prices_is_repeatable(spark):
    store = made_up_store(spark, price_rows=[("Acme", AID, "a", 3.0, P.at(1, 0), 1), ("Acme", AID, "b", 7.0, P.at(1, 0), 1)])
    landed = landed_cycle(
        spark, 5, [P.card(AID, "Sale", "Acme")],
        [P.lot_link(AID, "a", 1, "A", "$3"), P.lot_link(AID, "b", 2, "B", "$8"), P.lot_link(AID, "b", 2, "B", "$8"),
         P.lot_link(AID, "c", 3, "C", "No bids")],
    )
    writes.append_lot_prices_into(store, landed, 5)
    first = sorted(map(tuple, store.read("lot_prices").collect()))
    writes.append_lot_prices_into(store, landed, 5)
    second = sorted(map(tuple, store.read("lot_prices").collect()))
    assert first == second
    new = [r for r in first if r[5] == 5]
    assert [(r[2], r[3]) for r in new] == [("b", 8.0), ("b", 8.0)]


def test_lots_write_fails_without_auctioneer(spark):
    store = made_up_store(spark, [stored_lot("a")])
    landed = landed_cycle(spark, 5, [P.card(AID, "Sale", "Acme")], [P.lot_link(AID, "a", 1, "A", "$3")])
    with pytest.raises(writes.AuctioneerNotResolved):
        writes.ingest_auction_lots_into(store, landed, "99", 5)
    blank = landed_cycle(spark, 5, [P.card(AID, "Sale", " ")], [P.lot_link(AID, "a", 1, "A", "$3")])
    with pytest.raises(writes.AuctioneerNotResolved):
        writes.ingest_auction_lots_into(store, blank, AID, 5)
    assert store.read("lots").collect()[0]["title"] == "Old title"


def test_ingest_auction_lots_has_no_guard(spark):
    store = made_up_store(spark, [stored_lot("a")])
    landed = landed_cycle(spark, 5, [P.card(AID, "Sale", "Acme")], [P.lot_link(AID, "a", 1, "A", "$3")])
    writes.ingest_auction_lots_into(store, landed, AID, 5)
    row = store.read("lots").collect()[0]
    # The detail page never landed, so the stored details are erased.
    assert row["description"] is None and row["location"] is None and row["lot_images"] is None


def test_ingest_auction_list_latest_card_wins(spark):
    old = (AID, "Old", None, None, "Acme", None, True, None, "d", "l", P.at(0, 0))
    kept = ("77", "Ended", None, None, "Acme", None, True, None, "d", "l", P.at(0, 0))
    store = made_up_store(spark, auction_rows=[old, kept])
    rows = [
        # Made-up list pages of two cycles.
        (5, P.at(5, 1), P.list_url(), 200, P.list_page([P.card(AID, "Five", "Acme", live=False)])),
        (6, P.at(6, 1), P.list_url(), 200, P.list_page([P.card(AID, "Six", None)])),
        (6, P.at(6, 2), P.list_url(2), 503, None),
    ]
    landed = Landed(spark, "unused", pages=spark.createDataFrame(rows, P.RAW_PAGES_DDL), checkpointed=True)
    writes.ingest_auction_list_into(store, landed, 6)
    got = {r["auction_id"]: r for r in store.read("auction_state").collect()}
    assert got[AID]["title"] == "Six" and got[AID]["auctioneer"] is None and got[AID]["scraped_at"] == P.at(6, 1)
    assert got["77"]["title"] == "Ended" and got["77"]["is_live"] is True


def test_catch_up_rerun_adds_nothing(spark):
    store = made_up_store(spark, price_rows=[("Acme", AID, "a", 3.0, P.at(1, 0), 1)])
    obs = spark.createDataFrame(
        [("Acme", AID, "a", 3.0, P.at(2, 0), 2), ("Acme", AID, "a", 4.0, P.at(3, 0), 3)], PRICES_DDL
    )
    writes.catch_up_price_log_into(store, obs)
    assert store.read("lot_prices").count() == 2
    writes.catch_up_price_log_into(store, obs)
    assert store.read("lot_prices").count() == 2


def test_a_small_change_leaves_other_files_untouched(spark):
    store = made_up_store(spark, [stored_lot("a"), stored_lot("b")])
    lot = lambda lid, title: spark.createDataFrame([stored_lot(lid)], schemas.LOTS).withColumn("title", F.lit(title))
    store.write("lots", 1, lot("a", "One"))
    files = set(store.changes("lots").inputFiles())
    store.write("lots", 2, lot("c", "Two"))
    assert files < set(store.changes("lots").inputFiles())
    titles = lambda before=None: {r.lot_id: r.title for r in store.read("lots", before).collect()}
    assert titles() == {"a": "One", "b": "Old title", "c": "Two"}
    assert titles(2) == {"a": "One", "b": "Old title"}
    store.merge("lots", 2, lot("a", "Three"))
    assert titles() == {"a": "Three", "b": "Old title", "c": "Two"}
    folder = job_folder(spark, "snapshot")
    store.snapshot(folder)
    later = Store(spark, job_folder(spark, "later"), folder)
    assert {r.lot_id: r.title for r in later.read("lots").collect()} == titles()


def test_a_write_without_auctioneer_fails_and_leaves_nothing(spark):
    store = made_up_store(spark, [stored_lot("a")])
    for name in (None, ""):
        with pytest.raises(Exception, match="refusing to write lots: auction 10 lot n has no auctioneer"):
            store.write("lots", 3, with_auctioneer(spark.createDataFrame([stored_lot("n", name)], schemas.LOTS), "lots"))
    assert [r.lot_id for r in store.read("lots").collect()] == ["a"]
    store.write("lots", 3, with_auctioneer(spark.createDataFrame([stored_lot("n", " ")], schemas.LOTS), "lots"))
    assert store.read("lots").count() == 2


def test_a_cycle_without_changes_empties_its_price_rows(spark):
    store = made_up_store(spark, price_rows=[("Acme", AID, "a", 3.0, P.at(1, 0), 1), ("Acme", AID, "a", 9.0, P.at(5, 0), 5)])
    landed = landed_cycle(spark, 5, [P.card(AID, "Sale", "Acme")], [P.lot_link(AID, "a", 1, "A", "$3")])
    writes.append_lot_prices_into(store, landed, 5)
    assert [(r.bid, r.cycle_id) for r in store.read("lot_prices").collect()] == [(3.0, 1)]


@pytest.mark.parametrize("job", ["upsert_lots", "append_new_lots", "append_lot_prices", "ingest_auction_lots"])
def test_one_cycle_jobs_filter_pages_before_parsing(spark, sf0001, job):
    # What these jobs parse: the newest cycle's pages.
    cycle = writes.newest_cycle(spark, sf0001)
    landed = Landed(spark, sf0001, cycle=cycle)
    source = landed.storage_rows if job != "append_lot_prices" else landed.observations
    text = source._sc._jvm.PythonSQLUtils.explainString(source._jdf.queryExecution(), "formatted")
    filters = [line for line in text.splitlines() if "PushedFilters" in line and "cycle_id" in line]
    assert filters and all(f"EqualTo(cycle_id,{cycle})" in line for line in filters)


def test_close_ended_sales(spark):
    sale = lambda aid, live: (aid, "T", None, None, " Acme ", None, live, None, None, None, P.at(0, 0))
    rows = [sale(AID, True), sale("0" + AID, True), sale("77", True), sale("78", False), sale("79", None)]
    store = made_up_store(spark, [stored_lot("a"), ("b", "77", *stored_lot("b")[2:]), ("b", "77", "X", *stored_lot("b")[3:])],
                          auction_rows=rows)
    cards = landed_cycle(spark, 5, [P.card(AID, "Sale", "Acme", live=False)], []).sales
    failed = cards.where("false")
    assert writes.close_ended_sales_into(store, failed, 5).count() == 0
    ended = writes.close_ended_sales_into(store, cards, 5).collect()
    assert sorted((r.auction_id, r.auctioneer, r.lots) for r in ended) == [("010", " Acme ", 0), ("77", " Acme ", 2)]
    live = {r.auction_id: r.is_live for r in store.read("auction_state").collect()}
    assert live == {AID: True, "010": False, "77": False, "78": False, "79": None}
    assert writes.close_ended_sales_into(store, cards, 5).count() == 0


def test_merge_renamed_lots(spark):
    lot = lambda lid, name, at, text, images=None: (lid, AID, name, "1", "T", None, text, None, images, None, at)
    sale = (AID, "T", None, None, "Hill & Co ", None, True, None, None, None, P.at(0, 0))
    price = lambda name, lid, bid: (name, AID, lid, bid, P.at(1, 0), 1)
    store = made_up_store(
        spark,
        [lot("a", "Hill & Co", P.at(1, 0), "old text", ["/1"]), lot("a", "Hill", P.at(2, 0), None), lot("a", "Z", None, "none", ["/2"]),
         lot("b", "Y", P.at(1, 0), "y"), lot("b", "X", P.at(1, 0), None), lot("c", "Once", None, None)],
        [price("Hill", "a", 1.0), price("Hill", "a", 1.0), price("Q", "a", 2.0), price("Y", "b", 3.0), price("W", "gone", 4.0)],
        [sale],
    )
    folder = job_folder(spark, "merged")
    got = {r.lot_id: r for r in writes.merge_renamed_lots_to(store, folder).collect()}
    assert {k: (r.auctioneer, r.description, r.lot_images, r.scraped_at, r.price_rows) for k, r in got.items()} == {
        "a": ("Hill & Co", "old text", ["/1"], P.at(2, 0), 3), "b": ("X", "y", None, P.at(1, 0), 1), "c": ("Once", None, None, None, 0)}
    moved = spark.read.parquet(table_path(folder, "lot_prices")).collect()
    assert sorted((r.auctioneer, r.lot_id, r.bid) for r in moved) == [
        ("Hill & Co", "a", 1.0), ("Hill & Co", "a", 1.0), ("Hill & Co", "a", 2.0), ("W", "gone", 4.0), ("X", "b", 3.0)]
