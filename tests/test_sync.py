"""The incremental sync over four made-up cycles, and a replay."""

import pytest
from pyspark.sql import functions as F

from gavel.operators import prices
from gavel.plans import sync
from gavel.plans.landed import Landed
from gavel.plans.sync import bring_up_to_date_into, cycle_stats, sync_cycles, sync_landed_cycles
from gavel.schemas import LOT_PRICES
from gavel.session import job_folder, materialize
from gavel.sinks.store import Store
from tests import pages as P
from tests.compare import spark_rows

AID = "10"


def cycle_pages(cycle, cards, lots, details):
    """Rows of raw_pages for one cycle: list page, lots page, detail pages (made up for the test)."""
    rows = [(cycle, P.at(cycle, 1), P.list_url(), 200, P.list_page(cards))]
    if lots is not None:
        rows.append((cycle, P.at(cycle, 2), P.lots_url(AID), 200, P.lots_page("Sale | Lots", lots)))
    second = 3
    for lid, (status, html) in details.items():
        rows.append((cycle, P.at(cycle, second), P.detail_url(AID, lid), status, html))
        second += 1
    return rows


def FULL(lid, extra=""):
    """A detail page with a description and one image."""
    return P.detail_page(f"<p>Lot {lid} {extra}</p>", [f"/i/{lid}/1.jpg"])


def scenario_rows():
    cards = [P.card(AID, "Sale", "Acme"), P.card("20", "Other", None)]
    c1 = cycle_pages(
        1,
        cards,
        [P.lot_link(AID, "x", 1, "X first", "$100"), P.lot_link(AID, "y", 2, "Y", "No bids"),
         P.lot_link(AID, "z", 3, "Z", "$5")],
        {"x": (200, FULL("x")), "y": (404, None), "z": (200, P.detail_page("<p>Z only text</p>", []))},
    )
    c2 = cycle_pages(
        2,
        cards,
        [P.lot_link(AID, "x", 1, "X renamed", "$100"), P.lot_link(AID, "y", 2, "Y", "$50"),
         P.lot_link(AID, "z", 3, "Z", "$5")],
        {"y": (200, FULL("y")), "z": (200, P.detail_page(None, ["/i/z/1.jpg"]))},
    )
    c3 = cycle_pages(3, [], [P.lot_link(AID, "x", 1, "X", "$1")], {})
    c4 = cycle_pages(
        4,
        cards,
        [P.lot_link(AID, "x", 1, "X", "No bids"), P.lot_link(AID, "z", 3, "Z", "$4")],
        {"z": (200, FULL("z", "complete"))},
    )
    return c1 + c2 + c3 + c4


def run(spark, rows):
    store = Store(spark, job_folder(spark, "scenario"))
    raw = spark.createDataFrame(rows, P.RAW_PAGES_DDL)
    landed = Landed(spark, "unused", pages=raw, checkpointed=True)
    stats = sync_landed_cycles(store, landed)
    return store, stats, landed


def test_four_cycles(spark):
    store, stats, landed = run(spark, scenario_rows())
    got = [
        (s["cycle_id"], s["written"], s["processed"], s["skipped"], s["lots_seen"],
         s["lots_appended"], s["lot_price_rows"])
        for s in stats
    ]
    assert got == [(1, 2, 1, 1, 3, 3, 2), (2, 2, 1, 1, 3, 0, 1), (4, 2, 1, 1, 2, 0, 2)]
    assert store.read("auction_state").count() == 2
    lots = {r["lot_id"]: r for r in store.read("lots").collect()}
    assert sorted(lots) == ["x", "y", "z"]
    assert lots["x"]["title"] == "X first"
    assert lots["y"]["description"] == "<p>Lot y </p>"
    assert lots["z"]["lot_images"] == ["https://sales.example/i/z/1.jpg"]
    assert store.read("lot_prices").count() == 5
    view = prices.live_lot_prices(
        store.read("lots"),
        store.read("auction_state"),
        store.read("lot_prices"),
    )
    rows = {r["lot_id"]: (r["lot_title"], r["latest_bid"]) for r in view.collect()}
    assert rows == {"x": ("X first", None), "y": ("Y", 50.0), "z": ("Z", 4.0)}
    cycles = {r["lot_id"]: r["cycle_id"] for r in prices.latest_bids(store.read("lot_prices")).collect()}
    assert cycles == {"x": 4, "y": 2, "z": 4}

    # A replay of the same pages changes nothing: every cycle is already applied.
    again = sync_landed_cycles(store, landed)
    assert again == []
    assert store.read("lot_prices").count() == 5


def test_stream_of_pages_equals_batch_sync(spark, tmp_path):
    from gavel.streaming import sync_stream

    rows = scenario_rows()
    raw = spark.createDataFrame(rows, P.RAW_PAGES_DDL)
    # Land the pages cycle by cycle as separate files.
    for cycle in (1, 2, 3, 4):
        raw.where(F.col("cycle_id") == cycle).coalesce(1).write.parquet(str(tmp_path / f"landing/c{cycle}"))
    store = Store(spark, job_folder(spark, "stream-scenario"))
    query = sync_stream.start_sync_stream(
        spark, str(tmp_path / "landing/*"), store, str(tmp_path / "checkpoint"), max_files_per_trigger=1
    )
    query.awaitTermination()
    sync_stream.apply_ready_cycles(store, settle=False)
    stats = cycle_stats(store).orderBy("cycle_id").collect()
    assert [(s["cycle_id"], s["lots_seen"], s["lots_appended"], s["lot_price_rows"]) for s in stats] == [
        (1, 3, 3, 2), (2, 3, 0, 1), (4, 2, 0, 2)
    ]
    assert store.read("lot_prices").count() == 5


def test_allow_list_then_cap(spark):
    from gavel.operators.lots import distinct_keys
    from gavel.plans.sync import select_sales

    cards = [P.card(a, a, "Acme") for a in ("30", "10", "20", "40")]
    raw = spark.createDataFrame(cycle_pages(1, cards, None, {}), P.RAW_PAGES_DDL)
    records = distinct_keys(Landed(spark, "unused", pages=raw).sales)
    assert [r["auction_id"] for r in select_sales(records).orderBy("pos").collect()] == ["30", "10", "20", "40"]
    chosen = select_sales(records, allow=["10", "40", "99"], limit=1).collect()
    assert [r["auction_id"] for r in chosen] == ["10"]
    capped = select_sales(records, limit=2).orderBy("pos").collect()
    assert [r["auction_id"] for r in capped] == ["30", "10"]


def test_sync_applies_the_allow_list_and_cap(spark):
    rows = scenario_rows()[:5]  # cycle 1 only
    _, capped, _ = run_with(spark, rows, limit=1)
    assert [(s["written"], s["processed"], s["skipped"]) for s in capped] == [(1, 1, 0)]
    _, skipped, _ = run_with(spark, rows, allow=["20"])
    assert [(s["written"], s["processed"], s["lots_seen"]) for s in skipped] == [(1, 0, 0)]


def run_with(spark, rows, allow=None, limit=None):
    store = Store(spark, job_folder(spark, "selection"))
    raw = spark.createDataFrame(rows, P.RAW_PAGES_DDL)
    landed = Landed(spark, "unused", pages=raw, checkpointed=True)
    return store, sync_landed_cycles(store, landed, allow=allow, limit=limit), landed


def test_sync_covers_every_listed_sale(spark, sf0001):
    listed = {(r.cycle_id, r.auction_id) for r in Landed(spark, sf0001).sales.collect()}
    written = {r.cycle_id: r.written for r in sync_cycles(spark, sf0001).collect()}
    for cycle, count in written.items():
        assert count == len({a for c, a in listed if c == cycle})


def contents(store):
    """All stored tables and the counters, as comparable rows."""
    tables = [store.read(name) for name in ("auction_state", "lots", "lot_prices")]
    return [spark_rows(df) for df in (*tables, cycle_stats(store))]


@pytest.mark.parametrize("stopped_before", ["lots", "lot_prices", "newest_bids", "cycle_stats"])
def test_stopped_cycles_are_finished_with_the_same_counters(spark, monkeypatch, stopped_before):
    expected, _, landed = run(spark, scenario_rows())
    store = Store(spark, job_folder(spark, "stopped"))
    write = Store.write_steps

    def stop(self, name, rows, steps, mode="overwrite"):
        if name == stopped_before:
            raise KeyboardInterrupt
        write(self, name, rows, steps, mode)

    with monkeypatch.context() as patched:
        patched.setattr(Store, "write_steps", stop)
        if stopped_before == "cycle_stats":
            patched.setattr("gavel.plans.sync.record_cycles", lambda *_: 1 / 0)
        with pytest.raises((KeyboardInterrupt, ZeroDivisionError)):
            sync_landed_cycles(store, landed)
    assert cycle_stats(store).count() == 0
    sync_landed_cycles(store, landed)
    assert contents(store) == contents(expected)


def test_late_pages_are_folded_in(spark):
    from gavel.streaming.sync_stream import apply_pages_batch

    rows = scenario_rows()
    late = [r for r in rows if r[0] == 1 and "AuctionLots" in r[2]]
    expected, _, _ = run(spark, rows)
    store = Store(spark, job_folder(spark, "late"))
    frame = lambda part: spark.createDataFrame(part, P.RAW_PAGES_DDL)
    apply_pages_batch(frame([r for r in rows if r[0] <= 2 and r not in late]), store)
    assert store.read("lots").count() == 0
    apply_pages_batch(frame(late), store)
    assert store.read("lots").count() == 3
    apply_pages_batch(frame([r for r in rows if r[0] > 2]), store, settle=False)
    assert contents(store) == contents(expected)


def test_a_page_delivered_again_replays_nothing(spark, monkeypatch):
    from gavel.streaming import sync_stream

    rows = scenario_rows()
    frame = lambda part: spark.createDataFrame(part, P.RAW_PAGES_DDL)
    store = Store(spark, job_folder(spark, "again"))
    sync_stream.apply_pages_batch(frame(rows), store, settle=False)
    files = set(spark.read.parquet(store.path("landed_pages")).inputFiles())
    assert sync_stream.apply_pages_batch(frame(rows[:4]), store, settle=False) == []
    assert set(spark.read.parquet(store.path("landed_pages")).inputFiles()) == files

    # A stop between landing a late page and applying it: the same batch comes again.
    late = [r for r in rows if r[0] == 1 and "AuctionLots" in r[2]]
    expected, _, _ = run(spark, rows)
    store = Store(spark, job_folder(spark, "stopped-late"))
    sync_stream.apply_pages_batch(frame([r for r in rows if r not in late]), store, settle=False)
    with monkeypatch.context() as patched:
        patched.setattr(sync_stream, "apply_ready_cycles", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync_stream.apply_pages_batch(frame(late), store, settle=False)
    sync_stream.apply_pages_batch(frame(late), store, settle=False)
    assert contents(store) == contents(expected)


def test_changes_of_the_live_view_lead_from_the_old_to_the_new(spark, sf0001):
    from gavel.plans.stored_reports import live_lot_prices
    from gavel.plans.sync import live_view_changes_into
    from gavel.plans.writes import new_store
    from gavel.sources.tables import read_table

    store, landed = new_store(spark, sf0001), Landed(spark, sf0001, checkpointed=True)
    readings = read_table(spark, sf0001, "bid_observations")
    key = lambda row: (row["auctioneer"], row["auction_id"], row["lot_id"])
    view = {key(r): r.asDict() for r in live_lot_prices(spark, sf0001).collect()}
    changes = [r.asDict() for r in live_view_changes_into(store, landed, readings).collect()]
    for row in changes:
        old = view.pop(key(row), None)
        assert row.pop("old_bid") == (old and old["latest_bid"])
        change = row.pop("change")
        assert (old is None) == (change == "insert")
        if change != "delete":
            view[key(row)] = row
    new = spark.read.parquet(store.path("live_lot_prices")).collect()
    assert changes and view == {key(r): r.asDict() for r in new}
    assert live_view_changes_into(store, landed, readings).count() == 0


def test_merging_the_store_keeps_its_rows(spark, sf0001):
    from gavel.plans.sync import compact_store
    from gavel.plans.writes import catch_up_price_log_into, new_store
    from gavel.sources.tables import read_table

    store, landed = new_store(spark, sf0001), Landed(spark, sf0001, checkpointed=True)
    catch_up_price_log_into(store, read_table(spark, sf0001, "bid_observations"))
    sync_landed_cycles(store, landed)
    report = {r.table_name: r for r in compact_store(spark, sf0001).collect()}
    for name in ("auction_state", "lots", "lot_prices"):
        assert report[name].rows == store.read(name).count()
        assert report[name].files_after == 2 < report[name].files_before
    assert report["lot_prices"].files_before > 40


def test_a_cap_counts_repeated_cards_once(spark, tmp_path):
    from gavel.plans.sync import cap_sales

    cards = [P.card(a, a, "Acme") for a in ("30", "30", "10", "20")]
    spark.createDataFrame(cycle_pages(1, cards, None, {}), P.RAW_PAGES_DDL).write.parquet(f"{tmp_path}/raw_pages.parquet")
    assert sorted(r.auction_id for r in cap_sales(spark, str(tmp_path), 2).collect()) == ["10", "30"]


def test_every_reason_to_skip_a_sale(spark):
    from gavel.operators.lots import eligible_sales

    cards = [P.card("1", "a", "Acme"), P.card("2", "b", None), P.card("3x", "c", "Acme"), P.card("4", "d", "Acme"), P.card("5", "e", " ")]
    landed = Landed(spark, "unused", pages=spark.createDataFrame(
        cycle_pages(1, cards, None, {}) + [(1, P.at(1, 2), P.lots_url("1"), 200, P.lots_page("a", [P.lot_link("1", "x", 1, "X", "$1")]))],
        P.RAW_PAGES_DDL))
    reasons = {r.auction_id: r.skip_reason for r in eligible_sales(landed.sales, landed.lots).collect()}
    assert reasons == {"1": None, "2": "no_auctioneer", "3x": "bad_id", "4": "no_lots", "5": "no_auctioneer"}


def test_bring_up_to_date_twice_gives_the_same_view(spark):
    store = Store(spark, job_folder(spark, "current"))
    landed = Landed(spark, "unused", pages=spark.createDataFrame(scenario_rows(), P.RAW_PAGES_DDL), checkpointed=True)
    # A made-up older reading: lot z stood at $5 before the first cycle.
    readings = spark.createDataFrame([("Acme", AID, "z", 5.0, P.at(0, 1), 0)], LOT_PRICES)
    view = spark_rows(bring_up_to_date_into(store, landed, readings))
    assert [(r[3], r[8]) for r in view] == [("x", None), ("y", 50.0), ("z", 4.0)]
    assert store.read("lot_prices").where("lot_id = 'z'").count() == 2
    assert spark_rows(bring_up_to_date_into(store, landed, readings)) == view


def test_waiting_cycles_clean_each_record_once(spark, monkeypatch):
    plans = {}

    def noting(df, name="frozen", **options):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, name, **options)

    monkeypatch.setattr(sync, "materialize", noting)
    run(spark, scenario_rows())
    assert [name for name, plan in plans.items() if "= lots)" in plan] == ["seen-lots"]
    assert [name for name, plan in plans.items() if "= detail)" in plan] == ["seen-details"]
