"""Page jobs end to end on made-up landed pages, odd rows included."""

import json

import pytest

from gavel.operators import extract, lots as lot_ops, reports
from gavel.plans.landed import Landed
from tests import pages as P

AID = "3107"


@pytest.fixture(scope="module")
def landed(spark):
    cards = [
        P.card(AID, "Orchard tools and sheds", "Hill & Daughters"),
        P.card("0200123", "Zero padded", "Zed Co"),
        P.card("20", "No auctioneer", None),
        P.card("abc", "Bad id", "Bad Co"),
        '<div class="auction_list_item"><span>no link</span></div>',
    ]
    lots_html = P.lots_page(
        "Orchard lots",
        [
            P.lot_link(AID, "88", 1, "Apple press", "$640"),
            P.lot_link(AID, "88", 1, "Apple press", "$640"),
            P.lot_link(AID, "91", 2, "Boat", "No bids"),
            f'<a href="LotDetails.aspx?smode=0&amp;aid={AID}">no lot id</a>',
        ],
    )
    zero_lots = P.lots_page("Zero | Lots", [P.lot_link("200123", "77", 1, "Tool", "AUD 99.95 incl GST")])
    detail_ok = P.detail_page(
        "<p><b>Oak frame<br>Two screws<p><strong>Location of item:</strong> Shed 4, Huonville</div>",
        ["/i/1.jpg", "//cdn/i/2.jpg"],
    )
    rows = [
        # All pages below are made up for the test.
        (1, P.at(1, 1), P.list_url(), 200, P.list_page(cards)),
        (1, P.at(1, 1), P.list_url(), 200, P.list_page(cards)),  # re-delivered
        (1, P.at(1, 2), P.lots_url(AID), 200, lots_html),
        (1, P.at(1, 3), P.lots_url("200123"), 200, zero_lots),
        (1, P.at(1, 4), P.lots_url("20"), 200, P.lots_page("Empty", [])),
        (1, P.at(1, 5), P.detail_url(AID, "88"), 200, detail_ok),
        (1, P.at(1, 6), P.detail_url(AID, "91"), 404, "<html>not found</html>"),
        (1, P.at(1, 7), P.detail_url("200123", "77"), None, None),
        (1, P.at(1, 8), P.detail_url(AID, "9"), 200, P.detail_page(None, [])),
        (1, P.at(1, 9), f"{P.BASE}/Other.aspx", 200, "<html></html>"),
        (2, P.at(2, 1), P.list_url(), 200, P.list_page([])),
    ]
    raw = spark.createDataFrame(rows, P.RAW_PAGES_DDL)
    return Landed(spark, "unused", pages=raw)


def test_scan_pages_routes_and_keeps_repeats(landed):
    routed = {(r["url"], r["fetched_at"]): r for r in landed.routed.collect()}
    assert landed.routed.count() == 11
    other = routed[(f"{P.BASE}/Other.aspx", P.at(1, 9))]
    assert other["kind"] == "other" and other["auction_id"] is None
    missing = routed[(P.detail_url("200123", "77"), P.at(1, 7))]
    assert missing["ok"] is False and missing["lot_id"] == "77"


def test_auction_records(landed):
    rows = {r["auction_id"]: r for r in landed.sales.collect()}
    assert landed.sales.count() == 4
    first = rows[AID]
    assert first["title"] == "Orchard tools and sheds"
    assert first["state"] == "Victoria" and first["auctioneer"] == "Hill & Daughters"
    assert first["is_live"] is True
    assert first["image_url"] == f"{P.BASE}/images/{AID}.jpg"
    assert first["details_url"] == f"{P.BASE}/AuctionDetails.aspx?smode=0&aid={AID}"
    assert first["lots_url"] == f"{P.BASE}/AuctionLots.aspx?smode=0&aid={AID}"
    assert [r["pos"] for r in landed.sales.orderBy("pos").collect()] == [1, 2, 3, 4]


def test_lot_records(landed):
    got = landed.lots.orderBy("url", "pos").collect()
    mine = [r for r in got if r["auction_id"] == AID]
    assert [(r["lot_id"], r["pos"], r["current_bid"]) for r in mine] == [
        ("88", 1, 640.0), ("88", 2, 640.0), ("91", 3, None)
    ]
    assert mine[0]["seconds_remaining"] == 600 and mine[0]["lot_number"] == "1"
    assert mine[0]["lot_url"] == f"{P.BASE}/LotDetails.aspx?smode=0&aid={AID}&lid=88"


def test_details_and_location(landed):
    rows = {(r["auction_id"], r["lot_id"]): r for r in landed.details.collect()}
    ok = rows[(AID, "88")]
    assert ok["ok"] is True
    assert ok["location"] == "Shed 4, Huonville"
    assert ok["description"].startswith("<p><b>Oak frame Two screws</b></p><p><b><strong>")
    assert ok["lot_images"] == [f"{P.BASE}/i/1.jpg", f"{P.BASE}/cdn/i/2.jpg"]
    empty = rows[(AID, "9")]
    assert empty["ok"] is False and empty["lot_images"] == []
    assert (AID, "91") not in rows  # a 404 page is not read


def test_rejects_and_law(landed):
    rejects = {(r["url"], r["reason"]) for r in extract.page_rejects(landed.routed, landed.pages).collect()}
    assert rejects == {
        (P.lots_url("20"), "no_lots"),
        (P.detail_url(AID, "91"), "http"),
        (P.detail_url("200123", "77"), "http"),
        (P.detail_url(AID, "9"), "no_details"),
        (P.list_url(), "no_auctions"),
    }


def test_meta_and_audits(landed):
    meta = {r["auction_id"]: r for r in extract.extract_page_meta(landed.pages_of("lots")).collect()}
    assert meta[AID]["page_title"] == "Orchard lots"
    assert meta[AID]["page_info"] == "Page 1 of 1"
    assert meta[AID]["lot_links"] == 3
    assert meta["20"]["lot_links"] == 0
    bids = {r["bid_text"]: r["bid"] for r in extract.bid_text_audit(landed.pages_of("lots")).collect()}
    assert bids == {"$640": 640.0, "No bids": None, "AUD 99.95 incl GST": 99.95}


def test_observations_match_numeric_ids(landed):
    obs = landed.observations.collect()
    by_lot = {(r["auction_id"], r["lot_id"]): r for r in obs}
    assert by_lot[("200123", "77")]["auctioneer"] == "Zed Co"
    assert sum(1 for r in obs if r["lot_id"] == "88") == 2
    assert all(r["auction_id"] != "20" for r in obs)
    assert by_lot[(AID, "88")]["scraped_at"] == P.at(1, 2)


def test_enrich_keeps_list_fields_on_failure(landed):
    rows = {r["lot_id"]: r for r in landed.enriched.collect() if r["auction_id"] == AID}
    assert rows["88"]["detail_ok"] is True
    assert rows["88"]["location"] == "Shed 4, Huonville"
    assert rows["91"]["detail_ok"] is False
    assert rows["91"]["lot_images"] == [] and rows["91"]["description"] is None


def test_resolve_auctioneer(spark, landed):
    watch = spark.createDataFrame([(AID,), ("20",), ("999",), (AID,)], "auction_id string")
    got = {(r["cycle_id"], r["auction_id"]): (r["auctioneer"], r["error"])
           for r in lot_ops.resolve_auctioneer(landed.sales, watch).collect()}
    assert got == {(1, AID): ("Hill & Daughters", None), (1, "20"): (None, "no_auctioneer"), (1, "999"): (None, "not_listed")}


def test_json_documents_round_trip(landed):
    docs = reports.page_documents(
        landed.pages_of("list").unionByName(landed.pages_of("lots")), landed.enriched
    ).collect()
    kinds = sorted(d["kind"] for d in docs)
    assert kinds == ["list", "lots", "lots"]
    listing = json.loads(next(d["json"] for d in docs if d["kind"] == "list"))
    assert listing["total"] == 4 and listing["auctions"][0]["auction_id"] == AID
    assert "title" in listing["auctions"][2] and listing["auctions"][2]["auctioneer"] is None
    lots_doc = json.loads(next(d["json"] for d in docs if d["kind"] == "lots" and AID in d["url"]))
    assert lots_doc["total_lots"] == 3
    assert [x["lot_id"] for x in lots_doc["lots"]] == ["88", "88", "91"]
    assert lots_doc["lots"][2]["lot_images"] == [] and lots_doc["lots"][2]["description"] is None
    assert lots_doc["lots"][0]["auctioneer"] is None and lots_doc["lots"][0]["current_bid"] == 640.0


def test_decisions_cover_the_refresh_rules(spark):
    stored = spark.createDataFrame(
        [
            # Made-up stored lots: complete, description only, images only.
            ("c", "A", "Co", "d", ["i"]),
            ("d", "A", "Co", "d", None),
            ("i", "A", "Co", None, ["i"]),
        ],
        "lot_id string, auction_id string, auctioneer string, description string, lot_images array<string>",
    )
    observations = spark.createDataFrame(
        [("Co", "A", k, 1.0, P.at(1, 0), 1) for k in ("c", "d", "i", "n")],
        "auctioneer string, auction_id string, lot_id string, bid double, scraped_at timestamp, cycle_id bigint",
    )
    details = spark.createDataFrame(
        [
            (1, "u1", P.at(1, 1), "A", "d", None, None, ["x"], True),   # would erase d's description
            (1, "u2", P.at(1, 2), "A", "i", "text", None, ["y"], True),  # keeps i's images
            (1, "u3", P.at(1, 3), "A", "n", None, None, ["z"], True),
        ],
        "cycle_id bigint, url string, fetched_at timestamp, auction_id string, lot_id string, description string, "
        "location string, lot_images array<string>, ok boolean",
    )
    got = {r["lot_id"]: (r["is_new"], r["needs_details"], r["detail_ok"], r["allowed"], r["action"])
           for r in lot_ops.lot_decisions(observations, stored, details).collect()}
    assert got["c"][:3] == (False, False, False) and got["c"][4] == "leave"
    assert got["d"] == (False, True, True, False, "leave")
    assert got["i"] == (False, True, True, True, "refresh")
    assert got["n"][0] is True and got["n"][4] == "insert"
    work = {r["lot_id"] for r in lot_ops.detail_worklist(observations, stored).collect()}
    assert work == {"d", "i", "n"}
    guard = {r["lot_id"]: r["allowed"] for r in lot_ops.guard_refresh(observations, stored, details).collect()}
    assert guard == {"d": False, "i": True}


def test_padded_lot_page_ids_match_no_card(spark):
    raw = spark.createDataFrame([
        (1, P.at(1, 1), P.list_url(), 200, P.list_page([P.card("0412", "Padded card", "Hill")])),
        (1, P.at(1, 2), P.lots_url("412"), 200, P.lots_page("Lots", [P.lot_link("412", "a", 1, "Rake", "$7")])),
        (1, P.at(1, 3), P.lots_url("0412"), 200, P.lots_page("Lots", [P.lot_link("0412", "b", 1, "Hoe", "$8")])),
    ], P.RAW_PAGES_DDL)
    pages = Landed(spark, "unused", pages=raw)
    assert [r.lot_id for r in lot_ops.attach_auctioneer(pages.lots, pages.sales).collect()] == ["a"]
