"""Round trip: records rendered into pages come back out of extraction exactly.

Records are generated (made up for the test) with characters that need
escaping, runs of odd whitespace and non-ASCII text; the expected values are
the records after the documented cleaning rules.
"""

import html
import json
import os
import random

from gavel.plans.landed import Landed
from gavel.sinks.exports import write_json_lines
from gavel.operators import reports
from gavel.session import job_folder
from tests import pages as P

ALPHABET = "abcXYZ019 &<>\"'éß漢 \t\n"


def _text(rng, n):
    return "".join(rng.choice(ALPHABET) for _ in range(n))


def _normalized(s):
    out = " ".join(s.split())
    return out or None


def _records(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        amount = rng.choice([None, rng.randint(0, 5000), rng.randint(0, 5000) + 0.5])
        rows.append(
            {
                "lid": f"{rng.randint(1, 10**6)}{rng.choice(['', 'A'])}",
                "number": f"{i + 1}{rng.choice(['', 'A'])}",
                "title": _text(rng, rng.randint(0, 25)),
                "amount": amount,
                "seconds": rng.choice([None, str(rng.randint(-100, 10**6)), " 12 ", "+5"]),
            }
        )
    return rows


def _link(aid, n, rec):
    bid = "No bids" if rec["amount"] is None else f"${rec['amount']:,.2f}"
    seconds = "" if rec["seconds"] is None else f' data-seconds_rem="{html.escape(rec["seconds"])}"'
    return (
        f'<a href="LotDetails.aspx?smode=0&amp;aid={aid}&amp;lid={rec["lid"]}"><div class="lot_num_{n}">{html.escape(rec["number"])}</div>'
        f'<div class="lot_desc_{n}"><h1>{html.escape(rec["title"], quote=False)}</h1></div>'
        f'<span class="current_bid_amount_{n}">{bid}</span><span class="time_rem_val_{n}"{seconds}>1m</span></a>'
    )


def test_lot_records_round_trip(spark):
    aid = "555"
    records = _records(7, 60)
    page = P.lots_page("Round | Lots", [_link(aid, i + 1, r) for i, r in enumerate(records)])
    raw = spark.createDataFrame([(1, P.at(1, 1), P.lots_url(aid), 200, page)], P.RAW_PAGES_DDL)
    got = Landed(spark, "unused", pages=raw).lots.orderBy("pos").collect()
    assert len(got) == len(records)
    for row, rec in zip(got, records):
        assert row["lot_id"] == rec["lid"]
        assert row["lot_number"] == rec["number"]
        assert row["title"] == _normalized(rec["title"])
        assert row["current_bid"] == (None if rec["amount"] is None else float(rec["amount"]))
        seconds = rec["seconds"]
        expected = int(seconds) if seconds is not None and seconds.strip() == seconds else None
        assert row["seconds_remaining"] == expected


def test_auction_cards_round_trip_and_json_lines(spark):
    rng = random.Random(11)
    cards, expected = [], []
    for i in range(40):
        aid = str(rng.randint(1, 10**7))
        title = _text(rng, rng.randint(0, 20))
        state = rng.choice(["Victoria", "Queensland", None])
        badges = "" if state is None else f'<img src="/b/s_x.png" title="{html.escape(state)}" />'
        live = rng.random() < 0.5
        cards.append(
            f'<div class="auction_list_item"><a href="AuctionDetails.aspx?smode=0&amp;aid={aid}">'
            + ('<div class="auctionList_onLive">LIVE</div>' if live else "")
            + f'<div class="auct_title"><h1>{html.escape(title, quote=False)}</h1></div>'
            + f'<div class="auct_location">{badges}</div></a></div>'
        )
        expected.append((aid, _normalized(title), state, live))
    raw = spark.createDataFrame([(1, P.at(1, 1), P.list_url(), 200, P.list_page(cards))], P.RAW_PAGES_DDL)
    landed = Landed(spark, "unused", pages=raw)
    got = [(r["auction_id"], r["title"], r["state"], r["is_live"]) for r in landed.sales.orderBy("pos").collect()]
    assert got == expected

    docs = reports.page_documents(landed.pages_of("list"), landed.enriched)
    folder = job_folder(spark, "json-lines")
    write_json_lines(docs, folder)
    lines = []
    for root, _, files in os.walk(folder):
        for name in files:
            if name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    lines.extend(line for line in fh.read().splitlines() if line)
    assert len(lines) == 1
    document = json.loads(lines[0])
    assert document["total"] == len(expected)
    assert [(a["auction_id"], a["title"], a["state"], a["is_live"]) for a in document["auctions"]] == expected
    assert all(set(a) >= {"image_url", "auctioneer", "date"} for a in document["auctions"])
