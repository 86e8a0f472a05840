"""Builders of made-up landed pages in the site's shapes, for tests."""

from __future__ import annotations

from datetime import datetime, timedelta

BASE = "https://sales.example"
RAW_PAGES_DDL = "cycle_id bigint, fetched_at timestamp, url string, status int, html string"


def card(aid: str, title: str, auctioneer: str | None, live: bool = True, state: str = "Victoria") -> str:
    badges = f'<img src="/b/s_vic.png" title="{state}" />'
    if auctioneer is not None:
        badges += f'<img src="/b/a_x.png" title="{auctioneer}" />'
    marker = '<div class="auctionList_onLive">LIVE</div>' if live else ""
    return (
        f'<div class="auction_list_item"><a href="AuctionDetails.aspx?smode=0&amp;aid={aid}">'
        f'<img class="auct_img" src="/images/{aid}.jpg" />{marker}<div class="auct_date">Mon 4 May</div>'
        f'<div class="auct_title"><h1>{title}</h1></div><div class="auct_location">{badges}</div>'
        f'<img class="auct_type_image" src="/t.png" title="Timed Online" /></a></div>'
    )


def list_page(cards: list[str]) -> str:
    return "<!DOCTYPE html><html><head><title>Auctions</title></head><body>" + "".join(cards) + "</body></html>"


def lot_link(aid: str, lid: str, n: int, title: str, bid_text: str) -> str:
    return (
        f'<a href="LotDetails.aspx?smode=0&amp;aid={aid}&amp;lid={lid}"><div class="lot_num_{n}">{n}</div>'
        f'<img class="lot_img_{n}" src="/images/lots/{lid}/thumb.jpg" /><div class="lot_desc_{n}"><h1>{title}</h1></div>'
        f'<span class="current_bid_amount_{n}">{bid_text}</span>'
        f'<span class="time_rem_val_{n}" data-seconds_rem="600">10m</span></a>'
    )


def lots_page(title: str, links: list[str]) -> str:
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>"
        '<div class="next_prev_page">Page 1 of 1</div>' + "".join(links) + "</body></html>"
    )


def detail_page(description: str | None, images: list[str]) -> str:
    desc = (
        f'<div class="label">Description:</div><div class="value">{description}</div>' if description is not None else ""
    )
    gallery = "".join(f'<img data-src="{u}" src="/ui/preloader.gif" />' for u in images)
    return (
        "<!DOCTYPE html><html><head><title>Lot</title></head><body><div class=\"lot_detail\">"
        f'{desc}<div class="carousel-inner">{gallery}</div></div></body></html>'
    )


def list_url(page: int = 1) -> str:
    return f"{BASE}/AuctionList.aspx?page={page}"


def lots_url(aid: str) -> str:
    return f"{BASE}/AuctionLots.aspx?smode=0&aid={aid}&pgs=100&pn=1"


def detail_url(aid: str, lid: str) -> str:
    return f"{BASE}/LotDetails.aspx?smode=0&aid={aid}&lid={lid}"


def at(cycle: int, second: int) -> datetime:
    return datetime(2026, 5, 4, 8, 0) + timedelta(minutes=5 * cycle, seconds=second)
