"""Reports per page and per cycle: JSON documents of list and lots pages, cycle counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import BASE_URL
from gavel.functions import normalize_text
from gavel.operators.extract import PAGE_KEY, auction_record

LOT_JSON_FIELDS = [
    "lot_id", "auction_id", "auctioneer", "lot_number", "title", "current_bid", "time_remaining",
    "seconds_remaining", "image_url", "description", "location", "lot_images", "url",
]

JSON_OPTIONS = {"ignoreNullFields": "false"}


def auction_list_report(pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Per list page with cards: {total, sales[]}, records in page order.

    A list page without cards is a reject and yields no document.

    Built from the page's parsed cards with ``transform``: no shuffle, and a
    page's cards never leave the row they were parsed into.
    """
    lists = pages.where((F.col("kind") == "list") & (F.size("cards") > 0))
    records = F.transform("cards", lambda c: auction_record(c, base))
    return lists.select(
        *PAGE_KEY,
        F.struct(F.size("cards").cast("long").alias("total"), records.alias("auctions")).alias("report"),
    )


def lot_list_report(pages: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per lots page with lot links: {auction_id, page_title, page_info, total_lots, lots[]}, lots enriched.

    Lots are regrouped per page (bounded by the page size), sorted by their
    link position.  The auctioneer is not known from a lots page and is null.
    """
    lots_pages = pages.where((F.col("kind") == "lots") & (F.size("links") > 0)).select(
        *PAGE_KEY, "auction_id", "page_title_text", "page_info_text"
    )
    record = F.struct(
        "lot_id", "auction_id", F.lit(None).cast("string").alias("auctioneer"), "lot_number", "title",
        "current_bid", "time_remaining", "seconds_remaining", "image_url", "description", "location",
        "lot_images", F.col("lot_url").alias("url"),
    )
    grouped = enriched.groupBy(*PAGE_KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), record.alias("lot")))).alias("items")
    )
    joined = lots_pages.join(grouped, PAGE_KEY, "left")
    lot_type = grouped.schema["items"].dataType.elementType["lot"].dataType
    lots = F.coalesce(F.transform("items", lambda i: i["lot"]), F.array().cast(T.ArrayType(lot_type)))
    return joined.select(
        *PAGE_KEY,
        F.struct(
            F.col("auction_id").alias("auction_id"),
            normalize_text("page_title_text").alias("page_title"),
            normalize_text("page_info_text").alias("page_info"),
            F.size(lots).cast("long").alias("total_lots"),
            lots.alias("lots"),
        ).alias("report"),
    )


def page_documents(pages: DataFrame, enriched: DataFrame, base: str = BASE_URL) -> DataFrame:
    """One JSON document per list page and per lots page, nulls written explicitly."""
    lists = auction_list_report(pages, base).select(
        *PAGE_KEY, F.lit("list").alias("kind"), F.to_json("report", JSON_OPTIONS).alias("json")
    )
    lots = lot_list_report(pages, enriched).select(
        *PAGE_KEY, F.lit("lots").alias("kind"), F.to_json("report", JSON_OPTIONS).alias("json")
    )
    return lists.unionByName(lots).select("cycle_id", "url", "fetched_at", "kind", "json")
