"""Cleaning and checks over the stored tables (auction_state, lots, price rows).

Each job is a projection of built-in expressions: one narrow stage, no
shuffle, whatever the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel import BASE_URL
from gavel.functions import (
    absolute_url,
    clean_description,
    clean_image_list,
    location_from_description,
    loose_double,
    loose_flag,
    normalize_text,
    trim_unicode,
)
from gavel.schemas import BY_LOT, LOT_KEY


def normalize_auction_text(sales: DataFrame) -> DataFrame:
    """Whitespace-normalized title, date, state and auction_type of every stored auction.

    The auctioneer is left alone: it is stored untrimmed and compared exactly.
    """
    return sales.select(
        "auction_id",
        *[normalize_text(c).alias(c) for c in ("title", "date", "state", "auction_type")],
    )


def absolutize_lot_urls(lots: DataFrame, base: str = BASE_URL) -> DataFrame:
    """image_url, url and every lot_images element made absolute against the base."""
    return lots.select(
        *LOT_KEY,
        absolute_url("image_url", base).alias("image_url"),
        absolute_url("url", base).alias("url"),
        F.transform("lot_images", lambda x: absolute_url(x, base)).alias("lot_images"),
    )


def clean_lot_descriptions(lots: DataFrame) -> DataFrame:
    """Descriptions with breaks and whitespace flattened and other markup kept."""
    return lots.select(*LOT_KEY, clean_description("description").alias("description"))


def derive_lot_locations(lots: DataFrame) -> DataFrame:
    """The stored location, else the one named after the label in the description."""
    return lots.select(
        *LOT_KEY,
        F.coalesce(F.col("location"), location_from_description("description")).alias("location"),
    )


def collect_lot_images(lots: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Image lists made ordered, distinct and absolute, placeholders dropped; empty -> NULL."""
    return lots.select(*LOT_KEY, clean_image_list("lot_images", base).alias("lot_images"))


def lot_detail_state(lots: DataFrame) -> DataFrame:
    """Whether each stored lot key has a description and images (NULL tests only).

    ORed over repeated rows of a key, so the flags hold if any row has them.
    """
    return lots.groupBy(*BY_LOT).agg(
        F.bool_or(F.col("description").isNotNull()).alias("has_description"),
        F.bool_or(F.col("lot_images").isNotNull()).alias("has_images"),
    ).select(
        *LOT_KEY, "has_description", "has_images", (F.col("has_description") & F.col("has_images")).alias("complete")
    )


def missing_auctioneer(df: DataFrame) -> "F.Column":
    return F.col("auctioneer").isNull() | (F.col("auctioneer") == F.lit(""))


def validate_lot_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that may not be written because their auctioneer is NULL or ''.

    ``tables`` maps a table name to its rows.  Whitespace-only auctioneers
    pass, as in the stored tables.  Repeated violating rows stay repeated.
    """
    parts = [
        df.where(missing_auctioneer(df)).select(
            F.lit(name).alias("table_name"), "auctioneer", "auction_id", "lot_id"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def conform_types(sales: DataFrame, lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Flags, bids and ids of the three stored tables, read from loose types into the declared ones.

    ``sales`` has is_live, ``lots`` has_description and has_images, and
    ``prices`` bid, each as a boolean, a number or text.  One row per input
    row; columns that a table lacks are NULL.  Text that is no flag reads as
    NULL in is_live and as false in the other two; a NULL stays NULL.
    """
    known = lambda c: F.when(F.col(c).isNotNull(), F.coalesce(loose_flag(c), F.lit(False)))
    read = {
        "auction_state": (sales, {"is_live": loose_flag("is_live")}),
        "lots": (lots, {"has_description": known("has_description"), "has_images": known("has_images")}),
        "lot_prices": (prices, {"bid": loose_double("bid")}),
    }
    typed = {"is_live": "boolean", "has_description": "boolean", "has_images": "boolean", "bid": "double"}
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in LOT_KEY],
            *[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in typed.items()],
        )
        for name, (df, values) in read.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def ended_sales(sales: DataFrame, cards: DataFrame) -> DataFrame:
    """Stored sales still marked live whose id is on no card; none if there are no cards at all.

    Without any card the list pages failed, which proves nothing.
    """
    any_card = cards.agg(F.count(F.lit(1)) > 0).scalar()
    return sales.where(F.col("is_live") & any_card).join(cards.select("auction_id").distinct(), "auction_id", "left_anti")


def lots_of_sales(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """``sales`` with how many stored lots each has, under any auctioneer."""
    counts = lots.groupBy("auction_id").agg(F.count(F.lit(1)).alias("lots"))
    return sales.join(counts, "auction_id", "left").withColumn("lots", F.coalesce("lots", F.lit(0).cast("long")))


def merge_lots(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per auction and lot id from lots stored under several auctioneer names.

    The newest row comes first (greatest scraped_at, then smallest name).  The
    name is the first that equals the auction's own, both trimmed, else the
    first; every other column takes its first value that is not NULL.
    """
    own = sales.select("auction_id", trim_unicode("auctioneer").alias("own_name"))
    order = F.struct(F.col("scraped_at").isNull(), -F.unix_micros("scraped_at"), F.col("auctioneer"))
    first = lambda column, where: F.min_by(column, F.when(where, order))
    is_own = trim_unicode("auctioneer") == F.col("own_name")
    merged = lots.join(own, "auction_id", "left").groupBy("auction_id", "lot_id").agg(
        F.coalesce(first("auctioneer", is_own), F.min_by("auctioneer", order)).alias("auctioneer"),
        *[first(c, F.col(c).isNotNull()).alias(c) for c in lots.columns if c not in LOT_KEY],
    )
    return merged.select(*lots.columns)


def rename_prices(prices: DataFrame, merged: DataFrame) -> DataFrame:
    """Price rows under the name that their lot has in ``merged``; those of other lots stay as they are."""
    names = merged.select("auction_id", "lot_id", F.col("auctioneer").alias("new_name"))
    return prices.join(names, ["auction_id", "lot_id"], "left").withColumn(
        "auctioneer", F.coalesce("new_name", "auctioneer")
    ).select(*prices.columns)


def with_price_rows(merged: DataFrame, prices: DataFrame) -> DataFrame:
    """Merged lots with the number of their price rows."""
    counts = prices.groupBy("auction_id", "lot_id").agg(F.count(F.lit(1)).alias("price_rows"))
    return merged.join(counts, ["auction_id", "lot_id"], "left").select(
        *merged.columns, F.coalesce("price_rows", F.lit(0).cast("long")).alias("price_rows")
    )
