"""Declared schemas of the landed pages, the stored tables and the records.

Tables are always read with these schemas, never inferred, so that a job sees
the same types whatever files it meets.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
IMAGES = T.ArrayType(T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_PAGES = _struct(
    ("cycle_id", L), ("fetched_at", TS), ("url", S), ("status", I), ("html", S),
)

AUCTION_STATE = _struct(
    ("auction_id", S), ("title", S), ("date", S), ("state", S), ("auctioneer", S),
    ("auction_type", S), ("is_live", B), ("image_url", S), ("details_url", S),
    ("lots_url", S), ("scraped_at", TS),
)

LOTS = _struct(
    ("lot_id", S), ("auction_id", S), ("auctioneer", S), ("lot_number", S), ("title", S),
    ("image_url", S), ("description", S), ("location", S), ("lot_images", IMAGES),
    ("url", S), ("scraped_at", TS),
)

LOT_PRICES = _struct(
    ("auctioneer", S), ("auction_id", S), ("lot_id", S), ("bid", D), ("scraped_at", TS),
    ("cycle_id", L),
)

BID_OBSERVATIONS = LOT_PRICES

WATCHLIST = _struct(("auction_id", S))

TABLES = {
    "raw_pages": RAW_PAGES,
    "auction_state": AUCTION_STATE,
    "lots": LOTS,
    "lot_prices": LOT_PRICES,
    "bid_observations": BID_OBSERVATIONS,
    "watchlist": WATCHLIST,
}

# The lot key: one stored lot per auctioneer, auction and lot id.
LOT_KEY = ["auctioneer", "auction_id", "lot_id"]
# The key as rows are grouped and sorted by it: sorting compares the first bytes of the first column, in which lot ids
# differ and auctioneers hardly do.
BY_LOT = LOT_KEY[::-1]

AUCTION_COLUMNS = [
    "auction_id", "title", "date", "state", "auctioneer", "auction_type", "is_live",
    "image_url", "details_url", "lots_url",
]

LOT_STORE_COLUMNS = [f.name for f in LOTS.fields]

LIVE_VIEW_COLUMNS = [
    "auctioneer", "auction_id", "auction_title", "lot_id", "lot_title", "image_url",
    "location", "lot_url", "latest_bid", "last_updated",
]
