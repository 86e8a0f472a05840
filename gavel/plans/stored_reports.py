"""Jobs over the stored tables of one data folder.

Each function takes a session and the folder holding the Parquet tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import prices, stored
from gavel.sources import tables
from gavel.sources.tables import read_table


def live_lot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored lot of a live auction with its latest recorded bid."""
    return prices.live_lot_prices(
        read_table(spark, folder, "lots"),
        read_table(spark, folder, "auction_state"),
        read_table(spark, folder, "lot_prices"),
    )


def live_lot_prices_current(spark: SparkSession, folder: str) -> DataFrame:
    """The live view once pending bid observations are folded into the price log."""
    return prices.live_lot_prices_current(
        read_table(spark, folder, "lots"),
        read_table(spark, folder, "auction_state"),
        read_table(spark, folder, "lot_prices"),
        read_table(spark, folder, "bid_observations"),
    )


def latest_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Last recorded bid of every lot in the stored price log."""
    return prices.latest_bids(read_table(spark, folder, "lot_prices"))


def bid_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price log that polling would write, over all bid observations."""
    return prices.bid_change_history(read_table(spark, folder, "bid_observations"))


def catch_up_price_log(spark: SparkSession, folder: str) -> DataFrame:
    """New price-log rows that fold the pending observations into the stored log."""
    return prices.catch_up_price_log(
        read_table(spark, folder, "lot_prices"), read_table(spark, folder, "bid_observations")
    )


def late_bid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Bid readings that landed after a reading of a later cycle of the same lot."""
    return prices.late_bid_readings(read_table(spark, folder, "bid_observations")).drop("file_path", "row_index")


def approx_distinct_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct lots and exact distinct cycles per auctioneer."""
    return prices.approx_distinct_lots(read_table(spark, folder, "bid_observations"))


def bid_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of the lots' last shown bids, per auctioneer."""
    return prices.bid_percentiles(read_table(spark, folder, "bid_observations"))


def lot_detail_state(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored lot already has a description and images."""
    return stored.lot_detail_state(read_table(spark, folder, "lots"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-normalized text fields of every stored auction."""
    return stored.normalize_auction_text(read_table(spark, folder, "auction_state"))


def absolutize_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute image, lot and gallery URLs of every stored lot."""
    return stored.absolutize_lot_urls(read_table(spark, folder, "lots"))


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened descriptions of every stored lot, markup kept."""
    return stored.clean_lot_descriptions(read_table(spark, folder, "lots"))


def derive_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored lot's location, filled from its description when missing."""
    return stored.derive_lot_locations(read_table(spark, folder, "lots"))


def collect_lot_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored lot's image list, cleaned."""
    return stored.collect_lot_images(read_table(spark, folder, "lots"))


def validate_lot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lot, price and observation rows that lack an auctioneer."""
    return stored.validate_lot_keys(
        {name: read_table(spark, folder, name) for name in ("lots", "lot_prices", "bid_observations")}
    )


def sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per auction, its lots with and without bids, the sum of their latest bids and the dearest lot."""
    return prices.sale_totals(
        read_table(spark, folder, "lots"),
        read_table(spark, folder, "lot_prices"),
        read_table(spark, folder, "bid_observations"),
    )


def scan_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Stored price rows of the watched sales (each with its stored auctioneer).

    The watch list is a short list that people keep, so its sales are looked up first and their ids become filters of
    the scan.
    """
    watched = read_table(spark, folder, "watchlist").select("auction_id").distinct()
    sales = read_table(spark, folder, "auction_state").join(watched, "auction_id", "left_semi")
    pairs = sales.where(F.col("auctioneer").isNotNull()).select("auctioneer", "auction_id").distinct()
    return tables.scan_stored(read_table(spark, folder, "lot_prices"), [tuple(row) for row in pairs.collect()])
