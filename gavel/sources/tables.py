"""Readers for the landed pages and the stored tables.

Every table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_pages")


def scan_stored(
    prices: DataFrame,
    sales: list[tuple[str, str]],
    lot_ids: list[str] | None = None,
) -> DataFrame:
    """Stored price rows of chosen (auctioneer, auction_id) pairs, optionally chosen lots.

    Matching is on exact strings.  Repeated parameters do not repeat rows
    (they are de-duplicated before the semi-join); repeated stored rows stay.
    The ids stand in the scan's own filters, so Parquet skips row groups whose
    smallest and largest id or Bloom filter rule them out; a log written with
    ``write_by_auction`` is laid out for that.
    """
    pairs = sorted(set(sales))
    if not pairs:
        return prices.limit(0)
    match = None
    for auctioneer, auction_id in pairs:
        cond = (F.col("auctioneer") == F.lit(auctioneer)) & (F.col("auction_id") == F.lit(auction_id))
        match = cond if match is None else (match | cond)
    out = prices.where(F.col("auction_id").isin(sorted({auction_id for _, auction_id in pairs})) & match)
    if lot_ids:
        out = out.where(F.col("lot_id").isin(sorted(set(lot_ids))))
    return out


def scan_stored_by_table(prices: DataFrame, keys: DataFrame) -> DataFrame:
    """As ``scan_stored`` for many keys held in a DataFrame.

    ``keys`` has auctioneer and auction_id, and optionally lot_id (NULL meaning
    every lot of the auction).  A left semi-join never repeats stored rows.
    """
    keys = keys.dropDuplicates()
    if "lot_id" not in keys.columns:
        return prices.join(keys, ["auctioneer", "auction_id"], "left_semi")
    whole = keys.where(F.col("lot_id").isNull()).select("auctioneer", "auction_id")
    some = keys.where(F.col("lot_id").isNotNull())
    return prices.join(whole, ["auctioneer", "auction_id"], "left_semi").unionByName(
        prices.join(whole, ["auctioneer", "auction_id"], "left_anti").join(
            some, ["auctioneer", "auction_id", "lot_id"], "left_semi"
        )
    )
