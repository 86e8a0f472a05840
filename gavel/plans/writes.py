"""Jobs that change the stored tables, and the exports.

Each ``*_into`` function works on a ``gavel.sinks.store.Store`` and takes its
parameters explicitly.  The functions of (spark, folder) read the folder's
tables in place, keep their changes in a fresh folder under the shared
checkpoint root, pick the parameters from the data (the newest landed cycle;
the first listed auction that has lots in it) and return what they wrote.
Only the pages that a job needs are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions import is_blank
from gavel.operators import extract, folds, prices, reports, stored
from gavel.operators import lots as lot_ops
from gavel.plans.landed import Landed
from gavel.schemas import AUCTION_COLUMNS, BY_LOT, LOT_KEY, LOT_STORE_COLUMNS
from gavel.session import discard, job_folder, materialize
from gavel.sinks.exports import write_json_lines
from gavel.sinks.store import CAUGHT_UP, Store, with_auctioneer, write_by_cycle
from gavel.sources.tables import read_table, table_path


class AuctioneerNotResolved(ValueError):
    """The auction of a lots write has no card, or a card without an auctioneer."""


# -- parameter choice ------------------------------------------------------
def newest_cycle(spark: SparkSession, folder: str) -> int:
    """The newest landed cycle (one aggregate value)."""
    return read_table(spark, folder, "raw_pages").agg(F.max("cycle_id")).first()[0]


def first_auction_with_lots(landed: Landed, cycle: int) -> str | None:
    """The first card in page order of ``cycle`` with an auctioneer and lot rows in that cycle."""
    cards = lot_ops.distinct_keys(landed.sales.where(F.col("cycle_id") == cycle)).where(~is_blank("auctioneer"))
    with_lots = landed.lots.where(F.col("cycle_id") == cycle).select("auction_id").distinct()
    row = (
        cards.join(with_lots, "auction_id", "left_semi")
        .orderBy("fetched_at", "url", "pos")
        .select("auction_id")
        .first()
    )
    return None if row is None else row[0]


def new_store(spark: SparkSession, folder: str) -> Store:
    """A store on top of the folder's tables, without changes yet."""
    return Store(spark, job_folder(spark, "store"), folder)


# -- sales --------------------------------------------------------------
def latest_cards(sales: DataFrame) -> DataFrame:
    """Per auction id, the record of its latest card.

    Greatest cycle_id, then greatest fetched_at, then first in page order (url,
    then pos).  Two partial aggregations: the first in page order per page
    fetch, then the latest fetch per id.
    """
    rest = [c for c in AUCTION_COLUMNS if c != "auction_id"]
    per_fetch = sales.groupBy("auction_id", "cycle_id", "fetched_at").agg(
        F.min(F.struct("url", "pos", *rest)).alias("r")
    )
    latest = per_fetch.groupBy("auction_id").agg(F.max(F.struct("cycle_id", "fetched_at", "r")).alias("w"))
    return latest.select(
        "auction_id",
        *[F.col(f"w.r.{c}").alias(c) for c in rest],
        F.date_trunc("second", F.col("w.fetched_at")).alias("scraped_at"),
    ).select(*AUCTION_COLUMNS, "scraped_at")


def ingest_auction_list_into(store: Store, landed: Landed, step: int) -> None:
    """Upsert every card of the landed list pages into auction_state."""
    store.merge("auction_state", step, latest_cards(landed.sales))


def ingest_auction_list(spark: SparkSession, folder: str) -> DataFrame:
    """auction_state after upserting every landed auction card, latest fetch winning."""
    store = new_store(spark, folder)
    ingest_auction_list_into(store, Landed(spark, folder), newest_cycle(spark, folder))
    return store.read("auction_state")


# -- lots ------------------------------------------------------------------
def first_storage_rows(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One storage row per lot key (and ``by``): the first by page fetch time, page url and link position."""
    keys = [*(by or []), *LOT_KEY]
    rest = [c for c in LOT_STORE_COLUMNS if c not in LOT_KEY]
    best = rows.groupBy(*keys).agg(F.min(F.struct("fetched_at", "page_url", "pos", *rest)).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*(by or []), *LOT_STORE_COLUMNS)


def upsert_lots_into(store: Store, landed: Landed, cycle: int) -> None:
    """Replace whole stored lot rows by key with the cycle's seen lots."""
    incoming = first_storage_rows(landed.storage_rows.where(F.col("cycle_id") == cycle))
    store.merge("lots", cycle, with_auctioneer(incoming, "lots"))


def upsert_lots(spark: SparkSession, folder: str) -> DataFrame:
    """lots after the newest landed cycle's seen lots replace their stored rows."""
    store, cycle = new_store(spark, folder), newest_cycle(spark, folder)
    upsert_lots_into(store, Landed(spark, folder, cycle=cycle), cycle)
    return store.read("lots")


def new_lot_rows(landed: Landed, stored_lots: DataFrame, cycle: int) -> DataFrame:
    """Storage rows of the cycle's lots that have no stored row (first row per key)."""
    in_cycle = landed.storage_rows.where(F.col("cycle_id") == cycle)
    return first_storage_rows(in_cycle.join(stored_lots.select(*LOT_KEY), BY_LOT, "left_anti"))


def append_new_lots_into(store: Store, landed: Landed, cycle: int) -> DataFrame:
    """Append the cycle's new lots; stored keys are never touched.  Returns the inserted rows."""
    rows = new_lot_rows(landed, store.read("lots", before=cycle), cycle)
    store.write("lots", cycle, with_auctioneer(rows, "lots"))
    return store.changes("lots").where(F.col("step") == cycle).select(*LOT_STORE_COLUMNS)


def append_new_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Lots first seen in the newest landed cycle, appended to the stored lots."""
    cycle = newest_cycle(spark, folder)
    return append_new_lots_into(new_store(spark, folder), Landed(spark, folder, cycle=cycle), cycle)


def ingest_auction_lots_into(store: Store, landed: Landed, auction_id: str, cycle: int) -> None:
    """Write every lot of one auction in one cycle, enriched, with no refresh guard and no prices.

    Fails, writing nothing, when the auction has no card in the cycle or its
    card has no auctioneer.
    """
    card = lot_ops.distinct_keys(
        landed.sales.where((F.col("cycle_id") == cycle) & (F.col("auction_id") == auction_id))
    ).select("auctioneer").first()
    if card is None:
        raise AuctioneerNotResolved(f"auction {auction_id} is not listed in cycle {cycle}")
    auctioneer = card["auctioneer"]
    if auctioneer is None or not auctioneer.strip():
        raise AuctioneerNotResolved(f"auction {auction_id} has no auctioneer in cycle {cycle}")
    enriched = landed.enriched.where((F.col("cycle_id") == cycle) & (F.col("auction_id") == auction_id))
    first = lot_ops.first_per(
        enriched, ["lot_id"], ["fetched_at", "url", "pos"],
        ["fetched_at", "auction_id", "lot_number", "title", "image_url", "description", "location", "lot_images", "lot_url"],
    )
    rows = first.select(
        "lot_id",
        "auction_id",
        F.lit(auctioneer).alias("auctioneer"),
        "lot_number",
        "title",
        "image_url",
        "description",
        "location",
        F.when(F.size("lot_images") > 0, F.col("lot_images")).alias("lot_images"),
        F.col("lot_url").alias("url"),
        F.date_trunc("second", F.col("fetched_at")).alias("scraped_at"),
    )
    store.merge("lots", cycle, rows)


def ingest_auction_lots(spark: SparkSession, folder: str) -> DataFrame:
    """lots after writing every lot of the first listed auction of the newest cycle."""
    store, cycle = new_store(spark, folder), newest_cycle(spark, folder)
    landed = Landed(spark, folder, checkpointed=True, cycle=cycle)
    auction_id = first_auction_with_lots(landed, cycle)
    if auction_id is not None:
        ingest_auction_lots_into(store, landed, auction_id, cycle)
    landed.release()
    return store.read("lots")


# -- prices ----------------------------------------------------------------
def log_bids(store: Store, observations: DataFrame, cycles: list[int]) -> None:
    """Make the changed bids of ``cycles`` those cycles' rows of the price log.

    What a lot showed last comes from the store's index of newest bids, not from the log, so a cycle costs as much as
    its lots, however long the log has become.  Readings compare only with rows of lower cycles, so running cycles
    again replaces their rows with the same ones.
    """
    made: list[str] = []
    seen = observations.select(*BY_LOT).distinct()
    recorded = store.newest_bids(cycles[0]).join(seen, BY_LOT, "left_semi")
    logged = materialize(folds.logged_bids(observations, recorded), "logged-bids", made=made)
    step = F.col("cycle_id").alias("step")
    store.write_steps("lot_prices", with_auctioneer(logged, "lot_prices").select("*", step), cycles)
    store.write_steps("newest_bids", folds.newest_rows(logged.select("*", step), ["step"]), cycles)
    discard(store.spark, made)


def append_lot_prices_into(store: Store, landed: Landed, cycle: int) -> None:
    """Make the cycle's changed bids that cycle's rows of the price log."""
    made: list[str] = []
    log_bids(store, materialize(landed.observations.where(F.col("cycle_id") == cycle), "observations", made=made), [cycle])
    discard(store.spark, made)


def append_lot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """lot_prices after the newest landed cycle's changed bids are appended."""
    store, cycle = new_store(spark, folder), newest_cycle(spark, folder)
    append_lot_prices_into(store, Landed(spark, folder, cycle=cycle), cycle)
    return store.read("lot_prices")


def catch_up_price_log_into(store: Store, observations: DataFrame) -> None:
    """Append the rows that fold pending observations into the stored price log, each cycle's as a step of its own.

    A re-run after the append adds nothing: every key then starts from a row
    at or above the observations' cycles.
    """
    made: list[str] = []
    rows = materialize(with_auctioneer(prices.catch_up_price_log(store.read("lot_prices"), observations), "lot_prices"), "caught-up", made=made)
    steps = [r[0] - CAUGHT_UP for r in rows.select("cycle_id").distinct().collect()]
    store.write_steps("lot_prices", rows.withColumn("step", F.col("cycle_id") - CAUGHT_UP), steps, mode="append")
    if indexed := store.steps("newest_bids"):
        store.index_bids(indexed[0] + 1)
    discard(store.spark, made)


# -- the live view ----------------------------------------------------------
def refresh_live_view_into(store: Store) -> DataFrame:
    """Recompute the live view from the store and replace its stored copy in full."""
    view = prices.live_lot_prices(store.read("lots"), store.read("auction_state"), store.read("lot_prices"))
    path = store.path("live_lot_prices")
    view.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(view.schema).parquet(path)


def refresh_live_view(spark: SparkSession, folder: str) -> DataFrame:
    """The live-lot latest-bid view, stored as a table replaced in full, read back."""
    return refresh_live_view_into(new_store(spark, folder))


# -- upkeep of the stored tables ----------------------------------------------
def close_ended_sales_into(store: Store, sales: DataFrame, step: int) -> DataFrame:
    """Set is_live to false for the live sales that no landed card lists; returns them with their lots."""
    ended = materialize(stored.ended_sales(store.read("auction_state"), sales), "ended")
    store.merge("auction_state", step, ended.withColumn("is_live", F.lit(False)))
    return stored.lots_of_sales(ended.select("auction_id", "title", "auctioneer", "scraped_at"), store.read("lots"))


def close_ended_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales that the site no longer lists, now ended, with their number of lots."""
    return close_ended_sales_into(new_store(spark, folder), Landed(spark, folder).sales, newest_cycle(spark, folder))


def merge_renamed_lots_to(store: Store, folder: str) -> DataFrame:
    """Write lots and lot_prices to a new ``folder`` with one name per lot; returns the lots with their price rows.

    The name is part of both tables' keys, so both are written whole.
    """
    merged = stored.merge_lots(store.read("lots"), store.read("auction_state"))
    merged.hint("rebalance").write.parquet(table_path(folder, "lots"))
    merged = read_table(store.spark, folder, "lots")
    moved = stored.rename_prices(store.read("lot_prices"), merged)
    moved.hint("rebalance").write.parquet(table_path(folder, "lot_prices"))
    return stored.with_price_rows(merged, read_table(store.spark, folder, "lot_prices"))


def merge_renamed_lots(spark: SparkSession, folder: str) -> DataFrame:
    """lots with one row per auction and lot id, whatever names it was stored under; prices move along."""
    return merge_renamed_lots_to(new_store(spark, folder), job_folder(spark, "renamed"))


# -- logs and work lists written for other readers ---------------------------
def bid_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The bid-change log over all observations, written partitioned by cycle, read back."""
    log = prices.bid_change_history(read_table(spark, folder, "bid_observations"))
    path = f"{job_folder(spark, 'price-log')}/lot_prices"
    write_by_cycle(log, path)
    return spark.read.schema(log.schema).parquet(path).select(*prices.PRICE_COLUMNS)


def extract_bid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Bid observations from the landed lots pages, appended to an observations table by cycle."""
    rows = Landed(spark, folder).observations
    path = f"{job_folder(spark, 'observations')}/bid_observations"
    write_by_cycle(rows, path, mode="append")
    return spark.read.schema(rows.schema).parquet(path).select(*prices.PRICE_COLUMNS)


def detail_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The per-cycle detail work list, written as a table for the fetcher, read back."""
    landed = Landed(spark, folder, checkpointed=True, kinds=("list", "lots"))
    work = lot_ops.detail_worklist(landed.observations, landed.table("lots"), landed.base).select(
        "cycle_id", "auctioneer", "auction_id", "lot_id", "is_new", "detail_url"
    )
    path = f"{job_folder(spark, 'worklist')}/detail_worklist"
    write_by_cycle(work, path)
    landed.release()
    return spark.read.schema(work.schema).parquet(path).select("cycle_id", "auctioneer", "auction_id", "lot_id", "is_new", "detail_url")


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Failed landed pages, written to a quarantine table, read back."""
    landed = Landed(spark, folder, checkpointed=True)
    rejects = extract.page_rejects(landed.routed, landed.pages, landed.base)
    path = f"{job_folder(spark, 'quarantine')}/page_rejects"
    write_by_cycle(rejects, path)
    landed.release()
    return spark.read.schema(rejects.schema).parquet(path).select("cycle_id", "url", "fetched_at", "status", "kind", "reason")


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each list page's sales and each lots page's lots as one JSON document, also written as JSON lines."""
    landed = Landed(spark, folder, checkpointed=True)
    pages = landed.pages_of("list").unionByName(landed.pages_of("lots"))
    docs = materialize(reports.page_documents(pages, landed.enriched, landed.base), "documents")
    landed.release()
    write_json_lines(docs, f"{job_folder(spark, 'export')}/pages")
    return docs
