"""Per-cycle lot logic: which sales count, which lots are seen, what to write.

A cycle is one polling round.  Its list pages give the sales, its lots
pages the lots and their bids, its detail pages the details of lots that
needed them.  Every step here is a join or an aggregation keyed by cycle and
auction or lot; nothing loops over sales or lots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel import BASE_URL
from gavel.functions import is_blank, numeric_id, storage_images, truncate_to_second
from gavel.operators.stored import lot_detail_state
from gavel.schemas import AUCTION_COLUMNS, BY_LOT, LOT_KEY

PAGE_ORDER = ["fetched_at", "url", "pos"]
PAGE_KEY = ["cycle_id", "url", "fetched_at"]


def first_per(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """The first row per ``keys`` by ascending ``order`` (NULLs first), with ``keep`` columns.

    A ``min`` over an ordering struct: Spark aggregates partially before the
    shuffle, so repeated keys (a card listed on every page, a lot linked twice)
    are reduced map-side and never gather on one task.
    """
    rest = [c for c in keep if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("b"))
    return best.select(
        *keys, *[F.col(f"b.{c}").alias(c) if c in order else F.col(f"b.v_{c}").alias(c) for c in keep if c not in keys]
    )


def distinct_keys(sales: DataFrame) -> DataFrame:
    """One auction record per cycle and auction id: the first card in page order."""
    cols = ["url", "fetched_at", "pos", *AUCTION_COLUMNS]
    out = first_per(sales, ["cycle_id", "auction_id"], PAGE_ORDER, cols)
    return out.select("cycle_id", "url", "fetched_at", "pos", *AUCTION_COLUMNS)


def eligible_sales(sales: DataFrame, lots: DataFrame | None = None) -> DataFrame:
    """Per cycle, each auction with why it is skipped, if it is.

    skip_reason, in order: 'no_auctioneer' (blank after trimming), 'bad_id'
    (not an unsigned 64-bit number), 'no_lots' (no lot link of that auction
    on the cycle's successful lots pages, when ``lots`` is given), else NULL.
    numeric_id is the id read as a number, used to match lots pages.
    """
    keyed = distinct_keys(sales).withColumn("numeric_id", numeric_id("auction_id"))
    reason = F.when(is_blank("auctioneer"), "no_auctioneer").when(F.col("numeric_id").isNull(), "bad_id")
    if lots is not None:
        seen = lots.select("cycle_id", numeric_id("auction_id").alias("numeric_id")).where(
            F.col("numeric_id").isNotNull()
        ).distinct().withColumn("has_lots", F.lit(True))
        keyed = keyed.join(seen, ["cycle_id", "numeric_id"], "left")
        reason = reason.when(F.col("has_lots").isNull(), "no_lots")
        keyed = keyed.withColumn("skip_reason", reason).drop("has_lots")
    else:
        keyed = keyed.withColumn("skip_reason", reason)
    return keyed


def listed_auctioneers(sales: DataFrame) -> DataFrame:
    """Per cycle and numeric auction id, the auctioneer of the first eligible card.

    Cards whose ids differ only in leading zeros or a '+' read as one number;
    the first in page order speaks for it, so every lot gets one auctioneer.
    """
    ok = eligible_sales(sales).where(F.col("skip_reason").isNull())
    return first_per(ok, ["cycle_id", "numeric_id"], PAGE_ORDER, ["auctioneer"])


def plain_id(column: str) -> Column:
    """An id as a number, if that is written in plain decimal; else null."""
    number = numeric_id(column)
    return F.when(number.cast("string") == F.col(column), number)


def attach_auctioneer(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Lots seen in a cycle with the auctioneer of their auction's card in that cycle.

    Lots match a card when their auction id is the card's id in plain decimal,
    so a padded id on a lots page matches nothing.  Lots of
    unlisted or ineligible sales are dropped; repeated links stay.  The
    card side holds one row per auction and cycle; adaptive execution
    broadcasts it when it is small at run time.
    """
    keyed = lots.withColumn("numeric_id", plain_id("auction_id"))
    return keyed.join(listed_auctioneers(sales), ["cycle_id", "numeric_id"], "inner").drop("numeric_id")


def bid_observations(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Bid observation rows from lots pages, each lot carrying its card's auctioneer."""
    return attach_auctioneer(lots, sales).select(
        "auctioneer",
        "auction_id",
        "lot_id",
        F.col("current_bid").alias("bid"),
        truncate_to_second("fetched_at").alias("scraped_at"),
        "cycle_id",
    )


def resolve_auctioneer(sales: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Strict auctioneer lookup of every watched auction in every cycle's listing.

    For each cycle with at least one card and each distinct watched id: the
    first card in page order with exactly that id.  error is 'not_listed'
    without one, 'no_auctioneer' when its auctioneer is blank, else NULL.

    The result is cycles x watched ids by definition: each watched id is
    repeated for the cycles, one number per polling round, that a scalar
    subquery lists.
    """
    cycles = sales.agg(F.collect_set("cycle_id")).scalar()
    watched = watchlist.where(F.col("auction_id").isNotNull()).select("auction_id").distinct()
    grid = watched.select("auction_id", F.explode(cycles).alias("cycle_id"))
    first = distinct_keys(sales).select(
        "cycle_id", "auction_id", F.col("auctioneer").alias("card_auctioneer"), F.lit(True).alias("is_listed")
    )
    joined = grid.join(first, ["cycle_id", "auction_id"], "left")
    error = F.when(F.col("is_listed").isNull(), "not_listed").when(is_blank("card_auctioneer"), "no_auctioneer")
    return joined.select(
        "cycle_id",
        "auction_id",
        F.when(error.isNull(), F.col("card_auctioneer")).alias("auctioneer"),
        error.alias("error"),
    )


def detail_results(details: DataFrame) -> DataFrame:
    """Per cycle, auction and lot id: the first successful detail result in page order."""
    ok = details.where("ok")
    return first_per(
        ok,
        ["cycle_id", "auction_id", "lot_id"],
        ["fetched_at", "url"],
        ["description", "location", "lot_images"],
    )


def enrich_lots(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Lots completed with their detail page of the same cycle, list fields kept otherwise.

    With a result: its description, location and images (even NULL or empty),
    and a NULL image_url takes the first image.  Without: NULL details, an
    empty image list and detail_ok false.
    """
    results = detail_results(details).withColumn("detail_ok", F.lit(True))
    joined = lots.join(
        results.withColumnRenamed("description", "d_description")
        .withColumnRenamed("location", "d_location")
        .withColumnRenamed("lot_images", "d_images"),
        ["cycle_id", "auction_id", "lot_id"],
        "left",
    )
    ok = F.coalesce(F.col("detail_ok"), F.lit(False))
    return joined.select(
        "cycle_id", "url", "fetched_at", "pos", "auction_id", "lot_id", "lot_number", "title",
        "current_bid", "time_remaining", "seconds_remaining",
        F.when(ok, F.coalesce(F.col("image_url"), F.try_element_at("d_images", F.lit(1))))
        .otherwise(F.col("image_url")).alias("image_url"),
        "lot_url",
        F.when(ok, F.col("d_description")).alias("description"),
        F.when(ok, F.col("d_location")).alias("location"),
        F.when(ok, F.col("d_images")).otherwise(F.array().cast("array<string>")).alias("lot_images"),
        ok.alias("detail_ok"),
    )


def to_storage_rows(enriched: DataFrame, sales: DataFrame) -> DataFrame:
    """Seen lots of eligible sales as stored lot rows, stamped with the page's fetch second."""
    keyed = enriched.withColumn("numeric_id", plain_id("auction_id"))
    attached = keyed.join(listed_auctioneers(sales), ["cycle_id", "numeric_id"], "inner")
    return attached.select(
        "cycle_id",
        "lot_id",
        "auction_id",
        "auctioneer",
        "lot_number",
        "title",
        "image_url",
        "description",
        "location",
        storage_images("lot_images").alias("lot_images"),
        F.col("lot_url").alias("url"),
        truncate_to_second("fetched_at").alias("scraped_at"),
        "fetched_at",
        F.col("url").alias("page_url"),
        "pos",
        "detail_ok",
    )


def seen_keys(observations: DataFrame) -> DataFrame:
    """Distinct lot keys seen per cycle."""
    return observations.select("cycle_id", *LOT_KEY).distinct()


def lot_decisions(observations: DataFrame, stored_lots: DataFrame, details: DataFrame) -> DataFrame:
    """Everything a cycle decides about each seen lot, in one pass over each input.

    One row per cycle and seen lot key: its stored flags (``is_new``,
    ``has_description``, ``has_images``), whether its detail page is needed,
    the cycle's first successful detail result for it, whether the guard
    allows that result to replace the stored row, and the resulting action.
    The work list, the refresh guard and the actions are projections of this
    table, so a job that needs all three reads the pages once.
    """
    seen = seen_keys(observations)
    # Only stored rows of seen keys matter: the semi-join filters the stored
    # table before it is aggregated, which matters when it is far larger
    # than one cycle's lots.
    state = lot_detail_state(stored_lots.join(seen.select(*BY_LOT).distinct(), BY_LOT, "left_semi"))
    # Of details only two flags count here; texts and image lists stay out of the shuffle.
    flags = details.select(
        *PAGE_KEY, "auction_id", "lot_id", "ok",
        F.col("description").isNotNull().alias("has_text"), (F.size("lot_images") > 0).alias("has_gallery"),
    )
    results = first_per(
        flags.where("ok"), ["cycle_id", "auction_id", "lot_id"], ["fetched_at", "url"], ["has_text", "has_gallery"]
    ).withColumn("has_result", F.lit(True))
    joined = seen.join(state, BY_LOT, "left").join(results, ["cycle_id", "auction_id", "lot_id"], "left")
    is_new = F.col("complete").isNull()
    has_description = F.coalesce(F.col("has_description"), F.lit(False))
    has_images = F.coalesce(F.col("has_images"), F.lit(False))
    needs = is_new | ~F.col("complete")
    has_result = F.coalesce(F.col("has_result"), F.lit(False))
    refused = (has_description & ~F.coalesce("has_text", F.lit(False))) | (
        has_images & ~F.coalesce("has_gallery", F.lit(False))
    )
    decided = joined.select(
        "cycle_id",
        *LOT_KEY,
        is_new.alias("is_new"),
        has_description.alias("has_description"),
        has_images.alias("has_images"),
        needs.alias("needs_details"),
        has_result.alias("has_result"),
        (needs & has_result).alias("detail_ok"),
        (~refused).alias("allowed"),
    )
    action = (
        F.when(F.col("is_new"), "insert")
        .when(F.col("detail_ok") & F.col("allowed"), "refresh")
        .otherwise("leave")
    )
    return decided.withColumn("action", action)


def detail_worklist(observations: DataFrame, stored_lots: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Per cycle, the seen lots whose detail page must be fetched: new or incomplete.

    Every cycle is judged against the stored table alone.
    """
    seen = seen_keys(observations)
    state = lot_detail_state(stored_lots.join(seen.select(*BY_LOT).distinct(), BY_LOT, "left_semi"))
    joined = seen.join(state, BY_LOT, "left")
    return worklist_rows(
        joined.where(F.col("complete").isNull() | ~F.col("complete")).withColumn(
            "is_new", F.col("complete").isNull()
        ),
        base,
    )


def worklist_rows(decisions: DataFrame, base: str = BASE_URL) -> DataFrame:
    """The work-list columns of lots that need their detail page."""
    return decisions.select(
        "cycle_id",
        *LOT_KEY,
        "is_new",
        F.concat(
            F.lit(f"{base}/LotDetails.aspx?smode=0&aid="), F.col("auction_id"), F.lit("&lid="), F.col("lot_id")
        ).alias("detail_url"),
    )


def guard_refresh(observations: DataFrame, stored_lots: DataFrame, details: DataFrame) -> DataFrame:
    """Whether a stored, incomplete lot may take its new detail result.

    One row per stored lot that needs details and has a successful result in
    the cycle.  Refused when the lot has a stored description and the result
    has none, or stored images and the result has none.  Location is not
    guarded.
    """
    decisions = lot_decisions(observations, stored_lots, details)
    return decisions.where(F.col("needs_details") & ~F.col("is_new") & F.col("has_result")).select(
        "cycle_id", *LOT_KEY, "allowed"
    )


def classify_lot_changes(observations: DataFrame, stored_lots: DataFrame, details: DataFrame) -> DataFrame:
    """For each lot seen in a cycle: insert, refresh or leave.

    'insert' for a key with no stored row; 'refresh' for a stored, incomplete
    lot whose detail result passes the guard; 'leave' otherwise.
    """
    return lot_decisions(observations, stored_lots, details).select(
        "cycle_id", *LOT_KEY, "is_new", "needs_details", "detail_ok", "action"
    )
