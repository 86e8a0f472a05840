"""Bid prices: the latest bid per lot, the change log, and the live-lot view.

The price log (``lot_prices``) holds one row per *change* of a lot's shown
bid.  Everything here is keyed by the full lot key (auctioneer, auction_id,
lot_id), which spreads even the largest auction over many tasks.  Reductions
that pick one row per key use ``max`` over an ordering struct, so Spark
pre-aggregates before the shuffle and a hot key never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import bid_changed, truncate_to_second
from gavel.schemas import BY_LOT, LIVE_VIEW_COLUMNS, LOT_KEY

PRICE_COLUMNS = ["auctioneer", "auction_id", "lot_id", "bid", "scraped_at", "cycle_id"]


def _latest_order(*, time_first: bool = True):
    """Ordering struct of a price row: scraped_at, cycle_id, non-NULL bid, bid."""
    fields = [F.col("scraped_at"), F.col("cycle_id")] if time_first else [F.col("cycle_id"), F.col("scraped_at")]
    return F.struct(
        *[f.alias(f"o{i}") for i, f in enumerate(fields)],
        F.col("bid").isNotNull().alias("o_has_bid"),
        F.col("bid").alias("o_bid"),
    )


def latest_bids(prices: DataFrame) -> DataFrame:
    """Last recorded bid of every lot key in the price log, a recorded NULL included.

    The winning row has the greatest scraped_at, then the greatest cycle_id,
    then a non-NULL bid over NULL, then the greater bid.  Exact repeated rows
    change nothing.
    """
    best = prices.groupBy(*BY_LOT).agg(F.max(_latest_order()).alias("w"))
    return best.select(
        *LOT_KEY,
        F.col("w.o_bid").alias("latest_bid"),
        F.col("w.o0").alias("last_updated"),
        F.col("w.o1").alias("cycle_id"),
    )


def standing_readings(observations: DataFrame) -> DataFrame:
    """One reading per lot key and cycle: the greatest scraped_at, then a bid over NULL, then the greater bid.

    Exact repeated rows collapse here, and partial aggregation removes them
    before the shuffle.
    """
    order = F.struct(
        F.col("scraped_at").alias("t"),
        F.col("bid").isNotNull().alias("has_bid"),
        F.col("bid").alias("bid"),
    )
    best = observations.groupBy(*BY_LOT, "cycle_id").agg(F.max(order).alias("r"))
    return best.select(*LOT_KEY, "cycle_id", F.col("r.bid").alias("bid"), F.col("r.t").alias("scraped_at"))


def bid_change_history(observations: DataFrame) -> DataFrame:
    """The price log that polling would write, computed in one pass.

    Readings are taken in cycle order per lot key (late rows count where their
    cycle puts them).  A reading is logged when it differs from the previous
    reading of the key under ``bid_changed``.  Because a reading that is not
    logged is equal (within the bid tolerance) to the last logged one, the
    previous *reading* stands in for the last *logged* bid; the two differ
    only for distinct amounts closer than 2.2e-16, which bids never are.
    """
    readings = standing_readings(observations)
    by_key = Window.partitionBy(*BY_LOT).orderBy("cycle_id")
    return (
        readings.withColumn("prev_bid", F.lag("bid").over(by_key))
        .where(bid_changed(F.col("bid"), F.col("prev_bid")))
        .select(*LOT_KEY, "bid", truncate_to_second("scraped_at").alias("scraped_at"), "cycle_id")
    )


def catch_up_price_log(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Rows that fold pending observations into the stored log, each lot starting from its last logged bid.

    The stored latest row of a key (as in ``latest_bids``) seeds the key: its
    bid is the previous bid of the first new reading, and readings at or below
    its cycle are ignored.  Seeds and readings are unioned, shuffled and sorted
    once: the seed first, then the readings by cycle, the one that stands for
    its cycle (as in ``standing_readings``) last.
    """
    seeds = latest_bids(prices).select(
        *LOT_KEY,
        F.col("cycle_id"),
        F.col("latest_bid").alias("bid"),
        F.col("last_updated").alias("scraped_at"),
        F.lit(True).alias("is_seed"),
    )
    both = seeds.unionByName(observations.select(*PRICE_COLUMNS).withColumn("is_seed", F.lit(False)))
    in_order = Window.partitionBy(*BY_LOT).orderBy(
        F.col("is_seed").desc(), "cycle_id", "scraped_at", F.col("bid").isNotNull(), "bid"
    )
    seed_cycle = F.max(F.when(F.col("is_seed"), F.col("cycle_id"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    standing = both.withColumn("seed_cycle", seed_cycle).withColumn("next_cycle", F.lead("cycle_id").over(in_order)).where(
        F.col("is_seed") | (
            (F.col("seed_cycle").isNull() | (F.col("cycle_id") > F.col("seed_cycle")))
            & (F.col("next_cycle").isNull() | (F.col("next_cycle") > F.col("cycle_id")))
        )
    )
    marked = standing.withColumn("prev_bid", F.lag("bid").over(in_order))
    return marked.where(~F.col("is_seed") & bid_changed(F.col("bid"), F.col("prev_bid"))).select(*LOT_KEY, "bid", truncate_to_second("scraped_at").alias("scraped_at"), "cycle_id")


def changed_bids(observations: DataFrame, prices: DataFrame, restrict_to_observed: bool = False) -> DataFrame:
    """Observations whose bid differs from the last recorded bid of an earlier cycle.

    Each observation of cycle c is compared with the latest stored row of its
    key among rows with cycle_id < c (ordered as in ``latest_bids``).  Stored
    rows are first reduced to one per key and cycle, then unioned with the
    observations; a range window over cycle_id ending one cycle before the
    current row finds the as-of row without a pairwise join.  Repeated
    readings of a key in one cycle are each compared, so repeats stay.

    ``restrict_to_observed`` first semi-joins the log to the observed keys:
    worth it when the observations are a materialized increment (one cycle)
    and the log is long; it reads the observations twice.
    """
    if restrict_to_observed:
        prices = prices.join(observations.select(*BY_LOT).distinct(), BY_LOT, "left_semi")
    stored = prices.groupBy(*BY_LOT, "cycle_id").agg(F.max(_latest_order()).alias("best"))
    obs = observations.select(*PRICE_COLUMNS).withColumn("best", F.lit(None).cast(stored.schema["best"].dataType))
    stored_rows = stored.select(
        *LOT_KEY,
        F.lit(None).cast("double").alias("bid"),
        F.lit(None).cast("timestamp").alias("scraped_at"),
        "cycle_id",
        "best",
    )
    both = obs.withColumn("is_obs", F.lit(True)).unionByName(stored_rows.withColumn("is_obs", F.lit(False)))
    earlier = (
        Window.partitionBy(*BY_LOT)
        .orderBy("cycle_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_prev = both.withColumn("prev", F.max("best").over(earlier)).where("is_obs")
    return with_prev.where(bid_changed(F.col("bid"), F.col("prev.o_bid"))).select(*PRICE_COLUMNS)


def live_lot_prices(lots: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Each stored lot of a live auction with its latest recorded bid, if any.

    Lots join sales on auction_id alone (is_live TRUE); prices join on the
    whole lot key.  The price log is reduced per key before the join, so the
    join sees one row per key whatever the log's length.  The sales side is
    one row per auction id and, when small at run time, adaptive execution
    broadcasts it; otherwise both sides shuffle on auction_id with skew-join
    splitting for the largest auction.
    """
    live = sales.where(F.col("is_live") == F.lit(True)).select(
        "auction_id", F.col("title").alias("auction_title")
    ).dropDuplicates(["auction_id"])
    live_lots = lots.join(live, "auction_id", "inner")
    # Ended sales accumulate in the log; only live ones are reduced.  Their ids
    # are few, so the raw log is filtered where it is read and shuffled once reduced.
    wanted = prices.join(live.select("auction_id"), "auction_id", "left_semi")
    latest = latest_bids(wanted).select(*LOT_KEY, "latest_bid", "last_updated")
    return (
        live_lots.join(latest, BY_LOT, "left")
        .select(
            "auctioneer",
            "auction_id",
            "auction_title",
            "lot_id",
            F.col("title").alias("lot_title"),
            "image_url",
            "location",
            F.col("url").alias("lot_url"),
            "latest_bid",
            "last_updated",
        )
        .select(*LIVE_VIEW_COLUMNS)
    )


def live_lot_prices_current(
    lots: DataFrame, sales: DataFrame, prices: DataFrame, observations: DataFrame
) -> DataFrame:
    """The live view as it will read once pending observations are folded into the log.

    Only readings and stored prices of live sales are folded.
    """
    live = sales.where(F.col("is_live") == F.lit(True)).select("auction_id")
    prices, observations = (df.join(live, "auction_id", "left_semi").select(*PRICE_COLUMNS) for df in (prices, observations))
    pending = catch_up_price_log(prices, observations)
    return live_lot_prices(lots, sales, prices.unionByName(pending))


def sale_totals(lots: DataFrame, prices: DataFrame, observations: DataFrame) -> DataFrame:
    """What each auction's lots stand at once pending observations are folded into the log.

    Lots are the distinct keys of all three inputs.  One aggregation over
    their union finds each lot's latest bid, and a second one the totals; both
    reduce before they shuffle.  On equal top bids the smallest lot_id wins.
    """
    log = prices.select(*PRICE_COLUMNS).unionByName(catch_up_price_log(prices, observations))
    recorded = log.select(*LOT_KEY, _latest_order().alias("row"))
    seen = lots.select(*LOT_KEY).unionByName(observations.select(*LOT_KEY)).withColumn(
        "row", F.lit(None).cast(recorded.schema["row"].dataType)
    )
    bids = recorded.unionByName(seen).groupBy(*BY_LOT).agg(F.max("row")["o_bid"].alias("bid"))
    top = F.min(F.when(F.col("bid").isNotNull(), F.struct((-F.col("bid")).alias("minus"), "lot_id", "bid")))
    return bids.groupBy("auctioneer", "auction_id").agg(
        F.count(F.lit(1)).alias("lots"), F.count("bid").alias("lots_with_bid"), F.sum("bid").alias("total_bid"), top.alias("top")
    ).select(
        "auctioneer", "auction_id", "lots", "lots_with_bid", "total_bid",
        F.col("top.lot_id").alias("top_lot_id"), F.col("top.bid").alias("top_bid"),
    )


def late_bid_readings(observations: DataFrame) -> DataFrame:
    """Readings that arrived after a reading of a later cycle of the same lot.

    Arrival order is the order rows were landed: file modification time, file
    path and row position within the file (Parquet row index).  A reading is
    late when an earlier-arrived reading of its key has a greater cycle_id.
    ``newest_cycle_id`` is that greatest earlier cycle; a streaming log must
    re-derive the key's rows from that cycle on.
    """
    arrival = observations.select(
        *PRICE_COLUMNS,
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    before = (
        Window.partitionBy(*BY_LOT)
        .orderBy("file_time", "file_path", "row_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrival.withColumn("newest_cycle_id", F.max("cycle_id").over(before))
        .where(F.col("newest_cycle_id") > F.col("cycle_id"))
        .select(*PRICE_COLUMNS, "newest_cycle_id", "file_path", "row_index")
    )


def approx_distinct_lots(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per auctioneer: estimated distinct (auction_id, lot_id) pairs and exact distinct cycles.

    HyperLogLog++ sketches merge map-side, so a dominant auctioneer costs no
    more than the others.  ``rsd`` 0.01 keeps estimates well within 5%.
    """
    return observations.groupBy("auctioneer").agg(
        F.approx_count_distinct(F.struct("auction_id", "lot_id"), rsd).cast("double").alias("lots_estimate"),
        F.countDistinct("cycle_id").alias("cycles"),
    )


def last_shown_bids(observations: DataFrame) -> DataFrame:
    """Per lot key, the reading standing at the key's greatest cycle."""
    order = F.struct(
        F.col("cycle_id").alias("c"),
        F.col("scraped_at").alias("t"),
        F.col("bid").isNotNull().alias("has_bid"),
        F.col("bid").alias("bid"),
    )
    return observations.groupBy(*BY_LOT).agg(F.max(order)["bid"].alias("last_bid"))


def bid_percentiles(observations: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per auctioneer: count, median and 90th percentile of the lots' last shown bids.

    ``percentile_approx`` keeps a bounded sketch per group (no group is ever
    collected whole); with ``accuracy`` 100000 the rank error is 1e-5.
    """
    last = last_shown_bids(observations).where(F.col("last_bid").isNotNull())
    quantiles = F.percentile_approx("last_bid", [0.5, 0.9], accuracy)
    return last.groupBy("auctioneer").agg(
        F.count(F.lit(1)).alias("lots"), quantiles.alias("q")
    ).select(
        "auctioneer",
        "lots",
        F.col("q")[0].alias("median_bid"),
        F.col("q")[1].alias("p90_bid"),
    )
