"""What many cycles decide about each lot, folded over the lot's own cycles in order.

A cycle's decisions depend on what earlier cycles wrote.  Applied one by one,
each cycle needs jobs of its own.  But a lot's decisions depend only on that
lot, so its cycles are gathered in one short array and folded inside Spark: a
backlog of any number of cycles takes one pass.  An array holds a few numbers
per cycle and repeated link, never texts, and a lot has one in a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import bid_changed
from gavel.operators.lots import seen_keys, first_per
from gavel.operators.stored import lot_detail_state
from gavel.schemas import BY_LOT, LOT_KEY

NEWEST = ["scraped_at", "cycle_id", "has_bid", "bid"]  # a lot's rows in the order in which they count as latest


def written_lots(observations: DataFrame, stored_lots: DataFrame, details: DataFrame) -> DataFrame:
    """cycle_id, lot key and action ('insert' or 'refresh') of every lot row that the cycles write.

    The rules are those of ``lot_decisions``, but each cycle sees what the cycles before it wrote.
    """
    seen = seen_keys(observations)
    results = first_per(
        details.where("ok").select(
            "cycle_id", "url", "fetched_at", "auction_id", "lot_id",
            F.col("description").isNotNull().alias("has_text"), (F.size("lot_images") > 0).alias("has_gallery")),
        ["cycle_id", "auction_id", "lot_id"], ["fetched_at", "url"], ["has_text", "has_gallery"]).withColumn("has_result", F.lit(True))
    known = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    rounds = (
        seen.join(results, ["cycle_id", "auction_id", "lot_id"], "left")
        .groupBy(*BY_LOT).agg(F.sort_array(F.collect_list(F.struct(
            "cycle_id", known("has_result"), known("has_text"), known("has_gallery")))).alias("rounds"))
    )
    state = lot_detail_state(stored_lots.join(rounds.select(*LOT_KEY), BY_LOT, "left_semi"))
    start = F.struct(
        F.col("complete").isNotNull().alias("stored"), known("has_description"), known("has_images"),
        F.array().cast("array<struct<cycle_id:bigint,action:string>>").alias("writes"))

    def step(lot: Column, seen: Column) -> Column:
        loses = (lot["has_description"] & ~seen["has_text"]) | (lot["has_images"] & ~seen["has_gallery"])
        incomplete = ~(lot["has_description"] & lot["has_images"])
        action = F.when(~lot["stored"], "insert").when(incomplete & seen["has_result"] & ~loses, "refresh")
        write = F.struct(seen["cycle_id"].alias("cycle_id"), action.alias("action"))
        after = lambda old, new: F.when(action.isNull(), lot[old]).otherwise(seen["has_result"] & seen[new]).alias(old)
        return F.struct(
            F.lit(True).alias("stored"), after("has_description", "has_text"), after("has_images", "has_gallery"),
            F.when(action.isNull(), lot["writes"]).otherwise(F.concat(lot["writes"], F.array(write))).alias("writes"))

    writes = F.aggregate("rounds", start, step, lambda lot: lot["writes"])
    return rounds.join(state, BY_LOT, "left").select(*LOT_KEY, F.explode(writes).alias("write")).select(
        "write.cycle_id", *LOT_KEY, "write.action")


def newest_rows(prices: DataFrame, by: list[str]) -> DataFrame:
    """The latest row of each lot and ``by``, as in ``latest_bids``: scraped_at, cycle_id, has_bid, bid."""
    order = F.struct("scraped_at", "cycle_id", F.col("bid").isNotNull().alias("has_bid"), "bid")
    return prices.groupBy(*BY_LOT, *by).agg(F.max(order).alias("r")).select(*LOT_KEY, *by, "r.*")


def logged_bids(observations: DataFrame, recorded: DataFrame) -> DataFrame:
    """The price rows that the observations' cycles write, each cycle compared with what those before it left.

    ``recorded`` has each lot's latest logged row ahead of the first cycle (``newest_rows``).  Readings of one cycle
    are all compared with the same bid, so repeated readings give repeated rows.
    """
    row = lambda: F.struct("scraped_at", "cycle_id", F.col("bid").isNotNull().alias("has_bid"), "bid")
    readings = observations.groupBy(*BY_LOT).agg(F.array_sort(
        F.collect_list(F.struct(F.col("cycle_id").alias("cycle"), row().alias("row")))).alias("readings"))
    last = recorded.select(*LOT_KEY, F.struct(*NEWEST).alias("last"))
    kind = "struct<scraped_at:timestamp,cycle_id:bigint,has_bid:boolean,bid:double>"
    start = F.struct(
        F.lit(None).cast("bigint").alias("cycle"), F.col("last").cast(kind).alias("before"),
        F.col("last").cast(kind).alias("newest"), F.array().cast(f"array<{kind}>").alias("logged"))

    def step(lot: Column, reading: Column) -> Column:
        row = reading["row"]
        before = F.when(lot["cycle"].eqNullSafe(reading["cycle"]), lot["before"]).otherwise(lot["newest"])
        changed = bid_changed(row["bid"], before["bid"])
        return F.struct(
            reading["cycle"].alias("cycle"), before.alias("before"),
            F.when(changed, F.greatest(lot["newest"], row)).otherwise(lot["newest"]).alias("newest"),
            F.when(changed, F.concat(lot["logged"], F.array(row))).otherwise(lot["logged"]).alias("logged"))

    logged = F.aggregate("readings", start, step, lambda lot: lot["logged"])
    return readings.join(last, BY_LOT, "left").select(*LOT_KEY, F.explode(logged).alias("row")).select(
        *LOT_KEY, "row.bid", "row.scraped_at", "row.cycle_id")
