"""The incremental sync: landed cycles update all three stored tables.

For a cycle, in order:

1. the cycle's auction cards (first per id in page order) pass the allow-list
   and the cap, and are upserted whole into auction_state (``written``);
2. an auction is processed when its auctioneer is not blank, its id is a
   number and its lots page yielded lots; otherwise it is skipped;
3. the lots of processed sales are compared with the stored lots:
   new keys are inserted, incomplete ones with an acceptable detail result
   are replaced whole, the rest are left;
4. every seen lot's bid is compared with its last recorded bid of an earlier
   cycle and the changes become the cycle's rows of the price log;
5. the cycle's counters are recorded last, in ``cycle_stats``.

Any number of waiting cycles is applied by the same few jobs.  Each cycle sees
what those before it wrote, because every lot's cycles are folded in order.

Cycles read the tables as they were before the first of them and write a step
each, so running them again, after a stop or with pages that landed late,
replaces what they wrote and counts all of it.  Cycles up to the newest recorded
one are skipped, and a cycle whose list pages hold no cards changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators import folds
from gavel.operators import lots as lot_ops
from gavel.operators import prices
from gavel.plans.landed import Landed
from gavel.plans.writes import catch_up_price_log_into, first_storage_rows, log_bids, new_store, refresh_live_view_into
from gavel.schemas import AUCTION_COLUMNS, LOT_KEY
from gavel.session import discard, materialize
from gavel.sinks.store import Store, no_rows, with_auctioneer
from gavel.sources.tables import read_table

STORED = ("auction_state", "lots", "lot_prices", "newest_bids")
CYCLE_STATS = T.StructType(
    [T.StructField(n, T.LongType(), True) for n in (
        "cycle_id", "written", "processed", "skipped", "lots_seen", "lots_appended", "lot_price_rows",
    )]
)


def select_sales(cards: DataFrame, allow=None, limit: int | None = None) -> DataFrame:
    """Allow-listed cards (exact strings; no list keeps all), then the first ``limit`` in page order.

    ``allow`` is a list of ids or a DataFrame with an auction_id column (a
    watch-list table, applied as a left semi-join).

    The cap is a per-cycle top-N: Spark keeps at most ``limit`` rows per
    partition before the shuffle (window group limit), so no cycle's cards
    gather on one task.
    """
    columns = cards.columns
    out = cards
    if isinstance(allow, DataFrame):
        out = out.join(allow.select("auction_id").distinct(), "auction_id", "left_semi")
    elif allow:
        out = out.where(F.col("auction_id").isin(sorted(set(allow))))
    if limit is not None:
        order = Window.partitionBy("cycle_id").orderBy("fetched_at", "url", "pos")
        out = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).drop("rank")
    return out.select(*columns)


def cycle_stats(store: Store) -> DataFrame:
    """The counters of every applied cycle."""
    if not store.exists("cycle_stats"):
        return no_rows(store.spark, CYCLE_STATS)
    return store.spark.read.schema(CYCLE_STATS).parquet(store.path("cycle_stats")).select(*CYCLE_STATS.fieldNames())


def newest_applied(store: Store) -> int | None:
    return cycle_stats(store).agg(F.max("cycle_id")).first()[0]


CARD_COLUMNS = ["cycle_id", "url", "fetched_at", "pos", *AUCTION_COLUMNS]


def of_sales(rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Lot rows of the given sales only, matched per cycle on the numeric auction id."""
    return (
        rows.withColumn("numeric_id", lot_ops.numeric_id("auction_id"))
        .join(sales.select("cycle_id", "numeric_id"), ["cycle_id", "numeric_id"], "left_semi")
        .drop("numeric_id")
    )


def apply_cycles(store: Store, landed: Landed, cycles: list[int], allow=None, limit: int | None = None) -> list[dict]:
    """Apply ``cycles``, in ascending order, to the store; returns their counters.

    All cycles go through the same few jobs, however many they are: what one cycle leaves for the next is folded per
    lot (``gavel.operators.folds``).  Cycles whose list pages hold no cards are passed over.  Each kind of record is
    written once, cleaned, by the tasks that parse its pages.
    """
    spark, made = store.spark, []
    this = lambda df: df.where(F.col("cycle_id").isin(cycles))
    cards = materialize(lot_ops.distinct_keys(this(landed.sales)), "cards", made=made)
    seen = materialize(this(landed.lots), "seen-lots", made=made)  # several steps read them; their texts are cleaned once
    selected = materialize(lot_ops.eligible_sales(select_sales(cards, allow, limit), seen), "selected", made=made)
    cycles = sorted(r[0] for r in cards.select("cycle_id").distinct().collect())
    if not cycles:
        discard(spark, made)
        return []
    first = cycles[0]
    processed = selected.where(F.col("skip_reason").isNull())
    lots, details = of_sales(seen, processed), materialize(this(landed.details), "seen-details", made=made)
    observations = materialize(lot_ops.bid_observations(lots, processed.select(*CARD_COLUMNS)), "observations", made=made)

    writes = materialize(folds.written_lots(observations, store.read("lots", before=first), details), "lot-writes", made=made)
    key = ["cycle_id", *LOT_KEY]
    wanted = writes.select("cycle_id", "auction_id", "lot_id").distinct()
    lots = lots.join(wanted, ["cycle_id", "auction_id", "lot_id"], "left_semi")
    lot_rows = lot_ops.to_storage_rows(lot_ops.enrich_lots(lots, details), processed.select(*CARD_COLUMNS))
    lot_rows = first_storage_rows(lot_rows.join(writes.select(*key), key, "left_semi"), ["cycle_id"])

    step = F.col("cycle_id").alias("step")
    scraped_at = F.date_trunc("second", F.col("fetched_at")).alias("scraped_at")
    store.write_steps("auction_state", selected.select(*AUCTION_COLUMNS, scraped_at, step), cycles)
    store.write_steps("lots", with_auctioneer(lot_rows, "lots").withColumnRenamed("cycle_id", "step"), cycles)
    log_bids(store, observations, cycles)

    one = F.lit(1).cast("long")
    count = lambda df, name, value=one: df.select("cycle_id", F.lit(name).alias("name"), F.lit(value).cast("long").alias("value"))
    logged = store.changes("lot_prices").where(F.col("step").isin(cycles)).withColumn("cycle_id", F.col("step"))
    counts = reduce(DataFrame.unionByName, [
        count(selected, "written"), count(processed, "processed"), count(observations, "lots_seen"),
        count(writes.where("action = 'insert'"), "lots_appended"), count(logged, "lot_price_rows"),
    ]).groupBy("cycle_id").pivot("name", ["written", "processed", "lots_seen", "lots_appended", "lot_price_rows"]).sum("value").fillna(0)
    # a cycle counts as applied from here on
    stats = record_cycles(store, counts.withColumn("skipped", F.col("written") - F.col("processed")), cycles)
    discard(spark, made)
    return stats


def record_cycles(store: Store, counts: DataFrame, cycles: list[int]) -> list[dict]:
    """Write the counters of ``cycles``, replacing any they had; cycles without a sale get zeros."""
    every = store.spark.range(1).select(F.explode(F.array(*[F.lit(c).cast("long") for c in cycles])).alias("cycle_id"))
    rows = every.join(counts, "cycle_id", "left").fillna(0).select(*CYCLE_STATS.fieldNames())
    stats = [row.asDict() for row in rows.orderBy("cycle_id").collect()]  # one row per cycle
    table = store.spark.createDataFrame(stats, CYCLE_STATS).withColumn("cycle", F.col("cycle_id"))
    table.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cycle").parquet(store.path("cycle_stats"))
    return stats


def sync_landed_cycles(
    store: Store, landed: Landed, allow=None, limit: int | None = None, again_from: int | None = None, compact: bool = True
) -> list[dict]:
    """Apply every landed cycle after the newest applied one, in ascending order.

    ``again_from`` names the first cycle to apply again, with all that follow.  A failed cycle has no counters and is
    passed over.  Afterwards the store's steps are merged if they have become many (``compact``).
    """
    done = newest_applied(store)
    cycles = landed.routed.select("cycle_id").distinct()
    if done is not None:
        cycles = cycles.where(F.col("cycle_id") >= min(done + 1, done + 1 if again_from is None else again_from))
    todo = sorted(r[0] for r in cycles.collect())
    if not todo:
        return []
    stats = apply_cycles(store, landed, todo, allow, limit)
    for name in STORED if compact else ():
        store.compact(name)
    return stats


def cap_sales(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` listed sales of each landed cycle in page order: what a capped sync would process."""
    return select_sales(lot_ops.distinct_keys(Landed(spark, folder).sales), limit=limit)


def sync_cycles(spark: SparkSession, folder: str, allow: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Sync every landed cycle on top of the folder's tables and return the counters.

    All listed sales are synced unless ``allow`` (a table with an auction_id
    column) or ``limit`` (sales per cycle) says otherwise.
    """
    store, landed = new_store(spark, folder), Landed(spark, folder)
    sync_landed_cycles(store, landed, allow=allow, limit=limit)
    return cycle_stats(store)


def bring_up_to_date_into(store: Store, landed: Landed, observations: DataFrame) -> DataFrame:
    """Fold pending readings, then pending cycles, into the store; returns the live view, stored anew."""
    catch_up_price_log_into(store, observations)
    sync_landed_cycles(store, landed)
    return refresh_live_view_into(store)


def bring_up_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest bid on every lot of a live auction once all readings and pages are in the stored tables."""
    landed = Landed(spark, folder)
    view = bring_up_to_date_into(new_store(spark, folder), landed, read_table(spark, folder, "bid_observations"))
    return view


def live_view_changes_into(store: Store, landed: Landed, observations: DataFrame) -> DataFrame:
    """Bring the store up to date; returns what changed in the live view, stored for its readers.

    One row per lot that was added, dropped or shown differently, with the new view's values (of a dropped lot, the old
    ones) and the bid shown before.  Readers that apply these rows need not load the whole view.
    """
    old = materialize(prices.live_lot_prices(store.read("lots"), store.read("auction_state"), store.read("lot_prices")), "old-view")
    new = bring_up_to_date_into(store, landed, observations)
    shown = [c for c in new.columns if c not in LOT_KEY]
    side = lambda view, name: view.select(*LOT_KEY, F.struct(*shown).alias(name))
    both = side(old, "old").join(side(new, "new"), LOT_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    path = store.path("live_view_changes")
    changes = both.select(
        *LOT_KEY, change.alias("change"), F.coalesce("new", "old").alias("row"), F.col("old.latest_bid").alias("old_bid")
    ).select(*LOT_KEY, "change", *[f"row.{c}" for c in shown], "old_bid")
    changes.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(changes.schema).parquet(path)


def live_view_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What bringing the folder's tables up to date changes in the latest bids on lots of live auctions."""
    landed = Landed(spark, folder)
    changes = live_view_changes_into(new_store(spark, folder), landed, read_table(spark, folder, "bid_observations"))
    return changes.select(*LOT_KEY, "change", "auction_title", "lot_title", "image_url", "location", "lot_url",
                          "latest_bid", "last_updated", "old_bid")


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Apply everything that is pending, each cycle as a write of its own, then merge the writes.

    Returns per stored table its rows and how many files a full read opens before and after.
    """
    store, landed = new_store(spark, folder), Landed(spark, folder)
    catch_up_price_log_into(store, read_table(spark, folder, "bid_observations"))
    sync_landed_cycles(store, landed, compact=False)
    names = ("auction_state", "lots", "lot_prices")
    before = {name: store.files(name) for name in names}
    for name in STORED:
        store.compact(name, whole=True)
    one = lambda name: store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(before[name]).cast("long").alias("files_before"),
        F.lit(store.files(name)).cast("long").alias("files_after"))
    return reduce(DataFrame.unionByName, map(one, names))
