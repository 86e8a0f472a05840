"""The incremental sync driven by a stream of landed pages.

Each micro-batch appends its pages to a landed-pages table (by cycle) and then
applies, in ascending order, every cycle that is complete and not yet applied
(``gavel.plans.sync``).  A cycle counts as complete once a page of a later
cycle has landed; ``settle=False`` applies the newest cycle at once, for
fetchers that land whole cycles.

Pages of an applied cycle may still land late.  That cycle and those after it
are then applied again with all their pages, so the tables end as if every
page had come in time.

Pages delivered again are known by their content and left out, so they replay
nothing.  What has to be applied again follows from the files: pages landed
since the last cycle was counted.  A stop between landing and applying is
therefore made up for by the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.plans.landed import Landed
from gavel.plans.sync import newest_applied, sync_landed_cycles
from gavel.session import discard, materialize
from gavel.sinks.store import Store, write_by_cycle


def apply_pages_batch(batch: DataFrame, store: Store, allow=None, limit: int | None = None, settle: bool = True) -> list:
    """Land one batch of pages, then apply every complete cycle that is new or got further pages."""
    made: list[str] = []
    fresh = materialize(unknown_pages(batch.select(*schemas.RAW_PAGES.fieldNames()), store), "fresh-pages", made=made)
    if not fresh.isEmpty():
        write_by_cycle(fresh, store.path("landed_pages"), mode="append")
    discard(store.spark, made)
    return apply_ready_cycles(store, allow, limit, settle, again_from=first_landed_since(store))


def unknown_pages(batch: DataFrame, store: Store) -> DataFrame:
    """The pages of a batch that have not landed before; only landed pages of the batch's own cycles are read."""
    if not store.exists("landed_pages"):
        return batch
    cycles = [r[0] for r in batch.select("cycle_id").distinct().collect()]  # a batch spans few cycles
    mark = F.sha2(F.to_json(F.struct("fetched_at", "url", "status", F.sha2("html", 256).alias("html"))), 256)
    landed = store.spark.read.schema(schemas.RAW_PAGES).parquet(store.path("landed_pages")).where(F.col("cycle_id").isin(cycles))
    known = landed.select("cycle_id", mark.alias("mark")).distinct()
    return batch.withColumn("mark", mark).join(known, ["cycle_id", "mark"], "left_anti").select(*batch.columns)


def first_landed_since(store: Store) -> int | None:
    """The lowest cycle with usable pages in files written since a cycle was last counted."""
    if not store.exists("cycle_stats") or not store.exists("landed_pages"):
        return None
    written = F.col("_metadata.file_modification_time")
    counted = store.spark.read.parquet(store.path("cycle_stats")).agg(F.max(written)).first()[0]
    pages = store.spark.read.schema(schemas.RAW_PAGES).parquet(store.path("landed_pages"))
    return pages.where((written >= F.lit(counted)) & F.col("status").between(200, 299)).agg(F.min("cycle_id")).first()[0]


def apply_ready_cycles(
    store: Store, allow=None, limit: int | None = None, settle: bool = True, again_from: int | None = None
) -> list:
    """Apply the landed cycles above the newest applied one, or from ``again_from`` on if that is lower.

    When settling, the newest landed cycle waits.
    """
    if not store.exists("landed_pages"):
        return []
    pages = store.spark.read.schema(schemas.RAW_PAGES).parquet(store.path("landed_pages"))
    newest, done = pages.agg(F.max("cycle_id")).first()[0], newest_applied(store)
    if newest is None:
        return []
    if settle:
        pages = pages.where(F.col("cycle_id") < newest)
    if done is not None:
        pages = pages.where(F.col("cycle_id") >= min(done + 1, done + 1 if again_from is None else again_from))
    landed = Landed(store.spark, store.root, pages=pages, checkpointed=True)
    applied = sync_landed_cycles(store, landed, allow, limit, again_from)
    landed.release()
    return applied


def start_sync_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    allow=None,
    limit: int | None = None,
    settle: bool = True,
    available_now: bool = True,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
):
    """Start the page stream from Parquet files at ``source`` into ``store``."""
    reader = spark.readStream.schema(schemas.RAW_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, _: apply_pages_batch(df, store, allow, limit, settle))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
