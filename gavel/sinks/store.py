"""The stored tables: a snapshot that is only read, and the changes written since.

``Store(spark, root, tables)`` reads the snapshot tables in the folder
``tables`` in place and keeps every change as a folder of its own under
``root``::

    <root>/auction_state/step=<n>/   rows that replace those with the same key
    <root>/lots/step=<n>/            the same
    <root>/lot_prices/step=<n>/      the price rows of cycle n, replacing any it had
    <root>/newest_bids/step=<n>/     each lot's latest price row of cycle n: what the next cycle compares with
    <root>/merged/<table>/<a>-<b>-<id>/   the steps a to b in one, for readers

Steps are numbered in the order they apply; the sync uses cycle ids.  A write
touches no file of another step, however large the tables are, and writing a
step again replaces it, so a stopped job is finished by running it again.
``before`` reads the tables as they were ahead of a step: what a repeated step
decides from never includes its own earlier writes.

``compact`` merges steps once there are several of a kind, then the merged ones
among each other, so that a read opens few files after any number of steps.  A
merge counts from the moment its folder is complete (Spark's ``_SUCCESS``
file); until then, and after a stop, readers take the steps themselves, which
stay.  Writing into merged steps marks the merge outdated first.

``snapshot`` folds all changes into a new folder of tables, which the next
store starts from.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.operators.folds import newest_rows
from gavel.session import discard, materialize
from gavel.sources.tables import read_table, table_path

KEYS = {"auction_state": ["auction_id"], "lots": schemas.BY_LOT}
STEP = T.StructField("step", T.LongType(), True)
CAUGHT_UP = 1 << 40  # less than its cycle is the step of rows that fold older readings in; it replaces no cycle
FAN = 8  # steps, or merges of one size, from which on they are merged
NEWEST_BIDS = T.StructType([
    *[schemas.LOT_PRICES[c] for c in schemas.LOT_KEY], schemas.LOT_PRICES["scraped_at"], schemas.LOT_PRICES["cycle_id"],
    T.StructField("has_bid", T.BooleanType(), True), schemas.LOT_PRICES["bid"],
])
SCHEMAS = {**schemas.TABLES, "newest_bids": NEWEST_BIDS}


@dataclass
class Part:
    """A step, or a merge of neighbouring steps, of one table."""

    steps: list[int]
    path: str
    merged: bool


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Store:
    """The stored tables under ``root``, on top of the snapshot in ``tables`` (none: empty tables)."""

    def __init__(self, spark: SparkSession, root: str, tables: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def snapshot_of(self, name: str) -> DataFrame:
        if self.tables:
            return read_table(self.spark, self.tables, name)
        return no_rows(self.spark, schemas.TABLES[name])

    def _there(self, path: str):
        """The file system of ``path`` and the path as it takes it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def _names(self, path: str) -> list[str]:
        fs, where = self._there(path)
        return [status.getPath().getName() for status in fs.listStatus(where)] if fs.exists(where) else []

    def steps(self, name: str) -> list[int]:
        """The numbers of the steps written to ``name``, also of those without rows."""
        return sorted(int(n.removeprefix("step=")) for n in self._names(self.path(name)) if n.startswith("step="))

    def merges(self, name: str) -> list[tuple[int, int, str]]:
        """First step, last step and path of every merge that is complete and up to date."""
        found = []
        for entry in self._names(self.path(f"merged/{name}")):
            path = self.path(f"merged/{name}/{entry}")
            files = self._names(path)
            if "_SUCCESS" in files and "_OUTDATED" not in files:
                first, last, _ = entry.split("_")
                found.append((int(first), int(last), path))
        return found

    def parts(self, name: str, before: int | None = None) -> list[Part]:
        """What a read of ``name`` opens besides the snapshot, in order: the widest merges, and steps in none."""
        steps = [s for s in self.steps(name) if before is None or s < before]
        parts, taken = [], set()
        for first, last, path in sorted(self.merges(name), key=lambda m: -len([s for s in steps if m[0] <= s <= m[1]])):
            inside = [s for s in steps if first <= s <= last]
            if inside and not taken & set(inside) and (before is None or last < before):
                parts.append(Part(inside, path, True))
                taken |= set(inside)
        parts += [Part([s], f"{self.path(name)}/step={s}", False) for s in steps if s not in taken]
        return sorted(parts, key=lambda part: part.steps[0])

    def changes(self, name: str, before: int | None = None, parts: list[Part] | None = None) -> DataFrame:
        """The rows written to ``name`` with their step; of merged steps, the rows that later ones left."""
        schema = T.StructType([*SCHEMAS[name].fields, STEP])
        parts = self.parts(name, before) if parts is None else parts
        merged, single = ([part.path for part in parts if part.merged is kind] for kind in (True, False))
        read = self.spark.read.schema(schema)
        frames = [read.parquet(*merged)] if merged else []
        frames += [read.option("basePath", self.path(name)).parquet(*single)] if single else []
        if not frames:
            return no_rows(self.spark, schema)
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood ahead of step ``before``."""
        columns = schemas.TABLES[name].fieldNames()
        stored = self.snapshot_of(name)
        parts = self.parts(name, before)
        if not parts:
            return stored
        changes = self.changes(name, parts=parts)
        if name not in KEYS:
            replaced = [s for part in parts for s in part.steps if s > -CAUGHT_UP // 2]
            is_caught_up = F.col("step") <= -CAUGHT_UP // 2
            kept = stored.unionByName(changes.where(is_caught_up).select(*columns)).where(~F.col("cycle_id").isin(replaced))
            return kept.unionByName(changes.where(~is_caught_up).select(*columns))
        # The newest step of each changed key; only this small side is aggregated.
        newest = changes.groupBy(*KEYS[name]).agg(F.max("step").alias("newest"))
        return (
            stored.withColumn("step", F.lit(None).cast("long"))
            .unionByName(changes)
            .join(newest, KEYS[name], "left")
            .where(F.col("step").eqNullSafe(F.col("newest")))
            .select(*columns)
        )

    def files(self, name: str) -> int:
        """How many files a full read of the table opens."""
        return len(set(self.snapshot_of(name).inputFiles()) | set(self.changes(name).inputFiles()))

    def _outdate(self, name: str, steps) -> None:
        """Tell readers that merges of ``steps`` no longer hold what these are about to get."""
        for first, last, path in self.merges(name):
            if any(first <= s <= last for s in steps):
                fs, where = self._there(f"{path}/_OUTDATED")
                fs.create(where, True).close()

    def write(self, name: str, step: int, rows: DataFrame, mode: str = "overwrite") -> None:
        """Make ``rows`` (one per key in keyed tables) the change of ``step``; files are split by size."""
        self._outdate(name, [step])
        rows.hint("rebalance").write.mode(mode).parquet(f"{self.path(name)}/step={step}")

    def write_steps(self, name: str, rows: DataFrame, steps: list[int], mode: str = "overwrite") -> None:
        """Make ``rows``, by their column ``step``, the changes of ``steps``, in one job; steps without rows count too."""
        self._outdate(name, steps)
        there = set(self.steps(name))
        if mode == "overwrite":
            for again in sorted(there & set(steps)):  # Spark replaces only steps that get rows
                self.write(name, again, no_rows(self.spark, SCHEMAS[name]))
        rows.hint("rebalance", "step").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(
            "step").parquet(self.path(name))
        for empty in set(steps) - there:
            fs, where = self._there(f"{self.path(name)}/step={empty}")
            fs.mkdirs(where)

    def compact(self, name: str, whole: bool = False) -> None:
        """Merge the newest parts once FAN of one size stand behind each other; ``whole`` merges all changes into one.

        A part's size is counted in powers of FAN, so a step is merged again only as often as that grows, and the
        number of parts grows with the logarithm of the number of steps.
        """
        while True:
            parts = self.parts(name)
            level = lambda part: next(k for k in range(64) if len(part.steps) < FAN ** (k + 1))
            group = parts
            if not whole:
                top = level(parts[-1]) if parts else 0
                start = len(parts)
                while start and level(parts[start - 1]) <= top:
                    start -= 1
                group = parts[start:]
            if len(group) < (2 if whole else FAN):
                return
            rows = self.changes(name, parts=group)
            if name in KEYS:
                newest = rows.groupBy(*KEYS[name]).agg(F.max("step").alias("step"))
                rows = rows.join(newest, [*KEYS[name], "step"], "left_semi")
            elif name == "newest_bids":
                rows = newest_rows(rows, []).withColumn("step", F.lit(group[-1].steps[-1]).cast("long"))
            first, last = group[0].steps[0], group[-1].steps[-1]
            rows.hint("rebalance").write.parquet(self.path(f"merged/{name}/{first}_{last}_{uuid.uuid4().hex[:12]}"))
            if whole:
                return

    def newest_bids(self, before: int) -> DataFrame:
        """Each lot's latest row of the price log among cycles below ``before``, from the index kept beside the log.

        The log itself is read only where the index doesn't reach back that far: once for each snapshot.
        """
        if not any(s < before for s in self.steps("newest_bids")):
            self.index_bids(before)
        return newest_rows(self.changes("newest_bids", before), [])

    def index_bids(self, first: int) -> None:
        """Build the index from the log: one row per lot for all cycles below ``first``, and one per later cycle."""
        step = F.greatest("cycle_id", F.lit(first - 1)).alias("step")
        rows = newest_rows(self.read("lot_prices").select("*", step), ["step"])
        self.write_steps("newest_bids", rows, sorted({first - 1, *self.steps("newest_bids")}))

    def merge(self, name: str, step: int, rows: DataFrame) -> None:
        """Add ``rows`` to the change of ``step``, replacing those with the same key."""
        if step in self.steps(name):
            made: list[str] = []
            incoming = materialize(rows, "incoming", made=made)
            kept = self.changes(name, parts=[Part([step], f"{self.path(name)}/step={step}", False)]).drop("step")
            kept = kept.join(incoming.select(*KEYS[name]), KEYS[name], "left_anti")
            self.write(name, step, materialize(kept.unionByName(incoming), "merged", made=made))
            discard(self.spark, made)
        else:
            self.write(name, step, rows)

    def snapshot(self, folder: str) -> None:
        """Write all tables as they stand to a new folder, for a store to start from; the log lies by auction."""
        for name in KEYS:
            self.read(name).hint("rebalance").write.parquet(table_path(folder, name))
        write_by_auction(self.read("lot_prices"), table_path(folder, "lot_prices"))


def with_auctioneer(rows: DataFrame, table: str) -> DataFrame:
    """``rows``, failing the write that reads them at the first one without an auctioneer.

    The check is part of the write's own pass, and a failed write leaves nothing behind.
    """
    message = F.concat(
        F.lit(f"refusing to write {table}: auction "), F.coalesce("auction_id", F.lit("?")),
        F.lit(" lot "), F.coalesce("lot_id", F.lit("?")), F.lit(" has no auctioneer"),
    )
    missing = F.col("auctioneer").isNull() | (F.col("auctioneer") == "")
    return rows.withColumn("auctioneer", F.when(missing, F.raise_error(message)).otherwise(F.col("auctioneer")))


def write_by_cycle(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by cycle_id; each cycle takes as many tasks as its size needs."""
    df.hint("rebalance", "cycle_id").write.mode(mode).partitionBy("cycle_id").parquet(path)


def write_by_auction(prices: DataFrame, path: str) -> None:
    """Write price rows so that a read of a few auctions skips most of the table.

    Rows lie in order of auction and lot, so each row group spans few auctions, and Bloom filters tell the row groups
    without a wanted id.  An auction larger than a file spans several, cut between its lots.
    """
    order = ["auction_id", "lot_id", "cycle_id"]
    prices.repartitionByRange(*order).sortWithinPartitions(*order).write.option(
        "parquet.bloom.filter.enabled#auction_id", "true").option("parquet.bloom.filter.expected.ndv#auction_id", "10000").parquet(path)
