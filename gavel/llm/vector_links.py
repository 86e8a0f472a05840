"""Near-duplicate vectors: who is linked with whom by cosine, and how often, without listing all pairs.

Every vector is turned at random and kept as the signs of its entries, with a
factor that says how far the signs lie from the vector.  Signs of one vector and
coarse entries of another give an unbiased estimate of their cosine, with a
bound on its error.  Only pairs that the bound cannot rule out are computed in
double precision.

Candidates share a bucket: a band of signs from further turns.  Bits and bands
follow from the largest label's size, so that the vectors in a bucket stay few
and a pair at the threshold is missed once in ``1 / MISSED`` cases.

Crowds of near copies are not compared pair by pair.  Vectors within half the
threshold's angle of a common center are all linked with each other, so they form
a family.  Who meets a family learns from its distance to the center and the
members' distances, kept in rings, which members are surely linked; only those in
between are compared one by one.  Families and vectors without one are joined to
components.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.near_duplicates import components
from gavel.llm.text import mix
from gavel.session import materialize, ship_package

MISSED = 1e-3  # share of pairs right at the threshold that may share no bucket
SPREAD = 5  # standard errors of an estimate before a pair is ruled out
CROWD = 8  # vectors in a bucket from which on a family is looked for
RINGS = 16  # of a family, by distance from its center
SLACK = 1e-6  # radians by which sure links must be on the safe side


@lru_cache(maxsize=4)
def _turns(dims: int, count: int) -> np.ndarray:
    """``count`` random rotations side by side."""
    rng = np.random.default_rng(13)
    return np.hstack([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(count)])


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    whole = column.cast(pa.large_binary())
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
    return np.frombuffer(whole.buffers()[2], kind, (offsets[-1] - offsets[0]) // np.dtype(kind).itemsize, offsets[0]).reshape(len(whole), -1)


def _in_parts(work, size: int = 2048):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                yield work(batch.slice(start, size))

    return run


def encode(vectors: DataFrame, dims: int, bits: int, bands: int) -> DataFrame:
    """key, unit vector, signs, their factor, coarse entries with their step, and one bucket per band."""
    turns = ceil(bits * bands / dims)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of very small and very large entries in range
        unit = x / np.sqrt((x * x).sum(1, keepdims=True))
        turned = unit @ _turns(dims, turns + 1)
        own, rest = turned[:, :dims], turned[:, dims:] > 0
        factor = np.abs(own).sum(1) / dims**0.5
        step = np.abs(own).max(1) / 127
        powers = np.uint64(1) << np.arange(bits, dtype=np.uint64)
        marks = rest[:, : bits * bands].reshape(len(x), bands, bits) @ powers
        label = batch.column("label").to_numpy(zero_copy_only=False).view(np.uint64)
        buckets = mix(mix(marks + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ mix(label)[:, None])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * bands, pa.int32()), pa.array(buckets.view(np.int64).ravel()))
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), _binary(unit), _binary(np.packbits(own > 0, axis=1)), pa.array(factor),
             _binary(np.rint(own / step[:, None]).astype(np.int8)), pa.array(step), lists],
            ["key", "unit", "signs", "factor", "coarse", "step", "buckets"])

    return vectors.select("key", F.xxhash64("label").alias("label"), "vector").mapInArrow(
        _in_parts(work), "key long, unit binary, signs binary, factor double, coarse binary, step double, buckets array<long>")


def with_cosine(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The pairs (a, b, more columns) with their cosine in double precision."""
    side = lambda name: units.select(F.col("key").alias(name), F.col("unit").alias(f"_{name}"))
    names = pairs.columns

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        cosine = (_rows(batch.column("_a"), np.float64) * _rows(batch.column("_b"), np.float64)).sum(1)
        return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(cosine)], [*names, "cosine"])

    fields = ", ".join(f"{n} {kind}" for n, kind in pairs.dtypes)
    return pairs.join(side("a"), "a").join(side("b"), "b").select(*names, "_a", "_b").mapInArrow(_in_parts(work), f"{fields}, cosine double")


def families(members: DataFrame, units: DataFrame, half: float) -> DataFrame:
    """key, family, away: vectors of crowded buckets within the angle ``half`` of their family's center.

    Each vector looks at the best-connected vector of its buckets.  What is left over looks again, without those that
    found a family, until no bucket is crowded or no family forms.
    """
    found = None
    while True:
        crowded = members.groupBy("bucket").count().where(F.col("count") >= CROWD)
        members = materialize(members.select("bucket", "key").join(crowded, "bucket"), "crowded")
        known = members.groupBy("key").agg(F.sum("count").alias("known"))
        dense = members.select("bucket", "key").join(known, "key")
        centers = materialize(dense.groupBy("bucket").agg(F.max(F.struct("known", "key")).alias("best")), "centers")
        chosen = materialize(dense.select("bucket", "key").join(centers, "bucket").groupBy("key").agg(
            F.max("best")["key"].alias("center")), "chosen")
        heads = chosen.where("key = center").select("center")
        near = with_cosine(chosen.join(heads, "center", "left_semi").select(F.col("key").alias("a"), F.col("center").alias("b")), units)
        away = F.when(F.col("a") == F.col("b"), 0.0).otherwise(F.acos(F.least("cosine", F.lit(1.0))))
        near = materialize(near.select(F.col("a").alias("key"), F.col("b").alias("family"), away.alias("away")).where(
            F.col("away") <= half - SLACK), "families")
        found = near if found is None else found.union(near)
        if near.where("key != family").isEmpty():
            return found
        members = members.join(near, "key", "left_anti")


def _not_ruled_out(pairs: DataFrame, codes: DataFrame, dims: int, angle: float) -> DataFrame:
    """The pairs (host, guest) of families that may hold linked members, by their centers' estimated cosine."""
    host = codes.select(F.col("key").alias("host"), "signs", "factor", F.col("radius").alias("host_radius"))
    guest = codes.select(F.col("key").alias("guest"), "coarse", "step", F.col("radius").alias("guest_radius"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        number = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        signs = np.unpackbits(_rows(batch.column("signs"), np.uint8), axis=1, count=dims).astype(np.float32) * 2 - 1
        factor = number("factor")
        estimate = (signs * _rows(batch.column("coarse"), np.int8)).sum(1) * number("step") / (factor * dims**0.5)
        error = SPREAD * np.sqrt(np.maximum(1 - factor**2, 0) / max(dims - 1, 1)) / factor + number("step") * dims**0.5
        reach = np.cos(np.minimum(angle + number("host_radius") + number("guest_radius"), pi))
        return batch.select(["host", "guest"]).filter(pa.array(estimate + error >= reach))

    return pairs.join(host, "host").join(guest, "guest").mapInArrow(_in_parts(work), "host long, guest long")


def linked_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, label, embedding).

    n_links counts the other rows of the same label whose cosine is at least ``threshold`` (above 0), copies included.
    component_id is the smallest vec_id that links reach, and kept marks the row that has it.

    Rows without label or vec_id, and vectors that are null, empty or zero or hold a null, NaN or infinite entry, are
    linked with nothing.  So are vectors of another length than most have.
    """
    spark = rows.sparkSession
    ship_package(spark)
    angle = acos(threshold)
    entries = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    fit = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.select("vec_id", "label", entries.alias("vector"))
    usual = rows.where(fit).groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual.dims if usual else 0
    mark = [F.when(fit & (F.size("vector") == dims), F.xxhash64(F.lit(k), "label", "vector")).alias(f"mark{k}") for k in (1, 2)]
    rows = rows.select("vec_id", "label", "vector", *mark)
    vectors = materialize(
        rows.where("mark1 is not null").groupBy("mark1", "mark2").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("key", F.monotonically_increasing_id()), "vectors")
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(8, ceil(log2(largest)) + 1)
    bands = ceil(log(1 / MISSED) / (1 - angle / pi) ** bits)
    codes = materialize(encode(vectors, dims or 1, bits, bands), "codes")
    units = codes.select("key", "unit")

    places = codes.select("key", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(places.join(shared, "bucket"), "buckets")
    found = families(members, units, angle / 2)
    ring = F.least(F.floor(F.col("away") / (angle / 2) * RINGS), F.lit(RINGS - 1)).cast("int")
    homes = materialize(
        vectors.select("key", "copies").join(found, "key", "left")
        .select("key", "copies", F.coalesce("family", "key").alias("family"), F.coalesce("away", F.lit(0.0)).alias("away"))
        .withColumn("ring", ring), "homes")
    sizes = materialize(
        homes.groupBy("family", "ring").agg(F.sum("copies").alias("weight"), F.max("away").alias("away")).groupBy("family").agg(
            F.collect_list(F.struct("ring", "weight")).alias("rings"), F.sum("weight").alias("weight"), F.max("away").alias("radius")), "sizes")

    met = materialize(members.join(homes.select("key", "family"), "key").select("bucket", "family").distinct(), "met")
    both = met.join(met.withColumnRenamed("family", "other"), "bucket").where("family < other").select("family", "other").distinct()
    heavy = sizes.select("family", F.struct("weight", "family").alias("size"))
    both = both.join(heavy, "family").join(heavy.select(F.col("family").alias("other"), F.col("size").alias("size2")), "other")
    pairs = both.select(F.greatest("size", "size2")["family"].alias("host"), F.least("size", "size2")["family"].alias("guest"))
    centers = codes.join(sizes.select(F.col("family").alias("key"), "radius"), "key")
    pairs = materialize(_not_ruled_out(pairs, centers, dims or 1, angle), "near-families")

    # each member of the smaller family measures its distance to the other's center
    guests = pairs.join(homes.select(F.col("family").alias("guest"), F.col("key").alias("a"), "copies"), "guest").select(
        "a", F.col("host").alias("b"), "guest", "copies")
    edge = lambda r: (r["ring"] + 1) * (angle / 2 / RINGS)
    far = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    seen = with_cosine(guests, units).withColumn("far", far).where(F.col("far") <= 1.5 * angle + SLACK)
    seen = materialize(seen.join(sizes.select(F.col("family").alias("b"), "rings"), "b").select(
        "a", "b", "guest", "copies",
        F.filter("rings", lambda r: F.col("far") + edge(r) <= angle - SLACK).alias("sure"),
        F.filter("rings", lambda r: (F.col("far") + edge(r) > angle - SLACK) & (F.col("far") - edge(r) <= angle + SLACK)).alias("open")), "seen")
    sure = seen.select("a", "b", "guest", "copies", F.explode("sure").alias("r")).select("a", "b", "guest", "copies", "r.ring", "r.weight")
    open_pairs = seen.select("a", F.col("b").alias("family"), "guest", "copies", F.explode("open.ring").alias("ring")).join(
        homes.select("family", "ring", F.col("key").alias("b"), F.col("copies").alias("weight")), ["family", "ring"])
    exact = materialize(with_cosine(open_pairs.select("a", "b", "guest", "family", "copies", "weight"), units).where(
        F.col("cosine") >= threshold), "exact")

    credit = sure.groupBy(F.col("b").alias("family"), "ring").agg(F.sum("copies").alias("credit"))
    more = sure.select(F.col("a").alias("key"), "weight").union(exact.select("a", "weight")).union(exact.select("b", "copies")).groupBy(
        "key").agg(F.sum("weight").alias("more"))
    links = sure.select(F.col("guest").alias("a"), "b").union(exact.select("guest", "family")).distinct()
    groups = homes.join(components(links), F.col("family") == F.col("node"), "left").select("key", F.coalesce("label", "family").alias("group"))
    named = materialize(groups.join(vectors.select("key", "vec_id"), "key"), "groups")
    first = named.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    counted = (
        homes.join(sizes.select("family", "weight"), "family").join(credit, ["family", "ring"], "left").join(more, "key", "left")
        .select("key", (F.col("weight") - 1 + F.coalesce("credit", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_links"))
    )
    result = vectors.select("key", "mark1", "mark2").join(counted, "key").join(named.join(first, "group").select("key", "component_id"), "key")
    return (
        rows.select("vec_id", "mark1", "mark2").join(result.drop("key"), ["mark1", "mark2"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
