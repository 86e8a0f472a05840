"""Groups of near-duplicate documents by word shingles, exact on full shingle sets.

Each document's distinct shingles are hashed under many permutations.  Of each
permutation's smallest hash a register keeps the count of leading zeros and a
few bits behind them (HyperMinHash), two bytes instead of eight.  Sets that
agree in a band of registers become neighbours.

A band shared by thousands of near copies is never expanded into pairs.  Every
member is compared with the band's pivot, the member with most neighbours.  Two
sets of which one is not linked with the pivot can only be linked if they share
more than a part of their *differences* from it.  So a join on the rarest
differences finds the links between sets that no pivot has connected yet.  Links
are confirmed on full sets and joined to components.

Documents with equal shingle sets count as one until the end.  Rows that share
a doc_id count as one document.  Null texts and texts without words have no
shingles and are linked with nothing.  A row without doc_id gets the component
of its equals, if they have one.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.text import LOWER, buffer_of, map_text, mix, shingle_sets, word_hashes
from gavel.session import materialize

REGISTERS = 96
BAND = 4  # registers; at similarity 0.8, 24 bands miss one link in 300,000
MANTISSA = 10  # bits kept behind the leading zeros
CHANCE = 0.1699 * 2**-MANTISSA  # share of registers that agree by chance
MARGIN = 0.25  # more than six standard errors of the estimated similarity

_FACTORS = np.random.default_rng(6).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed smallest hashes of a set: leading zeros above, mantissa bits below."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, np.multiply.outer(_FACTORS, shingles[start : start + 1024]).min(1))
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 63).astype(np.uint64)
    bits = ((least << zeros) << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    return ((zeros << np.uint64(MANTISSA)) | bits).astype(np.uint16)


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    data, offsets = buffer_of(batch.column("text"))
    return shingle_sets(*word_hashes(LOWER[data], offsets), size)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, its registers and one hash per band."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sets(batch, size)
        marks = np.array([registers(s) for s in sets], np.uint16).reshape(len(sets), REGISTERS)
        bands = np.zeros((len(sets), REGISTERS // BAND), np.uint64) + np.arange(REGISTERS // BAND, dtype=np.uint64)
        for k in range(BAND):
            bands = mix(bands) + marks[:, k::BAND]
        full = pa.array([len(s) > 0 for s in sets])
        lists = lambda rows, kind: pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))
        digests = pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), digests,
             lists(marks.view(np.int16), pa.int16()), lists(mix(bands).view(np.int64), pa.int64())],
            ["doc_id", "n_shingles", "digest", "registers", "bands"])

    return map_text(docs.select("doc_id", "text"), sign,
                    "doc_id long, n_shingles long, digest binary, registers array<short>, bands array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity by the share of equal registers, corrected for those that agree by chance."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return (same / REGISTERS - CHANCE) / (1 - CHANCE)


def pivot_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (pivot, member) such that any two sets that share a band share a pivot, or one is the other's pivot.

    Where a band holds just two sets whose estimate is far below the threshold,
    no pair comes out.
    """
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").count().where("count > 1")
    members = bands.join(sizes, "band")
    liked = members.groupBy("set_id").agg(F.sum("count").alias("liked"))
    members = members.join(liked, "set_id")
    pivots = members.groupBy("band").agg(F.max(F.struct("liked", (-F.col("set_id")).alias("id"))).alias("best")).select(
        "band", (-F.col("best.id")).alias("pivot"))
    pairs = (
        members.join(pivots, "band").where("set_id != pivot")
        .groupBy("pivot", "set_id").agg((F.max("count") > 2).alias("crowded"))
    )
    marks = sets.select("set_id", "registers")
    return (
        pairs.join(marks, "set_id").withColumnRenamed("registers", "_own")
        .join(marks.withColumnRenamed("set_id", "pivot"), "pivot")
        .where(F.col("crowded") | (estimated_similarity(F.col("_own"), F.col("registers")) >= threshold - MARGIN))
        .select("pivot", "set_id")
    )


def compare(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """For pairs (pivot, set_id): both sizes, the shingles in just one of the sets, and whether they are linked."""
    percent = round(100 * threshold)
    other = shingles.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("center"))

    def differ(batches):
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                rows = []
                for own, center in zip(part.column("shingles"), part.column("center")):
                    a, b = (np.frombuffer(x.as_buffer(), np.int64) for x in (own, center))
                    odd = np.setxor1d(a, b, assume_unique=True)
                    shared = (len(a) + len(b) - len(odd)) // 2
                    rows.append((len(a), len(b), odd, 100 * shared >= percent * (shared + len(odd))))
                own, center, odd, linked = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("pivot"), part.column("set_id"), pa.array(own, pa.int64()), pa.array(center, pa.int64()),
                     pa.array(odd, pa.list_(pa.int64())), pa.array(linked, pa.bool_())],
                    ["pivot", "set_id", "n_own", "n_pivot", "differences", "linked"])

    return pairs.join(shingles, "set_id").join(other, "pivot").select("pivot", "set_id", "shingles", "center").mapInArrow(
        differ, "pivot long, set_id long, n_own long, n_pivot long, differences array<long>, linked boolean")


def side_pairs(compared: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs of members of one pivot that may be linked although nothing connects them yet.

    ``labels`` (node, label) are the components of the links found so far.  Members
    linked with the pivot are connected through it, so one of each pair is not.
    Sets x and y are linked if their difference has at most r (|x| + |y|)
    shingles, r = (1 - t) / (1 + t).  If y is not linked with the pivot, x and y
    must share more than (1 - r) / 2 of x's differences from the pivot, and at
    least half of what y's differences have over the bound.  So, in one order of
    all differences, the leading parts of both must meet, and from where they
    first meet enough must be left in both.

    Differences that only one component has come first in that order.  They fill
    the leading parts and meet nothing new, so a second family of near copies
    around the pivot costs no pairs among its own members.
    """
    r = (1 - threshold) / (1 + threshold)
    loose = compared.where(~F.col("linked")).select("pivot").distinct()
    crowd = compared.groupBy("pivot").count().where("count > 1").join(loose, "pivot").select("pivot")
    size = F.size("differences")
    over = size - r * (F.col("n_own") + F.col("n_pivot"))
    rows = compared.join(crowd, "pivot").join(labels, F.col("set_id") == F.col("node"), "left").select(
        "pivot", "set_id", "linked", "n_own", F.coalesce("label", "set_id").alias("label"), size.alias("size"),
        F.explode("differences").alias("odd"),
        (size - F.floor(size * (1 - r) / 2 - 1e-6)).alias("lead"),
        (size - F.greatest(F.ceil(over / 2 - 1e-6), F.lit(1)) + 1).alias("loose_lead"))
    held = rows.groupBy("pivot", "odd", "label").count()
    mixed = held.groupBy("pivot", "odd").agg(
        F.sum("count").alias("count"), F.max(F.struct("count", "label"))["label"].alias("major"), F.count("*").alias("labels")
    ).where("labels > 1").drop("labels")
    order = Window.partitionBy("pivot", "set_id").orderBy(F.col("count").asc_nulls_first(), "odd")
    ranked = rows.join(mixed, ["pivot", "odd"], "left").withColumn("nth", F.row_number().over(order))
    leading = materialize(
        ranked.where("count is not null and (nth <= lead or not linked and nth <= loose_lead)")
        .withColumn("minor", F.col("label") != F.col("major")).drop("count", "major"), "leading")
    part = lambda rows, name: rows.select("pivot", "odd", F.col("set_id").alias(name), *[
        F.col(c).alias(f"{c}_{name}") for c in ("label", "n_own", "size")], (F.col("size") - F.col("nth") + 1).alias(f"left_{name}"))
    needed = (F.col("size_x") + F.col("size_y") - r * (F.col("n_own_x") + F.col("n_own_y"))) / 2 - 1e-6
    meets = (F.col("label_x") != F.col("label_y")) & (F.least("left_x", "left_y") >= needed)
    x, y = leading.where("nth <= lead"), leading.where("not linked and nth <= loose_lead")
    # of two sets with different labels, one at least lies outside the difference's largest component
    meet = lambda x, y: part(x, "x").join(part(y, "y"), ["pivot", "odd"]).where(meets).select(
        F.least("x", "y").alias("pivot"), F.greatest("x", "y").alias("set_id"))
    return meet(x.where("minor"), y).union(meet(x.where("not minor"), y.where("minor"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): label is the smallest node that can be reached.

    Alternates two steps that hang neighbours onto smaller ones until each
    component is a star around its smallest node.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        hung = large.join(least, "a")
        small = hung.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b").distinct())
        state = now


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept for every document."""
    signed = materialize(signatures(docs, size), "signatures")
    sets = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    pairs = materialize(pivot_pairs(sets, threshold), "pairs")
    wanted = pairs.select("set_id").union(pairs.select("pivot")).distinct()

    def full(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in _sets(batch, size)], pa.binary())], ["set_id", "shingles"])

    # the hint keeps one plan at every size; left alone, Spark would send small lists of ids to all executors
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), F.col("doc_id") == F.col("set_id"), "left_semi").dropDuplicates(["doc_id"])
    shingles = materialize(map_text(texts, full, "set_id long, shingles binary"), "shingles")
    compared = materialize(compare(pairs, shingles, threshold), "compared")
    labels = components(compared.where("linked").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")))
    side = compare(side_pairs(compared, labels, threshold), shingles, threshold).where("linked")
    label_of = lambda name, to: labels.select(F.col("node").alias(name), F.col("label").alias(to))
    across = side.join(label_of("pivot", "_a"), "pivot", "left").join(label_of("set_id", "_b"), "set_id", "left").select(
        F.coalesce("_a", "pivot").alias("a"), F.coalesce("_b", "set_id").alias("b"))
    joined = components(across).select(F.col("node").alias("component"), F.col("label").alias("_joined"))
    groups = (
        sets.select("digest", "set_id").join(label_of("set_id", "_label"), "set_id", "left")
        .select("digest", F.coalesce("_label", "set_id").alias("component")).join(joined, "component", "left")
        .select("digest", F.coalesce("_joined", "component").alias("component"))
    )
    return (
        signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents, in their own columns, with one of each near-duplicate group; a repeated row stays once.

    Rows are told apart by doc_id and text together, so a row without doc_id, or one that shares it with another
    text, is judged by its own text.  The smallest doc_id of a group stays; rows without one come last.
    """
    own = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text"), size, threshold).groupBy(F.col("doc_id").alias("_row")).agg(
        F.first("component_id").alias("component"), F.count("*").alias("copies"))
    named = docs.select(own.alias("_row"), F.col("doc_id").alias("id")).distinct()
    rows = materialize(groups.join(named, "_row"), "rows")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")).select("first._row")
    extra = rows.select("_row").join(first, "_row", "left_anti")
    repeated = rows.where("copies > 1").select("_row").join(first, "_row", "left_semi")
    marks = materialize(extra.withColumn("kept", F.lit(False)).union(repeated.withColumn("kept", F.lit(True))), "marks")
    stays = marks.where("kept")
    once = docs.join(stays, own == stays["_row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marks, own == marks["_row"], "left_anti").union(once)
