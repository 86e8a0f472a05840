"""Removal of long byte strings that an earlier document holds too, by distributed suffix buckets.

Every string of ``length`` bytes belongs to the bucket of its smallest q-gram
hash.  Strings next to each other mostly share that q-gram, so a document is a
few runs of strings, each run in one bucket, and equal strings always meet in
one.  Buckets with a single run hold no repeats and end there.

In the others, runs whose bytes agree are settled at once by the smallest
doc_id.  What is left of each bucket is refined by bucket pointers: strings
are first told apart by their leading bytes, then sorted by the bucket numbers
of later offsets, which doubles the depth each time, until buckets hold equal
strings only.

The bytes judged are those of the input, so overlapping repeats all go and
nothing depends on the order of removal.  A null text counts as empty, and a
text shorter than ``length`` is kept whole.  A doc_id names one text: repeated
rows are treated alike.  A row without doc_id counts as the last one; such rows
are told apart by a hash of their texts (``other``) and take nothing from each
other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import _BYTE_HASH, _powers, buffer_of, map_text, mix, span_hashes
from gavel.session import discard, materialize

GRAM = 16
RUN = 256  # strings in a run at most; longer ones, from texts that repeat themselves, are cut
CROWD = 20_000  # runs of different bytes in one bucket from which its strings are dealt out one by one
PART = 1 << 20  # bytes of runs that are refined together
LAST = 2**63 - 1


def _ids(rows: DataFrame) -> DataFrame:
    """The order of each row in ``doc_id``, and in ``other`` what tells rows without doc_id apart (0 for all others)."""
    return rows.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "text",
                       F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0).alias("other"))


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, first string and number of strings of every run, for texts behind each other in ``data``."""
    count = len(data) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    forward, back = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * forward[: len(data)], out=sums[1:])
    least = mix((sums[GRAM:] - sums[:-GRAM]) * back[: len(sums) - GRAM])
    width, step = length - GRAM + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if rest := width - step:
        least = np.minimum(least[:-rest], least[rest:])
    inside = np.zeros(count + 1, np.int32)  # strings that would cross the end of a text fall out
    np.add.at(inside, np.clip(offsets[1:-1] - length + 1, 0, count), 1)
    np.add.at(inside, np.clip(offsets[1:-1], 0, count), -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    bucket = (least[starts] >> np.uint64(16)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    if len(sizes) and sizes.max() > RUN:
        parts = -(-sizes // RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + nth * RUN
        sizes = np.diff(np.append(first, len(starts)))
    return bucket[first], starts[first], sizes


def bucket_runs(docs: DataFrame, length: int) -> DataFrame:
    """One row per run: bucket, hash of its bytes, doc_id, other, and its place (first string, then count in 16 bits)."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = buffer_of(batch.column("text"))
        bucket, starts, sizes = runs(data, offsets, length)
        owner = np.searchsorted(offsets, starts, "right") - 1
        ids, others = (batch.column(c).to_numpy()[owner] for c in ("doc_id", "other"))
        content = span_hashes(data, starts, starts + sizes + length - 1).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket), pa.array(content), pa.array(ids), pa.array(others), pa.array(((starts - offsets[owner]) << 16) | sizes)],
            ["bucket", "content", "doc_id", "other", "place"])

    return map_text(_ids(docs), find, "bucket long, content long, doc_id long, other long, place long")


def shared_buckets(docs: DataFrame, length: int) -> DataFrame:
    """Buckets with runs of more than one document."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = buffer_of(batch.column("text"))
        bucket, starts, _ = runs(data, offsets, length)
        owner = np.searchsorted(offsets, starts, "right")
        _, once = np.unique(mix(bucket.view(np.uint64) + mix(owner.astype(np.uint64))), return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(bucket[once])], ["bucket"])

    found = map_text(docs.select("text"), find, "bucket long")
    return found.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")


def _numbered(values: np.ndarray) -> np.ndarray:
    """Replace values by their rank among the distinct ones."""
    bits = len(values).bit_length()
    rank = np.empty(len(values), np.int64)
    if int(values.max(initial=0)) >> (63 - bits) == 0:  # value and position fit one number, which sorts much faster
        both = (values << bits) | np.arange(len(values))
        both.sort()
        order, both = both & ((1 << bits) - 1), both >> bits
    else:
        order = np.argsort(values, kind="stable")
        both = values[order]
    rank[order] = np.cumsum(np.append(0, both[1:] != both[:-1])[: len(both)])
    return rank


def refine(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the strings at ``starts``: equal for equal strings of ``length`` bytes.

    The first buckets hold offsets with the same four bytes.  Sorting by the pair
    of an offset's bucket number and the number ``depth`` bytes later doubles the
    depth that they tell apart; each pass works on the numbers of the pass before.
    """
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    pointer = _numbered(sum(padded[k : len(data) + k] << (8 * (3 - k)) for k in range(4)))
    depth = 4
    while depth < length:
        step = min(depth, length - depth)
        later = np.zeros(len(pointer), np.int64)
        later[:-step] = pointer[step:] + 1
        pair = pointer * (len(pointer) + 1) + later
        depth += step
        if depth >= length:  # only whole strings are asked for
            return _numbered(pair[starts])
        pointer = _numbered(pair)
    return pointer[starts]


def _settle(run: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """For runs (bucket, doc_id, other, place, bytes) the doc_id, other and place of strings that a smaller doc_id holds too."""
    column = lambda name: run.column(name).to_numpy()
    data, base = buffer_of(run.column("bytes"))
    place, owner, other = column("place"), column("doc_id"), column("other")
    sizes = place & 0xFFFF
    row = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    number = refine(data, base[row] + nth, length)
    least = np.full(int(number.max()) + 1, LAST, np.int64)
    np.minimum.at(least, number, owner[row])
    hit = np.flatnonzero(least[number] < owner[row])
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(hit)))
    start = (place >> 16)[row[hit]] + nth[hit]
    return pa.RecordBatch.from_arrays(
        [pa.array(owner[row[hit]][first], pa.int64()), pa.array(other[row[hit]][first], pa.int64()),
         pa.array((start[first] << 16) | count, pa.int64())], ["doc_id", "other", "place"])


def refined_repeats(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, other, place) of repeats inside buckets whose runs differ."""
    wanted = open_runs.groupBy(F.col("doc_id").alias("_doc"), F.col("other").alias("_other")).agg(
        F.collect_list("bucket").alias("buckets"), F.collect_list("place").alias("places"), F.collect_list("crowded").alias("crowded"))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, other, text, *lists in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other", "text", "buckets", "places", "crowded"))):
            raw = text.encode()
            for bucket, place, crowded in zip(*lists):
                start, size = place >> 16, place & 0xFFFF
                if crowded:
                    part = np.frombuffer(raw, np.uint8)[start : start + size + length - 1]
                    own = span_hashes(part, np.arange(size), np.arange(size) + length).view(np.int64).tolist()
                    rows += [(own[k], doc, other, ((start + k) << 16) | 1, raw[start + k : start + k + length]) for k in range(size)]
                else:
                    rows.append((bucket, doc, other, place, raw[start : start + size + length - 1]))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (*[pa.int64()] * 4, pa.binary()))],
            ["bucket", "doc_id", "other", "place", "bytes"])

    texts = _ids(docs).join(wanted, (F.col("doc_id") == F.col("_doc")) & (F.col("other") == F.col("_other"))).drop("_doc", "_other")
    strings = map_text(texts, read, "bucket long, doc_id long, other long, place long, bytes binary")

    def settle(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while held.nbytes > PART:
                bucket = held.column("bucket").to_numpy()
                ends = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
                sizes = np.cumsum(pc.binary_length(held.column("bytes")).to_numpy())
                fitting = ends[sizes[ends - 1] <= PART]
                if len(fitting) or len(ends):
                    cut = int(fitting[-1] if len(fitting) else ends[0])
                    yield _settle(held.slice(0, cut), length)
                    held = held.slice(cut)
                elif held.nbytes > 16 * PART:  # one string in very many documents: its first row settles the rest
                    yield _settle(held, length)
                    held = held.slice(0, 1)
                else:
                    break
        if held is not None and held.num_rows:
            yield _settle(held, length)

    return strings.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(
        settle, "doc_id long, other long, place long")


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, other, place): runs of strings that a smaller doc_id holds too."""
    spark = docs.sparkSession
    passed: list[str] = []
    shared = materialize(shared_buckets(docs, length), "shared-buckets", made=passed)
    found = materialize(bucket_runs(docs, length).join(shared, "bucket"), "shared-runs", made=passed)
    first = found.groupBy("bucket", "content").agg(F.min("doc_id").alias("first"))
    settled = materialize(found.join(first, ["bucket", "content"]).select(
        "bucket", "content", "doc_id", "other", "place", (F.col("doc_id") > F.col("first")).alias("repeat")), "settled-runs")
    discard(spark, passed)
    kinds = settled.where("not repeat").groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"),
        F.min("doc_id").alias("c"), F.max("doc_id").alias("d")).where("a < b and c < d")
    open_runs = settled.where("not repeat").join(
        kinds.select("bucket", (F.col("n") > CROWD).alias("crowded")), "bucket").select(
        "bucket", "doc_id", "other", "place", "crowded")
    refined = materialize(refined_repeats(docs, open_runs, length), "refined-repeats")
    return settled.where("repeat").select("doc_id", "other", "place").union(refined)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, the removed spans (start and end in bytes) and the kept bytes of every document."""
    places = repeated_places(docs, length).groupBy(F.col("doc_id").alias("_doc"), F.col("other").alias("_other")).agg(
        F.collect_list("place").alias("places"))
    keyed = _ids(docs).withColumn("_id", F.when(F.col("other") == 0, F.col("doc_id")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, spans, kept = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
            raw = (text or "").encode()
            sizes.append(len(raw))
            if not places.is_valid:
                spans.append([])
                kept.append(raw)
                continue
            place = np.sort(places.values.to_numpy())
            starts, ends = place >> 16, np.maximum.accumulate((place >> 16) + (place & 0xFFFF) + length - 1)
            new = np.append(True, starts[1:] > ends[:-1])
            first = starts[new].tolist()
            last = ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(first, last)])
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *last], [*first, len(raw)])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])

    same = (F.col("doc_id") == F.col("_doc")) & (F.col("other") == F.col("_other"))
    return map_text(keyed.join(places, same, "left").select(F.col("_id").alias("doc_id"), "text", "places"), cut,
                    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
