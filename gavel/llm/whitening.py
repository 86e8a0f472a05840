"""Whitened embeddings: the leading components of all vectors, each scaled to unit variance.

The components come from Chebyshev-filtered subspace iteration.  A block of
directions is multiplied with the covariance again and again, each time by one
pass of all tasks over the centred vectors, X'(XQ).  The results are combined by
the Chebyshev recurrence, which keeps the unwanted part of the spectrum small
while the wanted part grows.  Then the block is made orthonormal (QR) and turned
to the best directions within it (Rayleigh-Ritz), until what the covariance adds
to each component certifies it to double precision.  Only sums of the block's
size travel to Spark's driver, joined in a tree where there are many.

Vectors hold whole numbers, so that counts, sums and distances from the mean are
exact; scale and round fractional embeddings first.  Each distinct vector counts
once when the components are fitted.
"""

from __future__ import annotations

from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import materialize, ship_package

SPARE = 32  # directions besides the wanted ones: the more, the fewer passes
DEGREE = 8  # passes between two Rayleigh-Ritz steps
CERTAIN = 1e-14  # residual of a component, as a share of the largest variance
USABLE = 1e-10  # the residual has to fall below this share
BLOCK_BYTES = 4 << 20  # vectors that a task multiplies at once
DRIVER_BYTES = 32 << 20  # sums that the driver takes from one pass

OUTPUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _blocks(vectors: DataFrame, dims: int) -> RDD:
    """The vectors as arrays of whole numbers, some megabytes each."""
    rows = max(1, BLOCK_BYTES // (8 * dims))

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = _matrix(batch.column(0).slice(start, rows), dims)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["block"])

    return vectors.mapInArrow(pack, "block binary").rdd.map(lambda row: np.frombuffer(row.block, np.int64).reshape(-1, dims))


def components(covariance, dims: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` largest eigenvalues and their unit vectors; ``covariance`` multiplies a block by the matrix."""
    block = min(dims, top + SPARE)
    q = np.linalg.qr(np.random.default_rng(12).normal(size=(dims, block)))[0]
    before = np.inf
    while True:
        product = covariance(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product[:, :top] - q[:, :top] * values[:top], axis=0).max()
        least = values[0] * CERTAIN
        if residual <= least or before / 2 < residual <= values[0] * USABLE or block == dims:
            return values[:top], q[:, :top]
        before = residual
        # from 0 to the block's smallest value the recurrence stays within 1; above, it grows
        half = max(values[-1], values[0] * 1e-6) / 2
        first = scale = half / (values[0] - half)
        last, q = q, (product - half * q) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, q = q, (covariance(q) - half * q) * (2 * following / half) - last * (scale * following)
            scale = following
        q = np.linalg.qr(q)[0]


def whiten(vectors: DataFrame, top: int = 16) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and vector, an array of whole numbers.  n counts the distinct vectors and deviation is the
    squared distance from their mean, times n squared, without rounding.  explained is the component's share of the
    whole variance.  identity_error is the largest difference between the covariance of all whitened values and the
    identity.  Components are numbered from 1 by falling variance; those without variance are left out, so fewer than
    ``top`` may come back, and none for fewer than two distinct vectors.

    Null and empty vectors, and those with a null entry, are left out.  So are vectors of another length than most
    have (of equally frequent lengths the larger counts).  Repeated rows come back as often as they are there.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    none = spark.createDataFrame([], OUTPUT)
    filled = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(
        "size(vector) > 0 and not exists(vector, x -> x is null)")
    common = filled.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return none
    dims = common.dims
    filled = filled.where(F.size("vector") == dims)
    whole = _blocks(materialize(filled.select("vector").distinct(), "distinct-vectors"), dims)
    n, total = whole.map(lambda x: (len(x), x.sum(0).astype(object))).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    # few tasks send their sums straight to the driver; many first join them among each other
    depth = 1 if whole.getNumPartitions() * dims * (top + SPARE) * 8 <= DRIVER_BYTES else 2
    middle = np.array([s // n for s in total], np.int64)
    rest = np.array([float(s % n) / n for s in total])
    centred = whole.map(lambda x: (x - middle) - rest).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trace = centred.map(lambda x: float((x * x).sum())).treeReduce(add) / n
        if trace == 0:
            return none
        covariance = lambda q: centred.map(lambda x: x.T @ (x @ q)).treeReduce(add, depth) / n
        values, axes = components(covariance, dims, min(top, dims))
        real = values > values[0] * 1e-11
        values, axes = values[real], axes[:, real]
        scaled = axes / np.sqrt(values)
        error = float(np.abs(scaled.T @ covariance(scaled) - np.eye(len(values))).max())
    finally:
        centred.unpersist()
    explained, k = values / trace, len(values)
    total = np.array(total, object)

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, BLOCK_BYTES // (8 * dims))):
                part = batch.slice(start, max(1, BLOCK_BYTES // (8 * dims)))
                x = _matrix(part.column("vector"), dims)
                near = x - middle
                if float(n) * (float(np.abs(near).max()) + 1) < (2**62 / dims) ** 0.5:
                    away = near * n - (total - n * middle.astype(object)).astype(np.int64)
                    deviation = pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([int(d) for d in ((x.astype(object) * n - total) ** 2).sum(1)], pa.decimal128(38, 0))
                rows = np.repeat(np.arange(len(x)), k)
                same = lambda value: pa.array(np.full(len(rows), value))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     same(n), deviation.take(pa.array(rows)), pa.array(((near - rest) @ scaled).ravel()),
                     pa.array(np.tile(explained, len(x))), same(error)],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return filled.mapInArrow(project, OUTPUT)
