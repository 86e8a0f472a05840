"""Uniform shuffles into shards of exact size.

How many rows go from each block of input rows to each shard is drawn from the
multivariate hypergeometric distribution, which is what a uniform shuffle of
all rows would give.  Rows are permuted inside their block, dealt to shards by
these counts, and permuted again inside their shard.  Shard sizes differ by one
row at most, and every assignment of rows to slots is equally likely.

The driver holds one number per block and shard, never rows.  Equal rows are
dealt one by one like any others, and null columns play no part.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.llm.ranks import random_ranks
from gavel.session import materialize

BLOCK_BITS = 16  # up to 65,536 rows are permuted together


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard sizes are at most one apart."""
    total = sum(blocks)
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    rng, sent = np.random.default_rng(seed), np.zeros((len(blocks), shards), np.int64)
    for k, rows in enumerate(blocks):
        sent[k] = _draw(rng, room, rows)
        room -= sent[k]
    return sent


def _draw(rng: np.random.Generator, room: np.ndarray, rows: int, most: int = 10**9) -> np.ndarray:
    """How many of ``rows`` distinct free places, drawn at random, lie in each shard."""
    free = int(room.sum())
    if free < most:
        return rng.multivariate_hypergeometric(room, rows)
    chosen = np.empty(0, np.int64)  # beyond the generator's range the places themselves are drawn, a block's worth
    while missing := rows - len(chosen):
        chosen = np.unique(np.append(chosen, rng.integers(0, free, missing)))
    return np.bincount(np.searchsorted(np.cumsum(room), chosen, "right"), minlength=len(room))


def shard_rows(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Input columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    # written once, so that a row keeps its number even if an executor is lost
    numbered = materialize(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "shard-rows")
    numbered = numbered.withColumn("block", F.shiftright("id", BLOCK_BITS))
    blocks = sorted(map(tuple, numbered.groupBy("block").count().collect()))
    matrix = communication_matrix([n for _, n in blocks], shards, seed)
    ends = spark.createDataFrame(
        [(block, np.cumsum(sent).tolist()) for (block, _), sent in zip(blocks, matrix)], "block long, ends array<long>")
    place = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    dealt = (
        numbered.withColumn("place", F.row_number().over(place) - 1)
        .join(ends, "block")
        .select("row", "id", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"))
    )
    total = sum(n for _, n in blocks)
    return random_ranks(dealt, "shard", "id", "slot", seed + 1, total).select("row.*", "shard", "slot")
