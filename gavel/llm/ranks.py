"""Gapless ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 10_000


def random_ranks(rows: DataFrame, group: str, unique: str, name: str, seed: int, total: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in uniformly random order.

    Rows are ordered by a hash of ``unique``, a column that no two rows share.
    Equal ranges of the hash form cells of about CELL_ROWS rows, so even a group
    that holds most rows is numbered by many tasks.  ``total`` is the row count.
    """
    cells = max(1, -(-total // CELL_ROWS))
    key: Column = F.xxhash64(F.lit(seed), F.col(unique))
    # the upper 31 bits pick the cell in proportion, so cells follow the order of the hash
    upper = F.shiftrightunsigned(key, 33)
    placed = rows.withColumn("_key", F.shiftrightunsigned(key, 1)).withColumn(
        "_cell", F.shiftright(upper * F.lit(cells), 31))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(group, "_cell").count().select(
        group, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_cell").orderBy("_key", unique)
    return (
        placed.withColumn("_nth", F.row_number().over(within) - 1)
        .join(offsets, [group, "_cell"])
        .withColumn(name, (F.col("_before") + F.col("_nth")).cast("long"))
        .drop("_key", "_cell", "_before", "_nth")
    )
