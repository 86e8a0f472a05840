"""Removal of boilerplate lines: lines that stand on many different sites, and long ones that repeat at all.

A line's spread is the number of distinct sites (``source``) it stands on.
HyperLogLog sketches of each line's sites merge by aggregation, so a line on
every page costs no more than any other.  Estimates far from the limit decide
at once; lines near it get an exact distinct count.  Of a line with enough
spread the first copy (smallest doc_id, then position) stays and all others go.

A line of over 50 words is a passage that hardly arises twice by chance, so it
needs no spread: two documents are enough, on different sites or on the same
one.  Shorter lines that repeat within one site stay, and so does any line that
repeats only within one document.

Only built-in functions are used.  Lines without a word are left alone.  Null
texts and texts without such lines come back unchanged; a null source counts
as no site.  Repeated rows of one document are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.session import materialize

MARGIN = 0.25  # relative distance from the limit within which an estimate is checked exactly
LONG = r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){50}[^\x20\x09-\x0D]"  # over 50 words


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, hash of the whole text, position, line hash, site hash and whether it is long."""
    return (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("_text"), F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("site"),
                F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "_text", "site", "position", F.xxhash64("line").alias("line"),
                ((F.length("line") > 100) & F.col("line").rlike(LONG)).alias("long"))
    )


def _marks(places: Column) -> Column:
    """One byte per line up to the last of the ordered places: 1 at each place, 0 between them."""
    before = F.concat(F.array(F.lit(-1)), places)
    steps = F.zip_with(places, F.slice(before, F.lit(1), F.size(places)), lambda a, b: F.concat(F.repeat(F.lit("0"), a - b - 1), F.lit("1")))
    return F.array_join(steps, "").cast("binary")


def spread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``line``) of all lines on at least ``min_sites`` distinct sites, and of long lines in several documents."""
    lines = _lines(docs).select("line", "site", F.when(F.col("long"), F.xxhash64("doc_id", "_text")).alias("holder"))
    if min_sites < 2:
        return lines.where("site is not null or holder is not null").select("line").distinct()
    # a line whose smallest and largest site agree stands on one site; most lines end here, in a cheap aggregate
    shared = lines.groupBy("line").agg(
        F.min("site").alias("a"), F.max("site").alias("b"),
        F.coalesce(F.min("holder") < F.max("holder"), F.lit(False)).alias("repeated")).where("a < b or repeated").select("line", "repeated")
    if min_sites == 2:
        return shared.select("line")
    sketches = lines.join(shared, "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"), F.max("repeated").alias("repeated"))
    clear = sketches.where(F.col("repeated") | (F.col("sites") > min_sites * (1 + MARGIN))).select("line")
    near = sketches.where(~F.col("repeated") & F.col("sites").between(min_sites * (1 - MARGIN) - 1, min_sites * (1 + MARGIN))).select("line")
    exact = (
        lines.where("site is not null").select("line", "site").join(near, "line", "left_semi").distinct().groupBy("line").count()
        .where(F.col("count") >= min_sites).select("line")
    )
    return clear.union(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 3) -> DataFrame:
    """All documents, in their own columns, without later copies of lines that stand on ``min_sites`` sites or more.

    Later copies of lines of over 50 words go from two documents on.  ``n_chars``,
    where there is one, follows the new text.  ``removed_lines`` counts what went
    from each document.
    """
    # joins of stored tables can split the rows of a very common line over many tasks; joins with an aggregate can't
    spread = materialize(spread_lines(docs, min_sites), "spread-lines")
    found = materialize(_lines(docs).select("doc_id", "_text", "position", "line").join(spread, "line"), "found-lines")
    place = F.struct("doc_id", "_text", "position")
    first = materialize(found.groupBy("line").agg(F.min(place).alias("first")), "first-lines")
    drop = (
        found.join(first, "line")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("_doc"), "_text")
        .agg(F.sort_array(F.collect_set("position")).alias("places"))
        .select("_doc", "_text", F.size("places").alias("_dropped"), _marks(F.col("places")).alias("_marks"))
    )
    keyed = docs.drop("removed_lines").select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    joined = keyed.join(drop, F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.col("hash") == F.col("_text")), "left")
    changed = F.col("_dropped").isNotNull()
    stays = lambda _, k: F.substring("_marks", k + 1, F.lit(1)) != F.lit(b"1")
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), stays), "\n")
    out = joined.select(
        F.col("row").withField("text", F.when(changed, kept).otherwise(F.col("row.text"))).alias("row"),
        F.coalesce("_dropped", F.lit(0)).alias("removed_lines")).select("row.*", "removed_lines")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return out
