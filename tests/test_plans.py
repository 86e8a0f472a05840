"""Plan shapes that matter at scale: pushdown, pruning, map-side reduction, bounded top-N."""

import re

import pytest
from pyspark.sql import functions as F

from gavel.operators import extract, prices
from gavel.operators.lots import distinct_keys
from gavel.plans import landed as queries
from gavel.plans import stored_reports
from gavel.plans.landed import Landed
from gavel.plans.sync import select_sales
from gavel.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_live_view_pushes_the_live_filter_and_prunes_columns(spark, sf001):
    text = formatted(stored_reports.live_lot_prices(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(is_live,true\)", text)
    lots_schema = next(line for line in text.splitlines() if "ReadSchema" in line and "lot_id" in line and "url" in line)
    assert "description" not in lots_schema and "lot_images" not in lots_schema


def test_latest_bids_reduce_before_the_shuffle(spark, sf001):
    text = formatted(prices.latest_bids(read_table(spark, sf001, "lot_prices")))
    order = [m.group(1) for m in re.finditer(r"^\(\d+\) (\w+)", text, re.M)]
    exchange = order.index("Exchange")
    assert any("Aggregate" in op for op in order[:exchange]), order
    assert any("Aggregate" in op for op in order[exchange + 1 :]), order


def test_cap_is_a_partial_top_n(spark, sf001):
    records = distinct_keys(Landed(spark, sf001).sales)
    text = plan(select_sales(records, limit=3))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_kind_filter_runs_before_the_python_stage(spark, sf001):
    landed = Landed(spark, sf001)
    text = formatted(extract.read_pages(spark, landed.routed, ("lots",)))
    order = [m.group(1) for m in re.finditer(r"^\(\d+\) (\w+)", text, re.M)]
    assert order.index("Filter") < order.index("MapInArrow"), order
    scan = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "html" in scan


def test_pages_that_landed_together_are_parsed_by_many_tasks(spark):
    # Made-up pages: all lots pages lie in the first of eight partitions.
    name = F.when(F.col("id") < 200, "AuctionLots").otherwise("Other")
    pages = spark.range(0, 1600, 1, 8).select(
        F.lit(1).cast("long").alias("cycle_id"), F.current_timestamp().alias("fetched_at"),
        F.concat(F.lit("https://site.test/"), name, F.lit(".aspx?aid="), "id").alias("url"),
        F.lit(200).alias("status"), F.lit("<title>Lots</title>").alias("html"))
    parsed = extract.read_pages(spark, extract.scan_pages(pages), ("lots",))
    per_task = [r[1] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 and max(per_task) <= 50, per_task


def many_detail_pages(spark, copies: int):
    """Made-up detail pages of one cycle, each landed ``copies`` times."""
    return spark.range(0, 160 * copies, 1, 8).select(
        F.lit(1).cast("long").alias("cycle_id"), F.lit("2026-05-04 10:00:00").cast("timestamp").alias("fetched_at"),
        F.concat(F.lit("https://site.test/LotDetails.aspx?aid=1&lid="), F.col("id") % 160).alias("url"),
        F.lit(200).alias("status"), F.lit("<title>Lot</title>").alias("html"))


def test_more_pages_take_more_tasks_not_longer_ones(spark, monkeypatch):
    monkeypatch.setattr(extract, "PAGES_PER_TASK", 10)
    parsed = extract.read_pages(spark, extract.scan_pages(many_detail_pages(spark, copies=4)))
    assert parsed.rdd.getNumPartitions() == 64


def test_copies_of_a_page_are_dropped_before_it_is_parsed(spark):
    parsed = extract.read_pages(spark, extract.scan_pages(many_detail_pages(spark, copies=3)))
    assert parsed.count() == 160


# Shuffles of each query: one per kind of page it parses, and those of its own joins and groups.
SHUFFLES = {
    "extract_lots": 1,
    "parse_bids": 2,
    "eligible_sales": 4,
    "enrich_lots": 3,
    "attach_auctioneer": 4,
    "to_storage_rows": 6,
    "extract_bid_observations": 4,
    "changed_bids": 3,
    "classify_lot_changes": 5,
    "guard_refresh": 5,
    "detail_worklist": 4,
    "lot_list_report": 0,
}


@pytest.mark.parametrize("name", SHUFFLES)
def test_records_are_cleaned_where_their_page_was_parsed(spark, sf0001, name):
    assert plan(getattr(queries, name)(spark, sf0001)).count(" Exchange ") <= SHUFFLES[name]


def test_written_pages_lie_as_evenly_as_they_were_parsed(spark):
    pages = Landed(spark, "unused", pages=many_detail_pages(spark, copies=1), checkpointed=True)
    per_file = [r[1] for r in pages.pages_of("detail").groupBy(F.input_file_name()).count().collect()]
    pages.release()
    assert sum(per_file) == 160 and max(per_file) <= 40, per_file


def test_pending_readings_are_shuffled_once(spark, sf0001):
    text = plan(prices.catch_up_price_log(read_table(spark, sf0001, "lot_prices"), read_table(spark, sf0001, "bid_observations")))
    assert text.count(" Exchange ") == 2  # the stored log, reduced, and the readings with it


def test_lots_are_sorted_by_the_column_that_tells_them_apart(spark, sf0001):
    text = plan(prices.catch_up_price_log(read_table(spark, sf0001, "lot_prices"), read_table(spark, sf0001, "bid_observations")))
    assert set(re.findall(r"Sort \[(\w+)#", text)) == {"lot_id"}
