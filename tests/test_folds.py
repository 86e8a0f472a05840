"""Many cycles at once against one after the other: per lot in plain Python, and whole syncs over made-up pages."""

import random

from pyspark.sql import functions as F

from gavel.operators import folds
from gavel.plans.landed import Landed
from gavel.plans.sync import cycle_stats, sync_landed_cycles
from gavel.schemas import LOT_PRICES, TABLES
from gavel.session import job_folder
from gavel.sinks.store import Store
from tests import pages as P
from tests.compare import spark_rows
from tests.test_sync import AID, FULL, contents, cycle_pages


def latest(rows):
    return max(rows, key=lambda r: (r[1], r[2], r[0] is not None, r[0] or 0), default=(None,))


def test_logged_bids_equal_one_cycle_after_the_other(spark):
    rng = random.Random(8)
    stored, seen = {}, {}
    for lot in range(60):
        # (bid, time, cycle); times may run against the cycles
        stored[lot] = [(rng.choice([None, 1.0, 2.0]), P.at(rng.randint(1, 6), 0), rng.randint(1, 3)) for _ in range(rng.randint(0, 3))]
        seen[lot] = [(rng.choice([None, 1.0, 2.0]), P.at(c - rng.choice([0, 0, 4]), rng.randint(0, 2)), c)
                     for c in range(5, 12) for _ in range(rng.choice([0, 1, 1, 2]))]
    wanted = []
    for lot, readings in seen.items():
        log = list(stored[lot])
        for cycle in range(5, 12):
            last = latest(log)[0]
            new = [r for r in readings if r[2] == cycle and r[0] != last]
            log += new
            wanted += [("A", "1", str(lot), *r) for r in new]
    frame = lambda rows: spark.createDataFrame([("A", "1", str(lot), *r) for lot, some in rows.items() for r in some], LOT_PRICES)
    found = folds.logged_bids(frame(seen), folds.newest_rows(frame(stored), []))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))


def test_written_lots_equal_one_cycle_after_the_other(spark):
    rng = random.Random(9)
    stored, seen, details, wanted = [], [], [], []
    for lot in range(80):
        state = None if rng.random() < 0.4 else [rng.random() < 0.4, rng.random() < 0.4]
        if state:
            stored.append((str(lot), "1", "A", None, None, None, "text" if state[0] else None, None, ["i"] if state[1] else None, None, None))
        for cycle in range(1, 8):
            if rng.random() < 0.3:
                continue
            seen.append(("A", "1", str(lot), 1.0, P.at(cycle, 0), cycle))
            result = None
            if rng.random() < 0.6:
                result = (rng.random() < 0.6, rng.random() < 0.6)
                if not any(result):
                    result = (True, False)
                details.append((cycle, f"u{lot}", P.at(cycle, 1), "1", str(lot), "t" if result[0] else None, ["i"] if result[1] else [], True))
            if state is None:
                action = "insert"
            elif not all(state) and result and not (state[0] and not result[0]) and not (state[1] and not result[1]):
                action = "refresh"
            else:
                continue
            state = list(result or (False, False))
            wanted.append((cycle, "A", "1", str(lot), action))
    found = folds.written_lots(
        spark.createDataFrame(seen, LOT_PRICES), spark.createDataFrame(stored, TABLES["lots"]),
        spark.createDataFrame(details, "cycle_id long, url string, fetched_at timestamp, auction_id string, lot_id string, "
                                       "description string, lot_images array<string>, ok boolean"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def many_cycles(count):
    """Made-up pages of ``count`` cycles: lots come and go, bids rise, details turn up late."""
    rng, rows = random.Random(4), []
    for cycle in range(1, count + 1):
        shown = [lot for lot in "vwxyz" if rng.random() < 0.7]
        lots = [P.lot_link(AID, lot, k, f"{lot} {cycle}", rng.choice(["$5", "$6", "No bids"])) for k, lot in enumerate(shown)]
        details = {lot: rng.choice([(404, None), (200, FULL(lot)), (200, P.detail_page("<p>text</p>", []))]) for lot in shown[:2]}
        rows += cycle_pages(cycle, [P.card(AID, f"Sale {cycle}", "Acme")], lots, details)
    return rows


def jobs_of(spark, name, work):
    spark.sparkContext.setJobGroup(name, name)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_backlog_takes_as_many_jobs_as_a_few_cycles(spark):
    pages = lambda rows: spark.createDataFrame(rows, P.RAW_PAGES_DDL)
    landed = lambda rows: Landed(spark, "unused", pages=pages(rows), checkpointed=True)
    few, many = Store(spark, job_folder(spark, "few")), Store(spark, job_folder(spark, "many"))
    short = jobs_of(spark, "few", lambda: sync_landed_cycles(few, landed(many_cycles(4))))
    long = jobs_of(spark, "many", lambda: sync_landed_cycles(many, landed(many_cycles(40))))
    assert long <= short + 20  # merging the forty steps takes some
    # the same pages, a few cycles at a time
    parts = Store(spark, job_folder(spark, "parts"))
    for start in range(0, 40, 10):
        sync_landed_cycles(parts, landed([r for r in many_cycles(40) if start < r[0] <= start + 10]))
    assert contents(parts) == contents(many)
    assert cycle_stats(many).count() == 40
    assert max(len(parts.parts(name)) for name in ("auction_state", "lots", "lot_prices")) < 16


def test_a_new_cycle_reads_the_index_and_not_the_log(spark, sf0001):
    store = Store(spark, job_folder(spark, "indexed"), sf0001)
    log = store.read("lot_prices")
    store.newest_bids(61)
    files = store.newest_bids(61).inputFiles()
    assert files and all("/newest_bids/" in f for f in files)
    assert spark_rows(store.newest_bids(61)) == spark_rows(folds.newest_rows(log, []))
    # cycles that landed late reach behind the index: it is built anew, from that cycle on
    assert spark_rows(store.newest_bids(15)) == spark_rows(folds.newest_rows(log.where(F.col("cycle_id") < 15), []))
    assert spark_rows(store.newest_bids(61)) == spark_rows(folds.newest_rows(log, []))
