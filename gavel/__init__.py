"""gavel: Spark jobs that track online sales, their lots and their bids.

The package turns landed web pages of an auction site into records, keeps
current-state tables (sales, lots) and an append-only log of bid changes,
and reports the latest bid on every lot of a live sale.  Everything is a
DataFrame job: built-in expressions for cleaning, joins and windows for state,
Structured Streaming for continuous updates.  Only the HTML reading step runs
Python, once per page, inside an Arrow-batched ``mapInArrow`` stage.

Modules
-------
``schemas``      declared schemas of every table and record
``session``      session defaults and the shared checkpoint folder
``functions``    column expressions (text, URLs, bids, countdowns, images)
``sources``      readers for landed pages and stored tables
``operators``    DataFrame -> DataFrame steps (extraction, lots, prices)
``sinks``        table writes (upserts, appends, exports, JDBC publication)
``plans``        whole jobs over a folder of tables
``streaming``    Structured Streaming jobs
"""

BASE_URL = "https://sales.example"

__all__ = ["BASE_URL"]
