"""Jobs over the landed pages of one data folder, optionally with the stored tables.

``Landed`` builds the shared steps once per job: routing, the single parse of
every page, and the auction, lot and detail records.  Its DataFrames are lazy
and parse pages each time they are read: jobs that read pages or records in
several steps write them first (``checkpointed``, ``materialize``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import BASE_URL
from gavel.operators import extract, lots, prices
from gavel.session import discard, materialize
from gavel.sources.tables import read_table


class Landed:
    """Records derived from the landed pages of ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: str = BASE_URL,
        pages: DataFrame | None = None,
        checkpointed: bool = False,
        cycle: int | None = None,
        kinds: tuple[str, ...] = extract.RECORD_KINDS,
    ):
        """``checkpointed`` parses once and keeps the parsed pages in the shared
        checkpoint folder until ``release``, for jobs that run several actions or
        write tables.  ``cycle`` and ``kinds`` limit what is read and parsed."""
        self.spark = spark
        self.folder = folder
        self.base = base
        self._raw = pages
        self.checkpointed = checkpointed
        self.cycle = cycle
        self.kinds = kinds
        self.made: list[str] = []
        self._parsed: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def routed(self) -> DataFrame:
        raw = self._raw if self._raw is not None else self.table("raw_pages")
        return extract.scan_pages(raw if self.cycle is None else raw.where(F.col("cycle_id") == self.cycle))

    def release(self) -> None:
        """Remove the parsed pages; nothing may read this object's records afterwards."""
        discard(self.spark, self.made)
        self._parsed.clear()

    def pages_of(self, kind: str) -> DataFrame:
        """Distinct parsed pages of one kind (list, lots or detail), parsed once per job.

        A lazy job parses only the kind it asks for.  A checkpointed job
        parses all of its kinds in one pass and keeps what each task parsed as
        one file: every kind is spread over all files, so later steps are as
        even as the parse, and columns of other kinds cost them nothing.
        """
        if self.checkpointed:
            if "all" not in self._parsed:
                parsed = extract.read_pages(self.spark, self.routed, self.kinds)
                self._parsed["all"] = materialize(parsed, "parsed-pages", made=self.made)
            return self._parsed["all"].where(F.col("kind") == kind)
        if kind not in self._parsed:
            self._parsed[kind] = extract.read_pages(self.spark, self.routed, (kind,))
        return self._parsed[kind]

    @cached_property
    def pages(self) -> DataFrame:
        """Distinct parsed pages of every record kind."""
        return self.pages_of("list").unionByName(self.pages_of("lots")).unionByName(self.pages_of("detail"))

    @cached_property
    def sales(self) -> DataFrame:
        return extract.extract_sales(self.pages_of("list"), self.base)

    @cached_property
    def lots(self) -> DataFrame:
        return extract.extract_lots(self.pages_of("lots"), self.base)

    @cached_property
    def details(self) -> DataFrame:
        return extract.extract_lot_details(self.pages_of("detail"), self.base)

    @cached_property
    def observations(self) -> DataFrame:
        return lots.bid_observations(self.lots, self.sales)

    def written_observations(self) -> DataFrame:
        """The observations as a scratch table, for queries that read them more than once."""
        return materialize(self.observations, "observations")

    @cached_property
    def enriched(self) -> DataFrame:
        return lots.enrich_lots(self.lots, self.details)

    @cached_property
    def storage_rows(self) -> DataFrame:
        return lots.to_storage_rows(self.enriched, self.sales)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page routed to list, lots, detail or other, with its URL ids."""
    return Landed(spark, folder).routed


def extract_url_ids(spark: SparkSession, folder: str) -> DataFrame:
    """aid and lid of every distinct landed URL."""
    return extract.url_ids(Landed(spark, folder).table("raw_pages"))


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One auction record per card on the landed list pages."""
    return Landed(spark, folder).sales


def extract_lots(spark: SparkSession, folder: str) -> DataFrame:
    """One lot record per lot link on the landed lots pages."""
    return Landed(spark, folder).lots


def extract_page_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Title, pager text and lot-link count of every landed lots page."""
    return extract.extract_page_meta(Landed(spark, folder).pages_of("lots"))


def extract_lot_details(spark: SparkSession, folder: str) -> DataFrame:
    """Description, location and gallery of every landed detail page."""
    return Landed(spark, folder).details


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that fail, with the reason."""
    landed = Landed(spark, folder)
    return extract.page_rejects(landed.routed, landed.pages, landed.base)


def parse_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct bid text on landed lots pages and the amount it reads as."""
    return extract.bid_text_audit(Landed(spark, folder).pages_of("lots"))


def parse_countdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct countdown attribute on landed lots pages and its whole seconds."""
    return extract.countdown_audit(Landed(spark, folder).pages_of("lots"))


def pivot_badges(spark: SparkSession, folder: str) -> DataFrame:
    """Each auction card's badges with the state and auctioneer they set."""
    return extract.pivot_badges(Landed(spark, folder).pages_of("list"))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One auction record per cycle and auction id."""
    return lots.distinct_keys(Landed(spark, folder).sales)


def eligible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each cycle's sales with the reason a sync would skip them, if any."""
    landed = Landed(spark, folder)
    return lots.eligible_sales(landed.sales, landed.lots).drop("numeric_id")


def extract_bid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Bid observation rows from the landed lots pages."""
    return Landed(spark, folder).observations


def attach_auctioneer(spark: SparkSession, folder: str) -> DataFrame:
    """Lots seen on lots pages with their auction card's auctioneer."""
    landed = Landed(spark, folder)
    return lots.attach_auctioneer(landed.lots, landed.sales).select(
        "cycle_id", "url", "fetched_at", "pos", "auctioneer", "auction_id", "lot_id", "lot_number", "title",
        "current_bid", "time_remaining", "seconds_remaining", "image_url", "lot_url",
    )


def resolve_auctioneer(spark: SparkSession, folder: str) -> DataFrame:
    """Strict auctioneer of each watched auction in each cycle's listing."""
    landed = Landed(spark, folder)
    return lots.resolve_auctioneer(landed.sales, landed.table("watchlist"))


def enrich_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Lots seen on lots pages, completed from their detail pages of the same cycle."""
    return Landed(spark, folder).enriched


def to_storage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seen lots projected to stored lot rows."""
    return Landed(spark, folder).storage_rows.select(
        "cycle_id", "lot_id", "auction_id", "auctioneer", "lot_number", "title", "image_url", "description",
        "location", "lot_images", "url", "scraped_at",
    )


def detail_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Per cycle, the seen lots whose detail page must be fetched."""
    landed = Landed(spark, folder)
    return lots.detail_worklist(landed.written_observations(), landed.table("lots"), landed.base).select(
        "cycle_id", "auctioneer", "auction_id", "lot_id", "is_new", "detail_url"
    )


def guard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored, incomplete seen lot may take its new detail result."""
    landed = Landed(spark, folder)
    return lots.guard_refresh(landed.written_observations(), landed.table("lots"), landed.details)


def classify_lot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, refresh or leave, for each lot seen in a cycle."""
    landed = Landed(spark, folder)
    return lots.classify_lot_changes(landed.written_observations(), landed.table("lots"), landed.details)


def changed_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed cycle, the readings that differ from the lot's last recorded bid."""
    landed = Landed(spark, folder)
    return prices.changed_bids(landed.written_observations(), landed.table("lot_prices"), restrict_to_observed=True)


def select_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each cycle's auction records that a sync selects: those on the watch list (exact ids)."""
    from gavel.plans.sync import select_sales as select

    landed = Landed(spark, folder)
    return select(lots.distinct_keys(landed.sales), allow=landed.table("watchlist"))


def auction_list_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per list page with cards: the total and the auction records in page order."""
    from gavel.operators import reports

    landed = Landed(spark, folder)
    return reports.auction_list_report(landed.pages_of("list"), landed.base).select(
        "cycle_id", "url", "fetched_at", "report.total", "report.auctions"
    )


def lot_list_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per lots page with lot links: page title, pager text, total and the enriched lots in page order."""
    from gavel.operators import reports

    landed = Landed(spark, folder, checkpointed=True, kinds=("lots", "detail"))
    report = materialize(reports.lot_list_report(landed.pages_of("lots"), landed.enriched).select(
        "cycle_id", "url", "fetched_at", "report.*"
    ), "lot-list-report")
    landed.release()
    return report
