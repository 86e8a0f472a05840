"""From landed pages to records: routing, one parse per page, and cleaning.

``scan_pages`` routes every landed page by its request URL.  ``read_pages``
parses the pages that can yield records exactly once, in an Arrow-batched
``mapInArrow`` stage, keeping only raw strings; every record job below then
derives its columns with built-in expressions from that one parsed table.
Pages are dealt evenly to the parsing tasks first, by a key that repeated
deliveries of a page share, so each task drops its copies before it parses.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import BASE_URL
from gavel.session import ship_package
from gavel.functions import (
    LOCATION_LABEL,
    absolute_url,
    badge_auctioneer,
    badge_state,
    clean_description,
    location_from_description,
    normalize_text,
    parse_bid,
    parse_countdown,
    trim_unicode,
    url_param,
)

S, I, B = T.StringType(), T.IntegerType(), T.BooleanType()


def _arr(*fields):
    return T.ArrayType(T.StructType([T.StructField(n, t, True) for n, t in fields]))


BADGES = _arr(("src", S), ("title", S))
CARDS = _arr(
    ("pos", I), ("href", S), ("img_src", S), ("is_live", B), ("date_text", S), ("title_text", S),
    ("badges", BADGES), ("type_title", S),
)
LINKS = _arr(
    ("pos", I), ("href", S), ("lot_number_text", S), ("img_src", S), ("title_text", S),
    ("bid_text", S), ("time_text", S), ("seconds_raw", S),
)
STRONGS = _arr(("strong_text", S), ("parent_text", S))
IMAGES = _arr(("data_src", S), ("src", S))

PARSED = T.StructType(
    [
        T.StructField("cycle_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("url", S, True),
        T.StructField("status", I, True),
        T.StructField("kind", S, True),
        T.StructField("auction_id", S, True),
        T.StructField("lot_id", S, True),
        T.StructField("digest", S, True),
        T.StructField("cards", CARDS, True),
        T.StructField("links", LINKS, True),
        T.StructField("page_title_text", S, True),
        T.StructField("page_info_text", S, True),
        T.StructField("desc_html", S, True),
        T.StructField("strongs", STRONGS, True),
        T.StructField("images", IMAGES, True),
    ]
)

PAGE_KEY = ["cycle_id", "url", "fetched_at"]
RECORD_KINDS = ("list", "lots", "detail")


def scan_pages(pages: DataFrame) -> DataFrame:
    """Route each landed page to list, lots, detail or other, with the ids its URL carries.

    kind comes from the last path segment before any '?', case-sensitive.
    auction_id is the URL's aid for lots and detail pages; lot_id its lid for
    detail pages.  ok: status 200-299 and html present.  Repeats are kept.
    """
    path = F.split(F.col("url"), r"\?", 2)[0]
    last = F.element_at(F.split(path, "/"), -1)
    kind = (
        F.when(last == "AuctionList.aspx", "list")
        .when(last == "AuctionLots.aspx", "lots")
        .when(last == "LotDetails.aspx", "detail")
        .otherwise("other")
    )
    ok = F.coalesce(F.col("status").between(200, 299) & F.col("html").isNotNull(), F.lit(False))
    return pages.select(
        "cycle_id",
        "fetched_at",
        "url",
        "status",
        kind.alias("kind"),
        F.when(kind.isin("lots", "detail"), url_param("url", "aid")).alias("auction_id"),
        F.when(kind == "detail", url_param("url", "lid")).alias("lot_id"),
        ok.alias("ok"),
        "html",
    )


def url_ids(pages: DataFrame) -> DataFrame:
    """aid and lid of every distinct landed URL."""
    return pages.select("url").distinct().select(
        "url", url_param("url", "aid").alias("aid"), url_param("url", "lid").alias("lid")
    )


# Parsed results kept per task, keyed by page kind and HTML digest: identical
# copies of a page (re-deliveries) are read once per task.  Bounded in entries.
PARSE_CACHE_ENTRIES = 256

# Pages converted to Python objects at a time: bounds a worker's memory
# whatever the Arrow batch size, since pages can be tens of kilobytes.
PAGES_PER_SLICE = 256


def _parse_batches(batches):
    """mapInArrow body: read each page once into raw fields."""
    from collections import OrderedDict

    import pyarrow as pa

    from gavel.operators import markup

    cache: OrderedDict = OrderedDict()
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_PER_SLICE):
            yield _parse_slice(whole.slice(start, PAGES_PER_SLICE), cache, markup, pa)


def _parse_slice(batch, cache, markup, pa):
    """Parse one slice of pages into one output batch."""
    cols = batch.to_pydict()
    out = {name: [] for name in PARSED.fieldNames()}
    for i in range(batch.num_rows):
        for name in ("cycle_id", "fetched_at", "url", "status", "kind", "auction_id", "lot_id", "digest"):
            out[name].append(cols[name][i])
        kind, html, digest = cols["kind"][i], cols["html"][i], cols["digest"][i]
        fields = cache.get((kind, digest))
        if fields is None:
            cards = links = title = pager = desc = strongs = images = None
            doc = markup.parse_document(html)
            if kind == "list":
                cards = markup.read_list_page(doc)
            elif kind == "lots":
                links, title, pager = markup.read_lots_page(doc)
            elif kind == "detail":
                desc, strongs, images = markup.read_detail_page(doc)
            fields = (cards, links, title, pager, desc, strongs, images)
            cache[(kind, digest)] = fields
            if len(cache) > PARSE_CACHE_ENTRIES:
                cache.popitem(last=False)
        else:
            cache.move_to_end((kind, digest))
        for name, value in zip(
            ("cards", "links", "page_title_text", "page_info_text", "desc_html", "strongs", "images"), fields
        ):
            out[name].append(value)
    return pa.RecordBatch.from_pydict(out, schema=_arrow_schema())


_ARROW_SCHEMAS: list = []


def _arrow_schema():
    """Arrow form of PARSED, built once per Python worker."""
    if not _ARROW_SCHEMAS:
        from pyspark.sql.pandas.types import to_arrow_schema

        _ARROW_SCHEMAS.append(to_arrow_schema(PARSED, timestamp_utc=True))
    return _ARROW_SCHEMAS[0]


# Landed pages per parse task: seconds of work, however many pages there are and however small they compress.
PAGES_PER_TASK = 2000


# What tells one landed page from another; rows equal in all of these are repeated deliveries.
DELIVERY = ["cycle_id", "fetched_at", "url", "status", "digest"]


def distinct_pages(pages: DataFrame, tasks: int) -> DataFrame:
    """One row per distinct landed page, dealt evenly to ``tasks`` whatever files the pages landed in.

    Pages of one kind lie together: the later polls of a site fetch lots pages
    but few detail pages.  Parsed where they are read, most would fall to a few
    tasks.  Copies meet in one task, so removing them takes no further shuffle.
    """
    keyed = pages.withColumn("delivery", F.struct(*DELIVERY))
    return keyed.repartition(tasks, "delivery").dropDuplicates(["delivery"]).drop("delivery")


def read_pages(spark: SparkSession, routed: DataFrame, kinds: tuple[str, ...] = RECORD_KINDS) -> DataFrame:
    """Parse every distinct page of the given kinds that was fetched successfully, once.

    The result holds the page columns, a digest of the HTML and the raw fields
    of its kind; the HTML itself is dropped.  The kind filter runs before the
    Python stage, so a job reading lots pages never parses detail pages.
    Records are cleaned in the task that parsed their page; a job that reads
    them in several steps writes them first, or each step parses again.
    The pages are counted first, by their URLs alone, to size the tasks.
    """
    ship_package(spark)
    wanted = routed.where(F.col("kind").isin(*kinds))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(wanted.count() / PAGES_PER_TASK))
    todo = wanted.where("ok").select(
        "cycle_id", "fetched_at", "url", "status", "kind", "auction_id", "lot_id",
        F.sha2("html", 256).alias("digest"), "html",
    )
    return distinct_pages(todo, tasks).mapInArrow(_parse_batches, PARSED)


def auction_record(c: F.Column, base: str = BASE_URL) -> F.Column:
    """The auction record of one parsed card (a struct column or lambda variable)."""
    aid = url_param(c["href"], "aid")
    return F.struct(
        aid.alias("auction_id"),
        normalize_text(c["title_text"]).alias("title"),
        normalize_text(c["date_text"]).alias("date"),
        badge_state(c["badges"]).alias("state"),
        badge_auctioneer(c["badges"]).alias("auctioneer"),
        c["type_title"].alias("auction_type"),
        c["is_live"].alias("is_live"),
        absolute_url(c["img_src"], base).alias("image_url"),
        absolute_url(c["href"], base).alias("details_url"),
        F.concat(F.lit(f"{base}/AuctionLots.aspx?smode=0&aid="), aid).alias("lots_url"),
    )


def lot_record(link: F.Column, auction_id: F.Column, base: str = BASE_URL) -> F.Column:
    """The lot record of one parsed lot link, before enrichment."""
    return F.struct(
        auction_id.alias("auction_id"),
        url_param(link["href"], "lid").alias("lot_id"),
        normalize_text(link["lot_number_text"]).alias("lot_number"),
        normalize_text(link["title_text"]).alias("title"),
        parse_bid(normalize_text(link["bid_text"])).alias("current_bid"),
        normalize_text(link["time_text"]).alias("time_remaining"),
        parse_countdown(link["seconds_raw"]).alias("seconds_remaining"),
        absolute_url(link["img_src"], base).alias("image_url"),
        absolute_url(link["href"], base).alias("lot_url"),
    )


def extract_sales(pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """One auction record per card of the (distinct, parsed) list pages."""
    cards = pages.where(F.col("kind") == "list").select(*PAGE_KEY, F.explode("cards").alias("c"))
    return cards.select(*PAGE_KEY, F.col("c.pos").alias("pos"), auction_record(F.col("c"), base).alias("r")).select(
        *PAGE_KEY, "pos", "r.*"
    )


def pivot_badges(pages: DataFrame) -> DataFrame:
    """Each card's badges as (src, title), with the state and auctioneer they set."""
    cards = pages.where(F.col("kind") == "list").select(*PAGE_KEY, F.explode("cards").alias("c"))
    return cards.select(
        *PAGE_KEY,
        F.col("c.pos").alias("pos"),
        F.col("c.badges").alias("badges"),
        badge_state("c.badges").alias("state"),
        badge_auctioneer("c.badges").alias("auctioneer"),
    )


def extract_lots(pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """One lot record per lot link of the (distinct, parsed) lots pages."""
    links = pages.where(F.col("kind") == "lots").select(*PAGE_KEY, "auction_id", F.explode("links").alias("l"))
    return links.select(
        *PAGE_KEY, F.col("l.pos").alias("pos"), lot_record(F.col("l"), F.col("auction_id"), base).alias("r")
    ).select(*PAGE_KEY, "pos", "r.*")


def extract_page_meta(pages: DataFrame) -> DataFrame:
    """Title, pager text and lot-link count of every distinct lots page."""
    return pages.where(F.col("kind") == "lots").select(
        *PAGE_KEY,
        "auction_id",
        normalize_text("page_title_text").alias("page_title"),
        normalize_text("page_info_text").alias("page_info"),
        F.size("links").cast("long").alias("lot_links"),
    )


def _labelled_location(strongs) -> F.Column:
    """Location from the first label strong whose parent holds more than the label.

    Walking the label strongs in order, a parent whose text is exactly the
    label is passed over; the first other parent decides: its text after the
    label when it starts with the label, otherwise no location at all.
    """
    candidates = F.filter(
        strongs,
        lambda s: (normalize_text(s["strong_text"]) == F.lit(LOCATION_LABEL))
        & s["parent_text"].isNotNull()
        & (normalize_text(s["parent_text"]) != F.lit(LOCATION_LABEL)),
    )
    parent = normalize_text(F.try_element_at(candidates, F.lit(1))["parent_text"])
    rest = trim_unicode(parent.substr(F.lit(len(LOCATION_LABEL) + 1), F.lit(1 << 30)))
    return F.when(parent.startswith(LOCATION_LABEL), rest)


def _gallery(images, base: str) -> F.Column:
    """data-src then src of each gallery image, absolute, placeholders out, first kept."""
    pairs = F.flatten(F.transform(images, lambda i: F.array(i["data_src"], i["src"])))
    present = F.filter(pairs, lambda u: u.isNotNull())
    absolute = F.transform(present, lambda u: absolute_url(u, base))
    return F.array_distinct(F.filter(absolute, lambda u: ~u.contains("preloader.gif") & (u != F.lit(""))))


def extract_lot_details(pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Description, location and gallery of every distinct detail page; ok when any is present."""
    details = pages.where(F.col("kind") == "detail").select(
        *PAGE_KEY,
        "auction_id",
        "lot_id",
        clean_description("desc_html").alias("description"),
        "strongs",
        F.coalesce(_gallery(F.col("images"), base), F.array().cast("array<string>")).alias("lot_images"),
    )
    located = details.withColumn(
        "location", F.coalesce(_labelled_location(F.col("strongs")), location_from_description("description"))
    )
    return located.select(
        *PAGE_KEY,
        "auction_id",
        "lot_id",
        "description",
        "location",
        "lot_images",
        (F.col("description").isNotNull() | F.col("location").isNotNull() | (F.size("lot_images") > 0)).alias("ok"),
    )


def page_rejects(routed: DataFrame, pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Distinct landed pages of kind list, lots or detail that yield no records, with why.

    'http' for a failed fetch; 'no_auctions', 'no_lots' or 'no_details' for a
    fetched page with nothing to extract.  Pages of kind other are never rejects.
    """
    failed = (
        routed.where(~F.col("ok") & F.col("kind").isin(*RECORD_KINDS))
        .select("cycle_id", "url", "fetched_at", "status", "kind", F.sha2("html", 256).alias("digest"))
        .dropDuplicates(DELIVERY)
        .select("cycle_id", "url", "fetched_at", "status", "kind", F.lit("http").alias("reason"))
    )
    details_ok = extract_lot_details(pages, base).select(*PAGE_KEY, F.col("ok").alias("detail_ok"))
    empty = (
        pages.select(*PAGE_KEY, "status", "kind", "cards", "links")
        .join(details_ok, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            "status",
            "kind",
            F.when((F.col("kind") == "list") & (F.coalesce(F.size("cards"), F.lit(0)) <= 0), "no_auctions")
            .when((F.col("kind") == "lots") & (F.coalesce(F.size("links"), F.lit(0)) <= 0), "no_lots")
            .when((F.col("kind") == "detail") & ~F.coalesce(F.col("detail_ok"), F.lit(False)), "no_details")
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .select("cycle_id", "url", "fetched_at", "status", "kind", "reason")
    )
    return failed.unionByName(empty)


def bid_text_audit(pages: DataFrame) -> DataFrame:
    """Every distinct bid text shown on lots pages and the amount it reads as."""
    texts = pages.where(F.col("kind") == "lots").select(
        F.explode("links").alias("l")
    ).select(normalize_text("l.bid_text").alias("bid_text")).where(F.col("bid_text").isNotNull())
    return texts.distinct().select("bid_text", parse_bid("bid_text").alias("bid"))


def countdown_audit(pages: DataFrame) -> DataFrame:
    """Every distinct countdown attribute on lots pages and the whole seconds it reads as."""
    raw = pages.where(F.col("kind") == "lots").select(
        F.explode("links").alias("l")
    ).select(F.col("l.seconds_raw").alias("seconds_raw")).where(F.col("seconds_raw").isNotNull())
    return raw.distinct().select("seconds_raw", parse_countdown("seconds_raw").alias("seconds_remaining"))
