"""Column expressions that clean values read from pages or stored tables.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation and can be used in ``select`` as well as inside
higher-order functions such as ``transform`` and ``filter``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel import BASE_URL

# Largest value of an unsigned 64-bit integer: auction ids above it are invalid.
U64_MAX = 18446744073709551615

# Tolerance below which two bids count as the same amount.
BID_EPSILON = 2.220446049250313e-16

# Marker that opens a lot's location line, and the text that ends it in
# descriptions.
LOCATION_LABEL = "Location of item:"
FINANCING_MARKER = " Thinking of financing?"

# Image placeholder that is never a lot picture.
PLACEHOLDER_IMAGE = "preloader.gif"

# Java's (?U) makes \s match every Unicode White_Space character (no-break
# space, the U+2000 block, U+3000, ...), but not the U+001C..U+001F controls.
_WS_RUN = r"(?U)\s+"
_WS_ENDS = r"(?U)\A\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Collapse every run of Unicode whitespace to one space, trim, empty -> NULL."""
    collapsed = F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))
    return F.nullif(collapsed, F.lit(""))


def trim_unicode(c) -> Column:
    """Trim Unicode whitespace at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), _WS_ENDS, "")


def is_blank(c) -> Column:
    """NULL, empty, or only whitespace."""
    return normalize_text(c).isNull()


def absolute_url(c, base: str = BASE_URL) -> Column:
    """Keep http:// and https:// URLs (case-sensitive); prefix all others with the base.

    Every leading '/' is dropped first, so '//cdn/x' becomes '{base}/cdn/x' and
    '' becomes '{base}/'.  Dot segments are not resolved; NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.startswith("http://") | c.startswith("https://"), c
    ).otherwise(F.concat(F.lit(base.rstrip("/") + "/"), F.regexp_replace(c, "^/+", "")))


def url_param(c, key: str) -> Column:
    """Value of ``key`` in a URL-like string.

    The text after the first occurrence of 'key=' anywhere in the string, up to
    the next '&' or '#' or the end; not decoded.  '' when empty, NULL when
    'key=' does not occur.  So 'said=1&aid=2' gives aid '1'.
    """
    c = _col(c)
    needle = f"{key}="
    return F.when(
        F.instr(c, needle) > 0, F.regexp_extract(c, f"{needle}([^&#]*)", 1)
    )


def parse_bid(c) -> Column:
    """Money text to a non-negative double, or NULL.

    Takes the first run of ASCII digits, commas and dots, drops the commas and
    reads the rest when it is digits with at most one dot: '$1,250' -> 1250,
    'Est. $50' -> NULL (the first run is '.'), '-5' -> 5, '1.2.3' -> NULL.
    """
    run = F.regexp_extract(_col(c), r"[0-9.,]+", 0)
    digits = F.translate(run, ",", "")
    return F.when(
        digits.rlike(r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"), digits.try_cast("double")
    )


def parse_countdown(c) -> Column:
    """Strict whole seconds: optional sign and ASCII digits only, within 64 bits."""
    c = _col(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("long"))


def clean_description(c) -> Column:
    """Flatten the three break spellings and whitespace, keep other markup, empty -> NULL."""
    c = _col(c)
    for brk in ("<br>", "<br/>", "<br />"):
        c = F.replace(c, F.lit(brk), F.lit("\n"))
    c = F.replace(c, F.lit("\r"), F.lit(""))
    return normalize_text(c)


def location_from_description(c) -> Column:
    """Location after the first label in a description, up to the financing line.

    Trims, then removes every trailing dot without trimming again; empty -> NULL.
    """
    c = _col(c)
    start = F.instr(c, LOCATION_LABEL)
    tail = c.substr(start + F.lit(len(LOCATION_LABEL)), F.lit(1 << 30))
    cut = F.substring_index(tail, FINANCING_MARKER, 1)
    cleaned = F.regexp_replace(trim_unicode(cut), r"\.+\z", "")
    return F.when(start > 0, F.nullif(cleaned, F.lit("")))


def clean_image_list(c, base: str = BASE_URL) -> Column:
    """Ordered, distinct, absolute image URLs without placeholders; empty -> NULL."""
    kept = F.filter(_col(c), lambda x: x.isNotNull())
    absolute = F.transform(kept, lambda x: absolute_url(x, base))
    real = F.filter(absolute, lambda x: ~x.contains(PLACEHOLDER_IMAGE))
    distinct = F.array_distinct(real)
    return F.when(F.size(distinct) > 0, distinct)


def storage_images(c) -> Column:
    """Stored form of an image list: an empty list is stored as NULL."""
    c = _col(c)
    return F.when(F.size(c) > 0, c)


def badge_state(badges) -> Column:
    """Title of the last badge whose src contains 's_' (NULL titles included)."""
    hits = F.filter(_col(badges), lambda b: F.coalesce(b["src"], F.lit("")).contains("s_"))
    return F.try_element_at(hits, F.lit(-1))["title"]


def badge_auctioneer(badges) -> Column:
    """Title of the last badge whose src contains 'a_' but not 's_'."""
    def is_auctioneer(b):
        src = F.coalesce(b["src"], F.lit(""))
        return ~src.contains("s_") & src.contains("a_")

    hits = F.filter(_col(badges), is_auctioneer)
    return F.try_element_at(hits, F.lit(-1))["title"]


def numeric_id(c) -> Column:
    """An id read as an unsigned 64-bit number, or NULL when it is not one.

    Accepts ASCII digits with an optional leading '+', leading zeros included,
    up to 18446744073709551615.
    """
    c = _col(c)
    as_number = c.try_cast("decimal(38,0)")
    return F.when(
        c.rlike(r"\A\+?[0-9]+\z") & (as_number <= F.lit(str(U64_MAX)).cast("decimal(38,0)")),
        as_number.cast("decimal(20,0)"),
    )


def truncate_to_second(c) -> Column:
    return F.date_trunc("second", _col(c))


def bid_changed(current, previous) -> Column:
    """Whether a reading belongs in the price log after the previous logged bid.

    A NULL previous bid and no previous row are alike: a value is logged, a
    NULL is not.  After a value, a NULL is logged, and a value only when it
    differs by more than BID_EPSILON.
    """
    cur, prev = _col(current), _col(previous)
    return (
        F.when(prev.isNull(), cur.isNotNull())
        .when(cur.isNull(), F.lit(True))
        .otherwise(F.abs(cur - prev) > F.lit(BID_EPSILON))
    )


def loose_flag(c) -> Column:
    """A flag returned in a loose type: true/t/1 and false/f/0 after trim and lower-case.

    Anything else is NULL; ``loose_flag(c) == True`` treats it as false.
    """
    text = F.lower(trim_unicode(_col(c).cast("string")))
    return F.when(text.isin("true", "t", "1"), F.lit(True)).when(
        text.isin("false", "f", "0"), F.lit(False)
    )


def loose_double(c) -> Column:
    """A bid returned as double, float, integer or numeric text; text that is more than a number is NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), text.try_cast("double"))
