"""Value cases of the cleaning expressions, evaluated by Spark."""

import pytest
from pyspark.sql import functions as F

from gavel import functions as G

BASE = "https://sales.example"


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def evaluate(spark, expr, values, kind="string"):
    df = one_column(spark, values, kind).select(F.col("v"), expr(F.col("v")).alias("r"))
    return {row["v"]: row["r"] for row in df.collect()}


def test_normalize_text(spark):
    out = evaluate(spark, G.normalize_text, ["1 ,250", "a  b", "  \t\n ", "x y ", "a\x1cb", None])
    assert out["1 ,250"] == "1 ,250"
    assert out["a  b"] == "a b"
    assert out["  \t\n "] is None
    assert out["x y "] == "x y"
    assert out["a\x1cb"] == "a\x1cb"
    assert out[None] is None


def test_absolute_url(spark):
    out = evaluate(spark, G.absolute_url, ["/a", "a", "//cdn/x", "", "HTTP://x", "https://h/p", None])
    assert out["/a"] == f"{BASE}/a"
    assert out["a"] == f"{BASE}/a"
    assert out["//cdn/x"] == f"{BASE}/cdn/x"
    assert out[""] == f"{BASE}/"
    assert out["HTTP://x"] == f"{BASE}/HTTP://x"
    assert out["https://h/p"] == "https://h/p"
    assert out[None] is None


def test_url_param(spark):
    out = evaluate(
        spark, lambda c: G.url_param(c, "aid"),
        ["?smode=0&aid=67956#x", "?lid=5", "?said=1&aid=2", "?aid=", "?aid=1%32", "?AID=5"],
    )
    assert out["?smode=0&aid=67956#x"] == "67956"
    assert out["?lid=5"] is None
    assert out["?said=1&aid=2"] == "1"
    assert out["?aid="] == ""
    assert out["?aid=1%32"] == "1%32"
    assert out["?AID=5"] is None


@pytest.mark.parametrize(
    "text,bid",
    [
        ("$1,250", 1250.0), ("AUD 99.95 incl GST", 99.95), ("No bids", None), ("Est. $50", None),
        ("1.2.3", None), (",", None), ("-5", 5.0), ("5.", 5.0), (".5", 0.5), ("1e3", 1.0),
        ("1 250", 1.0), ("1.250,50", 1.2505), ("1 ,250", 1.0), (None, None), ("", None),
    ],
)
def test_parse_bid(spark, text, bid):
    assert evaluate(spark, G.parse_bid, [text])[text] == bid


def test_parse_countdown(spark):
    out = evaluate(spark, G.parse_countdown, ["+5", "-5", "1.5", " 12 ", "12 ", "", "99999999999999999999", "7"])
    assert out == {"+5": 5, "-5": -5, "1.5": None, " 12 ": None, "12 ": None, "": None,
                   "99999999999999999999": None, "7": 7}


def test_clean_description(spark):
    out = evaluate(spark, G.clean_description, ["<p>a<br>b</p>", "<br>", "a<br/>b<br />c\r\nd", "<BR>x", None])
    assert out["<p>a<br>b</p>"] == "<p>a b</p>"
    assert out["<br>"] is None
    assert out["a<br/>b<br />c\r\nd"] == "a b c d"
    assert out["<BR>x"] == "<BR>x"
    assert out[None] is None


def test_location_from_description(spark):
    out = evaluate(
        spark, G.location_from_description,
        [
            "Location of item: Perth. Thinking of financing? x",
            "Location of item:  Hobart...  ",
            "no marker",
            "Location of item: ...",
            "location of item: lower",
        ],
    )
    assert out["Location of item: Perth. Thinking of financing? x"] == "Perth"
    assert out["Location of item:  Hobart...  "] == "Hobart"
    assert out["no marker"] is None
    assert out["Location of item: ..."] is None
    assert out["location of item: lower"] is None


def test_clean_image_list(spark):
    df = spark.createDataFrame(
        [(1, ["b", "/ui/preloader.gif", "a", "b", None, "https://x/b"]), (2, []), (3, None), (4, ["/preloader.gif"])],
        "id int, imgs array<string>",
    )
    out = {r["id"]: r["r"] for r in df.select("id", G.clean_image_list("imgs").alias("r")).collect()}
    assert out[1] == [f"{BASE}/b", f"{BASE}/a", "https://x/b"]
    assert out[2] is None and out[3] is None and out[4] is None


def test_badges(spark):
    df = spark.createDataFrame(
        [
            (1, [("/s_qld.png", "Queensland"), ("/a_acme.png", "Acme")]),
            (2, [("/a_sales_co.png", "Sales Co")]),
            (3, [("/a_acme.png", "Acme"), ("/a_other.png", None)]),
            (4, [(None, "x"), ("/other.png", "y")]),
        ],
        "id int, badges array<struct<src:string,title:string>>",
    )
    out = {
        r["id"]: (r["state"], r["auctioneer"])
        for r in df.select("id", G.badge_state("badges").alias("state"), G.badge_auctioneer("badges").alias("auctioneer")).collect()
    }
    assert out[1] == ("Queensland", "Acme")
    assert out[2] == ("Sales Co", None)
    assert out[3] == (None, None)
    assert out[4] == (None, None)


def test_numeric_id(spark):
    out = evaluate(spark, G.numeric_id, ["0200123", "+7", "18446744073709551615", "18446744073709551616", "12a", "", "-1"])
    assert int(out["0200123"]) == 200123
    assert int(out["+7"]) == 7
    assert int(out["18446744073709551615"]) == 18446744073709551615
    assert out["18446744073709551616"] is None
    assert out["12a"] is None and out[""] is None and out["-1"] is None


def test_bid_changed(spark):
    df = spark.createDataFrame(
        [(None, None), (100.0, 100.0), (100.0, None), (None, 100.0), (100.0, 100.5)], "cur double, prev double"
    )
    got = [r["c"] for r in df.select(G.bid_changed("cur", "prev").alias("c")).collect()]
    assert got == [False, False, True, True, True]


def test_loose_flag(spark):
    out = evaluate(spark, G.loose_flag, ["T", "1", "f", "yes", " true ", "0", None])
    assert out == {"T": True, "1": True, "f": False, "yes": None, " true ": True, "0": False, None: None}
