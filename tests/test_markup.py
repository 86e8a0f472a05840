"""The per-page reader: tree construction rules and the three page kinds.

All pages here are made up for the test, in the shapes the site uses.
"""

from gavel.operators import markup

def lot_links(*inner: str) -> str:
    return "".join(f"<a href='LotDetails.aspx?aid=31&lid={k}'>{body}</a>" for k, body in enumerate(inner, 1))


def read_lots(html: str) -> list[dict]:
    return markup.read_lots_page(markup.parse_document(html))[0]


def test_cards_need_a_link_with_an_id():
    card = "<section class='wide auction_list_item'>{}</section>"
    page = card.format("nothing to follow") + card.format("<a href='AuctionDetails.aspx?aid='>blank</a>") + card.format(
        "<a href='AuctionDetails.aspx?aid=31'><div class=auct_title><h1>Farm <i>clearing</i> sale</h1></div></a>")
    cards = markup.read_list_page(markup.parse_document(page))
    assert [c["href"] for c in cards if c["title_text"]] == ["AuctionDetails.aspx?aid=31"]
    assert " ".join(cards[-1]["title_text"].split()) == "Farm clearing sale"
    assert cards[-1]["is_live"] is False and cards[-1]["badges"] == []


def test_stray_quotes_lose_no_lot():
    for stray in ('title="12" pipe"', "alt=it's", 'alt="x""', "data-size=5'", '"'):
        page = lot_links(f"<img {stray}><div class=lot_desc_1><h1>Pipe</h1></div>", "<b>two</b>", "three")
        lots = read_lots(page)
        assert len(lots) == 3, stray
        assert lots[0]["title_text"].strip() == "Pipe", stray


def test_references_in_attributes_need_an_end():
    doc = markup.parse_document('<a href="?lid=5&copy=1&reg=2&amp;x=&lt;&notit&#65;&copy">x</a>')
    link = next(n for n in markup.elements(doc) if n.tag == "a")
    assert link.attrs["href"] == "?lid=5&copy=1&reg=2&x=<&notitA\u00a9"


def test_only_three_equal_open_elements_are_reopened():
    doc = markup.parse_document("<p>" + "<b>" * 5 + "one<p>two")
    second = [n for n in markup.elements(doc) if n.tag == "p"][1]
    assert markup.inner_html(second) == "<b><b><b>two</b></b></b>"


def test_deeply_nested_pages_are_read_whole():
    depth = 5000
    doc = markup.parse_document('<div class="label">Description:</div><div class="value">' + "<span>" * depth + "deep")
    description, _, _ = markup.read_detail_page(doc)
    assert description == "<span>" * depth + "deep" + "</span>" * depth


def test_gallery_images_keep_both_addresses():
    page = "<div class='carousel-inner'><p><img src=one.webp data-src=two.webp></p><img alt=none></div><img src=outside.webp>"
    _, _, images = markup.read_detail_page(markup.parse_document(page))
    assert images == [{"data_src": "two.webp", "src": "one.webp"}, {"data_src": None, "src": None}]


def test_unclosed_bold_reopens_in_next_paragraph():
    html = (
        '<div class="label">Description:</div><div class="value"><p><b>Title<br>text'
        "<p><strong>Location of item:</strong> Adelaide</div>"
    )
    doc = markup.parse_document(html)
    desc, strongs, _ = markup.read_detail_page(doc)
    assert desc == "<p><b>Title<br>text</b></p><p><b><strong>Location of item:</strong> Adelaide</b></p>"
    assert strongs[0]["parent_text"] == "Location of item:  Adelaide"


def test_block_start_closes_paragraph_and_void_elements():
    doc = markup.parse_document("<p>one<div>two</div><img src=a><br>three")
    body = doc.children[0].children[1]
    assert [c.tag for c in body.children if isinstance(c, markup.Node)] == ["p", "div", "img", "br"]


def test_entities_and_serialization():
    doc = markup.parse_document('<div class="value">a &amp; b&nbsp;c <i title="x&quot;y">z</i></div>')
    node = next(n for n in markup.elements(doc) if n.tag == "div")
    assert markup.inner_html(node) == 'a &amp; b&nbsp;c <i title="x&quot;y">z</i>'


def test_misnested_formatting_end_tag():
    doc = markup.parse_document('<div class="value"><b>1<p>2</b>3</p></div>')
    div = next(n for n in markup.elements(doc) if n.tag == "div")
    assert markup.inner_html(div) == "<b>1</b><p><b>2</b>3</p>"


def test_valueless_and_repeated_attributes():
    doc = markup.parse_document('<img class="a" class="b" src>')
    img = next(n for n in markup.elements(doc) if n.tag == "img")
    assert img.attrs == {"class": "a", "src": ""}


TRICKY = [
    # Made-up markup with constructs the tokenizer must get right.
    '<div class=value data-x=1 title="a > b">x &amp; y &lt; z</div>',
    "<p>one<!-- a <b>comment</b> -->two<!---->three</p>",
    "<script>if (a < b) { document.write('<p>'); }</script><p>after</p>",
    '<a href="LotDetails.aspx?aid=1&amp;lid=2">x</a><a href=\'y\'>y</a>',
    "<p>5 < 6 and 7 <3</p><br/><img src=a.png alt=''>",
    "<!DOCTYPE html><?xml stray?><div>ok</div></nope><p>last",
    "<DIV CLASS=Value>Upper</DIV><b>1<p>2</b>3</p>",
]


def _shape(node):
    if isinstance(node, str):
        return node
    if isinstance(node, markup.Comment):
        return ("#comment", node.data)
    return (node.tag, tuple(sorted(node.attrs.items())), tuple(_shape(c) for c in node.children))


def test_tokenizer_matches_standard_library_on_tricky_markup():
    for html in TRICKY:
        assert _shape(markup.parse_document(html)) == _shape(markup.parse_document_stdlib(html)), html


def test_title_text_is_not_markup():
    # HTML5 reads a title's content as text, entities decoded.
    doc = markup.parse_document("<title>A &amp; B <i>not a tag</i></title><p>x</p>")
    title = next(n for n in markup.elements(doc) if n.tag == "title")
    assert title.children == ["A & B <i>not a tag</i>"]


def test_equal_tags_are_read_once():
    first, second, other = markup.elements(markup.parse_document(
        "<i class=lot_num_1 title='a &amp; b'>1</i><i class=lot_num_1 title='a &amp; b'>2</i><i class=lot_num_2>3</i>").children[0].children[1])
    assert first.attrs == {"class": "lot_num_1", "title": "a & b"} and first.attrs is second.attrs
    assert other.attrs == {"class": "lot_num_2"}
