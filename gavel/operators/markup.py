"""Reading one landed page into raw fields: the per-page Python helper.

Pages are read with the standard library's tokenizer and a small tree builder
that follows the HTML5 tree-construction rules the site's markup needs:
implied html/head/body, void elements, ``p`` closed by block starts,
``li`` closing ``li``, re-opening of unclosed formatting elements (``b``,
``strong``...) in the next block, and the adoption agency for misnested
formatting end tags.  Tables, forms, templates and foreign content are
outside those rules; they are kept as plain elements.

Only the fixed patterns of the three page kinds are looked up, and values are
returned raw (text nodes joined with one space, attributes as written).  All
cleaning happens afterwards in Spark expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape as _unescape
from html.entities import html5
from html.parser import HTMLParser

VOID = frozenset(
    "area base basefont bgsound br col embed hr img input keygen link meta param source track wbr".split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre listing
    form table hr xmp plaintext""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption
    center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame
    frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing
    main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre script
    search section select source style summary table tbody td template textarea tfoot th thead
    title tr track ul wbr xmp""".split()
)
SCOPE = frozenset("applet caption html table td th marquee object template #document".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
HEAD_TAGS = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
RAW_TEXT = frozenset("style script xmp iframe noembed noframes plaintext".split())
_ASCII_WS = re.compile(r"[ \t\n\f\r]+")
# Python's \s covers every Unicode whitespace character (and a few controls),
# so this keeps every strong whose normalized text can be the location label.
_LABEL_LIKE = re.compile(r"Location\s+of\s+item:")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict | None = None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children: list = []
        self.parent: Node | None = None

    def append(self, child) -> None:
        if isinstance(child, str):
            if self.children and isinstance(self.children[-1], str):
                self.children[-1] += child
                return
        else:
            child.parent = self
        self.children.append(child)

    def detach(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None

    def copy(self) -> "Node":
        return Node(self.tag, dict(self.attrs))


class Comment:
    __slots__ = ("data", "parent")

    def __init__(self, data: str):
        self.data = data
        self.parent = None


class TreeBuilder(HTMLParser):
    """Builds a document tree from tokens, under the HTML5 rules listed above."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.document = Node("#document")
        self.html = Node("html")
        self.head = Node("head")
        self.body = Node("body")
        self.document.append(self.html)
        self.html.append(self.head)
        self.stack: list[Node] = [self.document, self.html, self.head]
        self.in_head = True
        self.formatting: list[Node] = []

    # -- helpers ---------------------------------------------------------
    @property
    def current(self) -> Node:
        return self.stack[-1]

    def _leave_head(self) -> None:
        if self.in_head:
            while self.current is not self.html:
                self.stack.pop()
            self.html.append(self.body)
            self.stack.append(self.body)
            self.in_head = False

    def _on_stack(self, node: Node) -> bool:
        return node in self.stack

    def _in_scope(self, tag: str, boundary=SCOPE) -> bool:
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def _node_in_scope(self, target: Node) -> bool:
        for node in reversed(self.stack):
            if node is target:
                return True
            if node.tag in SCOPE:
                return False
        return False

    def _implied_end(self, exclude: str | None = None) -> None:
        while self.current.tag in IMPLIED_END and self.current.tag != exclude:
            self.stack.pop()

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            node = self.stack.pop()
            if node.tag in tags:
                return

    def _close_p(self) -> None:
        self._implied_end("p")
        self._pop_until({"p"})

    def _insert(self, tag: str, attrs: dict, push: bool = True) -> Node:
        node = Node(tag, attrs)
        node.parent = self.stack[-1]
        node.parent.children.append(node)
        if push:
            self.stack.append(node)
        return node

    def _reconstruct(self) -> None:
        afe = self.formatting
        if not afe or afe[-1] in self.stack:
            return
        i = len(afe) - 1
        while i > 0 and not self._on_stack(afe[i - 1]):
            i -= 1
        for j in range(i, len(afe)):
            new = afe[j].copy()
            self.current.append(new)
            self.stack.append(new)
            afe[j] = new

    def _remove_formatting(self, node: Node) -> None:
        self.formatting = [n for n in self.formatting if n is not node]

    def _any_other_end(self, tag: str) -> None:
        for idx in range(len(self.stack) - 1, 0, -1):
            node = self.stack[idx]
            if node.tag == tag:
                self._implied_end(tag)
                del self.stack[idx:]
                return
            if node.tag in SPECIAL:
                return

    def _adoption(self, tag: str) -> None:
        cur = self.current
        if cur.tag == tag:
            if cur not in self.formatting:
                self.stack.pop()
                return
            if self.formatting[-1] is cur:  # properly nested
                self.stack.pop()
                self.formatting.pop()
                return
        for _ in range(8):
            fe = next((n for n in reversed(self.formatting) if n.tag == tag), None)
            if fe is None:
                self._any_other_end(tag)
                return
            if not self._on_stack(fe):
                self._remove_formatting(fe)
                return
            if not self._node_in_scope(fe):
                return
            fe_idx = next(i for i, n in enumerate(self.stack) if n is fe)
            furthest = next((n for n in self.stack[fe_idx + 1:] if n.tag in SPECIAL), None)
            if furthest is None:
                del self.stack[fe_idx:]
                self._remove_formatting(fe)
                return
            common = self.stack[fe_idx - 1]
            bookmark = next(i for i, n in enumerate(self.formatting) if n is fe)
            node_idx = next(i for i, n in enumerate(self.stack) if n is furthest)
            last = furthest
            inner = 0
            while True:
                inner += 1
                node_idx -= 1
                node = self.stack[node_idx]
                if node is fe:
                    break
                in_afe = next((i for i, n in enumerate(self.formatting) if n is node), None)
                if inner > 3 and in_afe is not None:
                    del self.formatting[in_afe]
                    if in_afe < bookmark:
                        bookmark -= 1
                    in_afe = None
                if in_afe is None:
                    del self.stack[node_idx]
                    continue
                new = node.copy()
                self.formatting[in_afe] = new
                self.stack[node_idx] = new
                node = new
                if last is furthest:
                    bookmark = in_afe + 1
                last.detach()
                node.append(last)
                last = node
            last.detach()
            common.append(last)
            new = fe.copy()
            for child in list(furthest.children):
                if not isinstance(child, str):
                    child.parent = None
                new.append(child)
            furthest.children = []
            furthest.append(new)
            fe_afe = next(i for i, n in enumerate(self.formatting) if n is fe)
            del self.formatting[fe_afe]
            if fe_afe < bookmark:
                bookmark -= 1
            self.formatting.insert(min(bookmark, len(self.formatting)), new)
            self.stack = [n for n in self.stack if n is not fe]
            fb_idx = next(i for i, n in enumerate(self.stack) if n is furthest)
            self.stack.insert(fb_idx + 1, new)

    # -- tokenizer callbacks ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        seen = {}
        for name, value in attrs:
            if name not in seen:
                seen[name] = "" if value is None else value
        self.start(tag, seen)

    def start(self, tag: str, seen: dict) -> None:
        """Open an element; ``seen`` may be shared between elements and is never changed."""
        if tag in ("html", "body"):
            if tag == "body":
                self._leave_head()
            return
        if tag == "head":
            return
        if self.in_head and tag in HEAD_TAGS and self.current.tag in ("head", "noscript"):
            self._insert(tag, seen, push=tag not in VOID)
            return
        self._leave_head()
        if tag in CLOSES_P:
            if self._in_scope("p", BUTTON_SCOPE):
                self._close_p()
            if tag in HEADINGS and self.current.tag in HEADINGS:
                self.stack.pop()
            self._insert(tag, seen, push=tag not in VOID)
            return
        if tag in ("li", "dd", "dt"):
            siblings = {"li"} if tag == "li" else {"dd", "dt"}
            for node in reversed(self.stack):
                if node.tag in siblings:
                    self._implied_end(node.tag)
                    self._pop_until({node.tag})
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
            if self._in_scope("p", BUTTON_SCOPE):
                self._close_p()
            self._insert(tag, seen)
            return
        if tag in FORMATTING:
            if tag == "a" and self.formatting and any(n.tag == "a" for n in self.formatting):
                old = next(n for n in reversed(self.formatting) if n.tag == "a")
                self._adoption("a")
                self._remove_formatting(old)
                self.stack = [n for n in self.stack if n is not old]
            self._reconstruct()
            node = self._insert(tag, seen)
            if len(self.formatting) >= 3:
                alike = [n for n in self.formatting if n.tag == tag and n.attrs == seen]
                if len(alike) >= 3:  # of equal open elements only the last three are reopened
                    self._remove_formatting(alike[0])
            self.formatting.append(node)
            return
        self._reconstruct()
        self._insert(tag, seen, push=tag not in VOID)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag and tag not in FORMATTING and tag not in ("html", "body", "head"):
            self.stack.pop()  # properly nested
            return
        if tag in ("html", "body"):
            return
        if tag == "head":
            self._leave_head()
            return
        if self.in_head and self.current.tag == tag and tag in HEAD_TAGS:
            self.stack.pop()
            return
        if tag == "br":
            self._leave_head()
            self._reconstruct()
            self._insert("br", {}, push=False)
            return
        if tag == "p":
            self._leave_head()
            if not self._in_scope("p", BUTTON_SCOPE):
                self._insert("p", {})
            self._close_p()
            return
        if tag == "li":
            if self._in_scope("li", LIST_SCOPE):
                self._implied_end("li")
                self._pop_until({"li"})
            return
        if tag in ("dd", "dt"):
            if self._in_scope(tag):
                self._implied_end(tag)
                self._pop_until({tag})
            return
        if tag in FORMATTING:
            self._adoption(tag)
            return
        if tag in HEADINGS:
            if any(self._in_scope(h) for h in HEADINGS):
                self._implied_end()
                self._pop_until(HEADINGS)
            return
        if tag in CLOSES_P or tag in ("button", "applet", "marquee", "object"):
            if self._in_scope(tag):
                self._implied_end()
                self._pop_until({tag})
            return
        self._any_other_end(tag)

    def handle_data(self, data):
        if not data:
            return
        if self.in_head and self.current.tag in ("head", "noscript"):
            if not data.strip(" \t\n\f\r"):
                self.current.append(data)
                return
            self._leave_head()
        if self.current.tag not in RAW_TEXT and self.current.tag != "title":
            self._reconstruct()
        self.current.append(data)

    def handle_pi(self, data):
        # HTML5 reads '<?...>' as a bogus comment.
        self.handle_comment("?" + data)

    def handle_comment(self, data):
        node = Comment(data)
        node.parent = self.current
        self.current.children.append(node)


# -- tokenizer ---------------------------------------------------------------
# One pass over the page with a few compiled patterns, following the HTML5
# tokenizer where the site's pages need it: tags start with '<' and an ASCII
# letter (any other '<' is text), attribute values may be double-, single- or
# un-quoted, comments run to '-->', '<!...>' and '<?...>' are bogus comments,
# a tag cut off by the end of the page is dropped, raw-text elements (script,
# style...) run to their end tag, and character references are decoded in
# text, title text and attribute values.
# A quote opens a value only right behind '='; anywhere else it is part of a
# name or value. A value whose quote is never closed runs to the end of the page.
_TAG = re.compile(
    r"""<(/?)([A-Za-z][^\t\n\f\r />]*+)((?:[\t\n\f\r /]++|[^\t\n\f\r />][^\t\n\f\r /=>]*+"""
    r"""(?:[\t\n\f\r ]*+=[\t\n\f\r ]*+(?:"[^"]*+"|'[^']*+'|["'](?s:.)*+|[^\t\n\f\r >]*+))?+)*+)>"""
)
# References without a semicolon stay as written in attributes if '=', a letter or a digit follows.
_REFERENCE = re.compile(r"&(?:#[0-9A-Fa-fxX]+|[A-Za-z][A-Za-z0-9]*+)(?:;|(?!=))")
_ATTR = re.compile(
    r"[\t\n\f\r /]*([^\t\n\f\r />][^\t\n\f\r /=>]*)"
    r"(?:[\t\n\f\r ]*=[\t\n\f\r ]*(?:\"([^\"]*)\"|'([^']*)'|([^\t\n\f\r >]*)))?"
)
_RAW_TAGS = frozenset("script style xmp iframe noembed noframes title textarea".split())


def _reference(m: re.Match) -> str:
    found = m.group(0)
    return _unescape(found) if found[1] == "#" or found[1:] in html5 else found


@lru_cache(maxsize=4096)
def _attributes(text: str) -> dict[str, str]:
    """Attributes as written in a tag, the first of a name; most recur from page to page."""
    out = {}
    for name, double, single, bare in _ATTR.findall(text):
        name = name.lower()
        if name == "/" or name in out:
            continue
        value = double or single or bare
        out[name] = _REFERENCE.sub(_reference, value) if "&" in value else value
    return out


def _tokenize(doc: str, builder: "TreeBuilder") -> None:
    pos, n = 0, len(doc)
    find, match = doc.find, _TAG.match
    while pos < n:
        lt = find("<", pos)
        if lt < 0:
            builder.handle_data(_text(doc[pos:]))
            return
        if lt > pos:
            builder.handle_data(_text(doc[pos:lt]))
        m = match(doc, lt)
        if m is None:
            nxt = doc[lt + 1 : lt + 2]
            after = doc[lt + 2 : lt + 3] if nxt == "/" else nxt
            if after.isascii() and after.isalpha():
                return  # a tag cut off by the end of the page is dropped
        else:
            pos = m.end()
            slash, name, attributes = m.groups()
            name = name.lower()
            if slash:
                builder.handle_endtag(name)
                continue
            builder.start(name, _attributes(attributes) if attributes else {})
            if name in _RAW_TAGS:
                end = re.compile(rf"</{name}[\t\n\f\r />]", re.I).search(doc, pos)
                stop = end.start() if end else n
                if stop > pos:
                    raw = doc[pos:stop]
                    builder.handle_data(_text(raw) if name in ("title", "textarea") else raw)
                pos = stop
            continue
        if doc.startswith("<!--", lt):
            end = find("-->", lt + 4)
            if doc.startswith("<!-->", lt) or doc.startswith("<!--->", lt):
                builder.handle_comment("")
                pos = lt + (5 if doc.startswith("<!-->", lt) else 6)
                continue
            builder.handle_comment(doc[lt + 4 : end if end >= 0 else n])
            pos = end + 3 if end >= 0 else n
            continue
        if nxt in ("!", "?") or nxt == "/":
            end = find(">", lt + 2)
            if nxt != "!" or not doc[lt + 2 : lt + 9].upper().startswith("DOCTYPE"):
                if nxt != "/" or doc[lt + 2 : lt + 3] != ">":
                    builder.handle_comment(doc[lt + 2 if nxt == "!" else lt + 1 : end if end >= 0 else n])
            pos = end + 1 if end >= 0 else n
            continue
        builder.handle_data("<")
        pos = lt + 1


def _text(s: str) -> str:
    return _unescape(s) if "&" in s else s


def parse_document(html: str) -> Node:
    """Read a page into a document tree."""
    builder = TreeBuilder()
    _tokenize(html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", ""), builder)
    return builder.document


def parse_document_stdlib(html: str) -> Node:
    """The same tree built from the standard library's tokenizer (for comparison)."""
    builder = TreeBuilder()
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", ""))
    builder.close()
    return builder.document


# -- tree queries ---------------------------------------------------------
def elements(node: Node):
    """Element descendants of ``node`` in document order (``node`` excluded)."""
    todo = node.children[::-1]
    while todo:
        n = todo.pop()
        if isinstance(n, Node):
            yield n
            todo += n.children[::-1]


def text_nodes(node: Node) -> list[str]:
    out = []
    todo = list(reversed(node.children))
    while todo:
        c = todo.pop()
        if isinstance(c, str):
            out.append(c)
        elif isinstance(c, Node):
            todo.extend(reversed(c.children))
    return out


def raw_text(node: Node | None) -> str | None:
    """Text nodes joined with one space; whitespace is normalized later in Spark."""
    if node is None:
        return None
    if len(node.children) == 1 and isinstance(node.children[0], str):
        return node.children[0]
    return " ".join(text_nodes(node))


def has_class(node: Node, name: str) -> bool:
    value = node.attrs.get("class")
    return value is not None and name in _ASCII_WS.split(value)


def class_contains(node: Node, part: str) -> bool:
    value = node.attrs.get("class")
    return value is not None and part in value


def has_ancestor(node: Node, test) -> bool:
    p = node.parent
    while p is not None:
        if p.tag != "#document" and test(p):
            return True
        p = p.parent
    return False


def previous_element(node: Node) -> Node | None:
    if node.parent is None:
        return None
    prev = None
    for c in node.parent.children:
        if c is node:
            return prev
        if isinstance(c, Node):
            prev = c
    return None


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("\xa0", "&nbsp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return s.replace("&", "&amp;").replace("\xa0", "&nbsp;").replace('"', "&quot;")


def inner_html(node: Node) -> str:
    """HTML5 serialization of a node's children."""
    out: list[str] = []
    todo: list = [(child, node.tag in RAW_TEXT) for child in reversed(node.children)]
    while todo:
        n, raw = todo.pop()
        if isinstance(n, str):
            out.append(n if raw else _escape_text(n))
        elif isinstance(n, Comment):
            out.append(f"<!--{n.data}-->")
        elif n is None:
            out.append(f"</{raw}>")
        else:
            out.append("<" + n.tag + "".join(f' {k}="{_escape_attr(v)}"' for k, v in n.attrs.items()) + ">")
            if n.tag not in VOID:
                todo.append((None, n.tag))  # the end tag, once all children are written
                todo.extend((c, n.tag in RAW_TEXT) for c in reversed(n.children))
    return "".join(out)


# -- the three page kinds --------------------------------------------------
def _walk(root: Node, tests, flags):
    """Element descendants of ``root`` in document order, each with ancestor flags.

    ``tests`` are predicates on elements; the i-th flag of a node is true when
    its i-th starting value in ``flags`` is true or some element between
    ``root`` (inclusive) and the node (exclusive) passes the i-th test.
    """
    own = tuple(f or t(root) for f, t in zip(flags, tests))
    todo = [(c, own) for c in reversed(root.children) if isinstance(c, Node)]
    while todo:
        node, inherited = todo.pop()
        yield node, inherited
        if node.children:
            mine = tuple(f or t(node) for f, t in zip(inherited, tests))
            todo.extend((c, mine) for c in reversed(node.children) if isinstance(c, Node))


def _outer_flags(node: Node, tests) -> tuple:
    """Whether some proper ancestor of ``node`` passes each test."""
    return tuple(has_ancestor(node, t) for t in tests)


def _is_title(n: Node) -> bool:
    return has_class(n, "auct_title")


def _is_location(n: Node) -> bool:
    return has_class(n, "auct_location")


def read_list_page(doc: Node) -> list[dict]:
    """Auction cards: one dict per '.auction_list_item' with a details link carrying 'aid='."""
    cards = []
    tests = (_is_title, _is_location)
    for item in elements(doc):
        if not has_class(item, "auction_list_item"):
            continue
        link = img = kind = live = date = title = None
        badges = []
        for n, (in_title, in_location) in _walk(item, tests, _outer_flags(item, tests)):
            tag = n.tag
            if link is None and tag == "a" and "AuctionDetails.aspx" in n.attrs.get("href", "\x00"):
                link = n
            if tag == "img":
                if img is None and has_class(n, "auct_img"):
                    img = n
                if kind is None and has_class(n, "auct_type_image"):
                    kind = n
                if in_location:
                    badges.append({"src": n.attrs.get("src"), "title": n.attrs.get("title")})
            if live is None and has_class(n, "auctionList_onLive"):
                live = n
            if date is None and has_class(n, "auct_date"):
                date = n
            if title is None and tag == "h1" and in_title:
                title = n
        if link is None or "aid=" not in link.attrs["href"]:
            continue
        cards.append(
            {
                "pos": len(cards) + 1,
                "href": link.attrs["href"],
                "img_src": None if img is None else img.attrs.get("src"),
                "is_live": live is not None,
                "date_text": raw_text(date),
                "title_text": raw_text(title),
                "badges": badges,
                "type_title": None if kind is None else kind.attrs.get("title"),
            }
        )
    return cards


def _is_lot_desc(n: Node) -> bool:
    return class_contains(n, "lot_desc")


def read_lots_page(doc: Node) -> tuple[list[dict], str | None, str | None]:
    """Lot links with their raw fields, plus the page title and pager text."""
    links = []
    page_title = pager = None
    for a in elements(doc):
        if page_title is None and a.tag == "title":
            page_title = a
        if pager is None and class_contains(a, "next_prev_page"):
            pager = a
        if a.tag != "a" or "LotDetails.aspx" not in a.attrs.get("href", "\x00"):
            continue
        href = a.attrs["href"]
        if "lid=" not in href:
            continue
        number = img = title = bid = timer = None
        for n in elements(a):
            cls = n.attrs.get("class")
            if cls is not None:
                if number is None and "lot_num" in cls:
                    number = n
                if img is None and "lot_img" in cls:
                    img = n
                if bid is None and "current_bid_amount_" in cls:
                    bid = n
                if timer is None and "time_rem_val_" in cls:
                    timer = n
            if title is None and n.tag == "h1" and has_ancestor(n, _is_lot_desc):
                title = n
        links.append(
            {
                "pos": len(links) + 1,
                "href": href,
                "lot_number_text": raw_text(number),
                "img_src": None if img is None else img.attrs.get("src"),
                "title_text": raw_text(title),
                "bid_text": raw_text(bid),
                "time_text": raw_text(timer),
                "seconds_raw": None if timer is None else timer.attrs.get("data-seconds_rem"),
            }
        )
    return links, raw_text(page_title), raw_text(pager)


def _is_carousel(n: Node) -> bool:
    return has_class(n, "carousel-inner")


def read_detail_page(doc: Node) -> tuple[str | None, list[dict], list[dict]]:
    """Description inner HTML, the location-label candidates, and gallery images."""
    value = None
    strongs = []
    images = []
    for n, (in_carousel,) in _walk(doc, (_is_carousel,), (False,)):
        tag = n.tag
        if value is None and tag == "div" and has_class(n, "value"):
            prev = previous_element(n)
            if prev is not None and prev.tag == "div" and has_class(prev, "label"):
                value = n
        elif tag == "strong":
            # Only strongs that can read as the label are kept; the exact test
            # on normalized text is made in Spark.
            text = raw_text(n)
            if _LABEL_LIKE.search(text):
                parent = n.parent
                strongs.append(
                    {
                        "strong_text": text,
                        "parent_text": None if parent is None or parent.tag == "#document" else raw_text(parent),
                    }
                )
        elif tag == "img" and in_carousel:
            images.append({"data_src": n.attrs.get("data-src"), "src": n.attrs.get("src")})
    return (None if value is None else inner_html(value)), strongs, images
