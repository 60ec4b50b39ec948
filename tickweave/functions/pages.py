"""Per-page helpers that read market values out of rendered HTML.

They run inside Spark tasks (``mapInPandas``), one page at a time.  Pages are parsed
with the standard library's tolerant ``html.parser`` into a light element tree, so
unclosed tags, truncated documents and stray end tags never raise.  Text is what a
browser shows: entities decoded, comments, scripts and elements hidden by an inline
``display:none`` skipped, runs of white space (non-breaking space included) collapsed.

The selectors are the market site's markup, kept here together:
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Markup of the market site's pages (attribute values and class names as published).
QUOTE_HEADER = "instrument-header-details"
QUOTE_PRICE = "instrument-price-last"
QUOTE_CHANGE = "instrument-price-change"
QUOTE_PERCENT = "instrument-price-change-percent"
QUOTE_TIME = "trading-time-label"
HISTORY_ROW_CLASS = "historical-data-v2_price__atUfP"
BOARD_BODY_CLASS = "datatable-v2_body__8TXQk"
BOARD_LINK_HREF = "/indices/"

HISTORY_FIELDS = ("date", "last", "open", "high", "low", "volume", "percent")
BOARD_FIELDS = ("last", "high", "low", "change", "percent")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NO_TEXT = frozenset(("script", "style", "template", "head", "title"))
# Start tags that implicitly close an open element of the listed kinds, up to a boundary.
_IMPLIED_END = {
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
}
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "hidden")

    def __init__(self, tag: str, attrs: dict, hidden: bool):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.hidden = hidden

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, False)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        rule = _IMPLIED_END.get(tag)
        if rule:
            closes, boundary = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in boundary:
                    break
                if t in closes:
                    del self.stack[i:]
                    break
        a = {k: (v if v is not None else "") for k, v in attrs}
        node = Node(tag, a, bool(_HIDDEN.search(a.get("style", ""))))
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        self.stack[-1].children.append(Node(tag, a, bool(_HIDDEN.search(a.get("style", "")))))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:  # a pathological document keeps whatever was built so far
        pass
    return b.root


def find_all(node: Node, pred):
    """Visible elements below ``node`` in document order that satisfy ``pred``."""
    out = []
    todo = list(reversed(node.elements()))
    while todo:
        n = todo.pop()
        if n.hidden:
            continue
        if pred(n):
            out.append(n)
        todo.extend(reversed(n.elements()))
    return out


def find_first(node: Node, pred):
    todo = list(reversed(node.elements()))
    while todo:
        n = todo.pop()
        if n.hidden:
            continue
        if pred(n):
            return n
        todo.extend(reversed(n.elements()))
    return None


def text(node: Node | None) -> str | None:
    """Visible text of an element, white space collapsed and trimmed."""
    if node is None:
        return None
    parts: list[str] = []
    todo = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(n)
        elif not n.hidden and n.tag not in _NO_TEXT:
            todo.extend(reversed(n.children))
    return _SPACE.sub(" ", "".join(parts)).strip()


def _data_test(tag: str, value: str):
    return lambda n: n.tag == tag and n.attrs.get("data-test") == value


def quote_record(html: str) -> dict:
    """Price, change, percent and quote time from the instrument header block.

    ``header`` tells whether the block exists; ``error`` is ``missing_element``
    when the block, the price, the change or the percent is absent.  A time
    element without ``datetime`` leaves ``datetime`` null without an error.
    """
    root = parse(html)
    header = find_first(root, _data_test("div", QUOTE_HEADER))
    rec = {"header": header is not None, "price": None, "change": None,
           "percentChange": None, "datetime": None, "error": "missing_element"}
    if header is None:
        return rec
    price = find_first(header, _data_test("div", QUOTE_PRICE))
    change = find_first(header, _data_test("span", QUOTE_CHANGE))
    pct = find_first(header, _data_test("span", QUOTE_PERCENT))
    when = find_first(header, _data_test("time", QUOTE_TIME))
    rec.update(price=text(price), change=text(change), percentChange=text(pct),
               datetime=when.attrs.get("datetime") if when is not None and "datetime" in when.attrs else None)
    rec["error"] = None if (price is not None and change is not None and pct is not None) else "missing_element"
    return rec


def history_records(html: str) -> list[dict]:
    """One record per history table row (summary rows lack the class and are skipped)."""
    root = parse(html)
    out = []
    for row_no, tr in enumerate(find_all(root, lambda n: n.tag == "tr" and n.has_class(HISTORY_ROW_CLASS))):
        cells = [c for c in tr.elements() if c.tag == "td"]
        rec = {"row_no": row_no}
        for i, name in enumerate(HISTORY_FIELDS):
            rec[name] = text(cells[i]) if i < len(cells) else None
        rec["cells"] = len(cells)
        rec["error"] = None if len(cells) >= len(HISTORY_FIELDS) else "short_row"
        out.append(rec)
    return out


def board_records(html: str) -> list[dict]:
    """One record per row of the index board: name, last, high, low, change, percent, time."""
    root = parse(html)
    out = []
    rows = []
    for body in find_all(root, lambda n: n.tag == "tbody" and n.has_class(BOARD_BODY_CLASS)):
        rows.extend(find_all(body, lambda n: n.tag == "tr"))
    for row_no, tr in enumerate(rows):
        cells = [c for c in tr.elements() if c.tag == "td"]
        link = None
        if len(cells) > 1:
            link = find_first(cells[1], lambda n: n.tag == "a" and BOARD_LINK_HREF in n.attrs.get("href", ""))
        when = find_first(cells[7], lambda n: n.tag == "time") if len(cells) > 7 else None
        rec = {"row_no": row_no, "indice": link.attrs.get("title") if link is not None else None}
        for i, name in enumerate(BOARD_FIELDS, start=2):
            rec[name] = text(cells[i]) if i < len(cells) else None
        rec["time"] = when.attrs.get("datetime") if when is not None else None
        rec["cells"] = len(cells)
        complete = rec["indice"] is not None and len(cells) >= 8  # the time may lack its attribute
        rec["error"] = None if complete else "missing_element"
        out.append(rec)
    return out
