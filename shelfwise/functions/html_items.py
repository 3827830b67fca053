"""Book items of a stored listing page.

Spark has no HTML parser (``xpath`` needs well-formed XML), so this is the
one per-row Python helper of the library: a one-pass regex tokenizer, a
small tree builder and the four selectors a listing page needs.  Entities
are decoded with the standard library's ``html.unescape``.  It returns raw texts only; splitting the publication line and
reading numbers happen afterwards in Spark expressions.

Tree rules: void elements never hold children; text inside ``script`` and
``style`` is not markup and not text; an unclosed ``li`` ends at the next
``li`` of the same list or at the end of its list; an end tag with no open
element of that name is ignored; any other end tag closes everything opened
after its element.
"""

from __future__ import annotations

import re
from html import unescape

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style", "template"))
LIST_BOUNDARY = frozenset(("ul", "ol", "menu"))

# Selectors of a listing page: item, title anchor (an ``a`` inside an ``h2``),
# publication line, rating and vote text.
ITEM = ("li", "subject-item")
PUB = ("div", "pub")
RATING = ("span", "rating_nums")
VOTES = ("span", "pl")


class Node:
    """An element; its attributes are parsed from the tag text on first use.

    Elements don't refer to the ones above them, so a tree is gone as soon as
    its page is done and doesn't wait for the garbage collector.
    """

    __slots__ = ("tag", "_attr_text", "_attrs", "_classes", "children", "in_heading")

    def __init__(self, tag, attr_text, parent):
        self.tag = tag
        self._attr_text = attr_text
        self._attrs = None
        self._classes = None
        self.children = []
        self.in_heading = parent is not None and (parent.in_heading or parent.tag == "h2")

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attributes(self._attr_text)
        return self._attrs

    @property
    def classes(self) -> frozenset:
        if self._classes is None:
            if self._attrs is None and "class" not in self._attr_text.lower():
                self._classes = frozenset()
            else:
                self._classes = frozenset((self.attrs.get("class") or "").split())
        return self._classes


class RawText(str):
    """Text inside script/style: kept in the tree, never part of text()."""


# One pass over the markup: comments, declarations and processing
# instructions (skipped), and start or end tags with their attribute text.  As
# in browsers, a quote only opens a value right after an equals sign; anywhere
# else it is a character like others.  Nothing is tried twice, so the time is in
# proportion to the text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<![^>]*+>"
    r"|<\?[^>]*+>"
    r"|<(/?)([a-zA-Z][^\t\n\f\r />]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])))*+)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>][^\s=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in RAW_TEXT}


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#document", "", None)
        self.stack = [self.root]
        self.items = []

    def _close_through(self, index):
        del self.stack[index:]

    def start(self, tag, attr_text):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in LIST_BOUNDARY:
                    break
                if t == "li":
                    self._close_through(i)
                    break
        elif tag == "p":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._close_through(i)
                    break
                if t not in ("span", "a", "b", "i", "em", "strong", "small", "font"):
                    break
        node = Node(tag, attr_text, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag == ITEM[0] and ITEM[1] in node.classes:
            self.items.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def end(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_through(i)
                return

    def data(self, text, raw=False):
        if text:
            self.stack[-1].children.append(RawText(text) if raw else unescape(text))


def _attributes(text: str) -> dict:
    attrs = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in attrs:
            continue
        value = next((v for v in m.group(2, 3, 4) if v is not None), "")
        attrs[name] = unescape(value) if value else ""
    return attrs


def parse(html: str) -> _TreeBuilder:
    """Build the element tree of ``html``; items are collected on the way,
    in document order."""
    b = _TreeBuilder()
    # A tag that the text ends in is no tag; what it holds is dropped.
    last = html.rfind(">") + 1
    tail = html.find("<", last)
    html, rest = html[:last], html[last : tail if tail >= 0 else None]
    pos, n = 0, len(html)
    while pos < n:
        m = _TOKEN.search(html, pos)
        if m is None:
            b.data(html[pos:])
            break
        if m.start() > pos:
            b.data(html[pos:m.start()])
        pos = m.end()
        tag = m.group(2)
        if tag is None:
            continue
        tag = tag.lower()
        if m.group(1):
            b.end(tag)
            continue
        attr_text = m.group(3)
        b.start(tag, attr_text)
        if attr_text.rstrip().endswith("/") and tag not in VOID:
            b.end(tag)
        elif tag in RAW_TEXT:
            close = _RAW_END[tag].search(html, pos)
            stop = close.start() if close else n
            b.data(html[pos:stop], raw=True)
            if close:
                b.end(tag)
                pos = close.end()
            else:
                pos, rest = n, ""
    b.data(rest)
    return b


def _elements(node: Node):
    """Descendant elements in document order."""
    todo = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while todo:
        n = todo.pop()
        yield n
        todo.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def _strings(node: Node):
    """Text nodes below ``node`` in document order, script/style text excluded."""
    todo = list(reversed(node.children))
    while todo:
        c = todo.pop()
        if isinstance(c, Node):
            todo.extend(reversed(c.children))
        elif not isinstance(c, RawText):
            yield c


def text_of(node: Node, strip: bool) -> str:
    if not strip:
        return "".join(_strings(node))
    return "".join(s.strip() for s in _strings(node) if s.strip())


#: What is read from an item besides its title and link: the element, and
#: whether white space around its text parts goes.
FIELDS = ((PUB, True), (RATING, True), (VOTES, False))


def _title_anchor(elements: list[Node]) -> Node | None:
    """The first ``a`` with an ``h2`` above it."""
    return next((n for n in elements if n.tag == "a" and n.in_heading), None)


def _field(elements: list[Node], selector: tuple[str, str], strip: bool) -> str:
    tag, css_class = selector
    return next((text_of(n, strip) for n in elements if n.tag == tag and css_class in n.classes), "")


def listing_items(html: str | None) -> list[tuple[str, str, str, str, str]]:
    """(title, url, pub_text, rating, votes_text) per book item, in page order.

    Items without a title anchor are skipped; missing parts give ''.
    """
    found = []
    for item in parse(html).items if html else ():
        elements = list(_elements(item))
        if anchor := _title_anchor(elements):
            named = anchor.attrs.get("title") or text_of(anchor, strip=True)
            link = anchor.attrs.get("href", "")
            found.append((named.strip(), link.strip(), *(_field(elements, *field) for field in FIELDS)))
    return found
