"""Per-row HTML helper: a small tree builder over the standard library tokenizer.

Runs inside Arrow batches (``mapInArrow``), one parse per page.  It keeps a
stack of open elements that copes with void elements, unclosed ``p``/``li``
and missing closing tags the way an HTML5 parser does for the common cases;
only badly misnested formatting markup can end up with a different tree.
Comments are dropped; script and style text is kept as text; character
references are decoded in text and attribute values.

Which elements make up a post is set by :class:`Selectors`: a tag, classes and an
attribute for each, with the present site's markup as defaults.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open <p> (HTML5 "close a p element").
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound the search for an open <p> or <li> to close.
SCOPE_BOUNDARIES = frozenset("html table td th caption marquee object applet template button".split())
_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")

_SELECTOR = re.compile(r"([\w-]*)((?:\.[\w-]+)*)(?:\[([\w-]+)\])?")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_REFERENCE = re.compile(r"&(?:#(?:\d+|[xX][0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*)(;?)(=?))")
_CUT_OFF_TAG = re.compile(r"<(?:/?[A-Za-z]|[!?])")


@dataclass(frozen=True)
class Selectors:
    """Where a post's parts are: ``tag``, ``.class``, ``tag.class`` or ``tag[attribute]`` for each.

    Title, author, time and tags are looked up inside the header block, the body in the whole page.
    """
    header: str = ".crayons-article__header__meta"
    title: str = "h1"
    author: str = "a.crayons-link"
    time: str = "time"
    tags: str = "a.crayons-tag"
    body: str = ".crayons-article__main"


def matches(el: "Element", selector: str) -> bool:
    found = _SELECTOR.fullmatch(selector)
    if not found or not selector:
        raise ValueError(f"not a selector: {selector!r}")
    tag, classes, attribute = found.groups()
    return ((not tag or el.tag == tag.lower()) and all(el.has_class(c) for c in classes.split(".") if c)
            and (attribute is None or attribute.lower() in el.attrs))


def unescape_attribute(value: str) -> str:
    """Decode character references as in attribute values.

    A named reference without its semicolon stays text when a letter, a digit
    or ``=`` follows, so that ``?a=1&section=2`` keeps its parameter.
    """
    def decode(found: re.Match) -> str:
        name, closed, equals = found.groups()
        if name is None:
            return unescape(found[0])
        if closed:
            return html5.get(name + ";", "&" + name + ";") + equals
        return found[0] if equals or name not in html5 else html5[name]
    return _REFERENCE.sub(decode, value) if "&" in value else value


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return _CLASS_SPLIT.split(value.strip(" \t\n\f\r")) if value else []

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_open(self, tags: frozenset | set, boundaries=SCOPE_BOUNDARIES) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                del self.stack[i:]
                return
            if tag in boundaries:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open({"p"})
        if tag == "a":
            self._close_open({"a"})
        if tag == "li":
            self._close_open({"li"}, SCOPE_BOUNDARIES | {"ol", "ul"})
        elif tag in ("dd", "dt"):
            self._close_open({"dd", "dt"}, SCOPE_BOUNDARIES | {"dl"})
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        raw = self.get_starttag_text() if attrs else None
        if raw and "&" in raw:
            attrs = [(name.lower(), unescape_attribute(value[1:-1] if value[:1] in ("'", '"') else value))
                     for name, value in _ATTRIBUTE.findall(raw[1 + len(tag):].removesuffix(">"))]
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        el = Element(tag, values)
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # A self-closing flag on a non-void element is ignored in HTML5.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
        # What is left is a script without its end, a tag cut off by the end of the page, or text.
        if builder.cdata_elem:
            builder.handle_data(builder.rawdata)
            builder.rawdata = ""
        elif _CUT_OFF_TAG.match(builder.rawdata):
            builder.rawdata = ""
        builder.close()
    return builder.root


def iter_elements(root: Element, header: str | None = None):
    """Elements in document order with a flag: has an ancestor that matches ``header``."""
    stack = [(child, False) for child in reversed(root.children) if isinstance(child, Element)]
    while stack:
        el, in_header = stack.pop()
        yield el, in_header
        inner = in_header or (header is not None and matches(el, header))
        stack.extend((c, inner) for c in reversed(el.children) if isinstance(c, Element))


def extract_post(html: str | None, selectors: Selectors = Selectors()) -> tuple[str, str, str, list[str], str]:
    """(title, author, published_at, tags, body) of an article page; '' when absent."""
    title, author, tags, body = [], [], [], []
    published_at = None
    for el, in_header in iter_elements(parse(html), selectors.header):
        if matches(el, selectors.body):
            body.append(el.text())
        if not in_header:
            continue
        if matches(el, selectors.title):
            title.append(el.text())
        if matches(el, selectors.author):
            author.append(el.text())
        if matches(el, selectors.tags):
            tags.append(el.text().strip())
        if published_at is None and matches(el, selectors.time):
            published_at = el.attrs.get("datetime", "")
    return ("".join(title).strip(), "".join(author).strip(), published_at or "", tags,
            "".join(body).strip())


def extract_links(html: str | None, kind: str) -> list[str]:
    """hrefs of the page's links in document order.

    kind 'tag': ``a[href^='/t/']``; 'post': ``a[aria-labelledby]`` with an href;
    'any': every ``a`` with an href.
    """
    out = []
    for el, _ in iter_elements(parse(html)):
        if el.tag != "a":
            continue
        href = el.attrs.get("href")
        if href is None:
            continue
        if kind == "tag" and not href.startswith("/t/"):
            continue
        if kind == "post" and "aria-labelledby" not in el.attrs:
            continue
        out.append(href)
    return out
