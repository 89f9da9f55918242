"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  What is never article text goes
first: scripts, forms, menus, page headers and footers, sidebars, adverts, notices and
reader comments, known by their element or by the whole names in their class, id and role.  A form or a
named block stays when it holds the article.

**First pass.**  Each block is judged by itself: many links make it boilerplate; enough
words and enough stop words among them make it text; the rest is undecided.  The stop
words are the most frequent words of all pages.  On a page that has few of them, its
language is a rare one, and the number of words decides alone.

**Second pass.**  An undecided block takes the label of its nearest decided neighbour, one
within the same article before one outside.  A heading looks ahead first.  Inside an
article in which nothing is decided, it is text, and so it is on a page without any text block.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value

ship_by_value(__name__)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split())
DROPPED_TAGS = frozenset(
    "aside audio button canvas dialog footer form head iframe input menu nav noscript object select svg textarea "
    "title video".split())
# Dropped elements that lie within a line of text, which goes on after them.
INLINE_DROPPED = frozenset("audio button canvas iframe input object select svg textarea video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEAD_TAGS = frozenset("base basefont bgsound head link meta noscript title".split())
# Whole names of dropped blocks: one of the middle words, alone or with words that only say where or what part it is.
DROPPED_NAME = re.compile(
    r"(?:(?:article|blog|bottom|entry|global|left|main|page|post|primary|reader|right|secondary|site|top|user)[-_]+)*"
    r"(?:(?:ads?|advert|advertisement|adverts|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|pagination|popup|promo|promotion|related|share|sharing|sidebar|social|sponsor|"
    r"sponsored|subscribe|toolbar|widget)(?:[-_]+|\d*\Z))+"
    r"(?:(?:area|articles|bar|block|body|bottom|box|buttons|container|content|form|icons|inner|items?|left|links?|lists?|message|"
    r"overlay|policy|posts|primary|right|secondary|section|signup|slot|text|thread|top|unit|widgets|wrap|wrapper|\d+)(?:[-_]+|\Z))*")
# Names of a page's own header; an article may have one as well, and keeps it.
PAGE_HEADER = re.compile(r"(?:(?:global|main|site|top)[-_]+)*(?:header|masthead)(?:[-_]+(?:area|bar|container|inner|top|wrap|wrapper))*")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML5's implied ends: a start tag ends the nearest of these elements, unless one of the others lies between.
CELL = frozenset(["table"])
INNER = (BLOCK_TAGS | DROPPED_TAGS) - {"address", "div", "p"}
ENDED_BY = {
    "li": (frozenset(["li"]), INNER), "dd": (frozenset(["dd", "dt"]), INNER), "dt": (frozenset(["dd", "dt"]), INNER),
    "td": (frozenset(["td", "th", "caption"]), CELL), "th": (frozenset(["td", "th", "caption"]), CELL),
    "tr": (frozenset(["tr", "caption"]), CELL),
    **dict.fromkeys(["tbody", "thead", "tfoot"], (frozenset(["tbody", "thead", "tfoot", "caption"]), CELL))}
PARAGRAPH = frozenset(["p"])
PARAGRAPH_STAYS = frozenset("body caption head html tbody td tfoot th thead title tr".split()) | DROPPED_TAGS - frozenset(
    "aside dialog footer form menu nav".split())
# An end tag reaches no element outside the innermost of these.
SCOPE = frozenset("button caption object table td th".split())
STOP_WORDS = 200
# Scripts written without spaces between words; each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
MOST_LINKS, FEWEST_WORDS, LEAST_STOP_WORDS = 0.4, 8, 0.1

# A comment, a raw-text element with its content, or a tag; unclosed ones reach to the end of the page.
# A quote mark counts only where an attribute's value begins.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)"
    r"((?:=\s*(?:\"[^\"]*\"|'[^']*')|=(?!\s*[\"'])|[^>=])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Block:
    __slots__ = ("article", "heading", "linked", "named", "pieces", "text")

    def __init__(self, article: int, heading: bool, named: tuple[int, ...] = ()):
        self.article, self.heading, self.named, self.pieces, self.linked = article, heading, named, [], 0


def blocks_of(html: str) -> list[Block]:
    """Non-empty blocks in page order, without elements that never hold article text."""
    found, articles, at = [], 0, 0
    # Open elements: tag, innermost article (negative for a main element), whether its tag or one around it is
    # dropped (2: within a line), and which names around it are.
    opened: list[tuple[str, int, int, tuple[int, ...]]] = []
    around: dict[int, tuple[int, ...]] = {}
    block, in_link, link_depth = Block(0, False), False, 0

    def end(tags: frozenset[str], within: frozenset[str]) -> None:
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in tags:
                del opened[i:]
                return
            if opened[i][0] in within:
                return

    def text_until(stop: int) -> None:
        if stop > at:
            if opened and opened[-1][0] == "head" and not html[at:stop].isspace():
                opened.pop()
            if not (opened and opened[-1][2]):
                piece = unescape(html[at:stop])
                block.pieces.append(piece)
                if in_link:
                    block.linked += len("".join(piece.split()))

    for mark in MARKUP.finditer(html):
        text_until(mark.start())
        at = mark.end()
        closing, tag = bool(mark[2]), (mark[3] or "").lower()
        if not tag:
            continue
        if opened and not closing and (tag == "body" or opened[-1][0] == "head" and tag not in HEAD_TAGS):
            end(frozenset(["head"]), frozenset())
        if tag == "br":
            block.pieces.append(" ")
        elif tag == "a":
            in_link, link_depth = not closing, len(opened)
        if tag not in BLOCK_TAGS and tag not in DROPPED_TAGS:
            continue
        within_line = tag in INLINE_DROPPED or bool(opened) and opened[-1][2] == 2
        if closing:
            # What follows </body> or </html> still belongs to the page's body.
            if tag not in ("html", "body"):
                end(frozenset([tag]), CELL if tag in ENDED_BY and tag[0] == "t" or tag == "table" else SCOPE - {tag})
        else:
            if tag in ENDED_BY:
                end(*ENDED_BY[tag])
            if tag not in PARAGRAPH_STAYS:
                end(PARAGRAPH, SCOPE)
            if tag in HEADINGS and opened and opened[-1][0] in HEADINGS:
                opened.pop()
        _, article, dropped, named = opened[-1] if opened else ("", 0, False, ())
        closes_itself = tag in VOID_TAGS or tag == "svg" and mark[4].endswith("/")
        if not closing and not closes_itself and tag not in ("html", "body"):
            if tag == "form" or tag != "main" and mark[4] and _is_dropped(mark[4], bool(article)):
                named = (*named, at)
            if not dropped:
                dropped = 2 if tag in INLINE_DROPPED else int(
                    tag in DROPPED_TAGS and tag != "form" or tag == "header" and not article)
            if tag in ("article", "main"):
                articles += 1
                article = articles if tag == "article" else -articles
                around[article] = named
            opened.append((tag, article, dropped, named))
        # A link may hold blocks, but ends with the element that it began in.
        in_link = in_link and len(opened) >= link_depth
        if not within_line:
            found.append(block)
            block = Block(article, tag in HEADINGS and not closing, named)
    text_until(len(html))
    for block in [*found, block]:
        block.text = " ".join("".join(block.pieces).split())
    found = [b for b in [*found, block] if b.text]
    kept = _around_article(found, around)
    return [b for b in found if kept.issuperset(b.named)]


def _around_article(blocks: list[Block], around: dict[int, tuple[int, ...]]) -> set[int]:
    """The named elements and forms to keep: those around an article that has more text than all outside of them."""
    sizes: dict[int, int] = {}
    for block in blocks:
        if not block.named or block.article and block.named == around[block.article]:
            key = block.article if block.named else 0
            sizes[key] = sizes.get(key, 0) + len(block.text) - block.linked
    largest = max(sizes, key=sizes.get, default=0)
    return set(around[largest]) if largest else set()


def _is_dropped(attributes: str, in_article: bool) -> bool:
    names = [re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()
             for names in NAMES.findall(attributes) for name in names.strip("\"'").split()]
    return any(DROPPED_NAME.fullmatch(name) or not in_article and PAGE_HEADER.fullmatch(name) for name in names)


def words_of(text: str) -> list[str]:
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return [w.strip(".,;:!?") for w in text.lower().split()]


def has_many_links(block: Block) -> bool:
    return block.linked > MOST_LINKS * len(block.text.replace(" ", ""))


def judge(blocks: list[Block], stop_words: frozenset[str]) -> list[bool | None]:
    """For each block True for text, False for boilerplate, None when the block alone can't tell."""
    counts = []
    for block in blocks:
        words = [] if has_many_links(block) else words_of(block.text)
        counts.append((len(words), sum(w in stop_words for w in words)))
    known = sum(stops for _, stops in counts) >= LEAST_STOP_WORDS * sum(words for words, _ in counts)
    return [False if not words else
            True if words >= FEWEST_WORDS and (not known or stops >= LEAST_STOP_WORDS * words) else None
            for words, stops in counts]


def main_text(html: str | None, stop_words: frozenset[str] = frozenset()) -> str:
    """The page's article, one line for each block; empty when there is none."""
    blocks = blocks_of(html or "")
    first = judge(blocks, stop_words)
    # Lists of links in an article that has text, such as its references, belong to it.
    with_text = {b.article for b, label in zip(blocks, first) if label}
    first = [None if label is False and b.article > 0 and b.article in with_text else label for b, label in zip(blocks, first)]
    if True not in first:
        first = [label is None for label in first]
    before, after = _nearest(blocks, first, 1), _nearest(blocks, first, -1)[::-1]
    return "\n".join(b.text for b, label, back, ahead in zip(blocks, first, before, after)
                     if (_inherit(b, back, ahead) if label is None else label))


def frequent_words(pages: DataFrame, html_col: str = "html") -> frozenset[str]:
    """The most frequent words of all pages, without dropped elements and lists of links."""
    def run(batches):
        for batch in batches:
            counts = Counter()
            for html in batch.column(0):
                for block in blocks_of(html.as_py() or ""):
                    if not has_many_links(block):
                        counts.update(words_of(block.text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                              "uses": pa.array(counts.values(), pa.int64())})

    words = pages.select(html_col).mapInArrow(run, "word string, uses long").where("word <> ''")
    most = words.groupBy("word").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(STOP_WORDS)
    return frozenset(r["word"] for r in most.collect())


def _nearest(blocks: list[Block], labels: list[bool | None], step: int) -> list[dict]:
    """For each block in the given direction: (distance, label) of the last decided one, by article and overall."""
    out, last = [], {}
    for i, (block, label) in enumerate(list(zip(blocks, labels))[::step]):
        out.append({key: (i - at, seen) for key, (at, seen) in last.items() if key in (block.article, None)})
        if label is not None:
            last[block.article] = last[None] = (i, label)
    return out


def _inherit(block: Block, back: dict, ahead: dict) -> bool:
    own = block.article if block.article in back or block.article in ahead else None
    if own is None and block.article:
        return True
    sides = [side[own] for side in ((ahead, back) if block.heading else (back, ahead)) if own in side]
    if not sides:
        return False
    return sides[0][1] if block.heading else min(sides, key=lambda side: side[0])[1]


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All other columns of ``pages`` with ``text``, and ``n_chars``, its code points.

    A null or empty page gives an empty text; repeated rows are each extracted.
    Columns already called text or n_chars are replaced.
    """
    rows = pages.select(*[c for c in pages.columns if c not in (html_col, "text", "n_chars")],
                        F.col(html_col).alias("page_html"))
    kept = rows.drop("page_html").schema
    stop_words = frequent_words(pages, html_col)

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py(), stop_words) for h in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*batch.schema.names[:-1], "text", "n_chars"])

    return rows.mapInArrow(run, type(kept)(kept.fields).add("text", "string").add("n_chars", "long"))
