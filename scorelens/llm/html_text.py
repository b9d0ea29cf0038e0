"""Extract the main text of web pages from the distribution of text over lines.

Markup is stripped so that every block of the page becomes a line; elements that are
never part of an article are left out. Text lengths, without the text of links, are summed
over a sliding window of lines. The article lies between a surge of these sums above a
threshold and a dive below it: the two between which the sums exceed it by most in total.
Short paragraphs at the edges are told from menus by the elements that enclose them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
# Characters that a window of running text has at least; on short pages a quarter of the fullest window.
THRESHOLD = 90

# Elements whose whole content is dropped.
SILENT = "script style head title noscript template iframe svg select button textarea object"
# Parts of a page around the article.
FRAME = "nav header footer aside form menu dialog"
# Words in a container's class or id that mark such parts; blocks and spans of text keep theirs.
FRAME_NAMES = (
    "ad ads advert advertisement banner sponsor promo menu navbar nav breadcrumb sidebar footer header cookie "
    "notice consent newsletter comment comments related share social"
)
INLINE = "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr"
HEADINGS = "h1 h2 h3 h4 h5 h6"
# Blocks that count as part of the element around them: running text and entries of lists and tables.
PROSE = f"{HEADINGS} p pre blockquote"
ITEMS = "li dt dd tr option"
VOID = "area base br col embed hr img input link meta source track wbr"

_SILENT, _FRAME, _NAMES, _INLINE, _VOID, _HEADINGS, _PROSE, _ITEMS = (
    set(x.split()) for x in (SILENT, FRAME, FRAME_NAMES, INLINE, VOID, HEADINGS, PROSE, ITEMS)
)
# A name with one of these and "header" is the article's own heading ("entry-header").
_OWN = {"article", "entry", "post", "story", "content"}
# A comment, script or style as a whole, or the start of a tag or declaration.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(?:(/?)([a-zA-Z][a-zA-Z0-9-]*)|[!?])", re.DOTALL | re.IGNORECASE)
_TAG_PART = re.compile("[>\"']")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_BLANKS = re.compile(r"\s+")


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    block: str  # the tag that began the line
    box: int  # the element around the block, as a place in Page.boxes


class Page(NamedTuple):
    lines: list[Line]
    boxes: list[tuple[int, int]]  # of each element its parent, and the outermost article around it or -1


def _is_frame(tag: str, attributes: str) -> bool:
    if tag in _FRAME:
        return True
    if tag in ("html", "body", "main") or tag in _INLINE or tag in _PROSE or tag in _ITEMS or not attributes:
        return False
    names = " ".join(x for found in _NAMED.findall(attributes) for x in found).lower()
    if tag == "article":
        # Its class often lists what belongs to it ("comments-open"), so only whole names count.
        return not _NAMES.isdisjoint(re.split(r"[-_\d]*(?:\s+|$)", names))
    found = [set(re.split(r"[^a-z]+", name)) for name in names.split()]
    return any(x & _NAMES - ({"header"} if x & _OWN else set()) for x in found)


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of each piece of markup, whether it closes an element, its tag ('' for
    comments, scripts, styles and declarations) and its attributes.

    A quote that is never closed counts as a plain character, and is not looked for again, so
    time grows with the page's length only.
    """
    missing: set[str] = set()
    at = 0
    while match := _MARKUP.search(html, at):
        start, at = match.span()
        if match[1] or match[0].startswith("<!--"):
            yield start, at, False, "", ""
            continue
        begin = at
        while part := _TAG_PART.search(html, at):
            at = part.end()
            if part[0] == ">":
                break
            if part[0] not in missing:
                close = html.find(part[0], at)
                at = close + 1 or at
                missing |= {part[0]} if close < 0 else set()
        else:
            # No tag ends from here on: what is left is text.
            return
        yield start, at, bool(match[2]), (match[3] or "").lower(), html[begin : at - 1]


def read_page(html: str) -> Page:
    """The blocks of a page in order, without the parts of the frame, and the elements around them."""
    lines, boxes, open_boxes = [], [(0, -1)], [("", 0)]
    line, at, block, linked, in_link = [], 0, "", 0, False
    dropped, depth = "", 0  # the element being dropped, and how many of its name are open

    def add(text: str) -> None:
        nonlocal linked
        line.append(text)
        linked += len(text) if in_link else 0

    def end_line() -> None:
        nonlocal linked
        text = _BLANKS.sub(" ", unescape("".join(line))).strip()
        if text:
            lines.append(Line(text, max(len(text) - linked, 0), block, open_boxes[-1][1]))
        line.clear()
        linked = 0

    for start, end, closing, tag, attributes in tags(html):
        if not dropped:
            add(html[at:start])
        at = end
        if not tag:
            continue
        if dropped:
            if tag == dropped and tag not in _VOID and not attributes.endswith("/"):
                depth += -1 if closing else 1
                dropped = dropped if depth else ""
            continue
        frame = not closing and tag not in _VOID and (tag in _SILENT or _is_frame(tag, attributes))
        if tag == "br":
            line.append(" ")
        elif tag not in _INLINE or _is_frame(tag, attributes):
            end_line()
        if frame:
            dropped, depth = tag, 1
        elif tag == "a":
            in_link = not closing
        elif tag not in _INLINE and tag not in _VOID:
            block = "" if closing else tag
            if tag in _PROSE or tag in _ITEMS:
                continue
            if not closing:
                parent = open_boxes[-1][1]
                article = boxes[parent][1]
                boxes.append((parent, len(boxes) if article < 0 and tag == "article" else article))
                open_boxes.append((tag, len(boxes) - 1))
            elif any(tag == name for name, _ in open_boxes):
                while open_boxes.pop()[0] != tag:
                    pass
    if not dropped:
        add(html[at:])
    end_line()
    return Page(lines, boxes)


def surge_and_dive(lengths: list[int]) -> tuple[int, int]:
    """The first line of the running text and the one after its last."""
    sums = [sum(lengths[max(i, 0) : i + WINDOW]) for i in range(1 - WINDOW, len(lengths))]
    threshold = min(THRESHOLD, max(sums) / 4)
    best, surge, dive, total, begin = 0.0, 0, 0, 0.0, 0
    for i, x in enumerate(sums):
        if total <= 0:
            total, begin = 0.0, i
        total += x - threshold
        if total > best:
            best, surge, dive = total, begin, i + 1
    # Windows reach over the edge of the text; its own first and last line are full ones.
    full = [i for i in range(max(surge - WINDOW + 1, 0), min(dive, len(lengths))) if lengths[i] * WINDOW >= threshold]
    return full[0], full[-1] + 1


def main_text(html: str) -> str:
    """The article of a page, one block a line; '' if the page has no text."""
    lines, boxes = read_page(html)
    if not lines:
        return ""
    lengths = [x.plain for x in lines]
    surge, dive = surge_and_dive(lengths if any(lengths) else [len(x.text) for x in lines])
    core = lines[surge:dive]
    shares = Counter()
    for x in core:
        shares[boxes[x.box][1]] += len(x.text)
    article, share = shares.most_common(1)[0]
    if article >= 0 and 2 * share > shares.total():
        return "\n".join(x.text for x in lines if boxes[x.box][1] == article)
    # Text in the same element as the first or last paragraph belongs to it, and so do headings right above it.
    edges = {core[0].box, core[-1].box}
    while surge and lines[surge - 1].block in _HEADINGS:
        surge -= 1
    return "\n".join(x.text for i, x in enumerate(lines) if surge <= i < dive or (x.box in edges and x.block not in _ITEMS))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` in code points.

    Reads each page's whole ``html``; null counts as empty and gives an empty text.
    Of equally full runs of text the first is the article. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
