"""Main text of web pages by line-block distribution: the text between the points where line density surges and dives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, text_or_empty
from harvestry.session import ship_package

WINDOW = 3       # lines summed into one block
SURGE = 0.25     # share of the densest block from which the text is taken to have begun
DIP = 3          # sparse blocks in a row that do not end the text
PROSE = 40       # characters from which a line counts as prose

# Elements that are never part of an article's text.
DROPPED = frozenset("""
    script style noscript template title nav aside form button select option textarea input iframe object embed svg
    canvas video audio dialog menu footer
""".split())
RAW = frozenset("script style textarea title iframe noscript xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
WHOLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Words in a class, id or role that mark menus, notices, adverts, forms and reader comments.
MARKS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices
    newsletter subscribe subscription signup login popup modal overlay alert menu menus nav navbar navigation breadcrumb breadcrumbs
    sidebar sidebars rail masthead topbar footer comment comments disqus discussion reply replies respond share sharing social related
    recommended recommendations pagination pager toolbar search widget widgets hidden complementary contentinfo
""".split())
# Beside these, such a word describes the page around an element, not the element ("has-sidebar").
LOOSE = frozenset("has with no without open closed enabled disabled".split())

# Inside an article, an id often names a chapter ("search-algorithms"). There it marks an element only if it holds no other words
# than such marks and these, which name parts of a page.
PAGE_PARTS = frozenset("area articles block box button buttons container form links list main post posts section stories top wrapper".split())
# The marks among ids that no chapter of an article has.
NO_CHAPTER = frozenset("ad ads advert adverts breadcrumb breadcrumbs comments cookie cookies disqus navbar newsletter respond sidebar".split())

# Elements that end with the next one of their kind in the same list, row or table.
_ITEMS = {name: (frozenset(kind), frozenset(whole)) for kind, whole in (
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("tr",), ("table",)), (("td", "th"), ("tr", "table"))) for name in kind}

# A tag with its attributes; a quote counts only after "=", and one that never closes runs to the end, as in browsers.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|style|aria-hidden)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"'>]++)))?+(?![\w-])""", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME = re.compile(r"[A-Za-z]+")
_CLOSE = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in RAW}


def _marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's attributes say that it holds no article text. inside: whether an article holds the element."""
    if not attributes or name in ("html", "body"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and _HIDDEN.search(value):
            return True
        if key in ("class", "id", "role"):
            for word in value.split():
                parts = {p.lower() for p in _NAME.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", word))}
                if key == "id" and inside:
                    known = NO_CHAPTER if name == "section" else MARKS
                    if name in HEADINGS or not parts & known or parts - known - PAGE_PARTS:
                        continue
                if parts & MARKS and not parts & LOOSE:
                    return True
    return False


@dataclass
class Lines:
    """The text lines of a page, and the elements that hold them as a tree in page order."""

    text: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)    # characters inside links
    holder: list[int] = field(default_factory=list)    # element of each line
    name: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [0])
    end: list[int] = field(default_factory=lambda: [1 << 62])  # number of the first element after each one


def page_lines(html: str) -> Lines:
    """Strip markup: one line per block of text, in page order, without dropped elements."""
    out = Lines()
    stack, count = [0], {}             # open elements, and how many there are by name
    dropped, links = 0, 0              # open dropped elements and links
    drops: set[int] = set()
    parts: list[str] = []
    in_link = 0

    def flush() -> None:
        nonlocal in_link
        if parts:
            if line := " ".join(unescape("".join(parts)).split()):
                out.text.append(line)
                out.linked.append(in_link)
                out.holder.append(stack[-1])
            parts.clear()
        in_link = 0

    def close(name: str) -> None:
        nonlocal dropped, links
        while True:
            top = stack.pop()
            out.end[top] = len(out.name)
            closed = out.name[top]
            count[closed] -= 1
            links -= closed == "a"
            if top in drops:
                dropped -= 1
            if closed == name:
                return

    at = 0
    while at < len(html):
        start = html.find("<", at)
        start = len(html) if start < 0 else start
        if start > at and not dropped:
            parts.append(html[at:start])
            in_link += (start - at) * (links > 0)
        if start == len(html):
            break
        tag = _TAG.match(html, start)
        if not tag:
            if html.startswith("<!--", start):
                stop = html.find("-->", start + 2)
                at = len(html) if stop < 0 else stop + 3
            elif html[start + 1: start + 2] in ("!", "?", "/"):
                stop = html.find(">", start)
                at = len(html) if stop < 0 else stop + 1
            else:
                if not dropped:
                    parts.append("<")
                at = start + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name in BLOCKS or name in HEADINGS:
            flush()
        elif name == "br" and not dropped:
            parts.append(" ")
        if tag[1]:
            if count.get(name):
                close(name)
            continue
        if name in RAW:
            stop = _CLOSE[name].search(html, at)
            at = stop.start() if stop else len(html)
            after = html.find(">", at)
            at = len(html) if after < 0 else after + 1
            continue
        if name in VOID:
            continue
        if name in BLOCKS and count.get("p"):
            close("p")                 # a paragraph ends where the next block begins
        elif name == "a" and count.get("a"):
            close("a")
        if name in _ITEMS:
            kind, whole = _ITEMS[name]
            last = next((out.name[k] for k in reversed(stack) if out.name[k] in kind or out.name[k] in whole), "")
            if last in kind:
                close(last)
        number = len(out.name)
        out.name.append(name)
        out.parent.append(stack[-1])
        out.end.append(1 << 62)
        inside = any(count.get(w) for w in WHOLES)
        if name in DROPPED or name == "header" and not inside or _marked(name, tag[3], inside):
            drops.add(number)
            dropped += 1
        stack.append(number)
        count[name] = count.get(name, 0) + 1
        links += name == "a"
    flush()
    return out


def densest(sizes: np.ndarray) -> tuple[int, int]:
    """First and last line between the surge and the dive around the most text.

    A block is the text of `WINDOW` lines in a row, where no line counts for more
    than the median one of prose, so that a very long paragraph does not make the
    others look empty. The text surges where blocks first reach a share of the
    densest one and dives where they fall below it for more than a short dip.
    """
    prose = sizes[sizes >= PROSE]
    held = np.minimum(sizes, int(np.median(prose if len(prose) else sizes[sizes > 0])))
    blocks = np.convolve(held, np.ones(WINDOW, np.int64))[WINDOW - 1:]
    dense = np.flatnonzero(blocks >= SURGE * blocks.max())
    runs = np.split(dense, np.flatnonzero(np.diff(dense) > DIP + 1) + 1)
    most = max(runs, key=lambda run: held[run[0]: run[-1] + 1].sum())
    surge, dive = int(most[0]), int(most[-1]) + 1
    inside = np.flatnonzero(sizes[surge:dive] > 0)
    return (surge + int(inside[0]), surge + int(inside[-1])) if len(inside) else (surge, dive - 1)


def article_text(html: str | None) -> str:
    """The article of a page: blocks joined by an empty line, white space inside a block as one blank.

    The lines between surge and dive lead to the element that holds them all: the
    article or main element around them, or else their smallest common block. Its
    whole text is returned, so short paragraphs at its edges stay. On pages where
    only the page itself holds them, the lines from surge to dive are the text,
    with a heading directly before them.
    """
    lines = page_lines(html or "")
    if not lines.text:
        return ""
    # Lines that are mostly links count as empty.
    sizes = np.array([0 if 2 * n > len(t) else len(t) - n for t, n in zip(lines.text, lines.linked)], np.int64)
    first, last = densest(sizes if sizes.any() else np.array([len(t) for t in lines.text], np.int64))
    home = lines.holder[first]
    while lines.end[home] <= lines.holder[last]:
        home = lines.parent[home]
    whole = home
    while whole and lines.name[whole] not in WHOLES:
        whole = lines.parent[whole]
    while home and lines.name[home] not in ("div", "section", "td", "body", "html"):
        home = lines.parent[home]
    home = whole or home
    if lines.name[home] not in ("", "body", "html"):
        inside = [k for k, h in enumerate(lines.holder) if home <= h < lines.end[home]]
        first, last = inside[0], inside[-1]
    if not whole and first and lines.name[lines.holder[first - 1]] in HEADINGS:
        first -= 1
    return "\n\n".join(lines.text[first: last + 1])


def main_text(pages: DataFrame) -> DataFrame:
    """The pages with `text`, the article of each whole page, and `n_chars`, its code points.

    pages: `page_id`, `url`, `html`; other columns are ignored. Null and empty
    pages, and pages without any text, give an empty text. Repeated rows each
    return a row; an empty table gives an empty result.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield pd.Series([article_text(h) for h in batch], dtype=object)

    found = pages.select("page_id", "url", extract(text_or_empty("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def article_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article text of every page."""
    return main_text(read(spark, base_dir, "pages", "page_id", "url", "html"))
