"""Main text of web pages by line-block distribution.

A page's markup is stripped so that every block element leaves one line. The text lengths
of the lines are summed over a sliding window; the text begins where that sum surges and
ends where it dives for good, and everything between is kept. Menus, notices, reader
comments and other parts that are never the article are left out, and links count half.

Article elements only settle the edges: where the densest text is in one of them, its lines
are kept whatever their length, and those of other ones, such as teasers, are not. Where it is
outside of them, the text neither begins nor ends in an element that is much less dense, and
goes on to the end of the element that holds its last dense line.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import text_of

#: A comment, declaration or tag. Quoted attribute values may hold '>'.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>", re.DOTALL
)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "select", "object", "canvas", "math"}
#: Elements that are never part of the article.
OUTSIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
#: Elements that hold several blocks of text.
BOXES = ARTICLE | {"body", "div", "section", "td", "blockquote", "center"}
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Words in class, id or role that mark menus, adverts, notices, sidebars and reader comments.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe"
    r"|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|replies|related|recommended|share|sharing"
    r"|social|widget|toolbar|login|signup|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that mark a block of reader comments, but not a page that merely has one.
COMMENTS = re.compile(r"(?:^|\s|(?<!has)(?<!with)(?<!no)[_-])(?:comments?|disqus|replies)(?:$|\s|[_-](?!open|closed))", re.IGNORECASE)
WINDOW = 3
#: A window of lines with this much text starts the article where no article element holds it.
SURGE = 60


@dataclass
class Line:
    """One line of stripped markup: its pieces of text, how much of it is links, and the numbers of the article and of the box around it.

    An article inside of the page's main element has a number of its own; one inside of another article doesn't.
    """

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    article: int = 0
    box: int = 0


def _named(words: re.Pattern[str], attributes: str) -> bool:
    return any(words.search(value.strip("\"'")) for value in NAMED.findall(attributes))


def _comments(name: str, attributes: str) -> bool:
    """Whether the element is a block of reader comments; a paragraph can't hold one."""
    return name not in ARTICLE | INLINE | VOID | {"body", "html", "p"} and _named(COMMENTS, attributes)


def _set_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if name in ARTICLE or name in INLINE or name in VOID or name in ("body", "html"):
        return False
    return _named(ASIDE_WORDS, attributes)


def strip_markup(page: str) -> list[Line]:
    """The page's lines outside of menus, notices and the like, one per block element."""
    lines, at = [Line()], 0
    asides: list[tuple[str, int, bool]] = []  # name, depth, whether it is comments; the innermost comes last
    open_articles: list[tuple[str, int]] = []
    open_boxes: list[tuple[str, int]] = []
    begun, boxes, link = 0, 0, False
    while True:
        tag = MARKUP.search(page, at)
        if not asides:
            piece = page[at : tag.start() if tag else len(page)]
            if piece:
                lines[-1].pieces.append(piece)
                lines[-1].linked += len(piece) * link
                lines[-1].article = lines[-1].article or (open_articles[-1][1] if open_articles else 0)
                lines[-1].box = lines[-1].box or (open_boxes[-1][1] if open_boxes else 0)
        if not tag:
            return lines
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        opens = not tag[1] and not tag[3].endswith("/")
        if opens and name in RAW:
            closing = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif asides and (begun or asides[-1][2] or not opens or name not in ARTICLE):  # the first article ends an unclosed menu
            aside, depth, comments = asides[-1]
            if opens and not comments and _comments(name, tag[3]):
                asides.append((name, 1, True))
            elif name == aside:
                depth += 1 if opens else -1 if tag[1] else 0
                asides[-1:] = [(aside, depth, comments)] if depth else []
        elif opens and _set_aside(name, tag[3], bool(open_articles)):
            asides = [(name, 1, _comments(name, tag[3]))]
        elif name in ARTICLE:
            asides = []
            if opens:
                begun += not open_articles or (name == "article" and all(outer == "main" for outer, _ in open_articles))
                open_articles.append((name, begun))
            else:
                _close(name, open_articles)
        elif name == "a":
            link = opens
        if name in BOXES and not asides:
            boxes += opens
            open_boxes.append((name, boxes)) if opens else _close(name, open_boxes)
        if name not in INLINE:
            lines.append(Line())


def _close(name: str, opened: list[tuple[str, int]]) -> None:
    """End the innermost open element of that name, and those left open inside of it."""
    last = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), len(opened))
    del opened[last:]


def main_text(page: str) -> str:
    """The article of a page: references decoded, white space within a line made one space, lines joined by one space."""
    found = []
    for line in strip_markup(page):
        text = " ".join(html.unescape("".join(line.pieces)).split())
        if text:
            found.append((text, line))
    held = [line.article for _, line in found]
    weights = [max(0, len(text) - line.linked // 2) for text, line in found]
    # A window ends where an article element does, so that teasers gain nothing from the text beside them.
    sums = [sum(weights[j] for j in range(max(0, i - WINDOW + 1), i + 1) if held[j] == held[i]) for i in range(len(found))]
    mass, peaks = dict.fromkeys(held, 0), dict.fromkeys(held, 0)
    for article, weight, total in zip(held, weights, sums, strict=True):
        mass[article] += weight * total
        peaks[article] = max(peaks[article], total)
    densest = max((article for article in mass if article), key=mass.__getitem__, default=0)
    if densest and mass[densest] >= mass.get(0, 0):
        return " ".join(text for text, line in found if line.article == densest)
    surge = min(SURGE, peaks.get(0, 0))
    region = [weight > 0 and 2 * peaks[article] >= peaks[0] for article, weight in zip(held, weights, strict=True)]
    dense = [i for i, total in enumerate(sums) if total >= surge and region[i]]
    if not dense:
        return ""
    start = dense[0]
    while start and region[start - 1] and start > dense[0] - WINDOW + 1:
        start -= 1
    end = dense[-1] + 1
    while end < len(found) and region[end] and found[end][1].box == found[dense[-1]][1].box:
        end += 1
    return " ".join(text for (text, _), weight in zip(found[start:end], weights[start:], strict=False) if weight)


def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    A null or empty page, and one without an article, gives the empty text. Rows are treated
    one by one, so repeated rows repeat their result.
    """
    extract = F.pandas_udf(_extract, "string")
    return pages.select("page_id", "url", extract(text_of("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
