"""Main text of web pages by the distribution of line blocks.

Markup is stripped so that every block element leaves one line.  Text lengths
are summed over windows of neighbouring lines.  Where the sum surges from zero
the main text begins, where it dives to zero it ends, and the lines between are
kept, short ones included.

What is never main text has no length.  That goes for elements told by their
tag or by a word in class, id or role, for all that stands outside the article if
the page marks one, and else for lines that are nothing but links.  So on a page
without an article the surge and dive points part it from the menus around it.

Some pages stand as a whole in a form, a search box or another such element.
One that holds the article, or on a page without one the main heading and
paragraphs, is therefore read like any other, whatever its length.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingflow.llm.batches import map_batches, schema_with, slices

WINDOW = 3

# Elements whose content is not text of the page, up to their end tag.
_RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object")
# Elements around the article.
_APART = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
_MAIN = {"article", "main"}
_BLOCK = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _APART
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Those that never hold the article, however long they are.
_BESIDE = {"nav", "header", "footer", "aside", "menu", "select", "button", "head"}
# Whole names in class, id or role that mark the same things; words for a place or a part may go with them.
_BESIDE_WORDS = (r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu|nav|"
                 r"navbar|navigation|newsletter|notices?|promo[a-z]*|related|replies|respond|share|sharing|sidebar|social|"
                 r"sponsor[a-z]*|subscribe")
_APART_WORDS = _BESIDE_WORDS + r"|header|masthead|modal|popup|search"
_PART_WORDS = (r"area|bar|block|bottom|box|container|content|form|global|inner|item|left|links?|list|main|page|primary|right|"
               r"secondary|section|site|slot|top|unit|widget|wrapper|wrap|\d+")


def _whole_names(words: str) -> re.Pattern:
    return re.compile(rf"(?<![\w-])(?:(?:{_PART_WORDS})-)*(?:{words})(?:-(?:{_APART_WORDS}|{_PART_WORDS}))*(?![\w-])", re.I)


_APART_NAMES, _BESIDE_NAMES = _whole_names(_APART_WORDS), _whole_names(_BESIDE_WORDS)

# Elements that a start tag ends if their end tag is missing, and those that they are looked for in.
_ENDS_P = {"p"}, {"table", "caption", "td", "th", "button"}
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(_RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class _Apart:
    """An open element that is left out, with the one around it and what it holds."""

    def __init__(self, start: int, around: _Apart | None, beside: bool):
        self.start, self.around, self.beside = start, around, beside
        self.holds: set[str] = set()

    def note(self, tag: str) -> None:
        """Remember the tag here and in the elements around."""
        element: _Apart | None = self
        while element and tag not in element.holds:
            element.holds.add(tag)
            element = element.around


def text_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The page's lines with whether each stands in an article and whether it is
    nothing but links; gaps are empty lines."""
    lines, left_out = _lines(page, frozenset())
    if any(inside for _, inside, _ in lines):
        return lines
    around = frozenset(e.start for e in left_out if "article" in e.holds) \
        or frozenset(e.start for e in left_out if {"h1", "p"} <= e.holds)
    return _lines(page, around)[0] if around else lines


def _lines(page: str, around: frozenset[int]) -> tuple[list[tuple[str, bool, bool]], list[_Apart]]:
    """The lines without the elements left out, and those of these that may hold
    the article.  Elements that start at a place in ``around`` are not left out."""
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    left_out: list[_Apart] = []
    apart: _Apart | None = None
    inside = 0  # open elements that hold the article
    linked = told = False  # whether an a element is open; whether the line has other text or is a heading
    open_tags: list[tuple[str, _Apart | None, int]] = []
    count: Counter[str] = Counter()
    at = 0

    def end_line() -> None:
        nonlocal told
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, inside > 0, not told))
        told = False

    def add(text: str) -> None:
        nonlocal told
        if apart is None and text:
            parts.append(text)
            told = told or not linked and not text.isspace()

    def end_element(tags: set[str], scope: set[str]) -> None:
        nonlocal apart, inside
        if not any(count[tag] for tag in tags):
            return
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in tags:
                apart, inside = open_tags[i][1:]
                count.subtract(tag for tag, *_ in open_tags[i:])
                del open_tags[i:]
                return
            if open_tags[i][0] in scope:
                return

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            linked = not token["close"]
        if tag in _BLOCK:
            end_line()
        if token["close"]:
            end_element({tag}, set())
            continue
        if tag in _BLOCK:
            end_element(*_ENDS_P)
            if tag in _ENDS:
                end_element(*_ENDS[tag])
        if tag in _EMPTY:
            continue
        if tag in _BLOCK or tag == "span":
            open_tags.append((tag, apart, inside))
            count[tag] += 1
            names = " ".join(_NAMES.findall(token["attributes"])).replace("_", "-") if token["attributes"] else ""
            beside = tag in _BESIDE or bool(names and tag != "main" and _BESIDE_NAMES.search(names))
            if tag in _MAIN and not beside:
                inside += 1
                if apart and not apart.beside:
                    apart.note("article")
            elif tag not in ("html", "body") and token.start() not in around \
                    and (beside or tag in _APART or names and _APART_NAMES.search(names)):
                if not inside:
                    lines += [("", False, False)] * WINDOW
                apart = _Apart(token.start(), apart, beside or bool(apart and apart.beside))
                if not apart.beside:
                    left_out.append(apart)
            elif apart and not apart.beside and tag in ("h1", "p"):
                apart.note(tag)
            told = told or tag in _HEADINGS
    add(page[at:])
    end_line()
    return lines, left_out


def main_text(page: str | None) -> str:
    """The lines of the main text, with an empty line between them."""
    lines = text_lines(page or "")
    marked = any(inside and text for text, inside, _ in lines)
    lengths = np.array([len(text) if (inside if marked else not links) else 0 for text, inside, links in lines])
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, int))[WINDOW - 1:]  # of each line and the next ones
    full = np.concatenate(([False], sums > 0, [False]))
    surge = np.flatnonzero(~full[:-1] & full[1:])[0]
    dive = np.flatnonzero(full[:-1] & ~full[1:])[-1]
    while not lengths[surge]:  # the first window reaches back over lines without length
        surge += 1
    return "\n\n".join(text for text, inside, _ in lines[surge:dive] if text and (inside or not marked))


def extract_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``df`` with its page replaced by the main text; a null or empty page,
    and one without text, gives an empty text."""
    kept = [c for c in df.columns if c not in (page, text)]

    def run(batches):
        for part in slices(batches, "_page"):
            texts = [main_text(p) for p in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, text])

    return map_batches(df.select(*kept, df[page].alias("_page")), run, schema_with(df.select(*kept), f"`{text}` string"))
