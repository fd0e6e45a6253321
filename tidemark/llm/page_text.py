"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that authors may leave out.
Rendering skips what a browser would not show, separates blocks by line breaks
or blank lines, marks list items, keeps preformatted text, and aligns the cells of tables.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements without content, elements that are never shown, and elements that stand on lines of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist desc defs metadata".split())
# All that can stand in the head of a page; anything else ends it.
HEAD_ONLY = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "html body article aside section nav header footer main div address form li dt dd figcaption legend details summary tr caption center".split()
)
# A start tag on the left ends an open element on the right, unless one of the limits lies between them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "caption", "summary", "legend"}
_STYLE_HIDES = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
# Deeper elements put what they hold into their ancestor at this depth, so that rendering never runs out of stack.
DEEPEST = 200
MOST_COLUMNS = 1000


class Element:
    """A tag with its attributes and what it holds: texts and elements."""

    __slots__ = ("tag", "attributes", "inside")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.inside = tag, attributes, []

    def shown(self) -> bool:
        get = self.attributes.get
        hidden = "hidden" in self.attributes or _STYLE_HIDES.search(get("style") or "")
        return self.tag not in HIDDEN and not hidden


class TreeBuilder(HTMLParser):
    """Builds the tree of a page and supplies the end tags that the page leaves out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def close_up_to(self, tags: set[str], limits: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in _ENDS_PARAGRAPH:
            self.close_up_to({"p"}, {"td", "th", "table", "button", "object"})
        if self.open[-1].tag == "head" and tag not in HEAD_ONLY:
            self.open.pop()
        if tag in IMPLIED_END:
            self.close_up_to(*IMPLIED_END[tag])
        element = Element(tag, dict(attrs))
        if tag not in VOID and len(self.open) >= DEEPEST and element.shown():
            element.inside = self.open[-1].inside
        else:
            self.open[-1].inside.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        limits = {"table"} if tag not in ("table", "body", "html") else set()
        self.close_up_to({tag}, limits)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].inside.append(data)


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(1 + (unicodedata.east_asian_width(c) in "WF") - bool(unicodedata.combining(c)) for c in text)


class Page:
    """Lines of text as they are laid out; ``gap`` blank lines are due before the next text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0

    def add(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.extend([""] * (self.gap - 1))
        self.gap = 0
        self.line.append(text)

    def end_line(self, gap: int = 1) -> None:
        if self.line:
            text = _SPACE.sub(" ", "".join(self.line)).strip(" ")
            self.line = []
            if text:
                self.lines.append(text)
        self.gap = max(self.gap, gap)

    def add_lines(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            self.add("")
            self.line = []
            self.lines.extend(lines)
            self.gap = 1


def columns_of(cell: Element) -> int:
    """How many columns a cell takes."""
    span = cell.attributes.get("colspan") or ""
    return min(max(int(span), 1), MOST_COLUMNS) if span.isascii() and span.isdigit() and len(span) < 9 else 1


def table_lines(table: Element) -> list[str]:
    """Rows with their cells in columns; a column is as wide as its widest cell of at most 40 characters.

    A cell that spans columns takes the room of all of them.
    """
    rows: list[list[tuple[int, int, str]]] = []
    above: list[str] = []

    def gather(element: Element) -> None:
        for part in element.inside:
            if isinstance(part, str):
                if part.strip():
                    above.append(_SPACE.sub(" ", part).strip(" "))
            elif not part.shown():
                continue
            elif part.tag == "tr":
                cells = [c for c in part.inside if isinstance(c, Element) and c.shown()]
                ends = list(accumulate(map(columns_of, cells), initial=0))
                rows.append([(a, b, " ".join(" / ".join(lines_of(cell)).split())) for a, b, cell in zip(ends, ends[1:], cells)])
                above.extend(_SPACE.sub(" ", t).strip(" ") for t in part.inside if isinstance(t, str) and t.strip())
            elif part.tag in ("thead", "tbody", "tfoot", "colgroup", "form"):
                gather(part)
            else:
                above.extend(lines_of(part))

    gather(table)
    widths = [0] * max((row[-1][1] for row in rows if row), default=0)
    for first, end, text in chain.from_iterable(rows):
        if end - first == 1 and width(text) <= 40:
            widths[first] = max(widths[first], width(text))
    room = lambda first, end: sum(widths[first:end]) + 2 * (end - first - 1)
    lines = ["  ".join(text + " " * (room(first, end) - width(text)) for first, end, text in row).rstrip() for row in rows]
    return above + [line for line in lines if line]


def lay_out(element: Element, page: Page, marker: str = "") -> None:
    """Add everything visible in an element to the page."""
    number = 0
    for part in element.inside:
        if isinstance(part, str):
            if part.strip() or page.line:
                page.add(part)
            continue
        if not part.shown():
            continue
        gap = 2 if part.tag in SPACED and not marker else 1 if part.tag in BLOCKS else 0
        if part.tag == "br":
            page.end_line()
        elif part.tag == "img":
            if part.attributes.get("alt"):
                page.add(f" {part.attributes['alt']} ")
        elif part.tag == "select":
            options = [option for option in options_of(part) if option.shown()]
            for option in [option for option in options if "selected" in option.attributes] or options[:1]:
                page.add(" ".join(texts_of(option)))
        elif part.tag == "table":
            page.end_line(gap)
            page.add_lines(table_lines(part))
            page.end_line(gap)
        elif part.tag == "pre":
            page.end_line(gap)
            page.add_lines("".join(texts_of(part)).strip("\n").split("\n"))
            page.end_line(gap)
        elif part.tag == "li":
            number += 1
            inner = lines_of(part, "li")
            sign = f"{number}. " if element.tag == "ol" else "- "
            page.end_line()
            page.add_lines([(sign if i == 0 else " " * len(sign)) + line if line else line for i, line in enumerate(inner)])
        else:
            if gap:
                page.end_line(gap)
            lay_out(part, page, marker)
            if gap:
                page.end_line(gap)


def options_of(element: Element) -> Iterator[Element]:
    """The choices of a list, of which a page shows the selected ones or else the first."""
    for part in element.inside:
        if isinstance(part, Element):
            yield from [part] if part.tag == "option" else options_of(part)


def texts_of(element: Element) -> Iterator[str]:
    """All visible text of an element as it stands."""
    for part in element.inside:
        if isinstance(part, str):
            yield part
        elif part.tag == "br":
            yield "\n"
        elif part.shown():
            yield from texts_of(part)


def lines_of(element: Element, marker: str = "") -> list[str]:
    page = Page()
    lay_out(element, page, marker)
    page.end_line()
    return page.lines


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(lines_of(builder.root))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the visible text of the whole page, in every row.

    A null page has an empty text. All other columns are kept; one named ``text`` is replaced.
    """
    pages = pages.drop("text") if html != "text" else pages
    kept = [field for field in pages.schema if field.name != html]
    schema = T.StructType([*kept]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(value.as_py()) for value in batch.column(html)], pa.string())
            columns = [batch.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*columns, texts], [*(field.name for field in kept), "text"])

    return pages.mapInArrow(extract, schema)
