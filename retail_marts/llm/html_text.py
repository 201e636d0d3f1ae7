"""HTML extraction: the visible text of a page, laid out as a text browser would.

A tokenizer feeds a tree builder that supplies the end tags HTML lets authors omit. As elements
open and close, a writer keeps block spacing, list markers and indents, and preformatted text;
table cells are gathered and aligned in columns. Text that a browser does not show is left out.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a value only after "="; elsewhere in a tag it is an ordinary character. A tag without an end takes the rest
# of the page with it, as in browsers, so no part of a page is searched twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>])*+)(>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "audio", "video", "canvas", "object", "rp"}
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Inside drawings and formulas: elements that are not shown, and those that stand on lines of their own.
FOREIGN_UNSEEN = {"svg": {"defs", "desc", "metadata", "symbol", "clippath", "mask", "pattern", "marker"}, "math": {"annotation", "annotation-xml"}}
SVG_LINES = {"text", "foreignobject"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "blockquote", "pre", "table", "figure", "hr", "fieldset"}
BLOCKS = PARAGRAPHS | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "option"}
# An opening tag ends these open elements, searched up to the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "button", "li", "div"}) for tag in BLOCKS - {"html", "body", "li", "dt", "dd", "caption", "option"}}
BOXES = {"button", "textarea", "select"}  # in the line, but apart from the text beside them
COLUMN_WIDTH = 40
MOST_COLUMNS = 1000  # that one cell may span, as in browsers


class _Writer:
    """Text with collapsed white space and at most one empty line between blocks."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = 0
        self.marker = ""

    def end_line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if not keep_spaces:
            stripped = _SPACES.sub(" ", text)
            text = stripped.strip(" ")
            if not text:
                self.space = self.space or bool(stripped)
                return
            self.space = self.space or stripped[0] == " "
        if self.breaks or not self.out:
            self.out.append("\n" * (self.breaks if self.out else 0) + "  " * self.indent + self.marker)
            self.marker = ""
        elif self.space:
            self.out.append(" ")
        self.breaks, self.space = 0, not keep_spaces and stripped[-1] == " "
        self.out.append(text)

    def text(self) -> str:
        return "".join(self.out)


class _Table:
    """Rows of cell texts, written with each column as wide as its widest line up to a bound."""

    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []

    def text(self) -> str:
        widths: dict[int, int] = {}
        for row in self.rows:
            for i, cell in enumerate(row):
                widths[i] = min(COLUMN_WIDTH, max(widths.get(i, 0), *map(len, cell)))
        lines = []
        for row in self.rows:
            for k in range(max(map(len, row), default=0)):
                lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip())
        return "\n".join(lines)


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, int, int]] = []  # tag, how it changes ``hidden`` and ``invisible`` for what it holds
        self.count: dict[str, int] = {}
        self.hidden = 0  # reasons why nothing is shown here; one of them may be ``invisible``
        self.invisible = 0  # 1 where the inherited visibility is hidden
        self.writers = [_Writer()]
        self.spans: list[int] = []  # columns of each open cell
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []

    def leave_head(self) -> None:
        """End an open head, which authors may leave to the first content that cannot stand in it."""
        if self.open and self.open[-1][0] == "head":
            self.close_down_to(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> bool:
        """Begin an element; whether it is open afterwards."""
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in IMPLIED_ENDS:
            ended, limit = IMPLIED_ENDS[tag]
            if any(self.count.get(t) for t in ended):
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] in ended:
                        self.close_down_to(i)
                        break
                    if self.open[i][0] in limit:
                        break
        foreign = [root for root in FOREIGN_UNSEEN if tag == root or self.count.get(root)]
        hides, seen, span = int(tag in UNSEEN or any(tag in FOREIGN_UNSEEN[root] for root in foreign)), 0, 1
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes and not hides else {}
        if found:
            style = found.get("style", "")
            hides = int("hidden" in found or bool(_NO_DISPLAY.search(style)) or tag == "input")
            if visibility := _VISIBILITY.search(style):
                seen = int(visibility[1].lower() != "visible") - self.invisible
            if found.get("colspan", "").isdecimal():
                span = min(max(int(found["colspan"][:5]), 1), MOST_COLUMNS)
        if tag in ("dialog", "details") and "open" not in found:
            hides = 1
        elif tag == "summary" and self.open and self.open[-1][0] == "details" and not hides:
            hides = -self.open[-1][1]  # all that a closed one shows
        hides += seen
        if not self.hidden + hides:
            self.shown_start(tag, span)
        if tag in VOID or foreign and attributes.endswith("/"):
            return False
        self.open.append((tag, hides, seen))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.hidden += hides
        self.invisible += seen
        return True

    def shown_start(self, tag: str, span: int) -> None:
        out = self.writers[-1]
        out.space = out.space or tag in BOXES
        if tag == "br":
            out.breaks, out.space = out.breaks + 1, False
        elif tag in SVG_LINES and self.count.get("svg"):
            out.end_line(1)
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.lists
            out.end_line(1 if nested or tag not in PARAGRAPHS else 2)
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            out.indent = max(len(self.lists) - 1, 0)
            out.marker = f"{self.lists[-1]}. " if self.lists and self.lists[-1] is not None else "- "
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            self.writers.append(_Writer())
            self.spans.append(span)

    def end(self, tag: str) -> None:
        if self.count.get(tag):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.close_down_to(i)
                    return
                if self.open[i][0] in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    return  # a stray end tag does not leave its table cell

    def close_down_to(self, place: int) -> None:
        while len(self.open) > place:
            tag, hides, seen = self.open.pop()
            self.count[tag] -= 1
            if not self.hidden:
                self.shown_end(tag)
            self.hidden -= hides
            self.invisible -= seen

    def shown_end(self, tag: str) -> None:
        if tag in ("td", "th") and self.tables and len(self.writers) > 1:
            self.tables[-1].rows[-1] += [self.writers.pop().text().split("\n")] + [[""]] * (self.spans.pop() - 1)
        elif tag == "table" and self.tables:
            if text := self.tables.pop().text():
                self.writers[-1].write(text, keep_spaces=True)
        elif tag in ("ul", "ol") and self.lists:
            self.lists.pop()
            self.writers[-1].indent = max(len(self.lists) - 1, 0)
        self.writers[-1].space = self.writers[-1].space or tag in BOXES
        if tag in SVG_LINES and self.count.get("svg"):
            self.writers[-1].end_line(1)
        elif tag in BLOCKS:
            self.writers[-1].end_line(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists) else 1)

    def text(self, text: str) -> None:
        if self.hidden and text.strip(" \t\n\r\f"):
            self.leave_head()
        if text and not self.hidden:
            self.writers[-1].write(unescape(text), keep_spaces=bool(self.count.get("pre") or self.count.get("textarea")))


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for None and for pages that show nothing."""
    html = html or ""
    page, at = _Page(), 0
    lower = None
    while m := _TOKEN.search(html, at):
        page.text(html[at:m.start()])
        at = m.end()
        if not m[2] or not m[4]:
            continue
        tag = m[2].lower()
        if m[1]:
            page.end(tag)
            continue
        if page.start(tag, m[3]) and tag in RAW_TEXT:
            lower = lower or html.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == len(html) else html.find(f"</{tag}", at)
            end = len(html) if end < 0 else end
            page.text(html[at:end])
            at = end
    page.text(html[at:])
    page.close_down_to(0)
    return page.writers[0].text()


def html_text(html: Column) -> Column:
    """The visible text of each page."""

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action=None).astype(object)

    return F.pandas_udf(extract, "string")(html)
