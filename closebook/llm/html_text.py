"""Visible text of HTML pages, laid out the way a reader sees it.

A tree is built with the end tags that HTML leaves out; what a browser hides
is skipped; the rest is set as lines: paragraphs apart by an empty line,
list items behind their marker, table cells in aligned columns.

A missing or empty page gives an empty text. Broken markup never fails: an
end tag without its element is ignored, unknown declarations are comments, and
open elements end with the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object svg canvas audio video datalist title".split())
# Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl pre blockquote figure table fieldset article section "
                   "hr address nav header footer main aside form".split())
PLAIN = frozenset("div li dt dd tr caption figcaption legend details summary body html center option "
                  "thead tbody tfoot td th".split())
# Elements that an opening tag ends when they are still open, up to the element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
    **{part: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
# What may stand in a page's head; anything else ends a head that is still open.
IN_HEAD = frozenset("title meta link base style script noscript template basefont bgsound noframes".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Lists, quotations and tables are indented or set in columns this deep inside each other; in
# deeper ones every item and cell is a line of its own, so that indents do not outgrow the text.
LEVELS = 150
# Columns get at most this wide, so that one long cell does not widen every row. What stands
# to the right of a longer cell goes to the next line, in its own column.
COLUMN_WIDTH = 200
# The largest spans that HTML knows.
MOST_ACROSS, MOST_DOWN = 1000, 65534
# No tag inside these ends an element around them.
SEALED = frozenset("template noscript object".split())
# Elements of drawings and formulas, which may close themselves.
FOREIGN = frozenset("svg math".split())


class Element:
    __slots__ = ("tag", "children", "hidden", "attributes")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.hidden = (tag in UNSEEN or "hidden" in attributes
                       or bool(HIDDEN_STYLE.search(attributes.get("style") or "")))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        # Where the open elements of each tag stand in ``open``, so that deep pages need no search.
        self.places: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _end(self, tags: set[str], holders: set[str]) -> None:
        place = self._innermost(tags)
        if place > self._innermost(holders | SEALED - tags):
            for element in self.open[place:]:
                self.places[element.tag].pop()
            del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end({"head"}, set())
        if tag in SPACED or tag in ("div", "li", "dl"):
            self._end({"p"}, {"td", "th", "li", "table", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or self._innermost(FOREIGN):
            self.handle_endtag(tag)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_endtag(self, tag):
        anywhere = SEALED | {"tr", "thead", "tbody", "tfoot", "table"}
        self._end({tag}, set() if tag in anywhere else {"td", "th", "table"} - {tag})

    def handle_data(self, data):
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._end({"head"}, set())
        self.open[-1].children.append(data)


class Lines:
    """Lines under construction: words gather in the open line until a block ends it."""

    def __init__(self):
        self.done: list[str] = []
        self.open: list[str] = []

    def write(self, text: str) -> None:
        self.open.append(text)

    def end_line(self) -> None:
        line = SPACE.sub(" ", "".join(self.open)).strip(" ")
        self.open = []
        if line:
            self.done.append(line)

    def end_block(self) -> None:
        self.end_line()
        if self.done and self.done[-1]:
            self.done.append("")

    def add(self, lines: list[str]) -> None:
        self.end_line()
        self.done.extend(lines)


def lay_out(element: Element, level: int = 0) -> list[str]:
    lines = Lines()
    _write(element, lines, level)
    lines.end_line()
    while lines.done and not lines.done[-1]:
        lines.done.pop()
    return lines.done


def _write(element: Element, lines: Lines, level: int) -> None:
    """Write what ``element`` holds; only what is laid out by itself, up to LEVELS deep, is a call of its own."""
    outer = []
    tag, children, item, end = element.tag, iter(element.children), 0, None
    while True:
        child = next(children, None)
        if child is None:
            if end:
                end()
            if not outer:
                return
            tag, children, item, end = outer.pop()
        elif isinstance(child, str):
            lines.write(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            lines.end_line()
        elif child.tag == "pre":
            lines.end_block()
            lines.add("".join(_texts(child)).strip("\n").split("\n"))
            lines.end_block()
        elif child.tag in ("table", "blockquote") and level < LEVELS:
            lines.end_block()
            lines.add(_table(child, level + 1) if child.tag == "table" else
                      ["  " + line if line else "" for line in lay_out(child, level + 1)])
            lines.end_block()
        elif child.tag == "li" and level < LEVELS:
            item += 1
            marker = f"{item}. " if tag == "ol" else "- "
            text = lay_out(child, level + 1)
            lines.add([(marker if i == 0 else " " * len(marker)) + line if line else "" for i, line in enumerate(text)])
        else:
            outer.append((tag, children, item, end))
            tag, children, item = child.tag, iter(child.children), 0
            end = lines.end_block if tag in SPACED else lines.end_line if tag in PLAIN else None
            if end:
                end()


def _texts(element: Element) -> list[str]:
    found, left = [], element.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str):
            found.append(child)
        elif child.tag == "br":
            found.append("\n")
        elif not child.hidden:
            left.extend(reversed(child.children))
    return found


def _table(table: Element, level: int) -> list[str]:
    """Captions and stray content first, then a line per row with its cells in columns."""
    outside, rows = Element("div", {}), []

    def gather(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str) or child.hidden:
                if isinstance(child, str) and child.strip():
                    outside.children.append(child)
            elif child.tag in ("thead", "tbody", "tfoot"):
                gather(child)
            elif child.tag == "tr":
                rows.append(child)
            elif child.tag not in ("colgroup", "col"):
                outside.children.append(child)

    gather(table)
    grid: list[list[tuple[int, list[str]]]] = []
    widths: dict[int, int] = {}
    # Cells that reach down: their first column, the column after them, and their last row.
    below: dict[int, tuple[int, int]] = {}
    for number, row in enumerate(rows):
        cells: list[tuple[int, list[str]]] = []
        column = 0
        for child in row.children:
            if isinstance(child, str):
                if not child.strip():
                    continue
                lines, across, down = [SPACE.sub(" ", child).strip()], 1, 1
            elif child.hidden:
                continue
            else:
                lines = lay_out(child, level)
                across, down = _span(child, "colspan", MOST_ACROSS), _span(child, "rowspan", MOST_DOWN)
            while below.get(column, (0, -1))[1] >= number:
                column = below[column][0]
            if down > 1:
                below[column] = (column + across, number + down - 1)
            own = max(map(len, lines), default=0) if across == 1 else 0
            widths[column] = max(widths.get(column, 0), min(COLUMN_WIDTH, own))
            cells.append((column, lines))
            column += across
        grid.append(cells)
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2 if widths[column] else 0
    text = lay_out(outside, level)
    for cells in grid:
        for k in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if k < len(lines) and lines[k]:
                    if line and len(line) + 2 > starts[column]:
                        text.append(line)
                        line = ""
                    line = line.ljust(starts[column]) + lines[k]
            text.append(line)
    return text


def _span(cell: Element, name: str, most: int) -> int:
    value = (cell.attributes.get(name) or "").strip()
    if not (value.isascii() and value.isdecimal()):
        return 1
    return min(max(int(value[:5]), 1), most) if len(value) < 6 else most


def visible_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(lay_out(builder.root))


def page_text(html: Column) -> Column:
    """The visible text of an HTML column."""
    @F.arrow_udf("string")
    def visible(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    return visible(html)
