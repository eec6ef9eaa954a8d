"""Render HTML pages as the plain text a reader sees.

Tags drive a small layout: implied end tags are supplied, hidden parts are
left out, blocks start on lines of their own, list items carry their mark and
table cells are padded to line up. All visible text is kept, navigation and
footers included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from poststream.llm.wordarrays import blocks

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = set("head title script style template noscript iframe object audio video datalist "
              "desc metadata defs annotation annotation-xml".split())
#: Elements that can stand in a head; any other start tag ends it.
_IN_HEAD = set("html head title base link meta style script noscript template".split())
#: Drawings and formulas, in which a tag can close itself.
_FOREIGN = {"svg", "math"}
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
_BLOCKS = _SPACED | set(
    "html body div article section nav header footer main aside address form fieldset li dt dd "
    "caption figcaption details summary legend option tr thead tbody tfoot td th".split())
#: Open elements that a start tag closes, and the elements that stop the search.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}),
           "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
           **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Cells wider than this do not widen their column.
_WIDEST_CELL = 60


class _Flow:
    """Lines of one block context: the page, a list item or a table cell."""

    def __init__(self, tag: str = "", mark: str = ""):
        self.tag, self.mark, self.lines, self.gap = tag, mark, [], False
        self.run: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.items = 0

    def end_line(self, spaced: bool = False) -> None:
        text = " ".join("".join(self.run).split(" ")).strip(" ")
        self.run = []
        if text:
            self.add([text])
        self.gap |= spaced

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False if lines else self.gap
        self.lines += lines


class PageText(HTMLParser):
    """Feed a page, then read ``text()``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, bool]] = []     # element and whether it hides its content
        self._hidden = 0
        self._pre = 0
        self._foreign = 0
        self._flows = [_Flow()]

    def _end_head(self) -> None:
        """A page may leave its head open: what cannot stand in it ends it."""
        if self._open and self._open[-1][0] == "head":
            self._close_to(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        closes, bounds = _CLOSES.get(tag, ((), ()))
        if tag in _BLOCKS and tag not in ("td", "th", "li", "tr", "option"):
            closes, bounds = {*closes, "p"}, {*bounds, "table", "td", "th", "li", "div", "button"}
        for at in range(len(self._open) - 1, -1, -1):
            name = self._open[at][0]
            if name in closes:
                self._close_to(at)
                break
            if name in bounds:
                break
        given = dict(attrs)
        if tag in _VOID:
            if not self._hidden:
                self._void(tag, given)
            return
        hides = (tag in _HIDDEN or "hidden" in given
                 or bool(_UNSEEN.search(given.get("style") or "")))
        if tag == "body":        # ends the head from inside its elements too
            while any(name == "head" for name, _ in self._open):
                self._close_to(len(self._open) - 1)
        self._open.append((tag, hides))
        self._hidden += hides
        self._foreign += tag in _FOREIGN
        if not self._hidden:
            self._begin(tag)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self._foreign and tag not in _VOID:
            self._close_to(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close_to(at)
                break
            if self._open[at][0] in ("td", "th", "table") and tag not in ("tr", "table", "tbody"):
                break

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if self._hidden:
            return
        flow = self._flows[-1]
        if self._pre:
            first, *more = data.replace("\r\n", "\n").split("\n")
            flow.run.append(first)
            for line in more:
                flow.add(["".join(flow.run).rstrip()])
                flow.run = [line]
        else:
            flow.run.append(re.sub(r"[ \t\n\r\f]+", " ", data))

    def _close_to(self, at: int) -> None:
        while len(self._open) > at:
            tag, hides = self._open.pop()
            if not self._hidden:
                self._end(tag)
            self._hidden -= hides
            self._foreign -= tag in _FOREIGN

    def _void(self, tag: str, given: dict) -> None:
        flow = self._flows[-1]
        if tag == "br":
            flow.end_line()
        elif tag == "hr":
            flow.end_line(True)
        elif tag == "img" and given.get("alt"):
            flow.run.append(f" {given['alt']} ")

    def _begin(self, tag: str) -> None:
        flow = self._flows[-1]
        if tag in _BLOCKS:
            nested = tag in ("ul", "ol") and flow.tag == "li"
            flow.end_line(tag in _SPACED and not nested)
        if tag == "text" and flow.run and not flow.run[-1].endswith(" "):
            # Labels of a drawing stand apart.
            flow.run.append(" ")
        if tag == "pre":
            self._pre += 1
        elif tag in ("ul", "ol", "table"):
            self._flows.append(_Flow(tag))
        elif tag == "li":
            flow.items += 1
            self._flows.append(_Flow("li", f"{flow.items}. " if flow.tag == "ol" else "- "))
        elif tag == "tr" and flow.tag == "table":
            flow.rows.append([])
        elif tag in ("td", "th"):
            self._flows.append(_Flow("td"))

    def _end(self, tag: str) -> None:
        flow = self._flows[-1]
        if tag == "text":
            flow.run.append(" ")
        if tag == "pre":
            if flow.run:
                flow.add(["".join(flow.run).rstrip()])
                flow.run = []
            self._pre -= 1
        if tag in _BLOCKS:
            flow.end_line(tag in _SPACED and tag not in ("ul", "ol", "table"))
        if tag not in ("ul", "ol", "table", "li", "td", "th") or len(self._flows) == 1:
            return
        self._flows.pop()
        around = self._flows[-1]
        if tag in ("td", "th") and around.tag == "table":
            if not around.rows:
                around.rows.append([])
            around.rows[-1].append(flow.lines)
            return
        lines = flow.lines + _aligned(flow.rows)
        if tag == "li" and lines:
            indent = " " * len(flow.mark)
            lines = [flow.mark + lines[0], *(indent + x if x else x for x in lines[1:])]
        around.end_line()
        around.add(lines)
        around.gap |= tag in ("ul", "ol", "table") and around.tag != "li"

    def text(self) -> str:
        self.close()
        self._close_to(0)
        self._flows[0].end_line()
        return "\n".join(self._flows[0].lines)


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines whose cells begin at the same column."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for column, cell in enumerate(row):
            wide = max((len(x) for x in cell if len(x) <= _WIDEST_CELL), default=0)
            widths[column] = max(widths[column], wide)
    out = []
    for row in rows:
        for at in range(max((len(cell) for cell in row), default=0)):
            parts = (cell[at] if at < len(cell) else "" for cell in row)
            out.append(" | ".join(x.ljust(w) for x, w in zip(parts, widths)).rstrip())
    return out


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "html"):
        texts = []
        for html in block.column("html").to_pylist():
            page = PageText()
            page.feed(html or "")
            texts.append(page.text())
        yield pa.RecordBatch.from_arrays([block.column("page_id"), pa.array(texts, pa.string())],
                                         ["page_id", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, text``: the visible text of every row's ``html``.

    A null or empty page gives an empty text. Rows are rendered one by one, so
    repeated and null ids stay; other columns are ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(
        _rendered, f"page_id {id_type}, text string")


def visible_page_texts(spark, sf_dir: str) -> DataFrame:
    """Visible text of every stored web page."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
