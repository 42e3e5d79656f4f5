"""Visible text of HTML pages, laid out as a reader sees it.

A page's tags build a stack of open elements, with the end tags that HTML lets
authors leave out. Elements write their text where they stand: blocks on lines
of their own, list items behind a dash or number, table cells in aligned
columns. What a browser does not show is left out.
"""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object svg canvas audio video datalist".split())
IN_HEAD = set("html head title base basefont bgsound link meta style script noscript noframes template".split())
# Parts of a drawing: those that show text, and those that are not drawn where they stand.
DRAWN_TEXT = {"text", "foreignobject"}
UNDRAWN = set("defs symbol clippath mask pattern marker title desc metadata style script".split())
RAW = set("script style textarea title".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote article section".split())
BLOCKS = SPACED | set("address aside body dd details div dt fieldset figcaption figure footer form header html legend li "
                      "main nav option search summary tr caption".split())

# An open element that ends when one of these starts, unless one of the walls stands between them.
ENDS_AT = {
    "p": BLOCKS - {"option", "summary", "legend", "caption", "li", "tr", "dd", "dt"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "tfoot", "thead"}, "th": {"td", "th", "tr", "tbody", "tfoot", "thead"},
    "tr": {"tr", "tbody", "tfoot", "thead"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
    "caption": {"tr", "tbody", "thead"}, "head": {"body"},
}
WALLS = {"p": {"td", "th", "table", "li", "button", "div"}, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}}
CELLS = {"td", "th", "tr", "thead", "tbody", "caption"}
_ENDED_BY = {start: {tag for tag, starts in ENDS_AT.items() if start in starts}
             for start in set().union(*ENDS_AT.values())}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_MAY_HIDE = re.compile("hidden|none", re.I)
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
_SPACE = re.compile(r"[ \t\r\n\f]+")

# Lists are indented up to this depth.
DEEPEST = 40

# Marks within the output: a line's end, a blank line, a kept space and a kept line's end.
LINE, GAP, KEPT, HARD = "\x01", "\x02", "\x03", "\x04"
_MARKS = dict.fromkeys(map(ord, LINE + GAP + KEPT + HARD), " ")
_BREAK = re.compile(f" *[{LINE}{GAP}][ {LINE}{GAP}]*")


def _hides(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # of a repeated attribute the first counts
    return "hidden" in values or bool(_HIDING_STYLE.search(unescape(values.get("style", ""))))


def _span(attributes: str, name: str) -> int:
    """How many columns or rows a table cell takes up."""
    found = re.search(rf"\b{name}\s*=\s*[\"']?\s*(\d{{1,3}})", attributes, re.I) if attributes else None
    return max(1, int(found[1])) if found else 1


def _laid_out(parts: list[str]) -> str:
    text = re.sub(" {2,}", " ", "".join(parts))
    return _BREAK.sub(lambda m: GAP if GAP in m[0] else LINE, text).strip(f" {LINE}{GAP}")


class _Element:
    __slots__ = ("tag", "out", "seen", "rows", "count", "drawn", "spans", "covered")

    def __init__(self, tag: str, out: list[str], seen: bool, spans: tuple[int, int] = (1, 1)):
        self.tag, self.out, self.seen, self.spans = tag, out, seen, spans
        self.rows: list[list[str]] = []
        self.covered: dict[int, int] = defaultdict(int)  # by column: how many rows a cell above still takes up
        self.count = 0
        self.drawn = False  # within a drawing that is shown

    def add_row(self) -> None:
        self.fill()
        self.rows.append([])

    def fill(self) -> None:
        """Leave the places empty that cells above take up."""
        while self.rows and self.covered[len(self.rows[-1])] > 0:
            self.covered[len(self.rows[-1])] -= 1
            self.rows[-1].append("")

    def add_cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.rows.append([])
        self.fill()
        for k in range(columns):
            self.covered[len(self.rows[-1])] = rows - 1
            self.rows[-1].append("" if k else text)


class _Page:
    def __init__(self) -> None:
        self.out: list[str] = []
        self.open = [_Element("", self.out, True)]
        # What is open, by tag, so that deep pages need no search through all open elements.
        self.tags: Counter[str] = Counter()
        self.tables: list[_Element] = []
        self.lists: list[_Element] = []

    def _leave_head(self) -> None:
        """Close a head without an end tag, once something comes that cannot stand in it."""
        if self.open[-1].tag == "head":
            self._close_to(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        while enders := _ENDED_BY.get(tag):
            at = self._innermost(enders)
            if at is None:
                break
            self._close_to(at)
        top = self.open[-1]
        if (top.drawn or tag == "svg") and attributes.endswith("/"):
            return
        shown = not _hides(attributes)
        seen = shown and (top.seen and tag not in UNSEEN or top.drawn and tag in DRAWN_TEXT)
        if tag in VOID:
            if seen and tag in ("br", "hr"):
                top.out.append(LINE)
            return
        own = tag in ("td", "th", "table")
        spans = (_span(attributes, "colspan"), _span(attributes, "rowspan")) if tag in ("td", "th") else (1, 1)
        element = _Element(tag, [] if own else top.out, seen, spans)
        element.drawn = shown and (tag == "svg" and top.seen or top.drawn and tag not in UNDRAWN and tag != "foreignobject")
        if not seen:
            element.out = top.out if element.drawn else []
        elif tag in DRAWN_TEXT:
            top.out.append(" ")
        elif tag == "tr" and self.tables:
            self.tables[-1].add_row()
        elif tag == "li":
            lists = self.lists
            if lists:
                lists[-1].count += 1
            mark = f"{lists[-1].count}." if lists and lists[-1].tag == "ol" else "-"
            top.out.append(LINE + KEPT * 2 * min(DEEPEST, max(0, len(lists) - 1)) + mark + KEPT)
        elif tag in BLOCKS and not own:
            top.out.append(GAP if tag in SPACED and not (tag in ("ul", "ol") and self._innermost({"li"})) else LINE)
        self.open.append(element)
        self.tags[tag] += 1
        if tag == "table":
            self.tables.append(element)
        elif tag in ("ul", "ol"):
            self.lists.append(element)

    def _innermost(self, tags: set[str]) -> int | None:
        """The innermost open element with one of these tags, if nothing walls it off."""
        if not any(self.tags[t] for t in tags):
            return None
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                return at
            if tag == "table" or any(tag in WALLS.get(t, ()) for t in tags):
                return None
        return None

    def end(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[at].tag == tag:
                return self._close_to(at)
            if self.open[at].tag == "table" and tag in CELLS:
                return None
        return self.start("p", "") if tag == "p" else None

    def _close_to(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            for stack in (self.tables, self.lists):
                if stack and stack[-1] is element:
                    stack.pop()
            if not element.seen:
                continue
            above = self.open[-1].out
            if element.tag in ("td", "th"):
                text = re.sub(f"[ {LINE}{GAP}{KEPT}{HARD}]+", " ", _laid_out(element.out)).strip()
                if self.tables:
                    self.tables[-1].add_cell(text, *element.spans)
                else:
                    above.append(f" {text} ")
            elif element.tag == "table":
                above.extend([GAP, _laid_out(element.out), LINE, _aligned(element.rows), GAP])
            elif element.tag in DRAWN_TEXT:
                above.append(" ")
            elif element.tag in BLOCKS:
                above.append(GAP if element.tag in SPACED and not (
                    element.tag in ("ul", "ol") and self._innermost({"li"})) else LINE)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and unescape(text).strip(" \t\r\n\f"):
            self._leave_head()
        top = self.open[-1]
        if top.seen and text:
            text = unescape(text).translate(_MARKS)
            if self.tags["pre"] or self.tags["textarea"]:
                top.out.append(text.replace("\r\n", "\n").replace(" ", KEPT).replace("\n", HARD))
            else:
                top.out.append(_SPACE.sub(" ", text))

    def result(self) -> str:
        self._close_to(1)
        text = _laid_out(self.out)
        return text.replace(GAP, "\n\n").replace(LINE, "\n").replace(HARD, "\n").replace(KEPT, " ")


def _aligned(rows: list[list[str]]) -> str:
    """Rows of cells with equal columns, two spaces apart."""
    rows = [r for r in rows if any(r)]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row[:-1]):
            widths[k] = max(widths[k], len(cell))
    lines = [(KEPT * 2).join([*(c + KEPT * (w - len(c)) for c, w in zip(r[:-1], widths)), r[-1]]) for r in rows]
    return LINE.join(line.rstrip(KEPT) for line in lines)


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; null gives an empty text."""
    page, at, html = _Page(), 0, html or ""
    # No tag ends after the last bracket; a comment may be left open.
    last = html.rfind(">") + 1
    if html.rfind("<!--") >= last:
        last = len(html)
    while tag := _TAG.search(html, at, last):
        page.text(html[at : tag.start()])
        at = tag.end()
        if name := tag[2]:
            name = name.lower()
            if tag[1]:
                page.end(name)
            else:
                page.start(name, tag[3])
                if name in RAW and page.open[-1].tag == name:
                    close = re.compile(f"</{name}", re.I).search(html, at)
                    end = close.start() if close else len(html)
                    page.text(html[at:end])
                    at = end
    page.text(html[at:])
    return page.result()


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) with the visible text of every page.

    Null and empty pages, and pages that show nothing, give an empty text. Tags
    that are never closed end with the page. Only the two named columns are
    read; rows that repeat an id each give a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([visible_text(h) for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], texts], names=["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
