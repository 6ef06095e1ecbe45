"""Renders HTML pages as the text that a reader sees, with its layout.

A tree builder closes elements that HTML lets authors leave open. Visibility
rules then skip what browsers do not show. Blocks stand on lines of their own,
paragraphs and headings are set apart by an empty line, list items get a
bullet or their number, preformatted text keeps its spaces, and the cells of a
table are padded to common column widths.

Each page is rendered on its own, so pages may be split over any number of
tasks.

Defined results: a null page gives a null text, an empty one an empty text;
broken mark-up never fails, it is read as a browser would read it or as plain
text; repeated rows get equal results.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import read_table

#: A comment, a declaration, or a tag. Quotes count only behind an equals sign. Each match ends at the latest
#: where the page does, so no character is looked at by many attempts.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Content that is text up to the closing tag.
_RAW = set("script style textarea title noframes noscript iframe xmp template".split())
_UNSEEN = set("head script style title template noframes noscript iframe datalist object audio video canvas".split())
#: Parts of formulas and drawings that are not shown where they stand.
_UNDRAWN = set("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table ul".split()
)
#: Blocks with an empty line before and after them.
_SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

#: An opening tag ends these open elements, unless one of the second set lies between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
}
_SECTIONS = {"thead", "tbody", "tfoot"}
#: Parts of a table and the open elements below it that they may stand in; all others end.
_INSIDE = dict.fromkeys(("caption", "colgroup", "thead", "tbody", "tfoot"), set()) | {
    "col": {"colgroup"},
    "tr": _SECTIONS,
    "td": _SECTIONS | {"tr"},
    "th": _SECTIONS | {"tr"},
}
#: Only parts of the table and unseen elements may stand directly in these.
_GRID = _SECTIONS | {"table", "tr", "colgroup"}
#: All that may stand in a head; anything else ends it.
_HEAD = set("base head link meta noframes noscript script style template title".split())
#: Fields whose value can be read on the page.
_FIELDS = set("button email number reset search submit tel text url".split())
#: A style rule's selector is understood if it is a tag, a class or an id, or a tag with a class.
_SELECTOR = re.compile(r"[a-z][\w-]*(?:\.[\w-]+)?|[.#][\w-]+", re.I)
#: Lists indent up to this depth; cells wider than this do not widen their column; columns that may reach into later rows.
DEEPEST, WIDEST, SPANNING = 20, 200, 100
#: Their closing tags may leave cells; all others stay inside the cell they are in.
_TABLE_PARTS = set("table thead tbody tfoot tr td th".split())


class Element:
    """A tag with its attributes and content: elements and strings."""

    __slots__ = ("attributes", "content", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.content = tag, attributes, []


class _OpenElements:
    """The open elements, outermost first, and where in this stack each tag stands."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], defaultdict(list)

    def push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.places[self.stack.pop().tag].pop()

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 without one."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def end(self, tags: set[str], barriers: set[str], innermost: bool = False) -> None:
        """Closes open elements up to the outermost (or innermost) of ``tags`` inside the barriers."""
        barrier, found = self.last(barriers - tags), self.last(tags)
        if found > barrier:
            if not innermost:
                after = ((places, bisect_right(places, barrier)) for places in map(self.places.__getitem__, tags))
                found = min(places[k] for places, k in after if k < len(places))
            self.close_from(found)

    def table(self) -> int:
        """Where the table lies whose cells or captions are all closed; 0 without one."""
        place = self.last(["table"])
        return place if place > self.last(("td", "th", "caption")) else 0


def _hiding_selectors(sheet: str, hiding: set[str]) -> None:
    """Adds to ``hiding`` what a style sheet hides, and takes out what it shows. Rules inside ``@`` blocks are left out."""
    depth = 0
    for rule in re.sub(r"/\*.*?(?:\*/|\Z)", "", sheet, flags=re.S).split("}"):
        selectors, _, body = rule.partition("{")
        shown = [x.partition(":")[2].strip().lower() for x in body.split(";") if x.partition(":")[0].strip().lower() == "display"]
        if not depth and shown and "{" not in body:
            found = {x.strip() for x in selectors.split(",") if _SELECTOR.fullmatch(x.strip())}
            (hiding.update if shown[-1].startswith("none") else hiding.difference_update)(found)
        depth = max(0, depth + rule.count("{") - 1)


def _selected(element: Element, selectors: set[str]) -> bool:
    classes = element.attributes.get("class", "").split()
    own = [element.tag, f"#{element.attributes.get('id', '')}", *(f"{tag}.{c}" for c in classes for tag in ("", element.tag))]
    return not selectors.isdisjoint(own)


def parsed(page: str) -> Element:
    """The tree of a page, with implied end tags; what its style sheets hide is marked as hidden."""
    root = Element("html", {})
    elements = _OpenElements(root)
    stack, end, at = elements.stack, elements.end, 0
    styled, hiding = [], set()

    def add(content: Element | str) -> None:
        """Puts content into the open element, or in front of the table if it may not stand there."""
        if stack[-1].tag in _GRID and (depth := elements.table()):
            stack[depth - 1].content.insert(-1, content)  # an open table is the last content of its parent
        else:
            stack[-1].content.append(content)

    def write(text: str) -> None:
        if text.strip(" \t\n\r\f"):
            if stack[-1].tag == "head":
                end({"head"}, set())
            add(html.unescape(text))
        else:
            stack[-1].content.append(text)

    while match := _TOKEN.search(page, at):
        if match[2] and not match[4]:
            break  # a tag without an end is text
        if match.start() > at:
            write(page[at : match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            end({tag}, {"table"} if tag in _TABLE_PARTS else {"table", "td", "th"}, innermost=True)
            continue
        if tag in _BLOCKS:
            end({"p"}, {"table", "td", "th", "button"})
        if tag not in _HEAD and stack[-1].tag == "head":
            end({"head"}, set())
        if tag in _CLOSES:
            end(*_CLOSES[tag])
        if tag == "table" and (depth := elements.table()):
            elements.close_from(depth)
        if tag == "form" and stack[-1].tag in _GRID:
            continue  # it would enclose rows
        if tag in _INSIDE:
            depth = elements.last(["table"])
            if depth:
                depth += 1
                while depth < len(stack) and stack[depth].tag in _INSIDE[tag]:
                    depth += 1
                elements.close_from(depth)
                if tag in ("td", "th") and stack[-1].tag != "tr":
                    row = Element("tr", {})
                    stack[-1].content.append(row)
                    elements.push(row)
        element = Element(tag, {m[1].lower(): html.unescape((m[2] or "").strip("\"'")) for m in _ATTRIBUTE.finditer(match[3])})
        if tag in _UNDRAWN and elements.last(("svg", "math")):
            element.attributes["hidden"] = ""
        styled.append(element)
        if tag in _INSIDE or tag in _UNSEEN:
            stack[-1].content.append(element)
        else:
            add(element)
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            element.content.append(html.unescape(page[at : close.start() if close else len(page)]))
            if tag == "style" and element.attributes.get("media", "all").strip().lower() in ("", "all", "screen"):
                _hiding_selectors(element.content[0], hiding)
            at = close.end() if close else len(page)
        elif tag not in _VOID and not match[3].endswith("/"):
            elements.push(element)
    write(page[at:])
    if hiding:
        for element in styled:
            if _selected(element, hiding):
                element.attributes["hidden"] = ""
    return root


def _hidden(element: Element) -> bool:
    style = _SPACES.sub("", element.attributes.get("style", "")).lower()
    return (
        element.tag in _UNSEEN
        or "hidden" in element.attributes
        or "display:none" in style
        or "visibility:hidden" in style
        or element.tag == "dialog"
        and "open" not in element.attributes
        or element.tag == "input"
        and element.attributes.get("type", "").lower() == "hidden"
    )


def _width(text: str) -> int:
    """Columns that a text takes on a screen with fixed-width letters."""
    if text.isascii():
        return len(text)
    return sum((unicodedata.east_asian_width(c) in "WF") + (unicodedata.combining(c) == 0) for c in text)


class _Page:
    """Lines of text, with the white space between pieces that a browser would leave."""

    def __init__(self):
        self.lines, self.line, self.gap, self.space = [], [], 0, False

    def write(self, text: str, kept: bool = False) -> None:
        if kept:
            for k, part in enumerate(text.split("\n")):
                if k:
                    self.end_line(force=True)
                if part:
                    self._put(part)
            return
        words = _SPACES.sub(" ", text)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if words:
            ends = words.endswith(" ")
            self._put(words[:-1] if ends else words)
            self.space = ends

    def _put(self, text: str) -> None:
        if self.gap and not self.line and self.lines:
            self.lines += [""] * (self.gap - 1)
        self.gap = 0
        if self.space and self.line:
            self.line.append(" ")
        self.space = False
        self.line.append(text)

    def end_line(self, gap: int = 1, force: bool = False) -> None:
        if self.line or force:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.space, self.gap = False, max(self.gap, gap)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _rows(element: Element) -> Iterator[Element]:
    for child in element.content:
        if isinstance(child, Element) and not _hidden(child):
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _number(element: Element, name: str, default: int) -> int:
    value = element.attributes.get(name, "").strip()
    return int(value) if re.fullmatch(r"[0-9]{1,9}", value) else default


def _table_lines(table: Element, tables: int) -> list[str]:
    """The table's rows with cells padded to common widths; a cell may take several lines."""
    rows, free_from = [], {}  # free_from: per column, the row from which no cell above reaches into it
    for at, row in enumerate(_rows(table)):
        cells = []
        for cell in row.content:
            if isinstance(cell, Element) and not _hidden(cell):
                while free_from.get(len(cells), 0) > at:
                    cells.append([""])
                across = max(1, min(_number(cell, "colspan", 1), 100))
                down = _number(cell, "rowspan", 1) or 65534  # 0 reaches to the end
                if down > 1:
                    free_from.update((k, at + down) for k in range(len(cells), min(len(cells) + across, SPANNING)))
                cells += [rendered(cell, tables + 1).split("\n")] + [[""]] * (across - 1)
        rows.append(cells)
    widths = [0] * max(map(len, rows), default=0)
    for cells in rows:
        for k, cell in enumerate(cells):
            widths[k] = max(widths[k], *(w for w in map(_width, cell) if w <= WIDEST), 0)
    out = []
    for cells in rows:
        for k in range(max(map(len, cells), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in cells]
            out.append("  ".join(p + " " * (w - _width(p)) for p, w in zip(parts, widths)).rstrip())
    return out


def rendered(root: Element, tables: int = 0) -> str:
    """The visible text of an element inside so many ``tables``. Walks with a stack of its own, so deep nesting does no harm."""
    page = _Page()
    # Each entry: an element's remaining content, the element, whether spaces are kept, its list counter, the lists around it.
    todo = [(iter(root.content), root, root.tag == "pre", [0], 0)]
    while todo:
        content, parent, kept, counter, lists = todo[-1]
        child = next(content, None)
        if child is None:
            todo.pop()
            if todo and parent.tag in _BLOCKS:
                page.end_line(2 if parent.tag in _SPACED else 1)
        elif isinstance(child, str):
            page.write(child, kept)
        elif not _hidden(child):
            tag = child.tag
            if tag in _BLOCKS:
                page.end_line(2 if tag in _SPACED and not (tag in ("ul", "ol") and parent.tag == "li") else 1)
            if tag == "br":
                page.end_line(force=True)
            elif tag == "img":
                page.write(child.attributes.get("alt", ""))
            elif tag == "input":
                if child.attributes.get("type", "text").lower() in _FIELDS:
                    page.write(f" {child.attributes.get('value', '')} ")
            elif tag == "table" and len(todo) < 200 and tables < 100:
                for caption in (x for x in child.content if isinstance(x, Element) and x.tag == "caption" and not _hidden(x)):
                    page.write(rendered(caption), True)
                    page.end_line()
                for line in _table_lines(child, tables):
                    page.write(line, True)
                    page.end_line()
                page.end_line(2)
            else:
                if parent.tag == "mfrac":
                    counter[0] += 1
                    page.write("/" if counter[0] == 2 else "")
                elif tag in ("text", "option"):  # each has a place of its own
                    page.write(" ")
                if tag == "li":
                    counter[0] = _number(child, "value", counter[0] + 1)
                    depth = max(0, min(lists - 1, DEEPEST))
                    page.write("  " * depth + (f"{counter[0]}. " if parent.tag == "ol" else "- "), True)
                shown = child.content
                if tag == "details" and "open" not in child.attributes:
                    shown = [x for x in shown if isinstance(x, Element) and x.tag == "summary"][:1]
                first = _number(child, "start", 1) - 1 if tag == "ol" else 0
                todo.append((iter(shown), child, kept or tag in ("pre", "textarea"), [first], lists + (tag in ("ul", "ol"))))
    return page.text()


def page_text(page: str) -> str:
    """The visible text of an HTML page."""
    return rendered(parsed(page))


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages without ``html``, with their visible ``text``; a ``text`` column of theirs is replaced."""
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if x is None else page_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.string())], [*kept, "text"])

    columns = pages.select(*kept, F.col("html").cast("string"))
    return columns.mapInArrow(texts, columns.withColumnRenamed("html", "text").schema)


def visible_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every stored page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
