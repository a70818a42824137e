"""Visible text of web pages, laid out as a reader sees it.

A small tree builder closes elements whose end tags HTML lets authors omit, visibility rules drop
what a browser would not show, and a renderer keeps block spacing, list marks and table columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations and tags. A tag ends before the next "<" outside quotes, so unclosed ones cost no long search.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
HIDING = re.compile("hidden|none", re.I)
HIDDEN_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
START = re.compile(r"""\bstart\s*=\s*["']?(\d{1,9})""", re.I)
SPAN = re.compile(r"""(?<![\w-])(col|row)span\s*=\s*["']?(\d{1,5})""", re.I)
#: The most columns one cell may span.
MOST_COLUMNS = 1000
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noframes", "iframe"}
UNSEEN = {"script", "style", "template", "head", "title", "noframes", "iframe", "noscript", "datalist", "object", "audio", "video", "canvas"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = SPACED | set("html body div section article aside main nav header footer form fieldset address li dt dd tr caption figcaption details summary legend option thead tbody tfoot".split())
#: Anything else ends an open head, as authors may omit its end tag and the body's start tag.
IN_HEAD = set("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: Opening one of these closes the nearest open element of the second set, unless one of the third is in between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
#: Elements that are nested deeper join their parent's level, so that no page exhausts the stack.
DEEPEST = 150
#: Columns are padded up to this width; longer cells run over.
WIDEST = 40


@dataclass
class Node:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)


def parse(page: str) -> Node:
    """The page's element tree; unclosed elements end with their parent, stray end tags do nothing."""
    root = Node("html")
    stack, at = [root], 0

    def close(wanted: set[str], barrier: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in wanted:
                del stack[k:]
                return
            if stack[k].tag in barrier:
                return

    def add(text: str) -> None:
        text = html.unescape(text)
        if stack[-1].tag == "head" and text.strip(" \t\r\n\f"):
            stack.pop()
        stack[-1].children.append(text)

    while found := TOKEN.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, {"td", "th", "table"} - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {tag})
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in BLOCK:
            close({"p"}, {"td", "th", "table", "li", "div", "blockquote"})
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        node = Node(tag, found[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*(?:>|\\Z)|\\Z", re.I).search(page, at)
            node.children.append(html.unescape(page[at:end.start()]))
            at = end.end()
        elif tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)
    if at < len(page):
        add(page[at:])
    return root


class Lines:
    """Collects text into lines: runs of white space are one blank, block edges end lines."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], [], False

    def text(self, words: str, exact: bool = False) -> None:
        if exact:
            first, *rest = words.split("\n")
            self.line.append(first)
            for part in rest:
                self.end(always=True)
                self.line.append(part)
        else:
            self.line.append(re.sub(r"[ \t\r\n\f]+", " ", words))

    def end(self, blank: bool = False, always: bool = False, exact: bool = False) -> None:
        line = "".join(self.line)
        line = line.rstrip() if always or exact else re.sub(" {2,}", " ", line).strip(" ")
        self.line = []
        if line or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(line)
        self.gap |= blank


def _visible(node: Node) -> bool:
    if node.tag in UNSEEN:
        return False
    if not HIDING.search(node.attributes):
        return True
    attributes = [(name.lower(), value) for name, value in ATTRIBUTE.findall(node.attributes)]
    return not any(name == "hidden" or (name == "style" and HIDDEN_STYLE.search(value)) for name, value in attributes)


def _render(node: Node, out: Lines, exact: bool = False) -> None:
    number = int(found[1]) if node.tag == "ol" and (found := START.search(node.attributes)) else 1
    for child in node.children:
        if isinstance(child, str):
            out.text(child, exact)
        elif not _visible(child):
            continue
        elif child.tag == "br":
            out.end(always=True)
        elif child.tag == "table":
            out.end(blank=True)
            _render_table(child, out)
            out.end(blank=True)
        elif child.tag == "li":
            out.end()
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            inner = render(child)
            out.lines += [(mark if k == 0 else " " * len(mark)) + line if line else "" for k, line in enumerate(inner)] if inner else []
        elif child.tag in BLOCK:
            out.end(blank=child.tag in SPACED)
            _render(child, out, exact or child.tag == "pre")
            out.end(blank=child.tag in SPACED, exact=exact or child.tag == "pre")
        else:
            _render(child, out, exact)


def _cells(row: Node, held: dict[int, int]) -> list[tuple[str, int]]:
    """A row's cells as text and number of columns; blank where a cell of an earlier row reaches down.

    ``held`` tells for how many more rows each column is taken.
    """
    cells, column = [], 0
    for cell in row.children:
        if not (_visible(cell) if isinstance(cell, Node) else cell.strip()):
            continue
        while held.get(column):
            held[column] -= 1
            cells.append(("", 1))
            column += 1
        spans = {kind.lower(): int(n) for kind, n in SPAN.findall(cell.attributes)} if isinstance(cell, Node) else {}
        wide = min(spans.get("col") or 1, MOST_COLUMNS)
        cells.append((" ".join(" ".join(render(cell) if isinstance(cell, Node) else [cell]).split()), wide))
        if spans.get("row", 1) != 1:
            held |= dict.fromkeys(range(column, column + wide), (spans["row"] or 1 << 16) - 1)
        column += wide
    for later in held:
        if later >= column and held[later]:
            held[later] -= 1
    return cells


def _render_table(table: Node, out: Lines) -> None:
    rows, inside, held = [], [iter(table.children)], {}
    while inside:
        child = next(inside[-1], None)
        if child is None:
            inside.pop()
        elif isinstance(child, str):
            if child.strip():
                rows.append([(" ".join(child.split()), 1)])
        elif _visible(child):
            if child.tag in ("thead", "tbody", "tfoot"):
                inside.append(iter(child.children))
                held = {}
            elif child.tag == "tr":
                rows.append(_cells(child, held))
            else:
                rows.append([(" ".join(" ".join(render(child)).split()), 1)])
    widths: list[int] = []
    for row in rows:
        widths += [0] * (sum(wide for _, wide in row) - len(widths))
        column = 0
        for cell, wide in row[:-1]:
            if wide == 1:
                widths[column] = max(widths[column], min(len(cell), WIDEST))
            column += wide
    for row in rows:
        padded, column = [], 0
        for cell, wide in row:
            padded.append(cell.ljust(sum(widths[column:column + wide]) + 3 * (wide - 1)))
            column += wide
        line = " | ".join(padded).rstrip()
        if line:
            out.text(line, exact=True)
            out.end(exact=True)


def render(node: Node) -> list[str]:
    """The lines of a node's visible text."""
    out = Lines()
    _render(node, out, node.tag == "pre")
    out.end()
    return out.lines


def page_text(page: str | None) -> str | None:
    """The visible text of one page; null stays null."""
    return None if page is None else "\n".join(render(parse(page))).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and visible ``text`` of every row of ``pages`` (``page_id``, ``html``).

    Null pages give null, empty and tag-only pages an empty text; broken markup never fails, and text
    is never cut. Repeated rows stay; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(run, "page_id long, text string")
