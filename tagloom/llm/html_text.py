"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that authors leave out; what
scripts, styles and `hidden` keep from view is dropped.  All other text stays:
blocks stand apart, list items are marked and indented, and the cells of a
table are padded to common columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object datalist".split())
#: What may stand in a head; anything else ends it, as authors may leave out its end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr article section".split())
BLOCKS = SPACED | frozenset("html body div main header footer nav aside li dt dd tr form fieldset address figcaption details summary caption".split())
#: These stand on lines of their own too, but don't end a paragraph.
LINES = BLOCKS | {"option", "optgroup"}
MOST_SPANNED = 1000
#: An opening tag ends an open element of these kinds, looked for no further than the given containers.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"})),
    **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "tr", "html", "body", "caption"}, ({"p"}, {"td", "th", "li", "div", "button"})),
}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Node:
    __slots__ = ("tag", "children", "hidden", "columns")

    def __init__(self, tag: str, hidden: bool = False, columns: int = 1) -> None:
        self.tag, self.hidden, self.columns, self.children = tag, hidden, columns, []


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.count: Counter[str] = Counter()  # open elements by name

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            if tag == "body":
                self._end({"head"}, set())
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        kinds, limits = IMPLIED.get(tag, (None, None))
        if kinds:
            self._end(kinds, limits)
        given = dict(attrs)
        columns = given.get("colspan") or ""
        node = Node(tag, tag in UNSEEN or "hidden" in given or bool(_HIDDEN.search(given.get("style") or "")),
                    min(MOST_SPANNED, max(1, int(columns[:9]))) if re.fullmatch("[0-9]+", columns) else 1)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip an unknown declaration like a comment."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _close(self, place: int) -> None:
        self.count.subtract(node.tag for node in self.open[place:])
        del self.open[place:]

    def _end(self, kinds: set, limits: set) -> None:
        """Close the outermost open element of these kinds inside the nearest container."""
        if not any(self.count[kind] for kind in kinds):
            return
        found = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in kinds:
                found = k
                if len(kinds) == 1:
                    break
            elif self.open[k].tag in limits:
                break
        if found:
            self._close(found)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


def _inline(parts: list[str]) -> list[str]:
    return [line.strip() for line in re.sub(r"[ \t\r\f\v]+", " ", "".join(parts)).split("\n")]


#: Asks `_run` for the lines of further nodes, and returns its own.
Steps = Generator["Steps", list[str], list[str]]


def _run(steps: Steps) -> list[str]:
    """Work through nested steps on a stack of its own, so that pages may nest as deep as they like."""
    stack, value = [steps], None
    while stack:
        try:
            stack.append(stack[-1].send(value))
            value = None
        except StopIteration as done:
            stack.pop()
            value = done.value
    return value


def _written(node: Node) -> list[str]:
    """The lines of preformatted text, as they are."""
    parts, stack = [], [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif not child.hidden:
            stack.append(iter(child.children))
    lines = [line.rstrip() for line in "".join(parts).replace("\r\n", "\n").split("\n")]
    while lines and not lines[0]:
        lines.pop(0)
    while lines and not lines[-1]:
        lines.pop()
    return lines


def _lines(node: Node) -> Steps:
    """The node's text by lines; empty lines set spaced blocks apart."""
    lines: list[str] = []
    run: list[str] = []

    def flush() -> None:
        if run:
            lines.extend(x for x in _inline(run) if x)
            run.clear()

    stack = [iter(node.children)]
    number = 0
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            run.append(child.replace("\n", " "))
        elif child.hidden:
            continue
        elif child.tag == "br":
            run.append("\n")
        elif child.tag in LINES:
            flush()
            inner = _written(child) if child.tag == "pre" else (yield _table(child) if child.tag == "table" else _lines(child))
            if child.tag == "li":
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
                inner = [(mark if k == 0 else " " * len(mark)) + x for k, x in enumerate(inner)]
            if child.tag in SPACED and lines and lines[-1] and node.tag != "li":
                lines.append("")
            lines.extend(inner)
            if child.tag in SPACED and inner and node.tag != "li":
                lines.append("")
        else:
            stack.append(iter(child.children))
    flush()
    while lines and not lines[-1]:
        lines.pop()
    return lines


def _table(table: Node) -> Steps:
    rows, before, widths = [], [], []
    groups = [table]
    while groups:
        group = groups.pop(0)
        for child in group.children:
            if isinstance(child, str):
                before.extend(x for x in _inline([child.replace("\n", " ")]) if x)
            elif child.hidden:
                continue
            elif child.tag in ("tbody", "thead", "tfoot"):
                groups.append(child)
            elif child.tag == "tr":
                rows.append([])
                for cell in child.children:
                    if isinstance(cell, str):
                        rows[-1] += [cell.strip()] if cell.strip() else []
                    elif not cell.hidden:
                        lines = yield _lines(cell)
                        rows[-1] += [" ".join(x.strip() for x in lines if x), *[""] * (cell.columns - 1)]
            else:
                holder = Node("div")
                holder.children = [child]
                before.extend((yield _lines(holder)))
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths = [max(w, len(row[k]) if k < len(row) else 0) for k, w in enumerate(widths)]
    return before + [" | ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in rows if any(row)]


def render(html: str | None) -> str | None:
    """The page's visible text; null stays null, and a page without any gives an empty text."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_run(_lines(builder.root)))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with the column `page_text`, which replaces one of that name.

    Null pages give null, and pages without visible text an empty text.
    """
    @F.pandas_udf("string")
    def rendered(html: pd.Series) -> pd.Series:
        return html.map(render, na_action="ignore")

    return pages.withColumn("page_text", rendered(F.col(f"`{html_col}`")))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "page_text")
