"""HTML pages as table cells and links.

Table grids are built inside a Python task per page (standard-library
``html.parser``; no third-party HTML library is needed): every ``<table>``
becomes a grid in which a cell spanning several rows or columns fills every
position it covers, and is one row, with its header levels beside each cell.
Selection and reshaping happen in Spark.  Links are extracted with a native
regular expression.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import clean_label

TABLES_SCHEMA = ("page_id long, table_idx int, n_header_rows int, cells array<struct<"
                 "row_idx: int, col_idx: int, is_header: boolean, text: string, header: array<string>>>")

# An attribute other than href, with its value if it has one.
_OTHER_ATTRIBUTE = r"""(?!href[\s=/>])[^\s=/>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?"""

# An anchor start tag with a quoted href, reached attribute by attribute;
# group 2 is the value as written.
ANCHOR_HREF = rf"""(?is)<a(?:[\s/]+{_OTHER_ATTRIBUTE})*+[\s/]+href\s*=\s*(["'])(.*?)\1"""


class _TableParser(HTMLParser):
    """Collects the rows of every table; nested tables are separate tables."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple]]] = []
        self._stack: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self._stack.append({"idx": len(self.tables) - 1, "row": None, "cell": None})
        elif not self._stack:
            return
        elif tag == "tr":
            t = self._stack[-1]
            self._close_cell(t)
            t["row"] = []
            self.tables[t["idx"]].append(t["row"])
        elif tag in ("td", "th"):
            t = self._stack[-1]
            self._close_cell(t)
            if t["row"] is None:
                t["row"] = []
                self.tables[t["idx"]].append(t["row"])
            a = dict(attrs)
            t["cell"] = {"th": tag == "th", "text": [],
                         "rowspan": _span(a.get("rowspan")), "colspan": _span(a.get("colspan"))}
        elif tag == "br" and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"]["text"].append("\n")

    def handle_endtag(self, tag):
        if not self._stack:
            return
        t = self._stack[-1]
        if tag == "table":
            self._close_cell(t)
            self._stack.pop()
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "tr":
            self._close_cell(t)
            t["row"] = None

    def handle_data(self, data):
        if self._stack and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"]["text"].append(data)

    @staticmethod
    def _close_cell(t):
        c = t["cell"]
        if c is not None:
            t["row"].append((c["th"], "".join(c["text"]), c["rowspan"], c["colspan"]))
            t["cell"] = None


def _span(v) -> int:
    try:
        return max(1, int(str(v).strip()))
    except (TypeError, ValueError):
        return 1


# The most columns that a cell may span by the HTML standard.
MOST_COLUMNS = 1000


def _grid(rows):
    """Place cells on a grid, repeating spanned cells over every covered slot.

    No cell reaches past the last row.  One that claims more columns than any
    table may have covers what is free up to the last column of the others.
    """
    taken: dict[tuple[int, int], tuple] = {}
    unbounded = []
    for r, row in enumerate(rows):
        c = 0
        for is_th, text, rs, cs in row:
            while (r, c) in taken:
                c += 1
            below = range(r, min(r + rs, len(rows)))
            if cs > MOST_COLUMNS:
                unbounded.append((below, c, (is_th, text)))
                cs = 1
            for covered in below:
                for dc in range(cs):
                    taken[(covered, c + dc)] = (is_th, text)
            c += cs
    width = max((c for _, c in taken), default=-1) + 1
    for below, first, cell in unbounded:
        for r in below:
            for c in range(first, width):
                taken.setdefault((r, c), cell)
    return taken


def _table(grid) -> tuple[int, list[dict]]:
    """Number of header rows (leading rows made only of header cells) and the
    cells in reading order, each with its column's header texts top to bottom."""
    data_rows = [r for (r, _), (is_th, _) in grid.items() if not is_th]
    n_header = min(data_rows) if data_rows else max((r for r, _ in grid), default=-1) + 1
    levels: dict[int, list[str]] = {}
    cells = []
    for (r, c), (is_th, text) in sorted(grid.items()):
        if r < n_header:
            levels.setdefault(c, []).append(text)
        cells.append({"row_idx": r, "col_idx": c, "is_header": is_th, "text": text})
    for cell in cells:
        cell["header"] = levels.get(cell["col_idx"])
    return n_header, cells


def _tables(batches):
    for pdf in batches:
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            p = _TableParser()
            p.feed(html)
            p.close()
            out = [(page_id, i, *_table(_grid(rows))) for i, rows in enumerate(p.tables)]
            yield pd.DataFrame(out, columns=["page_id", "table_idx", "n_header_rows", "cells"])


def tables(pages: DataFrame) -> DataFrame:
    """One row per table of every page with its cells, their texts cleaned."""
    raw = pages.select("page_id", "html").mapInPandas(_tables, TABLES_SCHEMA)
    return raw.withColumn("cells", F.transform("cells", lambda c: c.withField(
        "text", clean_label(c["text"])).withField("header", F.transform(c["header"], clean_label))))


def links(pages: DataFrame) -> DataFrame:
    """Every quoted href of every anchor, in document order (``pos`` 0-based)."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_HREF), 2)
    return pages.select("page_id", F.posexplode(hrefs).alias("pos", "href")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href")


def year_in(levels: Column) -> Column:
    """First whole-word year 1900-2099 in the joined header levels, or null."""
    y = F.regexp_extract(F.array_join(levels, " "), r"\b(19[0-9]{2}|20[0-9]{2})\b", 1)
    return F.when(y != "", y.cast("int"))
