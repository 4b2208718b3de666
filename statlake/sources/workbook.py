"""Zipped spreadsheet releases (XLSX or ODS) as rows of text fields.

Spreadsheet libraries are not needed: an XLSX or ODS workbook is itself a
ZIP of XML parts, read here with ``zipfile`` and ``xml.etree`` inside a
Python task per archive.  The first sheet is streamed row by row (shared and
inline strings, sparse cells, repeated ODS cells) and emitted in the same
``(file_id, member, line_no, fields)`` shape as the CSV reader, header first,
so the dataset rules downstream are shared.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame

from statlake.sources.archives import (ROWS_ARROW, ROWS_SCHEMA, csv_file_rows, dealt, each_file, in_batches,
                                       is_csv_name, open_zip)

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
NS_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
NS_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Concatenated text of ``<t>`` runs (plain or rich text), in order."""
    return "".join(t.text or "" for t in el.iter(f"{NS_MAIN}t"))


def _xlsx_rows(book: zipfile.ZipFile):
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        for _, el in ET.iterparse(book.open("xl/sharedStrings.xml")):
            if el.tag == f"{NS_MAIN}si":
                shared.append(_text_of(el))
                el.clear()
    wb = ET.parse(book.open("xl/workbook.xml")).getroot()
    first = wb.find(f"{NS_MAIN}sheets/{NS_MAIN}sheet")
    rid = first.get(f"{NS_REL}id")
    rels = ET.parse(book.open("xl/_rels/workbook.xml.rels")).getroot()
    target = next(r.get("Target") for r in rels.iter(f"{NS_PKG_REL}Relationship") if r.get("Id") == rid)
    sheet = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    for _, row in ET.iterparse(book.open(sheet)):
        if row.tag != f"{NS_MAIN}row":
            continue
        cells = {}
        for c in row.iter(f"{NS_MAIN}c"):
            t = c.get("t")
            if t == "s":
                v = c.find(f"{NS_MAIN}v")
                val = shared[int(v.text)] if v is not None else ""
            elif t == "inlineStr":
                val = _text_of(c.find(f"{NS_MAIN}is"))
            else:
                v = c.find(f"{NS_MAIN}v")
                val = v.text if v is not None and v.text is not None else ""
            ref = c.get("r")
            cells[_col_index(ref) if ref else len(cells)] = val
        row.clear()
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i, "") for i in range(width)]


def _ods_rows(book: zipfile.ZipFile):
    table = None
    for ev, el in ET.iterparse(book.open("content.xml"), events=("start", "end")):
        if ev == "start" and el.tag == f"{NS_TABLE}table" and table is None:
            table = el
        elif ev == "end" and el.tag == f"{NS_TABLE}table" and el is table:
            return
        elif ev == "end" and el.tag == f"{NS_TABLE}table-row" and table is not None:
            fields = []
            for cell in el:
                if cell.tag not in (f"{NS_TABLE}table-cell", f"{NS_TABLE}covered-table-cell"):
                    continue
                text = "\n".join("".join(p.itertext()) for p in cell.iter(f"{NS_TEXT}p"))
                fields.extend([text] * int(cell.get(f"{NS_TABLE}number-columns-repeated", "1")))
            while fields and fields[-1] == "":
                fields.pop()
            reps = int(el.get(f"{NS_TABLE}number-rows-repeated", "1"))
            el.clear()
            for _ in range(reps if fields else 0):
                yield list(fields)


def workbook_names(names: list[str]) -> list[str]:
    """Workbook members, the preferred format first: ``.xlsx``, other ``.xls*``, ``.ods``."""
    formats = (r"\.xlsx$", r"\.xls[a-wyz]?$", r"\.ods$")
    return [n for f in formats for n in names if re.search(f, n.lower())]


def _sheet(book: zipfile.ZipFile | None):
    """A function giving the rows of the first sheet, or None if it cannot be
    read to its end."""
    if book is None:
        return None
    parts = book.namelist()
    read = _xlsx_rows if "xl/workbook.xml" in parts else _ods_rows if "content.xml" in parts else None
    if read is None:
        return None
    try:
        for _ in read(book):
            pass
    except (ET.ParseError, KeyError, ValueError, IndexError, AttributeError, StopIteration, RuntimeError):
        return None
    return lambda: (r for r in read(book) if r)


def _first_sheet(fid, zf: zipfile.ZipFile):
    """Rows of the first workbook of an archive that can be read."""
    for member in workbook_names([i.filename for i in zf.infolist()]):
        rows = _sheet(open_zip(zf.read(member)))
        if rows is not None:
            return ((fid, member, i, fields) for i, fields in enumerate(rows()))
    return iter(())


def _release_rows(files, encoding: str | None):
    for fid, content in files:
        zf = open_zip(content) if content is not None else None
        if zf is None:
            continue
        csv_names = [i.filename for i in zf.infolist() if is_csv_name(i.filename)] if encoding else []
        if csv_names:
            yield from csv_file_rows(fid, csv_names[0], lambda: zf.open(csv_names[0]), encoding)
        else:
            yield from _first_sheet(fid, zf)


def _read_releases(archives: DataFrame, encoding: str | None) -> DataFrame:
    return dealt(archives.select("file_id", "content")).mapInArrow(
        lambda batches: in_batches(_release_rows(each_file(batches), encoding), ROWS_ARROW), ROWS_SCHEMA)


def workbook_rows(archives: DataFrame) -> DataFrame:
    """First-sheet rows of the preferred readable workbook inside each archive
    (``file_id``, ``content`` columns); row 0 is the header."""
    return _read_releases(archives, None)


def csv_or_workbook_rows(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """As :func:`workbook_rows`, but an archive's first CSV member goes before its workbooks."""
    return _read_releases(archives, encoding)
