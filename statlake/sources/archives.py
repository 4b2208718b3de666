"""Readers for landed files held as bytes: ZIP archives and plain CSV.

Archives cannot be split and Spark has no ZIP source, so each archive is
opened inside a Python task (``mapInArrow``).  A table may hold all its archives
in one split, so they are dealt over the cores first, and a task copies one at
a time.  Members are streamed through a real CSV reader (quoted separators and
line breaks survive) and emitted in bounded batches of
``(file_id, member, line_no, fields)`` rows; the header is row 0.  Everything
after that (header matching, typing, aggregation) is ordinary Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 20_000

LISTING_SCHEMA = "file_id long, readable boolean, pos int, member string, bytes long, is_csv boolean"
ROWS_SCHEMA = "file_id long, member string, line_no int, fields array<string>"
LISTING_ARROW = pa.schema([("file_id", pa.int64()), ("readable", pa.bool_()), ("pos", pa.int32()),
                           ("member", pa.string()), ("bytes", pa.int64()), ("is_csv", pa.bool_())])
ROWS_ARROW = pa.schema([("file_id", pa.int64()), ("member", pa.string()), ("line_no", pa.int32()),
                        ("fields", pa.list_(pa.string()))])


def dealt(files: DataFrame) -> DataFrame:
    """Files dealt one by one over as many tasks as there are cores."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def each_file(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches in turn: only one file's content is copied at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most :data:`BATCH_ROWS`."""
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def is_zip_name(path: Column) -> Column:
    return F.lower(path).endswith(".zip")


def is_csv_name(name: str) -> bool:
    return name.lower().endswith(".csv")


def open_zip(content: bytes) -> zipfile.ZipFile | None:
    """The archive when it can be fully read (every member's data and CRC),
    else None; damaged and encrypted archives cannot."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if zf.testzip() is not None:
            return None
        return zf
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError):
        return None


def _members(files: Iterator[tuple]) -> Iterator[tuple]:
    for fid, content in files:
        zf = open_zip(content) if content is not None else None
        infos = zf.infolist() if zf is not None else []
        if not infos:
            yield (fid, zf is not None, None, None, None, None)
        for pos, info in enumerate(infos):
            yield (fid, True, pos, info.filename, info.file_size, is_csv_name(info.filename))


def archive_listing(landed: DataFrame) -> DataFrame:
    """Per ``.zip`` landed file: whether it can be fully read and, if so, one
    row per member in the archive's own order (``pos`` 0-based)."""
    zips = landed.filter(is_zip_name(F.col("path"))).select("file_id", "content")
    return dealt(zips).mapInArrow(lambda batches: in_batches(_members(each_file(batches)), LISTING_ARROW),
                                  LISTING_SCHEMA)


def decodes(stream, encoding: str) -> bool:
    """Whether a stream is text in the encoding, read piece by piece."""
    decoder = codecs.getincrementaldecoder(encoding)()
    try:
        while piece := stream.read(1 << 20):
            decoder.decode(piece)
        decoder.decode(b"", final=True)
        return True
    except UnicodeDecodeError:
        return False


def csv_file_rows(fid, member, open_stream, encoding):
    """Rows from the first one that is not blank, which is the header."""
    if not decodes(open_stream(), encoding):
        return
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(open_stream(), encoding=encoding, newline="")
    line_no = 0
    for fields in csv.reader(text, delimiter=";", quotechar='"'):
        if line_no == 0 and fields and fields[0].startswith("\ufeff"):
            fields = [fields[0][1:], *fields[1:]]
        if line_no == 0 and not any(fields):
            continue
        if fields:
            yield (fid, member, line_no, fields)
        line_no += 1


def _csv_file_rows(files: Iterator[tuple], members: str, encoding: str, plain_files: bool) -> Iterator[tuple]:
    for fid, path, content in files:
        if content is None:
            continue
        if not path.lower().endswith(".zip"):
            if plain_files:
                yield from csv_file_rows(fid, path.rsplit("/", 1)[-1], lambda: io.BytesIO(content), encoding)
            continue
        zf = open_zip(content)
        names = [i.filename for i in zf.infolist() if is_csv_name(i.filename)] if zf is not None else []
        for name in names[:1] if members == "first" else names:
            yield from csv_file_rows(fid, name, lambda: zf.open(name), encoding)


def csv_rows(landed: DataFrame, members: str = "first", encoding: str = "utf-8",
             plain_files: bool = False) -> DataFrame:
    """Rows of the CSV members of landed archives, split into fields;
    ``line_no`` 0 is the header, the first line that is not blank.

    ``members`` is ``"first"`` (the first ``.csv`` member in archive order)
    or ``"all"``.  With ``plain_files``, files not named ``.zip`` are read as
    CSV; otherwise they give no rows.  Neither do unreadable archives, nor
    members with bytes that the encoding does not know: their text would be
    altered silently.
    """
    src = landed.select("file_id", "path", "content")
    return dealt(src).mapInArrow(
        lambda batches: in_batches(_csv_file_rows(each_file(batches), members, encoding, plain_files), ROWS_ARROW),
        ROWS_SCHEMA)


def header_and_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reader output into one header row per member and the data rows."""
    header = rows.filter(F.col("line_no") == 0).select(
        "file_id", "member", F.col("fields").alias("header"))
    data = rows.filter(F.col("line_no") > 0)
    return header, data


def field_by_index(fields: Column, idx0: Column) -> Column:
    """Field at a 0-based index; empty text and a missing column give null."""
    return F.nullif(F.try_element_at(fields, idx0 + 1), F.lit(""))


def index_of(names: Column, name: str) -> Column:
    """0-based index of the first header equal to ``name``, or null."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))
