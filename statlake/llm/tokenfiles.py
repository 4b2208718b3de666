"""Write a corpus as files of token ids, and read documents or single ids back.

Ids are kept in blocks of 128 by a patched frame of reference: a block's
smallest id is taken off, the rest is packed at the width that nine tenths of
the block need, and the few wider values go to a list of exceptions.  An index
holds each block's start, so any id is found without unpacking those before it.

A file is a row of segments, each followed by a line feed.  A segment is

    magic, documents, blocks, ids, bytes of blocks      (5 x int64)
    doc_id, whether it is known, number of ids          (int64, uint8, int64 a document)
    smallest id, width, exceptions, start               (uint32, uint8, uint8, int64 a block)
    blocks: packed values, then (place, value) of every exception

Files, segments and documents are in ascending doc_id order (null first).
Spark's text sink writes them: it puts out a binary value byte by byte, commits
only finished tasks and reaches every store that Spark does.

A null text is empty and has only the end id.  Repeated rows are written as
often as they occur; rows of one doc_id stand in the order of their texts.  An
empty table gives no documents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.llm.shards import text_bytes
from statlake.llm.words import text_slices
from statlake.session import checkpoint_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK = 128
PACKED_AS_IS = BLOCK * 9 // 10
IDS_PER_SEGMENT = 1 << 18  # unpacking a segment takes some 40 bytes an id
TEXT_BYTES_PER_FILE = 32 << 20
SEGMENTS_PER_FILE = 256
MAGIC = 0x31534449
EXCEPTION = np.dtype([("place", "u1"), ("value", "<u4")])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _bytes_at(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def pack_segment(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of whole documents; ``ids`` holds all their ids in order."""
    count = -(-len(ids) // BLOCK)
    values = np.pad(ids.astype(np.uint32), (0, count * BLOCK - len(ids)), "edge" if len(ids) else "constant")
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1, initial=np.uint32(0xFFFFFFFF))
    values = values - least[:, None]
    widths = _bit_lengths(np.partition(values, PACKED_AS_IS, axis=1)[:, PACKED_AS_IS] if count else least)
    wide = values >> widths[:, None].astype(np.uint64) > 0
    exceptions = wide.sum(axis=1)
    packed_bytes = widths * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(packed_bytes + exceptions * EXCEPTION.itemsize)]).astype(np.int64)
    blocks = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        bits = np.unpackbits(values[same].astype(">u4").view(np.uint8).reshape(len(same), BLOCK, 4), axis=2)
        blocks[_bytes_at(starts[same], width * (BLOCK // 8))] = np.packbits(
            bits[:, :, 32 - width:].reshape(len(same), -1), axis=1)
    block, place = np.nonzero(wide)
    nth = np.arange(len(block)) - np.searchsorted(block, block)
    patches = np.zeros(len(block), EXCEPTION)
    patches["place"], patches["value"] = place, values[block, place]
    blocks[_bytes_at(starts[block] + packed_bytes[block] + nth * EXCEPTION.itemsize, EXCEPTION.itemsize)] = (
        patches.view(np.uint8).reshape(-1, EXCEPTION.itemsize))
    parts = [np.array([MAGIC, len(doc_ids), count, len(ids), len(blocks)], "<i8"),
             np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], "u1"),
             np.asarray(lengths, "<i8"), least.astype("<u4"), widths.astype("u1"), exceptions.astype("u1"),
             starts[:-1].astype("<i8"), blocks]
    return b"".join(part.tobytes() for part in parts)


class Segment:
    """Views of a segment's parts in ``data``, which may be a mapped file."""

    def __init__(self, data: memoryview, at: int = 0):
        self._data, self._at = data, at
        magic, documents, blocks, self.ids, size = self._take("<i8", 5).tolist()
        if magic != MAGIC:
            raise ValueError(f"no segment of token ids at byte {at}")
        self.doc_ids, self.known = self._take("<i8", documents), self._take("u1", documents).astype(bool)
        self.lengths = self._take("<i8", documents)
        self.least, self.widths = self._take("<u4", blocks), self._take("u1", blocks).astype(np.int64)
        self.exceptions, self.starts = self._take("u1", blocks).astype(np.int64), self._take("<i8", blocks)
        self.blocks = self._take("u1", size)
        self.end = self._at + 1  # after the line feed

    def _take(self, kind: str, count: int) -> np.ndarray:
        part = np.frombuffer(self._data, kind, count, self._at)
        self._at += part.nbytes
        return part

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids number ``start`` to ``stop`` of the segment; only their blocks are unpacked."""
        stop = self.ids if stop is None else min(stop, self.ids)
        first, last = start // BLOCK, -(-stop // BLOCK)
        widths, starts, exceptions = self.widths[first:last], self.starts[first:last], self.exceptions[first:last]
        values = np.zeros((len(widths), BLOCK), np.uint32)
        for width in np.unique(widths[widths > 0]):
            same = np.flatnonzero(widths == width)
            bits = np.zeros((len(same), BLOCK, 32), np.uint8)
            packed = self.blocks[_bytes_at(starts[same], width * (BLOCK // 8))]
            bits[:, :, 32 - width:] = np.unpackbits(packed, axis=1).reshape(len(same), BLOCK, width)
            values[same] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
        block = np.repeat(np.arange(len(widths)), exceptions)
        nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        at = starts[block] + widths[block] * (BLOCK // 8) + nth * EXCEPTION.itemsize
        patches = self.blocks[_bytes_at(at, EXCEPTION.itemsize)].view(EXCEPTION)[:, 0]
        values[block, patches["place"]] = patches["value"]
        values += self.least[first:last, None]
        return values.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def segments(data: memoryview) -> Iterator[Segment]:
    """The segments of a file's bytes."""
    at = 0
    while at < len(data):
        segment = Segment(data, at)
        yield segment
        at = segment.end


class WordPool:
    """Ids of every word met so far, so that each is encoded once.

    The vocabulary joins nothing across white space, nor a Latin letter or a
    digit with a full stop or comma after it: texts are cut there without
    changing an id.
    """

    MOST_IDS = 1 << 20  # then the pool starts anew
    LETTERS = "^[a-zA-ZÀ-ÖØ-öø-ÿ]+$"
    JOINED = 500

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.model._resize_cache(0)  # the pool keeps the words
        suffix, vocabulary = self._tokenizer.model.end_of_word_suffix, self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)  # whether an id ends a word
        if suffix:
            self._closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self._number: dict[str, int] = {}
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each), encoded one by one."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _ids_of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_ids_of`, for words of letters only.

        Each has one id that ends it, if the vocabulary marks such ids.  So
        many are encoded as one text, in about half the time.
        """
        ids, sizes = [], []
        for at in range(0, len(words), self.JOINED):
            some = words[at:at + self.JOINED]
            joined, = self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            found = np.array(joined.ids, np.uint32)
            size = np.diff(np.flatnonzero(self._closes[found]) + 1, prepend=0)
            if len(size) != len(some) or size.sum() != len(found):
                found, size = self._ids_of(some)
            ids.append(found)
            sizes.append(size)
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([np.zeros(0, np.int64), *sizes])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        if len(self._ids) > self.MOST_IDS:
            self._clear()
        letters = np.asarray(pc.match_substring_regex(words, self.LETTERS)).tolist()
        words = words.to_pylist()
        new: tuple[list[str], list[str]] = [], []
        for word, plain in zip(words, letters):
            if word not in self._number:
                new[plain].append(word)
        for some, encode in zip(new, (self._ids_of, self._ids_of_letters)):
            ids, sizes = encode(some)
            self._number.update(zip(some, range(len(self._sizes), len(self._sizes) + len(some))))
            self._sizes, self._ids = np.concatenate([self._sizes, sizes]), np.concatenate([self._ids, ids])
        return np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each), each text closed by ``end_id``."""
        cut = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([a-zA-Z0-9À-ÖØ-öø-ÿ])([.,])", r"\1 \2")
        words = pc.ascii_split_whitespace(cut)
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary)
        sizes, pool = np.append(self._sizes, 1), np.append(self._ids, np.uint32(end_id))
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        order = np.insert(numbers[np.asarray(coded.indices)], ends, len(sizes) - 1)
        taken, firsts = sizes[order], np.cumsum(sizes) - sizes
        stops = np.cumsum(taken)
        ids = pool[np.arange(taken.sum()) + np.repeat(firsts[order] - stops + taken, taken)]
        return ids, np.diff(stops[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def word_pool(path: str) -> WordPool:
    """The pool of this Python worker, kept between its tasks."""
    return WordPool(path)


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, vocabulary: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    ``vocabulary`` is a file of the tokenizers library whose words end at white
    space; by default that of the folder in TOKENIZER_DIR.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = word_pool(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        held, size = [], 0

        def segment() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*held)
            data = pack_segment([d for part in doc_ids for d in part], np.concatenate(lengths), np.concatenate(ids))
            return pa.record_batch([pa.array([data], pa.binary())], names=["segment"])

        for batch in text_slices(batches, "text", 2 << 20):
            ids, lengths = pool.encode(batch["text"], end_id)
            held.append((batch["doc_id"].to_pylist(), lengths, ids))
            size += len(ids)
            if size >= IDS_PER_SEGMENT:
                yield segment()
                held, size = [], 0
        if held:
            yield segment()

    files = text_bytes(docs) // TEXT_BYTES_PER_FILE + 1
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``.

    ``file`` orders the files, ``place`` says how many ids the file has before
    the document, and ``ids`` holds its ids as little-endian 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_pool.cache_clear()  # this worker may have written files before
        for batch in batches:
            for part, piece, content in zip(*batch.columns):
                place = 0
                for segment in segments(memoryview(content.as_buffer())):
                    stops = np.cumsum(segment.lengths)
                    ids = pa.py_buffer(segment.read().astype("<u4"))
                    count = len(stops)
                    offsets = pa.py_buffer(np.concatenate([[0], stops * 4]))
                    yield pa.record_batch([
                        pa.repeat(pa.scalar((part.as_py(), piece.as_py()), FILE), count),
                        pa.array(segment.doc_ids, mask=~segment.known), pa.array(place + stops - segment.lengths),
                        pa.Array.from_buffers(pa.large_binary(), count, [None, offsets, ids]).cast(pa.binary())],
                        names=["file", "doc_id", "place", "ids"])
                    place += segment.ids

    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract(name, r"part-(\d+)", 1).cast("long").alias("part"),
        F.regexp_extract(name, r"-c(\d+)", 1).cast("long").alias("piece"), "content")
    return files.mapInArrow(decode, "file struct<part: long, piece: long>, doc_id long, place long, ids binary")


FILE = pa.struct([("part", pa.int64()), ("piece", pa.int64())])


def with_starts(rows: DataFrame) -> DataFrame:
    """Turn ``file`` and ``place`` of documents with ``n_tokens`` into ``start``: the ids before it in all files.

    ``rows`` is read twice; pass a table that is written or checkpointed.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return rows.join(files, "file").withColumn("start", F.col("first") + F.col("place")).drop("file", "place", "first")


def token_files_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, write them as token files and describe each document as read back."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    found = read_token_files(spark, path).select(
        "file", "doc_id", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return with_starts(found.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")
