"""Remove passages that an earlier document already has.

A passage is a window of ``window`` consecutive words.  Every word covered by
a window whose words also start, in the same order, somewhere in a document
with a smaller id is removed.  All windows are judged on the input.

Hashing every window of every document would be the bulk of the work, and most
windows occur once.  So the first pass hashes shorter sequences, the anchors,
and only at some positions: those whose remainder by a period lies in a
difference cover.  For any two remainders a cover holds a pair with the same
difference, so two equal windows share an aligned anchor wherever they start.
Anchors that two documents share go into a bit map of fixed size.  The second
pass extends them: it hashes the full windows around anchors found in the map
and compares these exactly.  The more shared anchors there are, the less the
map leaves out; what it lets through by chance is only compared in vain.

Of equal windows met in one batch, only the one of the smallest id travels on;
the others are already known to go.  So a passage that a third of all
documents hold costs one record per batch, not one per document.

Null and empty texts have no words.  A null id counts as larger than any
other.  Rows with one id are not compared with each other; repeated rows
lose the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns
from statlake.llm.shards import PACKED, pack, shard_count, unpack
from statlake.llm.words import sequence_hashes, starts_within, text_slices, word_hashes
from statlake.session import checkpoint_dir

WINDOW = 50
# Period: remainders of which any difference is found exactly once.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16),
                     31: (1, 5, 11, 24, 25, 27)}
MAP_BITS = 27
NO_ID = (1 << 63) - 1

_ANCHOR = np.dtype([("hash", "<u8"), ("doc", "<i8")])
_WINDOW = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("text", "<u4"), ("at", "<u4")])
_SPAN = np.dtype([("doc", "<i8"), ("text", "<u4"), ("start", "<u4"), ("end", "<u4")])


def cover_period(window: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    return max(p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= window / 3)


def _anchors(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, text offsets, anchor positions and anchor hashes of a batch."""
    period = cover_period(window)
    length = window - period + 1
    hashes, offsets = word_hashes(texts)
    within = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    covered = np.zeros(period, bool)
    covered[list(DIFFERENCE_COVERS[period])] = True
    long_enough = np.repeat(np.diff(offsets) >= window, np.diff(offsets))
    at = np.flatnonzero(covered[within % period] & starts_within(offsets, length) & long_enough)
    return hashes, offsets, at, sequence_hashes(hashes, length)[at] if len(at) else np.zeros(0, np.uint64)


def _map_byte(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(67 - MAP_BITS)).astype(np.int64)


def _map_bit(hashes: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (hashes >> np.uint64(64 - MAP_BITS) & np.uint64(7)).astype(np.uint8)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def shared_anchor_map(docs: DataFrame, window: int, shards: int) -> np.ndarray:
    """Bit map of the hashes of anchors that two or more documents have."""
    width = 1 << (MAP_BITS - 3)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            _, offsets, at, hashes = _anchors(batch["text"], window)
            ids = np.repeat(batch["doc"].to_numpy(), np.diff(offsets))[at]
            order = np.lexsort((ids, hashes))
            found = np.zeros(len(at), _ANCHOR)
            found["hash"], found["doc"] = hashes[order], ids[order]
            first = _run_starts(found["hash"])  # the smallest and the largest id are enough
            last = np.append(first[1:], True)[:len(first)]
            found = found[first | last]
            yield pack(_map_byte(found["hash"]) * shards // width, found)

    def select(table: pa.Table) -> pa.Table:
        found = unpack(table, _ANCHOR)
        found = found[np.argsort(found["hash"], kind="stable")]
        first = np.flatnonzero(_run_starts(found["hash"]))
        shared = np.minimum.reduceat(found["doc"], first) < np.maximum.reduceat(found["doc"], first)
        hashes = found["hash"][first[shared]]
        if not len(hashes):
            return pa.table({"byte": pa.array([], pa.int64()), "bits": pa.array([], pa.binary())})
        byte = _map_byte(hashes)
        bits = np.zeros(byte[-1] - byte[0] + 1, np.uint8)
        np.bitwise_or.at(bits, byte - byte[0], _map_bit(hashes))
        return pa.table({"byte": [int(byte[0])], "bits": [bits.tobytes()]})

    whole = np.zeros(width, np.uint8)
    parts = docs.mapInArrow(gather, PACKED).groupBy("shard").applyInArrow(select, "byte long, bits binary")
    for row in parts.toLocalIterator():
        whole[row["byte"]:row["byte"] + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
    return whole


def _spans(doc: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans of words, those that overlap or touch joined."""
    order = np.lexsort((start, text, doc))
    doc, text, start, end = doc[order], text[order], start[order].astype(np.int64), end[order].astype(np.int64)
    owner = _run_starts(doc, text)
    group = np.cumsum(owner)
    reach = np.maximum.accumulate(end + group * (1 << 33)) - group * (1 << 33)
    new = owner.copy()
    new[1:] |= start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    joined = np.zeros(len(first), _SPAN)
    joined["doc"], joined["text"], joined["start"] = doc[first], text[first], start[first]
    if len(first):
        joined["end"] = reach[np.append(first[1:], len(reach)) - 1]
    return joined


def _by_document(spans: np.ndarray, shards: int) -> np.ndarray:
    return ((spans["doc"] ^ spans["text"]) * np.int64(0x9E3779B97F4A7C1) >> np.int64(20)) % shards


def repeated_spans(docs: DataFrame, shared: np.ndarray, window: int, shards: int) -> DataFrame:
    """(doc, text_hash, starts, ends) of the words to remove; in words, ends excluded."""
    known = docs.sparkSession.sparkContext.broadcast(shared)
    reach = cover_period(window) - 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, offsets, at, anchors = _anchors(batch["text"], window)
            at = at[known.value[_map_byte(anchors)] & _map_bit(anchors) > 0]
            if not len(at):
                continue
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, np.maximum(at - reach, 0), 1)
            np.add.at(edges, at + 1, -1)
            at = np.flatnonzero((np.cumsum(edges)[:-1] > 0) & starts_within(offsets, window))
            row = np.searchsorted(offsets, at, side="right") - 1
            found = np.zeros(len(at), _WINDOW)
            found["hash"] = sequence_hashes(hashes, window)[at]
            found["doc"], found["text"] = batch["doc"].to_numpy()[row], batch["text_hash"].to_numpy()[row]
            found["at"] = at - offsets[row]
            later, first = _later(found)
            spans = _spans(later["doc"], later["text"], later["at"], later["at"] + window)
            yield _tagged(pack(_by_document(spans, shards), spans), True)
            yield _tagged(pack((first["hash"] >> np.uint64(33)).astype(np.int64) % shards, first), False)

    def compare(table: pa.Table) -> pa.Table:
        done = table.filter(table["done"])
        later, _ = _later(unpack(table.filter(pc.invert(table["done"])), _WINDOW))
        spans = _spans(later["doc"], later["text"], later["at"], later["at"] + window)
        packed = pack(_by_document(spans, shards), spans)
        return pa.concat_tables([done.select(["shard", "records"]), pa.Table.from_batches([packed])])

    def join(table: pa.Table) -> pa.Table:
        spans = unpack(table, _SPAN)
        spans = _spans(*(spans[name] for name in _SPAN.names))
        first = np.flatnonzero(_run_starts(spans["doc"], spans["text"]))
        bounds = pa.array(np.append(first, len(spans)).astype(np.int32))
        starts, ends = (pa.ListArray.from_arrays(bounds, pa.array(spans[x].astype(np.int64))) for x in ("start", "end"))
        return pa.table([pa.array(spans["doc"][first]), pa.array(spans["text"][first].astype(np.int64)), starts, ends],
                        names=["doc", "text_hash", "starts", "ends"])

    return (docs.mapInArrow(gather, f"{PACKED}, done boolean").groupBy("shard").applyInArrow(compare, PACKED)
            .groupBy("shard").applyInArrow(join, "doc long, text_hash long, starts array<long>, ends array<long>"))


def _later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a smaller id has too, and those of the smallest id."""
    found = found[np.lexsort((found["doc"], found["hash"]))]
    new = _run_starts(found["hash"])
    smallest = found["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = found["doc"] > smallest
    return found[later], found[~later]


def _tagged(batch: pa.RecordBatch, done: bool) -> pa.RecordBatch:
    return batch.append_column("done", pa.array(np.full(batch.num_rows, done)))


@keeps_columns
def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``: the words left, joined by one space.

    Input columns of those names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    added = ("n_words", "n_removed", "kept")
    keyed = docs.drop(*added).withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                                           "_text_hash": F.xxhash64("text").bitwiseAND(0xFFFFFFFF)})
    texts = keyed.select(F.col("_doc").alias("doc"), F.col("_text_hash").alias("text_hash"), "text")
    shards = shard_count(docs)
    spans = repeated_spans(texts, shared_anchor_map(texts, window, shards), window, shards)
    spans = spans.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"),
                         F.col("starts").alias("_starts"), F.col("ends").alias("_ends"))
    joined = keyed.join(spans, ["_doc", "_text_hash"], "left").drop("_doc", "_text_hash")
    names = [c for c in joined.columns if c not in ("_starts", "_ends")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(batch["text"], batch["_starts"], batch["_ends"]):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                for start, end in reversed(list(zip(starts.as_py() or (), ends.as_py() or ()))):
                    del words[start:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([*[batch[c] for c in names], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], names=[*names, *added])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in joined.select(*names).dtypes)
    return joined.mapInArrow(keep, f"{schema}, n_words long, n_removed long, kept string")


def repeated_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
