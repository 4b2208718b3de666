"""Pack documents into token sequences of a fixed size by best two fit.

A document's tokens are its byte-pair ids and an end id.  Only documents
longer than a sequence are cut: into full pieces, and a first piece with what
is left over.  Pieces are then packed whole.  Every bin is filled greedily
with the longest piece that fits; then its smallest piece gives way to two
unpacked ones if they fill the space better.

Packing looks at lengths alone, and there are at most as many lengths as a
sequence has tokens.  So the plan is made from a count per length: a filling
that works once is repeated for as long as its lengths last, which leaves at
most a few thousand plan lines for any number of documents.  Pieces then find
their place by their number within their length.

Null texts are empty: one end token.  Repeated rows are packed as often as
they occur.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.numbering import number_within
from statlake.llm.words import text_slices
from statlake.session import checkpoint_dir

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_RUN = 100_000
CAPACITY = 1024
END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> Callable[[str], list[int]]:
    """Gives a text's ids in the byte-pair vocabulary of a folder, by default TOKENIZER_DIR.

    The vocabulary's own library knows all its tokens and takes any text.
    tiktoken gives the same ids much faster, but reads added tokens such as
    <|endoftext|> as ordinary text and fails on about a million white-space
    characters in a row, so it gets only texts without either.
    """
    import tiktoken
    from tokenizers import Tokenizer

    folder = folder or os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
    added = [token.content for token in whole.get_added_tokens_decoder().values()]
    long_run = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_RUN and long_run.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return plain.encode_ordinary(text)

    return encode


def piece_bounds(tokens: int, capacity: int) -> list[int]:
    """Bounds of a document's pieces; only the first may be shorter than ``capacity``."""
    return [0, *range(tokens % capacity or min(tokens, capacity), tokens + 1, capacity)]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                 folder: str | None = None) -> DataFrame:
    """One row per piece: its place in the document and a checksum of its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                data = memoryview(np.array(ids, "<u4").tobytes())
                bounds = piece_bounds(len(ids), capacity)
                rows += [(doc_id, k, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fill_bin(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths of one well-filled bin, from ``left``: unpacked pieces per length."""
    left, taken, gap = left.copy(), {}, capacity

    def move(length: int, count: int) -> None:
        nonlocal gap
        left[length] -= count
        taken[length] = taken.get(length, 0) + count
        gap -= length * count
        if not taken[length]:
            del taken[length]

    while len(fits := np.flatnonzero(left[:gap + 1])):
        move(int(fits[-1]), 1)
    while gap and taken:
        smallest = min(taken)
        room = gap + smallest
        shorter = np.flatnonzero(left[:room])
        # The longest partner for each length, a second piece of the same
        # length only where there are two.
        longest = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
        partner = longest[room - shorter]
        alone = (partner == shorter) & (left[shorter] < 2)
        partner[alone] = longest[shorter[alone] - 1]
        sums = np.where(partner > 0, shorter + partner, 0)
        if not len(sums) or sums.max() <= smallest:
            break
        best = int(sums.argmax())
        move(smallest, -1)
        move(int(shorter[best]), 1)
        move(int(partner[best]), 1)
    return taken


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within the length.

    Pieces number ``first`` and up of a length go ``each`` at a time to
    sequences ``sequence``, ``sequence + 1``, ..., from ``offset`` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, sequence, lines = np.zeros(capacity + 1, np.int64), 0, []
    while left.any():
        filling = fill_bin(left, capacity)
        repeats = min(int(left[length]) // each for length, each in filling.items())
        offset = 0
        for length, each in filling.items():
            lines.append((length, int(used[length]), each, sequence, offset))
            used[length] += repeats * each
            left[length] -= repeats * each
            offset += length * each
        sequence += repeats
    return pd.DataFrame(lines, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    ``pieces`` is read several times; pass a table that is written or
    checkpointed.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity).sort_values(["length", "first"])
    span = max(counts.values(), default=0) + 1
    keys = (plan["length"] * span + plan["first"]).to_numpy()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            number = rows.pop("number")
            line = plan.iloc[np.searchsorted(keys, rows["length"] * span + number, side="right") - 1]
            nth = number.to_numpy() - line["first"].to_numpy()
            each = line["each"].to_numpy()
            rows["sequence_id"] = line["sequence"].to_numpy() + nth // each
            rows["offset"] = line["offset"].to_numpy() + nth % each * rows["length"]
            yield rows

    numbered = number_within(pieces, ["length"], sum(counts.values()))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                   folder: str | None = None) -> DataFrame:
    """Every piece of every document with the sequence and offset it is packed at."""
    checkpoint_dir(docs.sparkSession)
    return place_pieces(token_pieces(docs, capacity, end_id, folder).checkpoint(), capacity)


def packed_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
