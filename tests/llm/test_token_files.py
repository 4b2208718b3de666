"""Token files: exact round trips, against the vocabulary's own library."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from llm.rows import documents, table
from pyspark.sql import functions as F
from statlake.llm import tokenfiles as T

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY_FILE)


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("most", [1, 2, 49408, 2 ** 32 - 1])
def test_segments_give_back_their_ids(count, most):
    ids = np.random.default_rng(count).integers(0, most, count, dtype=np.uint64).astype(np.uint32)
    ids[5::37] = 2 ** 32 - 1  # exceptions
    data = T.pack_segment([3, None], np.array([count // 2, count - count // 2]), ids) + b"\n"
    segment, again = T.segments(memoryview(data + data))
    assert (segment.read() == ids).all() and segment.ids == again.ids == count
    assert segment.lengths.sum() == count and segment.known.tolist() == [True, False]
    for start, stop in ((0, 1), (100, 300), (128, 256), (4999, 5000), (5000, 9000)):
        assert segment.read(start, stop).tolist() == ids[start:stop].tolist()


def test_narrow_blocks_with_a_few_wide_ids_stay_small():
    ids = np.arange(128_000, dtype=np.uint32) % 16
    ids[::128] = 40_000
    plain = T.pack_segment([1], np.array([len(ids)]), ids)
    assert len(plain) < 0.8 * len(ids)  # about 4 bits an id, one exception and an index entry a block


def test_a_full_segment_is_read_in_little_memory():
    ids = np.random.default_rng(1).integers(0, 49408, T.IDS_PER_SEGMENT).astype(np.uint32)
    segment, = T.segments(memoryview(T.pack_segment([1], np.array([len(ids)]), ids) + b"\n"))
    tracemalloc.start()
    try:
        assert (segment.read() == ids).all()
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_ids_equal_those_of_the_whole_text():
    # Made-up strings of white space, marks, capitals and added tokens that could join across a cut.
    draw = random.Random(1)
    parts = [*"ab'sSßΣİé.,.,09٣|< \t\n\r\x0b\x0c\x1c\x85 　̧́̇각中", "<|endoftext|>", "'LL", ". ", "ed."]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(4000)] + [None, "", "  "]
    ids, lengths = T.WordPool(VOCABULARY).encode(pa.array(texts, pa.string()), 1)
    whole = Tokenizer.from_file(VOCABULARY)
    want = [[*whole.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_documents_come_back_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(T, "TEXT_BYTES_PER_FILE", 20_000)
    docs = table(spark)
    T.write_token_files(docs, f"{scratch}/tokens")
    found = T.read_token_files(spark, f"{scratch}/tokens").withColumn("n_tokens", (F.length("ids") / 4).cast("long"))
    assert found.select("file").distinct().count() > 3
    rows = T.with_starts(found).orderBy("start").collect()
    whole, want, start = Tokenizer.from_file(VOCABULARY), [], 0
    for doc_id, text in sorted(((r[0], r[1]) for r in documents()),
                               key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, ids))
        start += len(ids)
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == want


def test_an_empty_table_gives_no_documents(spark, scratch):
    T.write_token_files(table(spark, []), f"{scratch}/tokens")
    assert T.read_token_files(spark, f"{scratch}/tokens").collect() == []
