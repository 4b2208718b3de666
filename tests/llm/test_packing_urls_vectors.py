"""Packing, URL rules and vector searches on small made-up tables."""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.rows import documents, table
from statlake.llm import neighbours, packing, topk, urls


def test_pieces_hold_all_tokens_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text, *_ in documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = packing.piece_bounds(len(ids), 1024)
        want += [(str(doc), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    found = packing.pack_documents(table(spark)).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in found) == sorted(want)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 1024) + 1
    assert packing.pack_documents(table(spark, [])).count() == 0


def test_added_tokens_and_long_white_space_get_the_vocabularys_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts.
    texts = ["one<|endoftext|>two <|endoftext|>", "a" + " " * 1_200_000 + "b", "a" + "\n" * 1_200_000]
    rows = [(i, text, None, None, None, None, None) for i, text in enumerate(texts)]
    found = packing.token_pieces(table(spark, rows), capacity=1 << 21).collect()
    want = [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert 50256 in want[0]
    assert sorted((r.doc_id, r.length, r.ids_crc32) for r in found) == [
        (i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(want)]


def test_smallest_piece_gives_way_to_two(spark):
    left = np.zeros(11, np.int64)
    left[[7, 2, 1]] = [1, 1, 0]
    assert packing.fill_bin(left, 10) == {7: 1, 2: 1}
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = [1, 1, 2]
    assert packing.fill_bin(left, 10) == {6: 1, 2: 2}


def test_longest_rule_wins(spark):
    # Made-up addresses.
    want = {
        "http://a.example.net/x": ("a.example.net", "/x", "net/", "block"),
        "https://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "ftp://net?/": ("net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*want, *want])], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, spark.sql(urls.RULES_SQL)).collect()
    assert len(found) == 2 * len(want)
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.url] for r in found)
    assert urls.judge_urls(pages.limit(0), spark.sql(urls.RULES_SQL)).count() == 0


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=16)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(40)] + [rows[3]]
    return rows, [(700, None), (800, [0.0] * 16), (900, [math.nan] * 16), (1000, [None] * 16), (1100, []), (None, rows[1][1])]


def test_neighbours_are_near_and_copies_come_first(spark, vectors):
    good, odd = vectors
    found = neighbours.nearest_neighbours(spark.createDataFrame(good + odd, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 100 == 0).collect()
    data, hits = dict(good), 0
    for query in range(0, 601, 100):
        best = sorted((math.dist(data[query], v), i) for i, v in data.items() if i != query)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert len(own) == 10 and all(s == pytest.approx(math.dist(data[query], data[i])) for _, i, s in own)
        hits += len({i for _, i in best} & {i for _, i, _ in own})
    assert hits >= 63 and {r.query_id for r in found} == set(range(0, 601, 100))


def test_highest_products_are_exact(spark, vectors):
    good, odd = vectors
    found = topk.highest_inner_products(spark.createDataFrame(good + odd, "vec_id long, embedding array<double>"),
                                        F.col("vec_id") % 50 == 0).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in good + odd[1:2]}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        want += [(query, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_vectors_meet_those_of_their_own_length(spark):
    draw = np.random.default_rng(4)
    data = {i: [float(x) for x in draw.normal(size=3 if i % 7 == 0 else 5)] for i in range(90)} | {91: [1.0]}
    rows = spark.createDataFrame(list(data.items()), "vec_id long, embedding array<double>")
    near = neighbours.nearest_neighbours(rows, F.col("vec_id") % 10 == 0, most=4).collect()
    high = topk.highest_inner_products(rows, F.col("vec_id") % 10 == 0, most=4).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in data.items()}
    want_near, want_high = [], []
    for query in range(0, 90, 10):
        others = [i for i, v in data.items() if i != query and len(v) == len(data[query])]
        want_near += [(query, k + 1, i) for k, (_, i) in enumerate(sorted((math.dist(data[query], data[i]), i) for i in others)[:4])]
        best = sorted((-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i in others)[:4]
        want_high += [(query, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r)[:3] for r in near) == sorted(want_near)
    assert sorted(map(tuple, high)) == sorted(want_high)


def test_no_vectors_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(none, F.lit(True)).count() == 0
    assert topk.highest_inner_products(none, F.lit(True)).count() == 0
