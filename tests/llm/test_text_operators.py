"""Text operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm.rows import documents, table
from statlake.llm import language, lines, mixing, neardup, passages, scoring
from statlake.llm.eliasfano import EliasFano
from statlake.llm.words import sequence_hashes, word_hashes

LAST = 1 << 63


def split(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def order(doc_id):
    return LAST if doc_id is None else doc_id


def test_word_hashes_tell_words_apart_wherever_they_stand():
    texts = [r[1] for r in documents()]
    hashes, offsets = word_hashes(pa.array(texts))
    words = [w for t in texts for w in split(t)]
    assert np.diff(offsets).tolist() == [len(split(t)) for t in texts]
    names = dict(zip(words, hashes.tolist()))
    assert [names[w] for w in words] == hashes.tolist() and len(set(names.values())) == len(names)
    runs = {}
    for i, run in enumerate(sequence_hashes(hashes, 5).tolist()):
        assert runs.setdefault(tuple(words[i:i + 5]), run) == run
    assert len(set(runs.values())) == len(runs)


@pytest.mark.parametrize("top", [1, 300, 1 << 20, 1 << 50])
def test_successor_search(top):
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, top + 1, 500).astype(np.uint64))
    asked = np.concatenate([values, draw.integers(0, top + 3, 500).astype(np.uint64)])
    assert (EliasFano(values).find(asked) == np.searchsorted(values, asked)).all()


def test_covers_hold_every_difference():
    for period, cover in passages.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_go(spark):
    rows, first = [(r[0], split(r[1])) for r in documents()], {}
    for doc, words in rows:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, LAST), order(doc))
    want = Counter()
    for doc, words in rows:
        gone = {k for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < order(doc) for k in range(i, i + 50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    found = passages.remove_repeated_passages(table(spark))
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256)).collect())) == want
    assert sum(n for _, _, n, _ in want) > 1000


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_go(spark):
    rows, first = [(r[0], r[1]) for r in documents()], {}
    for doc, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            even = " ".join(line.split())
            first[even] = min(first.get(even, (LAST, 0)), (order(doc), k))
    kinds = {}
    for line in first:
        words = line.split()
        by_words = len(words) >= lines.LEAST_WORDS
        if len(line) >= lines.LEAST_CHARS:
            parts = words if by_words else line
            kinds.setdefault((by_words, len(parts)), []).append((parts, line))
    until = dict(first)
    for (by_words, size), some in kinds.items():
        others = [x for n in (size - 1, size, size + 1) for x in kinds.get((by_words, n), [])]
        for parts, line in some:
            until[line] = min(first[other] for near, other in others if one_word_apart(parts, near))
    edge = lines.LEAST_WORDS - 1
    for line in (x for x in first if len(x.split()) == edge and len(x) >= lines.LEAST_CHARS):
        for parts, longer in kinds.get((True, edge + 1), []):
            if one_word_apart(line.split(), parts):
                until[line], until[longer] = min(until[line], first[longer]), min(until[longer], first[line])

    def stays(doc, k, line):
        return not line.strip() or (order(doc), k) <= until[" ".join(line.split())]

    want = Counter((doc, text if text is None else "\n".join(
        line for k, line in enumerate(text.split("\n")) if stays(doc, k, line))) for doc, text in rows)
    found = lines.remove_repeated_lines(table(spark))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == want


def test_short_and_unspaced_lines_go_too(spark):
    # Made-up lines; each second one repeats the first, or does not.
    repeats = [("Read more", "Read more"), ("Home", " Home\r"), ("The anhely eran.", "The, anhely eran."),
               ("two spaces  in here", "two spaces in here"), ("春眠不覚暁処処聞啼鳥夜来風雨声花落知多少", "春眠不覚暁処処聞啼鳥夜来風雨声花落知多小")]
    others = [("Page 1", "Page 2"), ("", ""), ("abcdefghijklmnop", "a b c d e f g h i j k l m n o p")]
    rows = [(doc, "\n".join(pair[doc] for pair in repeats + others), None, None, None, None, None) for doc in (0, 1)]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(table(spark, rows)).collect()}
    assert found == {0: rows[0][1], 1: "\n".join(pair[1] for pair in others)}


def test_lines_around_the_word_limit_are_compared(spark):
    # Made-up lines of seven and eight words, and of seven that differ by a word.
    texts = ["alpha beta gamma delta epsilon zeta eta", "alpha beta gamma delta middle epsilon zeta eta",
             "alpha beta other delta epsilon zeta eta", "one two three four five six seven eight",
             "one two three four five six seven"]
    found = lines.remove_repeated_lines(table(spark, [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]))
    assert {r.doc_id for r in found.collect() if r.n_removed} == {1, 4}


@pytest.mark.parametrize("joined", [" ", ""])
def test_very_long_lines_are_compared(spark, joined):
    # Made-up lines of 30,000 words or characters: changed, longer by one, shorter by one, and changed twice.
    draw = random.Random(9)
    words = draw.choices("abcdefghijklmnop", k=30000)
    texts = [words, words[:777] + ["X"] + words[778:], words[:29999] + ["X"] + words[29999:], words[1:],
             ["X"] + words[1:20000] + ["Y"] + words[20001:]]
    rows = [(i, joined.join(t), None, None, None, None, None) for i, t in enumerate(texts)]
    assert {r.doc_id for r in lines.remove_repeated_lines(table(spark, rows)).collect() if r.n_removed} == {1, 2, 3}


def test_near_duplicates_form_groups(spark):
    rows = [(r[0], split(r[1], lower=True)) for r in documents()]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()) for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((order(rows[i][0]) for i in range(len(rows)) if group[i] == g)) for g in set(group)}
    want = Counter((rows[i][0], len(sets[i]), None if least[group[i]] == LAST else least[group[i]]) for i in range(len(rows)))
    found = neardup.near_duplicate_groups(table(spark), shingle=3, percent=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    assert neardup.remove_near_duplicates(table(spark), shingle=3, percent=85).where("text != ''").count() <= len(set(group))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 4)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1:]), None, None, None, None, None) for i in range(30)]
    found = neardup.near_duplicate_groups(table(spark, rows), shingle=3, percent=85)
    assert {r.component_id for r in found.collect()} == {0}


def test_mix_meets_its_targets(spark):
    sizes = {}
    for _, text, _, source, *_ in documents():
        sizes[source] = sizes.get(source, 0) + len(split(text))
    names = sorted(s for s in sizes if s is not None) + [None]
    weight, target, free = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set(names)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
    target |= share
    plan = mixing.mixing_plan(table(spark)).collect()
    assert len(plan) == len(documents()) and {r.copies for r in plan} <= {0, 1, 2, 3}
    for source in names:
        own = [r for r in plan if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert sum(r.size * r.copies for r in own) == pytest.approx(target[source], abs=40)
    assert sum(r.copies for r in plan) == mixing.mix_documents(table(spark)).count()


def test_budget_fit_is_the_best_sum():
    sizes, counts = np.array([0, 4, 6, 9]), np.array([5, 3, 2, 1])
    sums = {4 * a + 6 * b + 9 * c for a in range(4) for b in range(3) for c in range(2)}
    for budget in range(40):
        taken = mixing.fill_exactly(sizes, counts, budget)
        assert (taken <= counts).all() and (taken * sizes).sum() == max(s for s in sums if s <= budget)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.predict_languages(docs, language.fit_languages(docs.where(~language.held_out())))
    unseen = found.where(language.held_out())
    assert unseen.where("lang = lang_pred").count() >= 0.97 * unseen.count()
    assert found.where("rejected").count() == 0


def test_texts_without_letters_have_no_language(spark):
    model = language.fit_languages(table(spark))
    found = language.predict_languages(table(spark), model).collect()
    assert len(found) == len(documents())
    for r in found:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1


@pytest.mark.parametrize("common", [scoring.COMMON, 20])
def test_scores_follow_the_formula(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON", common)
    rows = [(r[0], [*split(r[1], lower=True), None]) for r in documents()]
    train = [doc is None or zlib.crc32(str(doc).encode()) % 7 != 2 for doc, _ in rows]
    single, pairs, triples, contexts = Counter(), Counter(), Counter(), Counter()
    for (_, words), learn in zip(rows, train):
        if learn:
            single.update(words)
            pairs.update(zip([0, *words], words))
            triples.update(zip([0, 0, *words], [0, *words], words))
            contexts.update(zip([0, 0, *words], [0, *words][:len(words)]))
    total, room = sum(single.values()), sum(single.values()) + len(single) + 1
    before = single | {0: sum(train)}
    want = []
    for (doc, words), learn in zip(rows, train):
        prior = [(single[w] + 1) / room for w in words]
        score = sum(log10((20 * triples[u, v, w] + pairs[v, w] + 200 * p) / (20 * contexts[u, v] + before.get(v, 0) + 200))
                    for u, v, w, p in zip([0, 0, *words], [0, *words], words, prior))
        want.append((order(doc), not learn, len(words), sum(single[w] > 0 for w in words), total, sum(map(log10, prior)), score))
    found = scoring.score_texts(table(spark), ~language.held_out(parts=7, part=2)).collect()
    found = sorted((order(r[0]), *r[1:]) for r in found)
    assert np.allclose(np.array(found, float), np.array(sorted(want), float), rtol=1e-4)


def test_empty_tables_give_no_rows(spark):
    none = table(spark, [])
    for found in (passages.remove_repeated_passages(none), lines.remove_repeated_lines(none),
                  neardup.near_duplicate_groups(none), mixing.mix_documents(none),
                  language.predict_languages(none, language.fit_languages(none)),
                  scoring.score_texts(none, F.lit(True))):
        assert found.count() == 0
