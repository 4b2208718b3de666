"""Score texts with a language model learned from the corpus they belong to.

The model gives each word, and the end of each text, a probability that
depends on the two words before it.  Counts of three words in a row back off to
counts of pairs, and these to counts of single words:

    P(w | u, v) = (longer * c(u, v, w) + c(v, w) + strength * P(w)) / (longer * c(u, v) + c(v) + strength)
    P(w) = (c(w) + 1) / (tokens + distinct tokens + 1).

Counts of a large corpus fit no single machine, so the model is spread by
word: a shard holds all contexts of its words, as a trie of three levels.  The
first is the sorted words.  The second, the word before each, and the third,
the word before that, are Elias-Fano sequences whose high bits point to the
level above and whose low bits are context hashes; each entry has a quantised
log weight.  The denominator depends on the context alone, which is a pair that
the shard of its second word has, so that shard adds it.  Texts thus travel to
the model once, as hashes, and only their sums come back.

A word so common that it would fill a quarter of a shard has its pairs dealt
to several; there are at most four such words per shard.

Null texts are empty and consist of an end.  Repeated rows are scored alike,
and learned from as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.eliasfano import EliasFano
from statlake.llm.language import held_out
from statlake.llm.shards import PACKED, pack, shard_count, unpack
from statlake.llm.words import text_slices, word_hashes

STRENGTH = 200.0
LONGER = 20.0
SHARD_TEXT_BYTES = 7 << 20
COMMON = SHARD_TEXT_BYTES // 24  # a quarter of a shard's words
END, BEGIN = np.uint64(1), np.uint64(2)
LEVELS = (1 << 16) - 1

_COUNT = np.dtype([("word", "<u8"), ("count", "<i8")])
_DOC = np.dtype([("doc_id", "<i8"), ("known_id", "?"), ("train", "?"), ("tokens", "<i8")])
_SUMS = np.dtype([("base", "<f8"), ("score", "<f4"), ("known", "<u4")])
_ROW_BITS = 15  # a token names its text, and whether to learn from it, in 16 bits
_TO_SHARDS = "shard int, batch long, n_docs int, words binary, counts binary, before binary, farther binary, rows binary, docs binary"
_FROM_SHARDS = "batch long, present binary, sums binary, docs binary"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends in order, and each token's text."""
    hashes, offsets = word_hashes(texts, lower=True)
    counts = np.diff(offsets) + 1
    row = np.repeat(np.arange(len(counts)), counts)
    found = np.empty(len(row), np.uint64)
    ends = np.cumsum(counts) - 1
    inner = np.ones(len(row), bool)
    inner[ends] = False
    found[inner], found[ends] = hashes, END
    return found, row


def _shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def count_words(docs: DataFrame, shards: int) -> tuple[int, int, np.ndarray]:
    """Tokens and distinct tokens of the rows marked ``train``, and the common words' counts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, counts = np.unique(tokens(batch["text"])[0], return_counts=True)
            found = np.zeros(len(words), _COUNT)
            found["word"], found["count"] = words, counts
            yield pack(_shard_of(words, shards), found)

    def add(table: pa.Table) -> pa.Table:
        found = unpack(table, _COUNT)
        words, at = np.unique(found["word"], return_inverse=True)
        counts = np.bincount(at, found["count"]).astype(np.int64)
        common = np.zeros((counts > COMMON).sum(), _COUNT)
        common["word"], common["count"] = words[counts > COMMON], counts[counts > COMMON]
        return pa.table({"tokens": [int(counts.sum())], "words": [len(words)], "common": [common.tobytes()]})

    parts = (docs.where("train").select("text").mapInArrow(gather, PACKED).repartition(2 * shards, "shard").groupBy("shard")
             .applyInArrow(add, "tokens long, words long, common binary").collect())
    common = np.concatenate([np.zeros(0, _COUNT), *[np.frombuffer(r["common"], _COUNT) for r in parts]])
    return sum(r["tokens"] for r in parts), sum(r["words"] for r in parts), np.sort(common, order="word")


class Quantised:
    """Numbers in 16 bits each, evenly spaced between the least and the largest."""

    def __init__(self, values: np.ndarray):
        self.least = values.min(initial=np.inf) if len(values) else 0.0
        self.step = (values.max(initial=self.least) - self.least) / LEVELS or 1.0
        self.codes = np.rint((values - self.least) / self.step).astype(np.uint16)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.codes[at] * self.step


class ContextTrie:
    """Quantised log weights of the words of one shard after one and two words."""

    def __init__(self, word: np.ndarray, before: np.ndarray, farther: np.ndarray, counts: np.ndarray,
                 prior: np.ndarray, longer: float, strength: float):
        """``word`` counts from 0; ``counts`` and ``prior`` are each word's count and smoothing weight."""
        keys, pair, pairs = np.unique(word.astype(np.uint64) << np.uint64(32) | before, return_inverse=True, return_counts=True)
        owner = (keys >> np.uint64(32)).astype(np.int64)
        self.pairs = EliasFano(keys)
        self.pair_weights = Quantised(np.log10(pairs + prior[owner]))
        self.pair_contexts = Quantised(np.log10(longer * pairs + counts[owner] + strength))
        keys, triples = np.unique(pair.astype(np.uint64) << np.uint64(32) | farther, return_counts=True)
        pair = (keys >> np.uint64(32)).astype(np.int64)
        self.triples = EliasFano(keys)
        self.triple_weights = Quantised(np.log10(longer * triples + pairs[pair] + prior[owner[pair]]))
        self.unseen, self.contexts = np.log10(prior), np.log10(counts + strength)

    def weigh(self, word: np.ndarray, before: np.ndarray, farther: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log weight of each word after the two before it, and of the context that it makes for the next word."""
        weight, context = self.unseen[word], self.contexts[word]
        pair = self.pairs.index(word.astype(np.uint64) << np.uint64(32) | before)
        seen = np.flatnonzero(pair >= 0)
        pair = pair[seen]
        weight[seen], context[seen] = self.pair_weights[pair], self.pair_contexts[pair]
        triple = self.triples.index(pair.astype(np.uint64) << np.uint64(32) | farther[seen])
        known = triple >= 0
        weight[seen[known]] = self.triple_weights[triple[known]]
        return weight, context


def score_texts(docs: DataFrame, train: Column, strength: float = STRENGTH, longer: float = LONGER) -> DataFrame:
    """Token counts and log10 probabilities of every row's text.

    ``train`` says which rows to learn from.  ``score`` is the model's;
    ``base_score`` uses the smoothed counts of single words only.  ``longer`` is
    how much more a context of two words counts than one of one word.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    shards = shard_count(docs, SHARD_TEXT_BYTES)
    total, distinct, common = count_words(docs, shards)
    texts = docs.where("train").count()
    room = total + distinct + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(at, 1 << _ROW_BITS) for batch in batches for at in range(0, batch.num_rows, 1 << _ROW_BITS))
        for number, batch in enumerate(text_slices(few, "text")):
            words, row = tokens(batch["text"])
            before = np.empty_like(words)
            before[:1], before[1:] = BEGIN, words[:-1]
            before[before == END] = BEGIN
            farther = np.full_like(words, BEGIN)
            farther[1:] = np.where(before[1:] == BEGIN, BEGIN, before[:-1])
            about = np.zeros(batch.num_rows, _DOC)
            about["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            about["known_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            about["train"] = batch["train"].to_numpy(zero_copy_only=False)
            about["tokens"] = np.bincount(row, minlength=batch.num_rows)
            marked = (about["train"][row].astype("<u2") << _ROW_BITS) | row.astype("<u2")
            shard = _shard_of(words, shards)
            if len(common):
                at = np.minimum(np.searchsorted(common["word"], words), len(common) - 1)
                parts = np.where(common["word"][at] == words, common["count"][at] // COMMON + 1, 1)
                shard = (shard + (before >> np.uint64(32)).astype(np.int64) % parts) % shards
            order = np.lexsort((words, shard)) if len(common) else np.argsort(words)
            words, shard, marked = words[order], shard[order], marked[order]
            before, farther = before[order].astype("<u4"), farther[order].astype("<u4")
            bounds = [*np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)]
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                first = np.flatnonzero(np.diff(words[a:b], prepend=words[a] + np.uint64(1)))
                rows.append((int(shard[a]), (TaskContext.get().partitionId() << 32) + number, batch.num_rows,
                             words[a:b][first].tobytes(), np.diff(first, append=b - a).astype("<u4").tobytes(),
                             before[a:b].tobytes(), farther[a:b].tobytes(), marked[a:b].tobytes(),
                             None if rows else about.tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 6))],
                names=["shard", "batch", "n_docs", "words", "counts", "before", "farther", "rows", "docs"])

    def score(table: pa.Table) -> pa.Table:
        words = np.repeat(unpack(table, np.dtype("<u8"), "words"), unpack(table, np.dtype("<u4"), "counts"))
        names, word = np.unique(words, return_inverse=True)
        sizes = [len(x.as_buffer()) // 2 for x in table["rows"]]
        marked = unpack(table, np.dtype("<u2"), "rows")
        learn, row = marked >> _ROW_BITS == 1, marked & ((1 << _ROW_BITS) - 1)
        before, farther = unpack(table, np.dtype("<u4"), "before"), unpack(table, np.dtype("<u4"), "farther")
        counts = np.bincount(word[learn], minlength=len(names))
        if len(common):
            at = np.minimum(np.searchsorted(common["word"], names), len(common) - 1)
            counts = np.where(common["word"][at] == names, common["count"][at], counts)
        trie = ContextTrie(word[learn], before[learn], farther[learn], counts, strength * (counts + 1) / room, longer, strength)
        gained, after = trie.weigh(word, before, farther)
        gained -= np.where(names[word] == END, 0, after)
        base, known, present, sums, at = np.log10(counts + 1)[word], (counts > 0)[word], [], [], 0
        for size, docs_here in zip(sizes, table["n_docs"].to_pylist()):
            here = slice(at, at + size)
            part = np.zeros(docs_here, _SUMS)
            for name, values in (("base", base), ("score", gained), ("known", known)):
                part[name] = np.bincount(row[here], values[here], docs_here)
            some = np.bincount(row[here], minlength=docs_here) > 0
            present.append(np.packbits(some).tobytes())
            sums.append(part[some].tobytes())
            at += size
        return pa.table([table["batch"], pa.array(present, pa.binary()), pa.array(sums, pa.binary()), table["docs"]],
                        names=["batch", "present", "sums", "docs"])

    def add(table: pa.Table) -> pa.Table:
        about = unpack(table, _DOC, "docs")
        base, gained, known = totals = np.zeros((3, len(about)))
        for some, sums in zip(table["present"], table["sums"]):
            here = np.unpackbits(np.frombuffer(some.as_buffer(), np.uint8), count=len(about)).astype(bool)
            part = np.frombuffer(sums.as_buffer(), _SUMS)
            totals[:, here] += [part[name] for name in _SUMS.names]
        return pa.table([
            pa.array(about["doc_id"], mask=~about["known_id"]), pa.array(~about["train"]), pa.array(about["tokens"]),
            pa.array(known.astype(np.int64)), pa.array(np.full(len(about), total)),
            pa.array(base - about["tokens"] * np.log10(room)), pa.array(gained - np.log10((longer + 1) * texts + strength))],
            names=[part.split()[0] for part in _SCORES.split(", ")])

    return (docs.mapInArrow(gather, _TO_SHARDS).repartition(2 * shards, "shard").groupBy("shard").applyInArrow(score, _FROM_SHARDS)
            .repartition(2 * shards, "batch").groupBy("batch").applyInArrow(add, _SCORES))


def text_scores_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, ~held_out(parts=7, part=2))
