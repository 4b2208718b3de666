"""Merge conversations that begin alike into one trie, and say what sharing saves.

A node is a distinct sequence of first turns; a conversation belongs to every
node that it starts with, and ends at one.  Training or caching by nodes reads a
shared beginning once.

Conversations are dealt to shards by their beginning, so that a node lies in one
shard with all below it.  Where too many conversations begin alike, the shared
beginning is no shard of its own: its conversations are dealt by what follows
it, and the aggregates of such upper nodes are summed over the shards.  So a
shard stays small however popular an opening, or a whole conversation, is.  Each
shard numbers its distinct turns densely and packs its trie in a double array,
in which all its conversations are walked level by level.

Turns are ordered by ``turn`` (null first), equal ones in an arbitrary but fixed
order.  A null role or text is empty.  Turns without a conversation id are left
out.  Repeated rows are repeated turns.  No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.doublearray import DoubleArray
from statlake.session import checkpoint_dir

CONVERSATIONS_PER_SHARD = 1000
MOST_UPPER_NODES = 200_000
UPPER = "upper array<struct<conv_id: long, n_convs: long, childless: boolean>>"
PARTS = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, member long")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): a digest and the number of words of each turn, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:  # those without turns have a node too: the root
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "turns.digest", "turns.words"))


def beginnings(digests: list[bytes]) -> Iterator[bytes]:
    """A key for each sequence of first turns, from none to all."""
    key = b""
    yield key
    for digest in digests:
        key = hashlib.blake2b(key + digest, digest_size=16).digest()
        yield key


def upper_nodes(found: DataFrame, most: int) -> dict[bytes, tuple[int, int, bool]]:
    """Beginnings of more than ``most`` conversations: smallest id, conversations, whether none goes on.

    There are fewer of them than turns and conversations divided by ``most``.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, conv_id, depth == len(digests)) for conv_id, digests in zip(*map(pa.Array.to_pylist, batch.columns))
                    for depth, key in enumerate(beginnings(digests))]
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names=["key", "conv_id", "ends"])

    counts = (found.select("conv_id", "digest").mapInArrow(keys, "key binary, conv_id long, ends boolean")
              .groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.every("ends").alias("all")))
    return {bytes(r["key"]): (r["conv_id"], r["n"], r["all"]) for r in counts.where(F.col("n") > most).collect()}


def shard_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one shard, with what it adds to upper ones, and where each conversation ends.

    An upper node counts itself in only one shard: that of its smallest
    conversation.
    """
    conv_ids = np.asarray(rows["conv_id"])
    digests, words, upper = (rows[c].combine_chunks() for c in ("digest", "words", "upper"))
    starts = np.asarray(digests.offsets)[:-1]
    lengths = np.diff(np.asarray(digests.offsets))
    words = np.asarray(words.flatten(), np.int64)
    codes = np.asarray(digests.flatten().dictionary_encode().indices)
    upper_starts, upper_lengths = np.asarray(upper.offsets)[:-1], np.diff(np.asarray(upper.offsets))
    upper = [np.asarray(part) for part in upper.flatten().flatten()]

    trie, labels, known = DoubleArray(), np.full(codes.max(initial=-1) + 1, -1), 0
    states, here, levels = np.zeros(len(conv_ids), np.int64), np.arange(len(conv_ids)), []
    parents = np.full(1, -1)
    for depth in range(lengths.max(initial=0) + 1):
        if depth:
            here = here[lengths[here] >= depth]
            here = here[np.lexsort((codes[starts[here] + depth - 1], states[here]))]
            code = codes[starts[here] + depth - 1]
            new, first = np.unique(code[labels[code] < 0], return_index=True)
            labels[new[np.argsort(first)]] = known + np.arange(len(new))  # siblings get neighbouring numbers
            known += len(new)
            pairs = np.unique(np.stack([states[here], labels[code]]), axis=1)
            trie.add(*pairs)
            parents = pairs[0]
            states[here] = trie.step(states[here], labels[code])
        nodes, member, number, count = np.unique(states[here], return_index=True, return_inverse=True, return_counts=True)
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, number, conv_ids[here])
        member = here[member]
        shared = upper_lengths[member] > depth
        at = upper_starts[member[shared]] + depth
        ids, total, childless = least.copy(), count.copy(), np.ones(len(nodes), bool)
        ids[shared], total[shared], childless[shared] = (part[at] for part in upper)
        levels.append({"nodes": nodes, "ids": ids, "count": count, "owned": ids == least, "total": total,
                       "childless": childless, "shared": shared,
                       "words": words[starts[member] + depth - 1] if depth else np.zeros(len(nodes), np.int64)})

    sums = np.zeros((3, len(trie.check)), np.int64)  # children, leaves and saved tokens by state
    names = np.zeros(len(trie.check), np.int64)
    for level in levels:
        names[level["nodes"]] = level["ids"]
    parts = []
    for depth, level in reversed(list(enumerate(levels))):
        nodes, owned = level["nodes"], level["owned"]
        leaf = owned & level["childless"] & (level["shared"] | (sums[0, nodes] == 0))
        sums[1, nodes] += leaf
        sums[2, nodes] += owned * (level["total"] - 1) * level["words"]
        parent = trie.check[nodes]
        if depth:
            np.add.at(sums[0], parent, owned)
            np.add.at(sums[1], parent, sums[1, nodes])
            np.add.at(sums[2], parent, sums[2, nodes])
        parts.append(pa.table({
            "conv_id": level["ids"], "depth": np.full(len(nodes), depth, np.int32),
            "parent_conv_id": pa.array(names[parent], mask=np.full(len(nodes), depth == 0)), "n_convs": level["count"],
            "n_children": sums[0, nodes], "n_leaves": sums[1, nodes], "saved_tokens": sums[2, nodes]}))
    parts.append(pa.table({"conv_id": names[states], "depth": lengths.astype(np.int32), "member": conv_ids}))
    return pa.concat_tables(parts, promote_options="default")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      per_shard: int = CONVERSATIONS_PER_SHARD) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member, ``conv_id``, and its ``depth``.
    ``n_leaves`` and ``saved_tokens`` are summed over all below it and itself: a
    node saves the words of its last turn for every member but one.  ``ends``
    names the node at which each conversation, ``member``, ends.
    ``conversations`` may add ids of conversations without turns.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    found = sequences(turns, conversations).checkpoint()
    size = found.agg(F.count("*").alias("convs"), F.sum(F.size("digest") + 1).alias("nodes")).first()
    most = max(per_shard, (size["nodes"] or 0) // MOST_UPPER_NODES)
    shards = size["convs"] // most + 1
    upper = spark.sparkContext.broadcast(upper_nodes(found, most))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, above = [], []
            for conv_id, digests in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist()):
                passed = []
                for key in beginnings(digests):
                    if key not in upper.value:
                        break
                    passed.append(upper.value[key])
                else:  # all of it is shared: any shard will do
                    key = hashlib.blake2b(str(conv_id).encode()).digest()
                shard.append(int.from_bytes(key[:8], "little") % shards)
                above.append([dict(zip(("conv_id", "n_convs", "childless"), node)) for node in passed])
            kind = pa.list_(pa.struct([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("childless", pa.bool_())]))
            yield pa.record_batch([pa.array(shard, pa.int64()), *batch.columns, pa.array(above, kind)],
                                  names=["shard", "conv_id", "digest", "words", "upper"])

    dealt = found.mapInArrow(deal, f"shard long, conv_id long, digest array<binary>, words array<int>, {UPPER}")
    parts = dealt.groupBy("shard").applyInArrow(shard_nodes, PARTS).checkpoint()
    nodes = (parts.where("member IS NULL").groupBy("conv_id", "depth")
             .agg(F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in SUMS]))
    return nodes, parts.where("member IS NOT NULL").select("conv_id", "depth", "member")
