"""Find near-duplicate documents with MinHash signatures and exact set comparison.

A document's set holds its distinct runs of ``shingle`` words.  Documents are
linked where the sets' common part is at least ``percent`` of their union, and
linked documents form groups.

1. Each set is reduced to a signature of 48 values of 16 bits: the low bits of
   its smallest member under 48 orders.  Documents with equal sets are one
   node from here on.
2. Signatures that differ in at most 15 values agree, by the pigeonhole
   principle, in all but at most one value of at least one of eight chunks.
   So each chunk is written six times, each time without one of its values,
   and two signatures within that distance share one of these 48 keys.  At 85
   percent the chance that a linked pair shares none is 6 in a million.
3. Nodes that share keys, directly or through others, form candidate groups.
   Their full sets are compared; groups grow link by link, so a node is not
   compared with members of its own group again.  A large group is cut into
   blocks, and every pair of blocks is compared in a task of its own.
4. The links found connect the nodes into the final groups.

Words are folded to lower case (A-Z).  A text with fewer words than a shingle
is one shingle; one without words, or null, is linked with nothing.  Repeated
rows are copies of each other.  A null id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns
from statlake.llm.components import connected_components
from statlake.llm.shards import PACKED, pack, unpack
from statlake.llm.words import mix, sequence_hashes, text_slices, word_hashes
from statlake.session import checkpoint_dir

SHINGLE, PERCENT = 5, 80
CHUNKS, CHUNK_VALUES = 8, 6
VALUES = CHUNKS * CHUNK_VALUES
MOST_DIFFERENT = VALUES // 2
BLOCK = 400
MAP_BITS = 27

_KEY = np.dtype([("key", "<u8"), ("node", "<i8")])
_NODES = "doc_id long, row_key long, n_shingles long, node long, signature binary"


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, offsets = word_hashes(texts, lower=True)
    runs = sequence_hashes(hashes, length)
    sets = []
    for a, b in zip(offsets, offsets[1:]):
        sets.append(np.unique(runs[a:b - length + 1]) if b - a >= length
                    else sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit values for each non-empty set."""
    sizes = np.array([len(s) for s in sets], np.int64)
    filled = sizes > 0
    found = np.zeros((len(sets), VALUES), np.uint16)
    if filled.any():
        members = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[filled]
        orders = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(orders):
            least = np.minimum.reduceat((members ^ (factor >> np.uint64(7))) * factor, starts)
            found[filled, k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return found


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """48 keys for each signature: every chunk without each of its values in turn."""
    keys = np.empty((len(signature), VALUES), np.uint64)
    values = signature.astype(np.uint64)
    for k in range(VALUES):
        chunk = k // CHUNK_VALUES * CHUNK_VALUES
        total = np.full(len(signature), k + 1, np.uint64)
        for i in range(chunk, chunk + CHUNK_VALUES):
            if i != k:
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
        keys[:, k] = total
    return keys


def document_nodes(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, node and signature of each document's set; the node is null for an empty set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch["text"], shingle)
            signature = signatures(sets)
            sizes = np.array([len(s) for s in sets])
            names = np.array([np.bitwise_xor.reduce(mix(s)) ^ np.uint64(len(s)) for s in sets], np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["row_key"], pa.array(sizes),
                                   pa.array(names.view(np.int64), mask=sizes == 0),
                                   pa.array([row.tobytes() for row in signature], pa.binary())],
                                  names=["doc_id", "row_key", "n_shingles", "node", "signature"])

    return docs.mapInArrow(read, _NODES)


def candidate_links(nodes: DataFrame, shards: int) -> DataFrame:
    """(a, b): nodes that share a key, each with the smallest node of that key."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signature = np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in batch["signature"]])
                found = np.zeros(signature.size, _KEY)
                found["key"] = chunk_keys(signature).ravel()
                found["node"] = np.repeat(batch["node"].to_numpy(), VALUES)
                yield pack((found["key"] >> np.uint64(33)).astype(np.int64) % shards, found)

    def link(table: pa.Table) -> pa.Table:
        found = np.sort(unpack(table, _KEY), order=["key", "node"])
        new = np.diff(found["key"], prepend=~found["key"][:1]) != 0
        least = found["node"][np.flatnonzero(new)][np.cumsum(new) - 1]
        pairs = np.unique(np.stack([least, found["node"]])[:, least != found["node"]], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    once = nodes.where("node is not null").select("node", "signature").dropDuplicates(["node"])
    return once.mapInArrow(gather, PACKED).groupBy("shard").applyInArrow(link, "a long, b long").distinct()


def grow_groups(sets: list[np.ndarray], signature: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a block, one per set joined to a group."""
    sizes = np.array([len(s) for s in sets])
    waiting, links = np.arange(len(sets)), []
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            small, large = np.minimum(sizes[waiting], sizes[one]), np.maximum(sizes[waiting], sizes[one])
            near = (100 * small >= percent * large) & (
                (signature[waiting] != signature[one]).sum(axis=1) <= MOST_DIFFERENT)
            if not near.any():
                continue
            others = waiting[near]
            members = np.concatenate([sets[i] for i in others])
            at = np.minimum(np.searchsorted(sets[one], members), sizes[one] - 1)
            common = np.add.reduceat((sets[one][at] == members).astype(np.int64),
                                     np.cumsum(sizes[others]) - sizes[others])
            joined = others[100 * common >= percent * (sizes[others] + sizes[one] - common)]
            links += [(one, int(i)) for i in joined]
            reached += joined.tolist()
            waiting = np.setdiff1d(waiting, joined, assume_unique=True)
    return links


def confirmed_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b) for linked nodes, enough to connect every group; ``groups`` has the candidates.

    Sets are made anew for one document per candidate node.  A bit map of
    fixed size says which rows these may be, so other texts are not moved.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (groups.join(sizes, "component")
               .join(nodes.groupBy("node").agg(F.min("row_key").alias("row_key")), "node").checkpoint())
    slot = F.pmod("row_key", F.lit(1 << MAP_BITS)) + 1
    wanted = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    parts = members.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    for row in parts.toLocalIterator():
        wanted[(row["part"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["row_key"].to_numpy() & ((1 << MAP_BITS) - 1)
            few = batch.filter(pa.array(wanted.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0))
            for part in text_slices(iter([few]), "text"):
                sets = shingle_sets(part["text"], shingle)
                yield pa.record_batch([part["row_key"], pa.array([s.tobytes() for s in sets], pa.binary()),
                                       pa.array([row.tobytes() for row in signatures(sets)], pa.binary())],
                                      names=["row_key", "members", "signature"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in frame.groupby(["component", "one", "other"], sort=False):
            node = part["node"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in part["members"]]
            signature = np.stack([np.frombuffer(x, np.uint16) for x in part["signature"]])
            links += [(node[a], node[b]) for a, b in grow_groups(sets, signature, percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    tasks = members.count() // BLOCK + 1
    own, each = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(docs.mapInArrow(read, "row_key long, members binary, signature binary"), "row_key")
              .dropDuplicates(["row_key"]).withColumn("own", own).withColumn("each", each)
              .where("blocks = 1 OR own != each OR blocks IS NULL")
              .withColumns({"one": F.least("own", "each"), "other": F.greatest("own", "each")})
              .withColumn("task", F.pmod(F.xxhash64("component", "one", "other"), F.lit(tasks))))
    return (placed.select("task", "component", "one", "other", "node", "members", "signature")
            .groupBy("task").applyInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``n_shingles`` and
    ``component_id``, the smallest id of its group.

    ``keeper`` is the ``row_key`` of the one document that stands for the
    group; ``row_key`` is a hash of id and text.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    nodes = document_nodes(keyed, shingle).checkpoint()
    candidates = connected_components(candidate_links(nodes, nodes.count() // 50_000 + 1))
    groups = connected_components(confirmed_links(keyed, nodes, candidates, shingle, percent))
    named = (nodes.drop("signature").join(groups, "node", "left")
             .withColumn("_group", F.coalesce("component", "node")).drop("component"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    least = named.where("_group IS NOT NULL").groupBy("_group").agg(first.alias("_first"))
    return named.join(least, "_group", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id")).alias("component_id"),
        F.coalesce("_first.row_key", "row_key").alias("keeper"))


@keeps_columns
def remove_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group, and all documents without words."""
    keepers = (near_duplicate_groups(docs, **settings).where("row_key = keeper")
               .select(F.col("row_key").alias("_row_key")).distinct())
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(keepers, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).select(*docs.columns))


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word runs."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
