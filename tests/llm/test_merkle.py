"""The manifest against a Merkle tree built node by node."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from llm.rows import documents, table
from statlake.llm.merkle import fold, proof_digest, prove_rows, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands before and after it on the way up."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, below = [], []
        for i in range(0, len(digests), 2):
            pair = digests[i:i + 2]
            for j in range(len(pair)):
                for leaf in members[i + j]:
                    proofs[leaf].append(("".join(pair[:j]), "".join(pair[j + 1:])))
            parents.append(sha(*pair))
            below.append([leaf for part in members[i:i + 2] for leaf in part])
        digests, members = parents, below
    return digests[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(group, order, leaf) rows with their subroot, root and proof."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    held = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: plain_tree([r[2] for r in held[g]]) for g in groups}
    root, upper = plain_tree([trees[g][0] for g in groups])
    return [(*r, trees[g][0], root, proof + above) for g, above in zip(groups, upper)
            for r, proof in zip(held[g], trees[g][1])]


def check(rows) -> None:
    given = [tuple(r) for r in rows.collect()]
    found = [(g, o, leaf, sub, root, [tuple(s) for s in proof])
             for g, o, leaf, sub, root, proof in prove_rows(rows, "tree", ["place"]).collect()]
    assert sorted(found, key=repr) == sorted(plain_manifest(given), key=repr)


def test_groups_of_every_small_size_and_one_large_one(spark):
    size = F.when(F.col("id") < 1500, F.lit("large")).when(F.col("id") < 1501, F.lit("")).otherwise(
        F.concat(F.lit("g"), F.floor(F.sqrt(F.col("id") - 1500)).cast("string")))
    check(spark.range(1600).select(F.when(F.col("id") != 1599, size).alias("tree"), (-F.col("id")).alias("place"),
                                   row_digest(F.col("id")).alias("leaf")))


def test_three_layers_of_blocks(spark):
    rows = spark.range(66_000).select(F.lit("a").alias("tree"), F.col("id").alias("place"),
                                      row_digest(F.col("id")).alias("leaf"))
    root, proofs = plain_tree([r["leaf"] for r in rows.orderBy("place").collect()])
    found = prove_rows(rows, "tree", ["place"]).where("place IN (0, 255, 256, 65535, 65536, 65999)")
    rows = found.select("place", "root", "proof", fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["root"] == r["folded"] == root
        assert [tuple(s) for s in r["proof"]] == proofs[r["place"]]


def test_documents_with_nulls_and_repeated_rows(spark):
    docs = table(spark)
    fields = ["doc_id", "source", "lang", "text"]
    rows = docs.select("lang", "doc_id", row_digest(*map(F.col, fields)).alias("leaf"))
    found = prove_rows(rows, "lang", ["doc_id"]).select("leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p"),
                                                        fold(F.col("leaf"), F.col("proof")).alias("folded"))
    leaves = [(r["lang"], r["doc_id"], sha(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                                             for v in (r["doc_id"], r["source"], r["lang"], r["text"])]))
              for r in docs.collect()]
    assert len(leaves) == len(documents())
    want = [(leaf, sub, root, sha(*[x for s in proof for x in s]), root)
            for _, _, leaf, sub, root, proof in plain_manifest(leaves)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_changed_field_does_not_give_the_root(spark):
    rows = spark.range(40).select("id", F.lit(None).cast("string").alias("g"), row_digest(F.col("id")).alias("leaf"),
                                  row_digest(F.col("id") + (F.col("id") == 7).cast("int")).alias("received"))
    found = prove_rows(rows, "g", ["id"]).where(fold(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r["id"] for r in found.collect()] == [7]


def test_an_empty_table_gives_no_rows(spark):
    rows = spark.range(0).select("id", F.lit("x").alias("g"), F.lit("").alias("leaf"))
    assert prove_rows(rows, "g", ["id"]).collect() == []
