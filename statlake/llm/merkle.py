"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row's leaf is the SHA-256 of its fields.  The leaves of a group, in order,
are hashed two by two, level by level, to the group's root; the groups' roots
give the dataset's root in the same way.  A row and its proof (the siblings it
meets on the way up) are enough to recompute the root, so one changed field
anywhere shows, and shows where.

Trees are cut into aligned blocks of 256 nodes.  A block keeps each of its
levels as one string of hex digests: fixed-width substrings of one level are
hashed to the next, and the substrings beside a node are its siblings.  The
digests left at the top of the blocks are the nodes of the next, 256 times
smaller layer.  So no task holds more than a block, however large a group is.

Null fields differ from empty ones.  A null group is a group of its own and
comes first; null order values come first.  Rows that are equal in group, order
and leaf may swap places, which changes no digest.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import checkpoint_dir

LEVELS = 8
NODES = 1 << LEVELS
DIGEST = 64
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Leaf of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                    for t in texts])


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree`` and the tree's ``size``.

    Rows are dealt by ranges of the order itself, so a tree of any size is
    counted range by range.
    """
    keys = ["tree", *order, "leaf"]
    checkpoint_dir(leaves.sparkSession)
    rows = (leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("at", F.monotonically_increasing_id())  # range in the high bits, row in the low ones
            .withColumn("range", F.shiftright("at", 33)).checkpoint())
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .withColumn("size", F.sum("rows").over(Window.partitionBy("tree"))))
    return (rows.join(ranges, ["tree", "range"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "range", "first", "rows", "before"))


def next_level(level: Column) -> Column:
    """Hash the digests of a level two by two; a last one without a partner is hashed alone."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(level), F.lit(2 * DIGEST)),
                                    lambda at: F.sha2(F.substring(level, at, F.lit(2 * DIGEST)), 256)), "")


def hash_blocks(nodes: DataFrame) -> DataFrame:
    """Gather nodes (tree, place, size, leaf, ...) in blocks and hash each as far as it goes.

    The only block of a tree is hashed until one digest is left, and any other
    through all its levels.
    """
    def higher(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when(F.col("many") | (F.length(last) > DIGEST), F.concat(levels, F.array(next_level(last)))
                      ).otherwise(levels)

    member = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])
    return (nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block"))
            .agg(F.array_sort(F.collect_list(member)).alias("members"), F.first("size").alias("size"))
            .withColumn("many", F.col("size") > NODES)
            .withColumn("levels", F.array(F.array_join("members.leaf", "")))
            .withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), "levels", higher)))


def siblings(levels: Column, place: Column) -> Column:
    """What stands beside a node in its pair, at each level of its block but the last."""
    def beside(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place % NODES, height).cast("int")
        return F.struct(F.substring(level, (at - at % 2) * DIGEST + 1, at % 2 * DIGEST).alias("before"),
                        F.substring(level, (at + 1) * DIGEST + 1, (1 - at % 2) * DIGEST).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def tree_proofs(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, leaf, ...) with their ``proof``, and the ``top`` of every tree."""
    nodes = placed(leaves, order)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    layers = [hash_blocks(nodes).checkpoint()]
    while largest > NODES:
        largest = -(-largest // NODES)
        below = layers[-1]
        layers.append(hash_blocks(below.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / NODES).alias("size"),
            F.element_at("levels", -1).alias("leaf"))).checkpoint())
    tops = layers[-1].select("tree", F.element_at("levels", -1).alias("top"))
    above = layers[-1].select("tree", "block", F.array().cast(PROOF).alias("upper"))
    for blocks in reversed(layers):
        found = blocks.join(above, ["tree", "block"]).select("tree", F.inline(F.transform(
            "members", lambda m: F.struct(m.alias("member"), F.concat(
                siblings(F.col("levels"), m["place"]), F.col("upper")).alias("proof")))))
        above = found.select("tree", F.col("member.place").alias("block"), F.col("proof").alias("upper"))
    return found.select("tree", "member.*", "proof").drop("place"), tops


def prove_rows(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the group's), ``root`` (the dataset's) and ``proof`` to every row.

    All other columns are kept; pass only those wanted back, as they are
    shuffled.  The proof lists the siblings from the row up to the root.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]  # apart from the working columns
    held = dict(zip(rows.columns, names))
    # Null and empty groups stay apart, and null comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(held[group]).cast("string")), F.lit(""))
    leaves = rows.toDF(*names).withColumns({"tree": tree, "leaf": F.col(held[leaf])})
    found, subroots = tree_proofs(leaves, [held[name] for name in order])
    groups, root = tree_proofs(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("leaf")), ["name"])
    groups = groups.join(root, "tree").select(
        F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.col("top").alias("root"),
        F.col("proof").alias("upper"))
    return found.join(groups, "tree").select(
        *[F.col(new).alias(old) for old, new in held.items()], "subroot", "root",
        F.concat("proof", "upper").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the row up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
