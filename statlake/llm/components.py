"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component's name is its smallest node.

    Each round hangs every node's larger neighbours onto its smallest one,
    then does the same for its smaller neighbours.  Trees get flat in a number
    of rounds that grows with the logarithm of their size.  Rounds are
    checkpointed, so a lost executor costs one round.  A loop (a, a) is
    allowed and keeps a node without other edges in the result.
    """
    checkpoint_dir(edges.sparkSession)
    single = edges.select("a", "b")
    edges = single.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = edges.checkpoint(), None
    whole = Window.partitionBy("a")
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (both.withColumn("low", F.least("a", F.min("b").over(whole))).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = large.union(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        small = small.withColumn("low", F.min("b").over(whole))
        edges = (small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
