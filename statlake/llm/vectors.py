"""Compare a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows with an id and only finite components.

    Repeated rows count once.  Vectors of any length take part; only those of
    one length can be compared.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0)).distinct()


def compare_blocks(queries: DataFrame, vectors: DataFrame, score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``score`` to queries and vectors of the same ``cell``, in blocks.

    ``queries`` has (cell, query_id, vector) and ``vectors`` (cell, vec_id,
    vector).  A cell of any size on either side is cut into blocks of bounded
    size, and each pair of blocks meets in one call.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))

    counts = blocks(vectors, ROWS_PER_BLOCK, "v_blocks").join(blocks(queries, QUERIES_PER_BLOCK, "q_blocks"), "cell")

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    left = (queries.join(counts, "cell").withColumn("q_block", F.pmod(F.xxhash64("query_id"), "q_blocks"))
            .withColumn("v_block", numbers("v_blocks")).drop("v_blocks", "q_blocks"))
    right = (vectors.join(counts, "cell").withColumn("v_block", F.pmod(F.xxhash64("vec_id"), "v_blocks"))
             .withColumn("q_block", numbers("q_blocks")).drop("v_blocks", "q_blocks"))
    right = right.select(*[F.col(name).alias(name) for name in right.columns])  # columns apart from left's
    keys = ["cell", "q_block", "v_block"]

    def apply(query_rows: pd.DataFrame, vector_rows: pd.DataFrame) -> pd.DataFrame:
        if query_rows.empty or vector_rows.empty:
            return pd.DataFrame({part.split()[0]: [] for part in schema.split(", ")})
        return score(query_rows, vector_rows.sort_values("vec_id"))

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(apply, schema)


def best_per_query(found: DataFrame, most: int, order: Column) -> DataFrame:
    """Rank each query's matches by ``order``, ties to the smaller id, and keep the first ``most``."""
    place = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def stacked(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy()).astype(np.float64)
