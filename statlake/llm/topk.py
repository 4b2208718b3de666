"""Exact search for the highest inner products, pruned by segment statistics.

Components become integers.  A vector is cut into 1, 4 and 16 segments, each
described by its mean and its deviation from that mean.  Means and deviations
of two vectors bound their inner product from above,

    x . y  <=  sum over segments of  n * mean(x) * mean(y) + dev(x) * dev(y),

just as they bound their distance from below.  A query first scores the few
vectors of the best coarse bounds.  Of the others only those remain whose
bound reaches the score to beat, on coarse segments, then on finer ones; what
is left is scored exactly.  So the result is exact.

Vectors that are null or hold a null or non-finite component take no part,
nor do rows without an id.  Vectors are compared with those of their own
length.  Repeated rows count once, ties go to the smaller id, and an empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.vectors import best_per_query, compare_blocks, stacked, usable_vectors
from statlake.session import checkpoint_dir

SEGMENTS = (1, 4, 16)
SCALE = 256


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Vectors whose inner products are the upper bounds for the rows'."""
    bounds = np.linspace(0, rows.shape[1], min(segments, rows.shape[1]) + 1).astype(int)
    sizes = np.diff(bounds)
    means = np.add.reduceat(rows, bounds[:-1], axis=1) / sizes
    rest = rows - np.repeat(means, sizes, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest ** 2, bounds[:-1], axis=1))])


def highest_products(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, scores) of each query's ``most`` best rows; ties go to earlier rows.

    ``queries`` and ``rows`` hold whole numbers; ``own`` marks rows that a
    query must not find.
    """
    exact = np.float64 if np.abs(queries).max() * np.abs(rows).max() * rows.shape[1] < 1 << 53 else np.int64
    queries_exact, rows_exact = queries.astype(exact), rows.astype(exact)
    levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in SEGMENTS]
    coarse = levels[0][0] @ levels[0][1].T
    found = []
    for i, query in enumerate(queries_exact):
        left = np.flatnonzero(~own[i])
        if len(left) > most:
            first = left[np.argpartition(-coarse[i, left], most - 1)[:most]]
            to_beat = float((rows_exact[first] @ query).min())
            slack = 1e-9 * (1 + np.abs(coarse[i]).max())
            left = left[coarse[i, left] >= to_beat - slack]
            for of_query, of_rows in levels[1:]:
                left = left[of_rows[left] @ of_query[i] >= to_beat - slack]
        scores = (rows_exact[left] @ query).astype(np.int64)
        best = np.argsort(-scores, kind="stable")[:most]
        found.append((left[best], scores[best]))
    return found


def highest_inner_products(table: DataFrame, is_query: Column, most: int = 5, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` rows of highest inner product with each query.

    ``table`` has vec_id and embedding; a component x counts as
    floor(scale * x).  A query does not find itself.
    """
    checkpoint_dir(table.sparkSession)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = usable_vectors(table).select("vec_id", whole.alias("vector"), F.size("vector").cast("long").alias("cell")).checkpoint()

    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, names = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        best = highest_products(stacked(queries), stacked(rows), names[:, None] == ids, most)
        return pd.DataFrame({"query_id": np.repeat(names, [len(at) for at, _ in best]),
                             "vec_id": np.concatenate([ids[at] for at, _ in best]),
                             "score": np.concatenate([scores for _, scores in best])})

    queries = vectors.where(is_query).withColumnRenamed("vec_id", "query_id")
    found = compare_blocks(queries, vectors, score, "query_id long, vec_id long, score long")
    return best_per_query(found, most, F.desc("score"))


def highest_products_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return highest_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
