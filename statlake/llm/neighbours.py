"""Approximate nearest neighbours from a forest of random-projection trees.

The trees are grown on a bounded sample of the vectors, and every vector is
then sorted into one leaf of each tree.  A query looks into the leaves nearest
to it over all trees, taken from one priority queue.  The vectors found there
are ranked by their exact distance.  A leaf is compared in blocks, so copies
of one vector, which no plane can part, do not end in one task.

Vectors are compared with those of their own length, and each length has its
own trees.  ``SAMPLE`` vectors of a length fix the planes only.  ``VISITS`` leaves per query found over
0.9 of the true neighbours among vectors with hardly any structure, for which
trees help least; more visits find more.

Vectors that are null, zero, or hold a null or non-finite component take no
part, nor do rows without an id.  Repeated rows count once, ties go to the
smaller id, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.forest import Forest, grow_forest
from statlake.llm.vectors import best_per_query, compare_blocks, stacked, usable_vectors
from statlake.session import checkpoint_dir

SAMPLE = 8000
TREES = 12
LEAF_SIZE = 64
VISITS = 180


def nearest_neighbours(table: DataFrame, is_query: Column, most: int = 10, trees: int = TREES,
                       leaf_size: int = LEAF_SIZE, visits: int = VISITS, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``most`` rows near each query, by Euclidean distance.

    ``table`` has vec_id and embedding.  A query is not its own neighbour.
    """
    checkpoint_dir(table.sparkSession)
    vectors = usable_vectors(table).where(F.exists("vector", lambda x: x != 0)).checkpoint()
    schema = "query_id long, vec_id long, score double"
    n = F.size("vector")
    draw = F.pmod(F.xxhash64("vec_id", F.lit(sample)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    forests, leaves = {}, 0
    for length, count in sorted(vectors.groupBy(n).count().collect()):
        same = vectors.where(n == length).select("vector")
        picked = same.where(draw <= sample / count).limit(2 * sample).toPandas()
        picked = picked if len(picked) else same.limit(sample).toPandas()
        forests[length] = grow_forest(stacked(picked), trees, leaf_size), leaves  # leaves are numbered on
        leaves += forests[length][0].n_leaves

    def placed(find: Callable[[Forest, np.ndarray], list]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for length, rows in frame.groupby(frame["vector"].str.len()):
                    forest, first = forests[length]
                    cells = [np.asarray(found) + first for found in find(forest, stacked(rows))]
                    yield rows.assign(cell=cells).explode("cell").astype({"cell": "int64"})
        return place

    sort_in = placed(lambda forest, rows: list(forest.leaves(rows)))
    look_up = placed(lambda forest, rows: [forest.search(row, visits) for row in rows])

    def measure(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, others, found = rows["vec_id"].to_numpy(), stacked(rows), []
        for query, vector in zip(queries["query_id"], stacked(queries)):
            far = np.sqrt(((others - vector) ** 2).sum(axis=1))
            far[ids == query] = np.inf
            best = np.argsort(far, kind="stable")[:most]
            best = best[np.isfinite(far[best])]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": far[best]}))
        return pd.concat(found)

    queries = vectors.where(is_query).withColumnRenamed("vec_id", "query_id")
    found = compare_blocks(queries.mapInPandas(look_up, "query_id long, vector array<double>, cell long"),
                           vectors.mapInPandas(sort_in, "vec_id long, vector array<double>, cell long"), measure, schema)
    return best_per_query(found, most, F.col("score"))


def nearest_neighbours_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
